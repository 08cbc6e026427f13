"""Sales rep reports: quota attainment, team roll-ups and revenue rolled up the management chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.numeric import pct_half_up
from tillroll.functions.sqltext import money, pct
from tillroll.operators.graph import ancestors
from tillroll.plans.sales import MONEY, net_amounts, sales_orders, sum_net_amounts
from tillroll.tables import RetailTables


def rep_quota_attainment(m: RetailTables) -> DataFrame:
    """Per rep and calendar quarter: revenue against quarterly quota, attainment and team rank.

    Orders without a rep, and reps unknown to the rep table, drop out. The
    rank runs within a team and quarter, a group no larger than the team.
    """
    orders = sales_orders(m.order_headers, m.order_items, dated=True) \
        .filter(F.col("sales_rep_id").isNotNull())
    per_rep = (orders.groupBy("sales_rep_id",
                              F.year("order_date").cast("int").alias("revenue_year"),
                              F.quarter("order_date").cast("int").alias("revenue_quarter"))
               .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    reps = m.sales_reps.select("sales_rep_id", "team", "quarterly_quota")
    joined = per_rep.join(reps, "sales_rep_id")
    w = Window.partitionBy("team", "revenue_year", "revenue_quarter").orderBy(F.desc("revenue"))
    return joined.select(
        "sales_rep_id", "revenue_year", "revenue_quarter", "team", "revenue", "quarterly_quota",
        pct_half_up("revenue", "quarterly_quota", part_scale=2, whole_scale=2).alias("attainment_pct"),
        F.rank().over(w).cast("int").alias("team_rank"))


def net_revenue_by_rep(m: RetailTables) -> DataFrame:
    """Per rep and month of the order: gross revenue, order discounts, refunds and net revenue.

    Orders without a rep, and reps unknown to the rep table, drop out.
    """
    monthly = sum_net_amounts(net_amounts(m).filter(F.col("sales_rep_id").isNotNull())
                              .withColumn("revenue_month", month_label("order_date")), "sales_rep_id", "revenue_month")
    reps = m.sales_reps.select("sales_rep_id", "team").dropDuplicates(["sales_rep_id"])
    return monthly.join(reps, "sales_rep_id").select(
        "sales_rep_id", "revenue_month", "team", "gross_revenue", "order_discounts", "refunds", "net_revenue")


def rep_hierarchy_rollup(m: RetailTables) -> DataFrame:
    """Per rep: depth below its top manager, the top manager, own revenue and team revenue.

    Team revenue is the rep's own revenue plus that of every rep below it at
    any depth. A manager_id that is NULL or names no rep makes a top rep;
    reps on a management cycle have no depth, top or team revenue.
    """
    reps = m.sales_reps.select("sales_rep_id", "manager_id")
    own = (sales_orders(m.order_headers, m.order_items)
           .filter(F.col("sales_rep_id").isNotNull())
           .groupBy("sales_rep_id").agg(F.sum("revenue").alias("own")))
    own_revenue = (reps.select("sales_rep_id").join(own, "sales_rep_id", "left")
                   .select("sales_rep_id", F.coalesce("own", F.lit(0)).cast(MONEY).alias("own_revenue")))
    paths = ancestors(reps, "sales_rep_id", "manager_id")
    ids = reps.select(F.col("sales_rep_id").alias("_id"))
    has_parent = (reps.join(ids, reps.manager_id == ids._id, "left_semi")
                  .select("sales_rep_id").withColumn("_has_parent", F.lit(True)))
    roots = reps.join(has_parent, "sales_rep_id", "left").filter(F.col("_has_parent").isNull()) \
        .select(F.col("sales_rep_id").alias("ancestor"))
    to_top = (paths.join(roots, "ancestor")
              .select(F.col("node").alias("sales_rep_id"), F.col("distance").alias("depth"),
                      F.col("ancestor").alias("top_manager_id")))
    root_rows = roots.select(F.col("ancestor").alias("sales_rep_id"), F.lit(0).alias("depth"),
                             F.col("ancestor").alias("top_manager_id"))
    tops = to_top.unionByName(root_rows)
    below = (paths.select(F.col("node").alias("sales_rep_id"), "ancestor").distinct()
             .join(own_revenue, "sales_rep_id")
             .groupBy(F.col("ancestor").alias("sales_rep_id"))
             .agg(F.sum("own_revenue").alias("below")))
    cycles = paths.filter("on_cycle").select(F.col("node").alias("sales_rep_id")).distinct() \
        .withColumn("_cycle", F.lit(True))
    team = F.col("own_revenue") + F.coalesce("below", F.lit(0))
    return (own_revenue.join(tops, "sales_rep_id", "left").join(below, "sales_rep_id", "left")
            .join(cycles, "sales_rep_id", "left")
            .select("sales_rep_id", F.col("depth").cast("int"), "top_manager_id", "own_revenue",
                    F.when(F.col("_cycle").isNull(), team).cast(MONEY).alias("team_revenue")))


# Reference SQL (DuckDB) for the reports above.

REP_QUOTA_ATTAINMENT_SQL = f"""
WITH orders_once AS (SELECT DISTINCT * FROM order_headers),
s AS (SELECT o.sales_rep_id, CAST(year(o.order_date) AS INTEGER) AS revenue_year,
             CAST(quarter(o.order_date) AS INTEGER) AS revenue_quarter, sum(i.line_total) AS revenue
      FROM order_items i JOIN orders_once o ON o.order_id = i.order_id
      WHERE o.order_status IN ('Completed', 'Shipped') AND o.order_date IS NOT NULL
        AND o.sales_rep_id IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT s.sales_rep_id, revenue_year, revenue_quarter, r.team, {money('revenue')} AS revenue,
       r.quarterly_quota,
       {pct('revenue', 'r.quarterly_quota', part_scale=2, whole_scale=2)} AS attainment_pct,
       CAST(rank() OVER (PARTITION BY r.team, revenue_year, revenue_quarter ORDER BY revenue DESC)
            AS INTEGER) AS team_rank
FROM s JOIN sales_reps r ON r.sales_rep_id = s.sales_rep_id
"""

REP_HIERARCHY_ROLLUP_SQL = f"""
WITH RECURSIVE orders_once AS (SELECT DISTINCT * FROM order_headers),
own AS (SELECT r.sales_rep_id, coalesce(sum(i.line_total), 0) AS own_revenue
        FROM sales_reps r
        LEFT JOIN orders_once o ON o.sales_rep_id = r.sales_rep_id
             AND o.order_status IN ('Completed', 'Shipped')
        LEFT JOIN order_items i ON i.order_id = o.order_id
        GROUP BY r.sales_rep_id),
link AS (SELECT r.sales_rep_id AS child, r.manager_id AS parent FROM sales_reps r
         WHERE r.manager_id IN (SELECT sales_rep_id FROM sales_reps)),
walk(node, anc, dist) AS (
  SELECT child, parent, 1 FROM link
  UNION ALL
  SELECT w.node, l.parent, w.dist + 1 FROM walk w JOIN link l ON l.child = w.anc
  WHERE w.node <> w.anc AND w.dist <= (SELECT count(*) FROM sales_reps)),
cyc AS (SELECT DISTINCT node FROM walk WHERE node = anc),
roots AS (SELECT sales_rep_id FROM sales_reps WHERE sales_rep_id NOT IN (SELECT child FROM link)),
tops AS (SELECT node AS sales_rep_id, dist AS depth, anc AS top FROM walk
         WHERE anc IN (SELECT sales_rep_id FROM roots)
         UNION ALL SELECT sales_rep_id, 0, sales_rep_id FROM roots),
below AS (SELECT d.anc AS sales_rep_id, sum(o.own_revenue) AS below
          FROM (SELECT DISTINCT node, anc FROM walk) d JOIN own o ON o.sales_rep_id = d.node
          GROUP BY d.anc)
SELECT o.sales_rep_id, CAST(t.depth AS INTEGER) AS depth, t.top AS top_manager_id,
       {money('o.own_revenue')} AS own_revenue,
       CASE WHEN o.sales_rep_id IN (SELECT node FROM cyc) THEN NULL
            ELSE {money('o.own_revenue + coalesce(b.below, 0)')} END AS team_revenue
FROM own o LEFT JOIN tops t USING (sales_rep_id) LEFT JOIN below b USING (sales_rep_id)
"""


def rep_team_rollup(m: RetailTables) -> DataFrame:
    """Quarterly revenue, quota and attainment per region and team, with region and total rows.

    Builds on the per-rep quarters of `rep_quota_attainment`: a team's quota
    is the sum of the quotas of its reps that sold in the quarter. Levels:
    'team' (region and team set), 'region' (team NULL), 'total' (both NULL).
    """
    orders = sales_orders(m.order_headers, m.order_items, dated=True) \
        .filter(F.col("sales_rep_id").isNotNull())
    per_rep = (orders.groupBy("sales_rep_id",
                              F.year("order_date").cast("int").alias("revenue_year"),
                              F.quarter("order_date").cast("int").alias("revenue_quarter"))
               .agg(F.sum("revenue").alias("revenue")))
    joined = per_rep.join(m.sales_reps.select("sales_rep_id", "region", "team", "quarterly_quota"),
                          "sales_rep_id")
    rolled = (joined.rollup("revenue_year", "revenue_quarter", "region", "team")
              .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("selling_reps"),
                   F.sum("revenue").cast(MONEY).alias("revenue"),
                   F.sum("quarterly_quota").cast(MONEY).alias("quota")))
    level = F.when(F.col("gid") == 0, "team").when(F.col("gid") == 1, "region") \
        .when(F.col("gid") == 3, "total")
    return (rolled.withColumn("level", level).filter(F.col("level").isNotNull())
            .select("level", "revenue_year", "revenue_quarter", "region", "team", "selling_reps",
                    "revenue", "quota",
                    pct_half_up("revenue", "quota", part_scale=2, whole_scale=2).alias("attainment_pct"))
            .orderBy("revenue_year", "revenue_quarter", "region", "team"))


REP_TEAM_ROLLUP_SQL = f"""
WITH orders_once AS (SELECT DISTINCT * FROM order_headers),
s AS (SELECT o.sales_rep_id, CAST(year(o.order_date) AS INTEGER) AS y,
             CAST(quarter(o.order_date) AS INTEGER) AS q, sum(i.line_total) AS revenue
      FROM order_items i JOIN orders_once o ON o.order_id = i.order_id
      WHERE o.order_status IN ('Completed', 'Shipped') AND o.order_date IS NOT NULL
        AND o.sales_rep_id IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT s.*, r.region, r.team, r.quarterly_quota FROM s
      JOIN sales_reps r ON r.sales_rep_id = s.sales_rep_id),
g AS (SELECT 'team' AS level, y, q, region, team, count(*) AS n, sum(revenue) AS revenue,
             sum(quarterly_quota) AS quota FROM j GROUP BY y, q, region, team
      UNION ALL
      SELECT 'region', y, q, region, NULL, count(*), sum(revenue), sum(quarterly_quota)
      FROM j GROUP BY y, q, region
      UNION ALL
      SELECT 'total', y, q, NULL, NULL, count(*), sum(revenue), sum(quarterly_quota)
      FROM j GROUP BY y, q)
SELECT level, y AS revenue_year, q AS revenue_quarter, region, team, n AS selling_reps,
       {money('revenue')} AS revenue, {money('quota')} AS quota,
       {pct('revenue', 'quota', part_scale=2, whole_scale=2)} AS attainment_pct
FROM g
"""
