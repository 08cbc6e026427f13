"""Monthly sales for every combination of the dashboard's filters.

Units, revenue and orders of a wider grouping are sums over a finer one, but buyers are not: who bought
in two channels is one buyer of both. Copying each line once per grouping and counting distinct values in
each copy would shuffle the lines sixteen times. Instead the lines shrink to one row per order and category.
An order has one region, channel and team, so its cells can be added up, with a mark on one row per order for
groupings without category. A buyer has one region, so the buyer's few distinct (category, channel, team)
combinations of a month say in which cells of each grouping to count them once.
"""

from __future__ import annotations

import os
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.operators.skew import salted_join
from tillroll.plans.sales import MONEY, SALES_STATUSES, unique_orders, with_status
from tillroll.session import materialize, release
from tillroll.tables import RetailTables

DIMENSIONS = {"region": "string", "category": "string", "channel": "string", "team": "string"}
MEASURES = {"order_count": "bigint", "customer_count": "bigint", "units": "bigint", "gross_revenue": "decimal(38,2)"}


def _subsets(names) -> list[tuple[str, ...]]:
    return [subset for size in range(len(names) + 1) for subset in combinations(names, size)]


def _cell(subset: tuple[str, ...], value, **measures: F.Column) -> F.Column:
    """One row of the cube: the dimensions of `subset` from `value(name)`, the others NULL, measures 0 if not given."""
    return F.struct(
        F.lit(",".join(subset)).alias("grouped_by"),
        *[(value(d) if d in subset else F.lit(None)).cast(t).alias(d) for d, t in DIMENSIONS.items()],
        *[F.coalesce(measures.get(n, F.lit(0)), F.lit(0)).cast(t).alias(n) for n, t in MEASURES.items()])


def order_categories(m: RetailTables) -> DataFrame:
    """One row per sold, dated order and category in it, with the order's month, region, channel, team and buyer."""
    orders = unique_orders(with_status(m.order_headers, SALES_STATUSES).filter(F.col("order_date").isNotNull())).select(
        "order_id", month_label("order_date").alias("order_month"), "channel", "customer_id", "sales_rep_id")
    orders = orders.join(m.sales_reps.select("sales_rep_id", "team"), "sales_rep_id", "left")
    orders = salted_join(orders, m.customers.select("customer_id", "region"), "customer_id", "left", spread_by="order_id")
    lines = m.order_items.select("order_item_id", "order_id", "product_id", "quantity", "line_total")
    lines = salted_join(lines, m.products.select("product_id", "category"), "product_id", "left", spread_by="order_item_id")
    return (lines.groupBy("order_id", "category").agg(F.sum("quantity").alias("units"),
                                                      F.sum("line_total").cast(MONEY).alias("gross_revenue"))
            .join(orders, "order_id")
            .withColumn("one_per_order", F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1))


def sales_cube(m: RetailTables, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the cube to `out_dir` and return it: sales per month for each of the 16 sets of dimensions.

    `grouped_by` names a row's dimensions, joined by commas; NULL is a value like any other. Buyers are distinct
    known customer ids.
    """
    sales = materialize(order_categories(m), "order-categories")
    cells = sales.groupBy("order_month", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("with_category"), F.count_if("one_per_order").alias("orders"),
        F.sum("units").alias("units"), F.sum("gross_revenue").alias("gross_revenue"))
    additive = cells.select("order_month", F.inline(F.array(*[
        _cell(s, F.col, order_count=F.col("with_category" if "category" in s else "orders"), units=F.col("units"),
              gross_revenue=F.col("gross_revenue")) for s in _subsets(DIMENSIONS)])))

    # As many combinations as a buyer can have in a month: categories times channels times teams.
    bought = (sales.filter(F.col("customer_id").isNotNull()).groupBy("order_month", "customer_id", "region")
              .agg(F.collect_set(F.struct("category", "channel", "team")).alias("bought")))

    def cells_of(subset: tuple[str, ...]) -> F.Column:
        def value(row):
            return lambda name: F.col(name) if name == "region" else row[name]
        return F.array_distinct(F.transform("bought", lambda row: _cell(subset, value(row), customer_count=F.lit(1))))

    buyers = bought.select("order_month", F.inline(F.flatten(F.array(*[cells_of(s) for s in _subsets(DIMENSIONS)]))))
    keys = ["order_month", "grouped_by", *DIMENSIONS]
    (additive.unionByName(buyers).groupBy(*keys).agg(*[F.sum(n).cast(t).alias(n) for n, t in MEASURES.items()])
     .write.mode(mode).parquet(os.path.join(out_dir, "sales_cube")))
    release(sales)
    return m.order_headers.sparkSession.read.parquet(os.path.join(out_dir, "sales_cube"))


SALES_CUBE_SQL = """
WITH o AS (SELECT order_id, any_value(order_date) AS order_date, any_value(channel) AS channel,
                  any_value(customer_id) AS customer_id, any_value(sales_rep_id) AS sales_rep_id
           FROM order_headers WHERE order_status IN ('Completed', 'Shipped') AND order_date IS NOT NULL GROUP BY order_id),
s AS (SELECT strftime(order_date, '%Y-%m') AS order_month, c.region, category, channel, team, order_id, o.customer_id,
             quantity, line_total
      FROM o JOIN order_items i USING (order_id) LEFT JOIN customers c ON c.customer_id = o.customer_id
      LEFT JOIN products p ON p.product_id = i.product_id LEFT JOIN sales_reps r ON r.sales_rep_id = o.sales_rep_id)
SELECT order_month, concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END,
                              CASE WHEN grouping(category) = 0 THEN 'category' END,
                              CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                              CASE WHEN grouping(team) = 0 THEN 'team' END) AS grouped_by,
       region, category, channel, team, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(quantity), 0) AS units,
       coalesce(sum(line_total), 0) AS gross_revenue
FROM s GROUP BY order_month, CUBE (region, category, channel, team)
"""
