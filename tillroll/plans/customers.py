"""Customer reports: buyers, acquisition, repeat purchasing, spend, lifetime value, cohorts.

Guest orders (no customer_id) never count as a customer. Acquisition and
repeat purchasing look at orders of any status; spend and lifetime value
use lines of Completed, Shipped and Processing orders, by definition of
these customer reports. Per-customer work is grouped by customer_id with
partial aggregation, so a customer with very many orders costs no more than
its share of rows; guest rows are kept out of every customer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.dates import month_label, month_start, months_between_starts
from tillroll.functions.numeric import div_half_up, money_avg, pct_half_up
from tillroll.functions.sqltext import half_up, money, pct
from tillroll.operators.skew import hot_keys, salted_join
from tillroll.plans.sales import MONEY, buyer_totals, sales_orders
from tillroll.tables import RetailTables

# Days per year used for customer lifespans.
DAYS_PER_YEAR_X4 = 1461  # 365.25 x 4, kept whole so lifespans stay exact rationals


def _known_orders(m: RetailTables) -> DataFrame:
    return m.order_headers.filter(F.col("customer_id").isNotNull())


def total_customers(m: RetailTables) -> DataFrame:
    """Distinct customers with any order, whether or not they are registered."""
    return _known_orders(m).agg(F.count_distinct("customer_id").alias("total_customers"))


def first_order_dates(m: RetailTables) -> DataFrame:
    """customer_id and first_order_date (earliest non-NULL order_date, any status)."""
    return (_known_orders(m).filter(F.col("order_date").isNotNull())
            .groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")))


def new_customers(m: RetailTables, start: dt.date = dt.date(2025, 1, 1),
                  end: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Customers whose first-ever order falls in [start, end); the period filter follows the minimum."""
    first = first_order_dates(m)
    return first.agg(F.count_if((F.col("first_order_date") >= F.lit(start))
                                & (F.col("first_order_date") < F.lit(end))).alias("new_customers"))


def new_customers_by_month(m: RetailTables) -> DataFrame:
    """New customers per month of their first-ever order, over all time."""
    return (first_order_dates(m)
            .groupBy(month_start("first_order_date").alias("acquisition_month"))
            .agg(F.count(F.lit(1)).alias("new_customers"))
            .orderBy("acquisition_month"))


def _orders_per_customer(m: RetailTables) -> DataFrame:
    return _known_orders(m).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"))


def returning_customers(m: RetailTables) -> DataFrame:
    """Customers with two or more distinct orders, any status."""
    return _orders_per_customer(m).agg(F.count_if(F.col("orders") >= 2).alias("returning_customers"))


def repeat_purchase_rate(m: RetailTables) -> DataFrame:
    """Buyers, repeat buyers and the repeat purchase rate (NULL with no buyers)."""
    return (_orders_per_customer(m)
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.count_if(F.col("orders") >= 2).alias("returning_customers"))
            .withColumn("repeat_purchase_rate_pct",
                        pct_half_up("returning_customers", "total_customers")))


def avg_customer_spend(m: RetailTables) -> DataFrame:
    """Revenue per buying customer; every buyer counts, registered or not."""
    buyers = buyer_totals(m.order_headers, m.order_items)
    return buyers.agg(money_avg(F.sum("total_revenue"), F.count(F.lit(1)))
                      .alias("avg_customer_spend"))


def _registered_buyers(m: RetailTables) -> DataFrame:
    profile = m.customers.select("customer_id", "first_name", "last_name", "customer_segment",
                                 "region")
    return buyer_totals(m.order_headers, m.order_items).join(profile, "customer_id")


def spend_by_segment(m: RetailTables) -> DataFrame:
    """Per segment: registered buyers, their revenue and the average spend per buyer."""
    return (_registered_buyers(m).groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
            .withColumn("avg_spend", money_avg("total_revenue", "customers"))
            .orderBy(F.desc("avg_spend")))


def _customer_name() -> F.Column:
    # concat propagates NULL: a missing first or last name gives no name.
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def top_customers(m: RetailTables, n: int = 20) -> DataFrame:
    """The n customers with the highest revenue, with profile, order span and a dense rank.

    avg_order_value here is, by this report's definition, the mean line total
    of the customer's lines, not revenue per order. Ties at the
    cut go to the smaller customer_id. Ranks are computed after the cut:
    every customer with more revenue than a kept one is kept too, so they
    equal the ranks among all customers.
    """
    top = (_registered_buyers(m)
           .orderBy(F.desc("total_revenue"), F.asc("customer_id")).limit(n))
    return (top.select("customer_id", _customer_name().alias("customer_name"),
                       "customer_segment", "region", "total_orders", "total_revenue",
                       money_avg("total_revenue", "line_count").alias("avg_order_value"),
                       "first_order", "last_order")
            .withColumn("revenue_rank", F.dense_rank().over(
                Window.orderBy(F.desc("total_revenue"))).cast("int")))


def _lifespan_days() -> F.Column:
    return F.datediff("last_order", "first_order")


def customer_lifetime_value(m: RetailTables) -> DataFrame:
    """Per registered buyer: orders, revenue, order value, lifespan, frequency and lifetime value.

    Lifespan is max(days between first and last order / 365.25, 1) years;
    frequency is orders per unrounded lifespan year; lifetime value is order
    value x frequency x lifespan, which equals the customer's revenue. All
    three are computed exactly from whole numbers before rounding.
    """
    days4 = _lifespan_days() * 4
    short = days4.isNull() | (days4 <= DAYS_PER_YEAR_X4)
    lifespan = F.when(short, F.lit(1.0)).otherwise(
        div_half_up(days4, F.lit(DAYS_PER_YEAR_X4), num_scale=0).cast(DoubleType()))
    frequency = F.when(short, F.col("total_orders").cast(DoubleType())).otherwise(
        div_half_up(F.col("total_orders") * DAYS_PER_YEAR_X4, days4, num_scale=0)
        .cast(DoubleType()))
    return (_registered_buyers(m)
            .select("customer_id", _customer_name().alias("customer_name"), "customer_segment",
                    "total_orders", "total_revenue",
                    money_avg("total_revenue", "total_orders").alias("avg_order_value"),
                    "first_order", "last_order",
                    lifespan.alias("lifespan_years"), frequency.alias("purchase_frequency"),
                    F.col("total_revenue").alias("customer_lifetime_value")))


def clv_by_segment(m: RetailTables) -> DataFrame:
    """Per segment: buyers and the means of per-customer revenue, orders, lifespan, order value, CLV.

    Means are taken over customers (not ratios of totals) from unrounded
    per-customer values; revenue, orders and lifespan means are exact.
    """
    days4 = _lifespan_days() * 4
    short = days4.isNull() | (days4 <= DAYS_PER_YEAR_X4)
    # Lifespan in units of 1/1461 year: a whole number for every customer.
    lifespan_units = F.when(short, F.lit(DAYS_PER_YEAR_X4)).otherwise(days4)
    per_segment = (_registered_buyers(m)
                   .groupBy("customer_segment")
                   .agg(F.count(F.lit(1)).alias("customers"),
                        F.sum("total_revenue").alias("revenue_sum"),
                        F.sum("total_orders").alias("orders_sum"),
                        F.sum(lifespan_units.cast("bigint")).alias("lifespan_units"),
                        F.avg(F.col("total_revenue").cast(DoubleType())
                              / F.col("total_orders")).alias("aov_mean")))
    return (per_segment.select(
        "customer_segment", "customers",
        money_avg("revenue_sum", "customers").cast(DoubleType()).alias("avg_total_revenue"),
        div_half_up("orders_sum", "customers", scale=1, num_scale=0).cast(DoubleType())
        .alias("avg_orders"),
        div_half_up("lifespan_units", F.col("customers") * DAYS_PER_YEAR_X4, num_scale=0)
        .cast(DoubleType()).alias("avg_lifespan_years"),
        F.round("aov_mean", 2).alias("avg_order_value"),
        money_avg("revenue_sum", "customers").cast(DoubleType()).alias("avg_clv"))
        .orderBy(F.desc("avg_clv")))


def monthly_cohort_retention(m: RetailTables) -> DataFrame:
    """Acquisition cohorts by first order month and each later month's share of active members.

    Orders are reduced to one row per (customer, month) first; the cohort is
    then the earliest of a customer's months, a window over at most one row
    per calendar month per customer.
    """
    activity = (_known_orders(m).filter(F.col("order_date").isNotNull())
                .select("customer_id", month_start("order_date").alias("activity_month"))
                .distinct())
    with_cohort = activity.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id")))
    active = (with_cohort.groupBy("cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (with_cohort.filter(F.col("activity_month") == F.col("cohort_month"))
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month",
                    months_between_starts("activity_month", "cohort_month").alias("months_since"),
                    "cohort_size", "active_customers",
                    pct_half_up("active_customers", "cohort_size").alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


def customer_retention_rate(m: RetailTables) -> DataFrame:
    """Per month and quarter: the share of the calendar period before's buyers who bought again.

    Orders of any status count. `new_customers` did not buy in the period before, whether or
    not they did earlier. The rate is NULL where nobody bought in the period before.
    """
    months = (m.order_headers.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start"),
                                 F.add_months(F.trunc("month", p), -n).alias("before"))
                        for p, n in (("month", 1), ("quarter", 3))])
    buyers = months.select("customer_id", F.inline(periods)).distinct()
    # A customer has one row per period, so neither window outgrows the calendar.
    own = Window.partitionBy("customer_id", "period").orderBy("period_start")
    totals = (buyers.withColumn("stayed", F.lag("period_start").over(own) == F.col("before"))
              .groupBy("period", "period_start", "before")
              .agg(F.count(F.lit(1)).alias("customers_at_end"), F.count_if("stayed").alias("stayed")))
    whole = Window.partitionBy("period").orderBy("period_start")
    at_start = F.when(F.lag("period_start").over(whole) == F.col("before"), F.lag("customers_at_end").over(whole))
    return totals.withColumn("customers_at_start", F.coalesce(at_start, F.lit(0).cast("bigint"))).select(
        "period", "period_start", "customers_at_start", "customers_at_end",
        (F.col("customers_at_end") - F.col("stayed")).alias("new_customers"),
        F.when(F.col("customers_at_start") > 0, F.col("stayed") / F.col("customers_at_start") * 100)
        .alias("retention_rate_pct"))


def new_vs_returning_revenue(m: RetailTables) -> DataFrame:
    """Per month: revenue of first-time buyers, returning buyers and guests, with buyer counts.

    A buyer is new in the month of their earliest order of any status.
    Guest orders bypass the join to first-order months, and a customer with
    a large share of the orders is spread over several tasks in it.
    """
    orders = sales_orders(m.order_headers, m.order_items, dated=True) \
        .select("order_id", "customer_id", "order_date", "revenue")
    first = first_order_dates(m).select("customer_id", month_start("first_order_date")
                                        .alias("first_month"))
    known = salted_join(orders.filter(F.col("customer_id").isNotNull()), first, "customer_id",
                        spread_by="order_id", hot=hot_keys(m.order_headers, "customer_id"))
    guests = orders.filter(F.col("customer_id").isNull()).withColumn(
        "first_month", F.lit(None).cast("date"))
    both = known.unionByName(guests)
    month = month_start("order_date")
    kind = (F.when(F.col("customer_id").isNull(), "guest")
            .when(F.col("first_month") == month, "new").otherwise("returning"))
    zero = F.lit(0).cast(MONEY)
    return (both.withColumn("kind", kind)
            .groupBy(month_label("order_date").alias("revenue_month"))
            .agg(F.coalesce(F.sum(F.when(F.col("kind") == "new", F.col("revenue"))), zero)
                 .cast(MONEY).alias("new_revenue"),
                 F.coalesce(F.sum(F.when(F.col("kind") == "returning", F.col("revenue"))), zero)
                 .cast(MONEY).alias("returning_revenue"),
                 F.coalesce(F.sum(F.when(F.col("kind") == "guest", F.col("revenue"))), zero)
                 .cast(MONEY).alias("guest_revenue"),
                 F.sum("revenue").cast(MONEY).alias("total_revenue"),
                 F.count_distinct(F.when(F.col("kind") == "new", F.col("customer_id")))
                 .alias("new_customers"),
                 F.count_distinct(F.when(F.col("kind") == "returning", F.col("customer_id")))
                 .alias("returning_customers"))
            .orderBy("revenue_month"))


def approx_distinct_buyers_by_month(m: RetailTables, rsd: float = 0.01) -> DataFrame:
    """Per month: an estimate of distinct buyers (HyperLogLog++) and the exact order count."""
    orders = _known_orders(m).filter(F.col("order_date").isNotNull()) \
        .select(month_label("order_date").alias("order_month"), "customer_id", "order_id")
    # Apart, as one aggregate of both would hold a sketch of many KB per order instead of one per month.
    buyers = orders.groupBy("order_month").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"))
    counts = orders.groupBy("order_month").agg(F.count_distinct("order_id").alias("order_count"))
    return buyers.join(counts, "order_month").orderBy("order_month")


# Reference SQL (DuckDB) for the reports above.

_CUSTOMER_LINES_CTE = """
orders_once AS (SELECT DISTINCT * FROM order_headers),
cl AS (SELECT o.*, i.order_item_id, i.line_total FROM order_items i
       JOIN orders_once o ON o.order_id = i.order_id
       WHERE o.order_status IN ('Completed', 'Shipped', 'Processing')
         AND o.customer_id IS NOT NULL),
buyer AS (SELECT customer_id, count(DISTINCT order_id) AS total_orders,
                 sum(line_total) AS total_revenue, count(*) AS line_count,
                 min(order_date) AS first_order, max(order_date) AS last_order
          FROM cl GROUP BY customer_id)
"""

TOTAL_CUSTOMERS_SQL = """
SELECT count(DISTINCT customer_id) AS total_customers FROM order_headers
"""

NEW_CUSTOMERS_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS d FROM order_headers
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*) FILTER (WHERE d >= DATE '2025-01-01' AND d < DATE '2026-01-01') AS new_customers
FROM f
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS d FROM order_headers
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT CAST(date_trunc('month', d) AS DATE) AS acquisition_month, count(*) AS new_customers
FROM f GROUP BY 1
"""

RETURNING_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM order_headers
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*) FILTER (WHERE n >= 2) AS returning_customers FROM c
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH c AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM order_headers
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (SELECT count(*) AS total_customers, count(*) FILTER (WHERE n >= 2) AS returning_customers
      FROM c)
SELECT total_customers, returning_customers,
       {pct('returning_customers', 'total_customers')} AS repeat_purchase_rate_pct FROM t
"""

AVG_CUSTOMER_SPEND_SQL = f"""
WITH {_CUSTOMER_LINES_CTE}
SELECT {money(half_up('sum(line_total)', 'count(DISTINCT customer_id)'))} AS avg_customer_spend
FROM cl
"""

SPEND_BY_SEGMENT_SQL = f"""
WITH {_CUSTOMER_LINES_CTE}
SELECT c.customer_segment, count(*) AS customers, {money('sum(b.total_revenue)')} AS total_revenue,
       {money(half_up('sum(b.total_revenue)', 'count(*)'))} AS avg_spend
FROM buyer b JOIN customers c ON c.customer_id = b.customer_id GROUP BY c.customer_segment
"""

TOP_CUSTOMERS_SQL = f"""
WITH {_CUSTOMER_LINES_CTE},
r AS (SELECT b.*, c.first_name || ' ' || c.last_name AS customer_name, c.customer_segment,
             c.region,
             dense_rank() OVER (ORDER BY b.total_revenue DESC) AS revenue_rank
      FROM buyer b JOIN customers c ON c.customer_id = b.customer_id)
SELECT customer_id, customer_name, customer_segment, region, total_orders,
       {money('total_revenue')} AS total_revenue,
       {money(half_up('total_revenue', 'line_count'))} AS avg_order_value,
       first_order, last_order, CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM r ORDER BY total_revenue DESC, customer_id LIMIT 20
"""

_CLV_BASE = f"""
WITH {_CUSTOMER_LINES_CTE},
v AS (SELECT b.*, c.first_name, c.last_name, c.customer_segment,
             (b.last_order - b.first_order) * 4 AS d4
      FROM buyer b JOIN customers c ON c.customer_id = b.customer_id)
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""{_CLV_BASE}
SELECT customer_id, first_name || ' ' || last_name AS customer_name, customer_segment,
       total_orders, {money('total_revenue')} AS total_revenue,
       {money(half_up('total_revenue', 'total_orders'))} AS avg_order_value,
       first_order, last_order,
       CASE WHEN d4 IS NULL OR d4 <= 1461 THEN 1.0 ELSE {half_up('d4', '1461', num_scale=0)} END
         AS lifespan_years,
       CASE WHEN d4 IS NULL OR d4 <= 1461 THEN CAST(total_orders AS DOUBLE)
            ELSE {half_up('total_orders * 1461', 'd4', num_scale=0)} END AS purchase_frequency,
       {money('total_revenue')} AS customer_lifetime_value
FROM v
"""

CLV_BY_SEGMENT_SQL = f"""{_CLV_BASE}
SELECT customer_segment, count(*) AS customers,
       {half_up('sum(total_revenue)', 'count(*)')} AS avg_total_revenue,
       {half_up('sum(total_orders)', 'count(*)', scale=1, num_scale=0)} AS avg_orders,
       {half_up('sum(CASE WHEN d4 IS NULL OR d4 <= 1461 THEN 1461 ELSE d4 END)',
                'count(*) * 1461', num_scale=0)} AS avg_lifespan_years,
       round(avg(CAST(total_revenue AS DOUBLE) / total_orders), 2) AS avg_order_value,
       {half_up('sum(total_revenue)', 'count(*)')} AS avg_clv
FROM v GROUP BY customer_segment
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
x AS (SELECT c.cohort, a.m, count(*) AS active FROM a JOIN c USING (customer_id)
      GROUP BY c.cohort, a.m)
SELECT x.cohort AS cohort_month,
       CAST((year(x.m) - year(x.cohort)) * 12 + month(x.m) - month(x.cohort) AS INTEGER)
         AS months_since,
       s.cohort_size, x.active AS active_customers,
       {pct('x.active', 's.cohort_size')} AS retention_pct
FROM x JOIN s USING (cohort)
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH orders_once AS (SELECT DISTINCT * FROM order_headers),
s AS (SELECT o.order_id, o.customer_id, o.order_date, i.line_total FROM order_items i
      JOIN orders_once o ON o.order_id = i.order_id
      WHERE o.order_status IN ('Completed', 'Shipped') AND o.order_date IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS fm FROM order_headers
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
k AS (SELECT s.*, CASE WHEN s.customer_id IS NULL THEN 'guest'
                       WHEN f.fm = date_trunc('month', s.order_date) THEN 'new'
                       ELSE 'returning' END AS kind
      FROM s LEFT JOIN f ON f.customer_id = s.customer_id)
SELECT strftime(order_date, '%Y-%m') AS revenue_month,
       {money("coalesce(sum(line_total) FILTER (WHERE kind = 'new'), 0)")} AS new_revenue,
       {money("coalesce(sum(line_total) FILTER (WHERE kind = 'returning'), 0)")} AS returning_revenue,
       {money("coalesce(sum(line_total) FILTER (WHERE kind = 'guest'), 0)")} AS guest_revenue,
       {money('sum(line_total)')} AS total_revenue,
       count(DISTINCT customer_id) FILTER (WHERE kind = 'new') AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE kind = 'returning') AS returning_customers
FROM k GROUP BY 1
"""


def customer_churn_flags(m: RetailTables, as_of: dt.date = dt.date(2025, 7, 1),
                         single_order_days: int = 180, gap_factor: int = 2) -> DataFrame:
    """Per buying customer: orders, last order, days since it, typical gap and a lapsed flag.

    Orders of any status count, once each; dates after `as_of` are ignored.
    The typical gap is the mean number of days between a customer's first and
    last order per later order. A repeat buyer has lapsed when the days since
    the last order exceed `gap_factor` typical gaps; a one-order buyer when
    they exceed `single_order_days`.
    """
    orders = (_known_orders(m).filter(F.col("order_date") <= F.lit(as_of))
              .select("customer_id", "order_id", "order_date").distinct())
    per = (orders.groupBy("customer_id")
           .agg(F.count_distinct("order_id").alias("total_orders"),
                F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    span = F.datediff("last_order", "first_order")
    since = F.datediff(F.lit(as_of), F.col("last_order"))
    repeat = F.col("total_orders") >= 2
    gap = F.when(repeat, div_half_up(span, F.col("total_orders") - 1, num_scale=0)
                 .cast(DoubleType()))
    lapsed = F.when(repeat, since * (F.col("total_orders") - 1) > span * gap_factor) \
        .otherwise(since > single_order_days)
    return per.select("customer_id", "total_orders", "first_order", "last_order",
                      since.alias("days_since_last_order"), gap.alias("typical_gap_days"),
                      lapsed.alias("lapsed"))


CUSTOMER_CHURN_FLAGS_SQL = f"""
WITH o AS (SELECT DISTINCT customer_id, order_id, order_date FROM order_headers
           WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-07-01'),
p AS (SELECT customer_id, count(DISTINCT order_id) AS total_orders, min(order_date) AS first_order,
             max(order_date) AS last_order FROM o GROUP BY customer_id)
SELECT customer_id, total_orders, first_order, last_order,
       CAST(DATE '2025-07-01' - last_order AS INTEGER) AS days_since_last_order,
       CASE WHEN total_orders >= 2 THEN {half_up('last_order - first_order', 'total_orders - 1', num_scale=0)} END
         AS typical_gap_days,
       CASE WHEN total_orders >= 2
            THEN (DATE '2025-07-01' - last_order) * (total_orders - 1) > (last_order - first_order) * 2
            ELSE (DATE '2025-07-01' - last_order) > 180 END AS lapsed
FROM p
"""
