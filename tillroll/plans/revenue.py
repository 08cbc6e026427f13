"""Revenue reports: totals, periods, growth, order value, order mix and drill-downs.

Revenue is the sum of line_total of sales lines (lines of Completed or
Shipped orders): after line discounts, before order discounts and without
shipping. Growth compares a period with the previous period that has sales.
Every report returns a small aggregate; the heavy work is one shuffle of the
lines and of the headers on order_id (see `tillroll.plans.sales`). Windows
without a partition only ever run over such aggregates (months, quarters,
years, days, channels), whose size is bounded by the calendar or a domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.dates import month_label, utc_date
from tillroll.functions.numeric import growth_pct, money_avg, pct_half_up
from tillroll.functions.sqltext import half_up, money, pct
from tillroll.plans.sales import (MONEY, SALES_STATUSES, net_amounts, sales_lines, sales_orders,
                                  sum_net_amounts, unique_orders, with_status)
from tillroll.tables import RetailTables


def _trend(current: str, previous: str, baseline: str = "Baseline") -> F.Column:
    return (F.when(F.col(previous).isNull(), F.lit(baseline))
            .when(F.col(current) > F.col(previous), F.lit("Growth"))
            .when(F.col(current) < F.col(previous), F.lit("Decline"))
            .otherwise(F.lit("Flat")))


def total_revenue(m: RetailTables, refund_scope: str = "all") -> DataFrame:
    """Gross revenue, Processed refunds, order discounts and net revenue over all time.

    Refunds count every Processed return whatever its order's status
    (`refund_scope='qualifying'` keeps only returns of Completed or Shipped
    orders). Discounts count each qualifying order once, lines or not.
    """
    gross = (sales_lines(m.order_headers, m.order_items)
             .agg(F.sum(F.col("line_total").cast(MONEY)).alias("gross_revenue")))
    returns = m.returns.filter(F.col("refund_status") == "Processed")
    if refund_scope == "qualifying":
        returns = returns.join(with_status(m.order_headers, SALES_STATUSES).select("order_id"),
                               "order_id", "left_semi")
    elif refund_scope != "all":
        raise ValueError(f"unknown refund_scope {refund_scope!r}")
    refunds = returns.agg(F.sum(F.col("refund_amount").cast(MONEY)).alias("total_refunds"))
    discounts = (unique_orders(with_status(m.order_headers, SALES_STATUSES))
                 .agg(F.sum(F.col("discount_amount").cast(MONEY)).alias("total_discounts")))
    # Three one-row aggregates combined by a union and a final sum.
    parts = gross.unionByName(refunds, allowMissingColumns=True) \
        .unionByName(discounts, allowMissingColumns=True)
    zero = F.lit(0).cast(MONEY)
    return (parts.agg(*[F.coalesce(F.sum(c), zero).cast(MONEY).alias(c)
                        for c in ("gross_revenue", "total_refunds", "total_discounts")])
            .withColumn("net_revenue", (F.col("gross_revenue") - F.col("total_refunds")
                                        - F.col("total_discounts")).cast(MONEY)))


def monthly_revenue(m: RetailTables, exact_discounts: bool = False) -> DataFrame:
    """Per (year, month): orders, gross revenue, order discounts and net revenue, unrounded.

    Order discounts are, by this report's definition, the mean of
    the order discount over the month's sales lines times the month's order
    count, a line-weighted estimate; `exact_discounts=True` sums each
    order's discount once instead.
    """
    orders = sales_orders(m.order_headers, m.order_items, dated=True)
    agg = (orders.groupBy(F.year("order_date").alias("revenue_year"),
                          F.month("order_date").alias("revenue_month"))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("revenue").cast(MONEY).alias("gross_revenue"),
                F.sum(F.col("discount_amount") * F.col("line_count")).alias("line_discount_sum"),
                F.sum(F.col("discount_amount").cast(MONEY)).alias("order_discount_sum"),
                F.sum("line_count").alias("line_count")))
    if exact_discounts:
        discounts = F.col("order_discount_sum").cast(DoubleType())
    else:
        discounts = (F.col("line_discount_sum").cast(DoubleType()) / F.col("line_count")
                     * F.col("total_orders"))
    discounts = F.coalesce(discounts, F.lit(0.0))
    return (agg.select(F.col("revenue_year").cast("int"), F.col("revenue_month").cast("int"),
                       "total_orders", "gross_revenue",
                       discounts.alias("order_discounts"))
            .withColumn("net_revenue",
                        F.col("gross_revenue").cast(DoubleType()) - F.col("order_discounts"))
            .orderBy("revenue_year", "revenue_month"))


def _with_previous(df: DataFrame, order_cols: Sequence[str], prev_name: str,
                   growth_name: str) -> DataFrame:
    w = Window.orderBy(*order_cols)
    return (df.withColumn(prev_name, F.lag("gross_revenue").over(w))
            .withColumn(growth_name, growth_pct("gross_revenue", prev_name)))


def quarterly_revenue(m: RetailTables) -> DataFrame:
    """Per calendar quarter: orders, gross revenue, previous quarter's revenue and growth."""
    orders = sales_orders(m.order_headers, m.order_items, dated=True)
    agg = (orders.groupBy(F.year("order_date").cast("int").alias("revenue_year"),
                          F.quarter("order_date").cast("int").alias("revenue_quarter"))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("revenue").cast(MONEY).alias("gross_revenue")))
    return (_with_previous(agg, ["revenue_year", "revenue_quarter"], "prev_quarter_revenue",
                           "qoq_growth_pct")
            .orderBy("revenue_year", "revenue_quarter"))


def yearly_revenue(m: RetailTables) -> DataFrame:
    """Per year: orders, distinct buying customers, gross revenue, previous year and growth.

    Guest orders add revenue but no customer.
    """
    orders = sales_orders(m.order_headers, m.order_items, dated=True)
    agg = (orders.groupBy(F.year("order_date").cast("int").alias("revenue_year"))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.count_distinct("customer_id").alias("unique_customers"),
                F.sum("revenue").cast(MONEY).alias("gross_revenue")))
    return (_with_previous(agg, ["revenue_year"], "prev_year_revenue", "yoy_growth_pct")
            .orderBy("revenue_year"))


def mom_revenue_growth(m: RetailTables) -> DataFrame:
    """Month-over-month revenue change and growth, with a trend label."""
    orders = sales_orders(m.order_headers, m.order_items, dated=True)
    agg = (orders.groupBy(month_label("order_date").alias("revenue_month"))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("revenue").cast(MONEY).alias("gross_revenue")))
    out = _with_previous(agg, ["revenue_month"], "prev_month_revenue", "mom_growth_pct")
    return (out.withColumn("revenue_change",
                           (F.col("gross_revenue") - F.col("prev_month_revenue")).cast(MONEY))
            .withColumn("trend", _trend("gross_revenue", "prev_month_revenue"))
            .select("revenue_month", "total_orders", "gross_revenue", "prev_month_revenue",
                    "revenue_change", "mom_growth_pct", "trend")
            .orderBy("revenue_month"))


def aov_overall(m: RetailTables, net_of_discounts: bool = False) -> DataFrame:
    """Average order value: revenue per distinct qualifying order, before order discounts.

    `net_of_discounts=True` subtracts each order's discount first.
    """
    orders = sales_orders(m.order_headers, m.order_items)
    value = F.col("revenue")
    if net_of_discounts:
        value = value - F.coalesce(F.col("discount_amount"), F.lit(0))
    agg = orders.agg(F.count(F.lit(1)).alias("total_orders"),
                     F.sum(value).cast(MONEY).alias("total_revenue"))
    return agg.withColumn("avg_order_value", money_avg("total_revenue", "total_orders"))


def _aov_by(orders: DataFrame, key: F.Column, name: str) -> DataFrame:
    return (orders.groupBy(key.alias(name))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("revenue").cast(MONEY).alias("total_revenue"))
            .withColumn("avg_order_value", money_avg("total_revenue", "total_orders")))


def aov_by_channel(m: RetailTables) -> DataFrame:
    """Average order value per channel as stored, highest first."""
    orders = sales_orders(m.order_headers, m.order_items)
    return _aov_by(orders, F.col("channel"), "channel").orderBy(F.desc("avg_order_value"))


def aov_by_month(m: RetailTables) -> DataFrame:
    """Average order value per calendar month ('YYYY-MM')."""
    orders = sales_orders(m.order_headers, m.order_items, dated=True)
    return (_aov_by(orders, month_label("order_date"), "revenue_month")
            .select("revenue_month", "total_orders", "avg_order_value")
            .orderBy("revenue_month"))


def aov_by_segment(m: RetailTables) -> DataFrame:
    """Average order value per customer segment; guests and unknown customers drop out."""
    orders = sales_orders(m.order_headers, m.order_items).filter(F.col("customer_id").isNotNull())
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("revenue").cast(MONEY).alias("revenue")))
    joined = per_customer.join(m.customers.select("customer_id", "customer_segment"),
                               "customer_id")
    return (joined.groupBy("customer_segment")
            .agg(F.sum("orders").cast("bigint").alias("total_orders"),
                 F.sum("revenue").cast(MONEY).alias("total_revenue"))
            .withColumn("avg_order_value", money_avg("total_revenue", "total_orders"))
            .orderBy(F.desc("avg_order_value")))


def _share(df: DataFrame, count_col: str, pct_name: str,
           partition: Sequence[str] = ()) -> DataFrame:
    w = Window.partitionBy(*partition)
    return df.withColumn(pct_name, pct_half_up(F.col(count_col), F.sum(count_col).over(w)))


def orders_by_status(m: RetailTables) -> DataFrame:
    """Order count and share per status as stored, over all orders."""
    counts = unique_orders(m.order_headers).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"))
    return _share(counts, "order_count", "pct_of_total").orderBy(F.desc("order_count"))


def channel_distribution(m: RetailTables) -> DataFrame:
    """Order count and share per channel as stored; NULL is its own row."""
    counts = unique_orders(m.order_headers).groupBy("channel").agg(
        F.count(F.lit(1)).alias("order_count"))
    return _share(counts, "order_count", "pct").orderBy(F.desc("order_count"))


def orders_by_channel_status(m: RetailTables) -> DataFrame:
    """Order count per (channel, status), with the status's share within its channel."""
    counts = unique_orders(m.order_headers).groupBy("channel", "order_status").agg(
        F.count(F.lit(1)).alias("order_count"))
    return (_share(counts, "order_count", "pct_within_channel", ["channel"])
            .orderBy("channel", F.desc("order_count")))


def monthly_order_volume(m: RetailTables) -> DataFrame:
    """Per month: all orders, completed, cancelled and returned, and the cancellation rate."""
    orders = unique_orders(m.order_headers.filter(F.col("order_date").isNotNull()))
    status = F.col("order_status")
    return (orders.groupBy(month_label("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(status == "Completed").alias("completed"),
                 F.count_if(status == "Cancelled").alias("cancelled"),
                 F.count_if(status == "Returned").alias("returned"))
            .withColumn("cancellation_rate_pct", pct_half_up("cancelled", "total_orders"))
            .orderBy("order_month"))


def net_revenue_by_channel(m: RetailTables) -> DataFrame:
    """Per channel: gross revenue, order discounts, Processed refunds and net revenue."""
    gross = (sales_orders(m.order_headers, m.order_items)
             .groupBy("channel").agg(F.sum("revenue").alias("gross_revenue")))
    discounts = (unique_orders(with_status(m.order_headers, SALES_STATUSES))
                 .groupBy("channel").agg(F.sum("discount_amount").alias("order_discounts")))
    refund_orders = unique_orders(m.order_headers.select("order_id", "channel"))
    refunds = (m.returns.filter(F.col("refund_status") == "Processed")
               .select("order_id", "refund_amount")
               .join(refund_orders, "order_id")
               .groupBy("channel").agg(F.sum("refund_amount").alias("refunds")))
    zero = F.lit(0).cast(MONEY)
    parts = gross.unionByName(discounts, allowMissingColumns=True) \
        .unionByName(refunds, allowMissingColumns=True)
    out = parts.groupBy("channel").agg(
        *[F.coalesce(F.sum(c).cast(MONEY), zero).alias(c)
          for c in ("gross_revenue", "order_discounts", "refunds")])
    return (out.withColumn("net_revenue", (F.col("gross_revenue") - F.col("order_discounts")
                                           - F.col("refunds")).cast(MONEY))
            .orderBy(F.desc("net_revenue")))


def net_revenue_by_region(m: RetailTables) -> DataFrame:
    """Net revenue per week and month by the customer's region, state and city.

    Each level sums to the same total. Guests and unknown customers share a place of NULLs.
    Orders are summed per customer and day before they meet the customers, so a customer
    with very many orders, or all guests, are one row a day in that join.
    """
    per_customer = sum_net_amounts(net_amounts(m), "customer_id", "order_date")
    places = m.customers.select("customer_id", "region", "state", "city").dropDuplicates(["customer_id"])
    daily = sum_net_amounts(per_customer.join(places, "customer_id", "left"), "region", "state", "city", "order_date")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("order_date", p).alias("period_start"))
                        for p in ("week", "month")])
    columns = ("region", "state", "city")
    levels = F.array(*[F.struct(F.lit(level).alias("level"),
                                *[(F.col(c) if j <= i else F.lit(None).cast("string")).alias(c)
                                  for j, c in enumerate(columns)])
                       for i, level in enumerate(columns)])
    amounts = ("gross_revenue", "order_discounts", "refunds")
    rows = (daily.select(F.inline(periods), *columns, *amounts)
            .select("period", "period_start", F.inline(levels), *amounts))
    return sum_net_amounts(rows, "period", "period_start", "level", *columns)


def daily_revenue_drop_flags(m: RetailTables, drop_pct: int = 15) -> DataFrame:
    """Daily gross revenue over a full calendar, with day-over-day change and a drop flag.

    Days between the first and the last day with sales appear even without
    sales (revenue 0). A day is flagged when revenue fell by more than
    `drop_pct` percent against the calendar day before.
    """
    daily = (sales_orders(m.order_headers, m.order_items, dated=True)
             .groupBy("order_date").agg(F.sum("revenue").cast(MONEY).alias("gross_revenue")))
    calendar = (daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
                .filter(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("order_date")))
    w = Window.orderBy("order_date")
    filled = (calendar.join(daily, "order_date", "left")
              .withColumn("gross_revenue", F.coalesce("gross_revenue", F.lit(0).cast(MONEY)))
              .withColumn("prev_day_revenue", F.lag("gross_revenue").over(w)))
    g, p = F.col("gross_revenue"), F.col("prev_day_revenue")
    # (g - p) / p x 100 < -drop_pct, compared exactly for either sign of p.
    change_times_100 = (g - p) * 100
    flag = (F.when(p > 0, change_times_100 < -drop_pct * p)
            .when(p < 0, change_times_100 > -drop_pct * p)
            .otherwise(F.lit(False)))
    return (filled.withColumn("change_pct", growth_pct(g, p))
            .withColumn("drop_flag", flag)
            .select("order_date", "gross_revenue", "prev_day_revenue", "change_pct", "drop_flag")
            .orderBy("order_date"))


def revenue_time_rollup(m: RetailTables) -> DataFrame:
    """Gross revenue and orders at year, quarter, month and day level.

    Days are aggregated first; the roll-up then runs over one row per day.
    """
    daily = (sales_orders(m.order_headers, m.order_items, dated=True)
             .groupBy("order_date")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum("revenue").cast(MONEY).alias("revenue"))
             .withColumn("revenue_year", F.year("order_date").cast("int"))
             .withColumn("revenue_quarter", F.quarter("order_date").cast("int"))
             .withColumn("revenue_month", F.month("order_date").cast("int")))
    rolled = (daily.rollup("revenue_year", "revenue_quarter", "revenue_month", "order_date")
              .agg(F.grouping_id().alias("gid"),
                   F.sum("orders").cast("bigint").alias("total_orders"),
                   F.sum("revenue").cast(MONEY).alias("gross_revenue")))
    level = (F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "month")
             .when(F.col("gid") == 3, "quarter").when(F.col("gid") == 7, "year"))
    return (rolled.withColumn("level", level).filter(F.col("level").isNotNull())
            .select("level", "revenue_year", "revenue_quarter", "revenue_month", "order_date",
                    "total_orders", "gross_revenue")
            .orderBy("revenue_year", "revenue_quarter", "revenue_month", "order_date"))


def store_revenue_rollup(m: RetailTables) -> DataFrame:
    """In-store revenue per store, with region subtotals and a grand total.

    Orders are summed per store first; only then is the per-store result
    joined to the stores and rolled up.
    """
    per_store = (sales_orders(m.order_headers, m.order_items)
                 .filter(F.col("store_id").isNotNull())
                 .groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("revenue").cast(MONEY).alias("revenue")))
    joined = per_store.join(m.stores.select("store_id", "region"), "store_id")
    rolled = (joined.rollup("region", "store_id")
              .agg(F.grouping_id().alias("gid"),
                   F.sum("orders").cast("bigint").alias("total_orders"),
                   F.sum("revenue").cast(MONEY).alias("revenue")))
    level = F.when(F.col("gid") == 0, "store").when(F.col("gid") == 1, "region").otherwise("total")
    return (rolled.select(level.alias("level"), "region", "store_id", "total_orders", "revenue")
            .orderBy("region", "store_id"))


def late_arrivals(m: RetailTables, late_after_days: int = 2) -> DataFrame:
    """Per order month: orders, orders extracted more than `late_after_days` after the order, and how late."""
    orders = unique_orders(m.order_headers.filter(F.col("order_date").isNotNull()))
    lateness = F.datediff(utc_date("extracted_at"), F.col("order_date"))
    return (orders.withColumn("lateness", lateness)
            .groupBy(month_label("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(F.col("lateness") > late_after_days).alias("late_orders"),
                 F.max("lateness").cast("int").alias("max_lateness_days"))
            .withColumn("late_pct", pct_half_up("late_orders", "total_orders"))
            .select("order_month", "total_orders", "late_orders", "late_pct", "max_lateness_days")
            .orderBy("order_month"))


# Reference SQL (DuckDB) for the reports above, over views named as the tables.

SALES_ORDERS_CTE = """
orders_once AS (SELECT DISTINCT * FROM order_headers),
sales AS (
  SELECT o.*, i.order_item_id, i.product_id, i.quantity, i.unit_price AS line_price,
         i.line_discount, i.line_total
  FROM order_items i JOIN orders_once o ON o.order_id = i.order_id
  WHERE o.order_status IN ('Completed', 'Shipped'))
"""

TOTAL_REVENUE_SQL = f"""
WITH {SALES_ORDERS_CTE},
g AS (SELECT coalesce(sum(line_total), 0) AS gross FROM sales),
r AS (SELECT coalesce(sum(refund_amount), 0) AS refunds FROM returns WHERE refund_status = 'Processed'),
d AS (SELECT coalesce(sum(discount_amount), 0) AS disc FROM orders_once
      WHERE order_status IN ('Completed', 'Shipped'))
SELECT {money('gross')} AS gross_revenue, {money('refunds')} AS total_refunds,
       {money('disc')} AS total_discounts, {money('gross - refunds - disc')} AS net_revenue
FROM g, r, d
"""

MONTHLY_REVENUE_SQL = f"""
WITH {SALES_ORDERS_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS revenue_year,
       CAST(month(order_date) AS INTEGER) AS revenue_month,
       count(DISTINCT order_id) AS total_orders,
       {money('sum(line_total)')} AS gross_revenue,
       coalesce(sum(discount_amount) / count(order_item_id) * count(DISTINCT order_id), 0)
         AS order_discounts,
       sum(line_total) - coalesce(sum(discount_amount) / count(order_item_id)
         * count(DISTINCT order_id), 0) AS net_revenue
FROM sales WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

QUARTERLY_REVENUE_SQL = f"""
WITH {SALES_ORDERS_CTE},
q AS (SELECT CAST(year(order_date) AS INTEGER) AS revenue_year,
             CAST(quarter(order_date) AS INTEGER) AS revenue_quarter,
             count(DISTINCT order_id) AS total_orders, sum(line_total) AS gross_revenue
      FROM sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(gross_revenue) OVER (ORDER BY revenue_year, revenue_quarter) AS prev FROM q)
SELECT revenue_year, revenue_quarter, total_orders, {money('gross_revenue')} AS gross_revenue,
       {money('prev')} AS prev_quarter_revenue,
       {pct('gross_revenue - prev', 'prev', part_scale=2, whole_scale=2)} AS qoq_growth_pct
FROM p
"""

YEARLY_REVENUE_SQL = f"""
WITH {SALES_ORDERS_CTE},
q AS (SELECT CAST(year(order_date) AS INTEGER) AS revenue_year,
             count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_id) AS unique_customers, sum(line_total) AS gross_revenue
      FROM sales WHERE order_date IS NOT NULL GROUP BY 1),
p AS (SELECT *, lag(gross_revenue) OVER (ORDER BY revenue_year) AS prev FROM q)
SELECT revenue_year, total_orders, unique_customers, {money('gross_revenue')} AS gross_revenue,
       {money('prev')} AS prev_year_revenue,
       {pct('gross_revenue - prev', 'prev', part_scale=2, whole_scale=2)} AS yoy_growth_pct
FROM p
"""

MOM_REVENUE_GROWTH_SQL = f"""
WITH {SALES_ORDERS_CTE},
q AS (SELECT strftime(order_date, '%Y-%m') AS revenue_month,
             count(DISTINCT order_id) AS total_orders, sum(line_total) AS gross_revenue
      FROM sales WHERE order_date IS NOT NULL GROUP BY 1),
p AS (SELECT *, lag(gross_revenue) OVER (ORDER BY revenue_month) AS prev FROM q)
SELECT revenue_month, total_orders, {money('gross_revenue')} AS gross_revenue,
       {money('prev')} AS prev_month_revenue, {money('gross_revenue - prev')} AS revenue_change,
       {pct('gross_revenue - prev', 'prev', part_scale=2, whole_scale=2)} AS mom_growth_pct,
       CASE WHEN prev IS NULL THEN 'Baseline' WHEN gross_revenue > prev THEN 'Growth'
            WHEN gross_revenue < prev THEN 'Decline' ELSE 'Flat' END AS trend
FROM p
"""

AOV_OVERALL_SQL = f"""
WITH {SALES_ORDERS_CTE}
SELECT count(DISTINCT order_id) AS total_orders, {money('sum(line_total)')} AS total_revenue,
       {money(half_up('sum(line_total)', 'count(DISTINCT order_id)'))} AS avg_order_value
FROM sales
"""

AOV_BY_CHANNEL_SQL = f"""
WITH {SALES_ORDERS_CTE}
SELECT channel, count(DISTINCT order_id) AS total_orders, {money('sum(line_total)')} AS total_revenue,
       {money(half_up('sum(line_total)', 'count(DISTINCT order_id)'))} AS avg_order_value
FROM sales GROUP BY channel
"""

AOV_BY_MONTH_SQL = f"""
WITH {SALES_ORDERS_CTE}
SELECT strftime(order_date, '%Y-%m') AS revenue_month, count(DISTINCT order_id) AS total_orders,
       {money(half_up('sum(line_total)', 'count(DISTINCT order_id)'))} AS avg_order_value
FROM sales WHERE order_date IS NOT NULL GROUP BY 1
"""

AOV_BY_SEGMENT_SQL = f"""
WITH {SALES_ORDERS_CTE}
SELECT c.customer_segment, count(DISTINCT s.order_id) AS total_orders,
       {money('sum(s.line_total)')} AS total_revenue,
       {money(half_up('sum(s.line_total)', 'count(DISTINCT s.order_id)'))} AS avg_order_value
FROM sales s JOIN customers c ON c.customer_id = s.customer_id
GROUP BY c.customer_segment
"""

ORDERS_BY_STATUS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT order_status, count(*) AS order_count FROM o GROUP BY order_status)
SELECT order_status, order_count,
       {pct('order_count', '(SELECT count(*) FROM o)')} AS pct_of_total FROM c
"""

CHANNEL_DISTRIBUTION_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT channel, count(*) AS order_count FROM o GROUP BY channel)
SELECT channel, order_count, {pct('order_count', '(SELECT count(*) FROM o)')} AS pct FROM c
"""

ORDERS_BY_CHANNEL_STATUS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT channel, order_status, count(*) AS order_count FROM o GROUP BY channel, order_status),
t AS (SELECT *, sum(order_count) OVER (PARTITION BY channel) AS channel_total FROM c)
SELECT channel, order_status, order_count,
       {pct('order_count', 'channel_total')} AS pct_within_channel FROM t
"""

MONTHLY_ORDER_VOLUME_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL),
c AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders,
             count(*) FILTER (WHERE order_status = 'Completed') AS completed,
             count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
             count(*) FILTER (WHERE order_status = 'Returned') AS returned
      FROM o GROUP BY 1)
SELECT *, {pct('cancelled', 'total_orders')} AS cancellation_rate_pct FROM c
"""

NET_REVENUE_BY_CHANNEL_SQL = f"""
WITH {SALES_ORDERS_CTE},
g AS (SELECT channel, sum(line_total) AS gross FROM sales GROUP BY channel),
d AS (SELECT channel, sum(discount_amount) AS disc FROM orders_once
      WHERE order_status IN ('Completed', 'Shipped') GROUP BY channel),
r AS (SELECT o.channel, sum(r.refund_amount) AS refunds
      FROM returns r JOIN (SELECT DISTINCT order_id, channel FROM order_headers) o
        ON o.order_id = r.order_id
      WHERE r.refund_status = 'Processed' GROUP BY o.channel),
k AS (SELECT channel FROM g UNION SELECT channel FROM d UNION SELECT channel FROM r)
SELECT k.channel, {money('coalesce(gross, 0)')} AS gross_revenue,
       {money('coalesce(disc, 0)')} AS order_discounts, {money('coalesce(refunds, 0)')} AS refunds,
       {money('coalesce(gross, 0) - coalesce(disc, 0) - coalesce(refunds, 0)')} AS net_revenue
FROM k LEFT JOIN g ON g.channel IS NOT DISTINCT FROM k.channel
LEFT JOIN d ON d.channel IS NOT DISTINCT FROM k.channel
LEFT JOIN r ON r.channel IS NOT DISTINCT FROM k.channel
"""

DAILY_REVENUE_DROP_FLAGS_SQL = f"""
WITH {SALES_ORDERS_CTE},
d AS (SELECT order_date, sum(line_total) AS gross FROM sales WHERE order_date IS NOT NULL
      GROUP BY order_date),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))
                    AS DATE) AS order_date FROM d),
f AS (SELECT cal.order_date, coalesce(d.gross, 0) AS gross FROM cal LEFT JOIN d USING (order_date)),
p AS (SELECT *, lag(gross) OVER (ORDER BY order_date) AS prev FROM f)
SELECT order_date, {money('gross')} AS gross_revenue, {money('prev')} AS prev_day_revenue,
       {pct('gross - prev', 'prev', part_scale=2, whole_scale=2)} AS change_pct,
       coalesce(CASE WHEN prev <> 0 THEN (gross - prev) * 100 / prev < -15 END, false) AS drop_flag
FROM p
"""

REVENUE_TIME_ROLLUP_SQL = f"""
WITH {SALES_ORDERS_CTE},
s AS (SELECT * FROM sales WHERE order_date IS NOT NULL)
SELECT 'year' AS level, CAST(year(order_date) AS INTEGER) AS revenue_year,
       CAST(NULL AS INTEGER) AS revenue_quarter, CAST(NULL AS INTEGER) AS revenue_month,
       CAST(NULL AS DATE) AS order_date, count(DISTINCT order_id) AS total_orders,
       {money('sum(line_total)')} AS gross_revenue FROM s GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(year(order_date) AS INTEGER), CAST(quarter(order_date) AS INTEGER), NULL, NULL,
       count(DISTINCT order_id), {money('sum(line_total)')} FROM s GROUP BY 2, 3
UNION ALL
SELECT 'month', CAST(year(order_date) AS INTEGER), CAST(quarter(order_date) AS INTEGER),
       CAST(month(order_date) AS INTEGER), NULL,
       count(DISTINCT order_id), {money('sum(line_total)')} FROM s GROUP BY 2, 3, 4
UNION ALL
SELECT 'day', CAST(year(order_date) AS INTEGER), CAST(quarter(order_date) AS INTEGER),
       CAST(month(order_date) AS INTEGER), order_date,
       count(DISTINCT order_id), {money('sum(line_total)')} FROM s GROUP BY 2, 3, 4, 5
"""

STORE_REVENUE_ROLLUP_SQL = f"""
WITH {SALES_ORDERS_CTE},
s AS (SELECT s.order_id, s.line_total, s.store_id, st.region FROM sales s
      JOIN stores st ON st.store_id = s.store_id)
SELECT 'store' AS level, region, store_id, count(DISTINCT order_id) AS total_orders,
       {money('sum(line_total)')} AS revenue FROM s GROUP BY region, store_id
UNION ALL
SELECT 'region', region, NULL, count(DISTINCT order_id), {money('sum(line_total)')}
FROM s GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT order_id), {money('sum(line_total)')} FROM s
"""

LATE_ARRIVALS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL),
l AS (SELECT *, CAST(DATE '1970-01-01' + CAST(epoch_us(extracted_at) // 86400000000 AS INTEGER)
                     - order_date AS INTEGER) AS lateness FROM o),
c AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders,
             count(*) FILTER (WHERE lateness > 2) AS late_orders,
             CAST(max(lateness) AS INTEGER) AS max_lateness_days FROM l GROUP BY 1)
SELECT order_month, total_orders, late_orders, {pct('late_orders', 'total_orders')} AS late_pct,
       max_lateness_days FROM c
"""


def marketplace_revenue(m: RetailTables) -> DataFrame:
    """Per marketplace and month: orders, gross revenue, orders with a return, and their share.

    Covers sales orders of the Marketplace channel; marketplace and channel as
    stored. An order counts as returned when any return names it.
    """
    orders = (sales_orders(m.order_headers, m.order_items, dated=True)
              .filter(F.col("channel") == "Marketplace"))
    returned = m.returns.select("order_id").distinct().withColumn("_returned", F.lit(True))
    flagged = orders.join(returned, "order_id", "left")
    return (flagged.groupBy("marketplace", month_label("order_date").alias("revenue_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("revenue").cast(MONEY).alias("gross_revenue"),
                 F.count_if(F.col("_returned").isNotNull()).alias("returned_orders"))
            .withColumn("return_rate_pct", pct_half_up("returned_orders", "total_orders"))
            .orderBy("marketplace", "revenue_month"))


MARKETPLACE_REVENUE_SQL = f"""
WITH {SALES_ORDERS_CTE},
o AS (SELECT order_id, marketplace, strftime(order_date, '%Y-%m') AS revenue_month,
             sum(line_total) AS revenue
      FROM sales WHERE channel = 'Marketplace' AND order_date IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT marketplace, revenue_month, count(*) AS total_orders, sum(revenue) AS gross,
             count(*) FILTER (WHERE order_id IN (SELECT order_id FROM returns)) AS returned_orders
      FROM o GROUP BY 1, 2)
SELECT marketplace, revenue_month, total_orders, {money('gross')} AS gross_revenue, returned_orders,
       {pct('returned_orders', 'total_orders')} AS return_rate_pct FROM c
"""


def store_performance(m: RetailTables) -> DataFrame:
    """Per store and calendar quarter: orders, revenue, revenue per square foot and rank in region.

    In-store sales orders are summed per store and quarter first, then joined
    to the stores (unknown stores drop out). Revenue per square foot is
    rounded half-up to 2 places and NULL without a positive floor area; the
    rank orders stores of the same region and quarter by revenue.
    """
    per_store = (sales_orders(m.order_headers, m.order_items, dated=True)
                 .filter(F.col("store_id").isNotNull())
                 .groupBy("store_id", F.year("order_date").cast("int").alias("revenue_year"),
                          F.quarter("order_date").cast("int").alias("revenue_quarter"))
                 .agg(F.count(F.lit(1)).alias("total_orders"),
                      F.sum("revenue").cast(MONEY).alias("revenue")))
    stores = m.stores.select("store_id", "store_type", "region", "square_footage")
    joined = per_store.join(stores, "store_id")
    area = F.col("square_footage")
    per_foot = F.when(area > 0, money_avg("revenue", area))
    w = Window.partitionBy("region", "revenue_year", "revenue_quarter").orderBy(F.desc("revenue"))
    return joined.select("store_id", "revenue_year", "revenue_quarter", "store_type", "region",
                         "total_orders", "revenue", per_foot.alias("revenue_per_sq_ft"),
                         F.rank().over(w).cast("int").alias("region_rank"))


STORE_PERFORMANCE_SQL = f"""
WITH {SALES_ORDERS_CTE},
q AS (SELECT store_id, CAST(year(order_date) AS INTEGER) AS revenue_year,
             CAST(quarter(order_date) AS INTEGER) AS revenue_quarter,
             count(DISTINCT order_id) AS total_orders, sum(line_total) AS revenue
      FROM sales WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT q.store_id, revenue_year, revenue_quarter, s.store_type, s.region, total_orders,
       {money('revenue')} AS revenue,
       CASE WHEN s.square_footage > 0 THEN {money(half_up('revenue', 's.square_footage'))} END
         AS revenue_per_sq_ft,
       CAST(rank() OVER (PARTITION BY s.region, revenue_year, revenue_quarter ORDER BY revenue DESC)
            AS INTEGER) AS region_rank
FROM q JOIN stores s ON s.store_id = q.store_id
"""


def monthly_kpi_scorecard(m: RetailTables) -> DataFrame:
    """The management KPIs per month, net of discounts and refunds, with the change on the year before.

    A month is listed if it has a sold order or a processed refund. Units and cost of goods cover the lines of
    gross revenue, at current catalog cost (0 where unknown). Ratios are NULL where their divisor is 0 or missing.
    """
    month = month_label("order_date").alias("order_month")
    amounts = net_amounts(m).withColumn("order_month", month)
    orders = amounts.groupBy("order_month").agg(F.count_if("sold").alias("order_count"))
    # Lines are added up per month and product before they meet the catalog, so a best seller is one row a month.
    sold = unique_orders(with_status(m.order_headers, SALES_STATUSES).filter(F.col("order_date").isNotNull()))
    goods = (m.order_items.join(sold.select("order_id", month), "order_id")
             .groupBy("order_month", "product_id").agg(F.sum("quantity").alias("units"))
             .join(m.products.select("product_id", "unit_cost"), "product_id", "left")
             .groupBy("order_month").agg(F.sum("units").alias("units_sold"),
                                         F.sum(F.col("units") * F.col("unit_cost")).alias("cost_of_goods")))
    kpis = (sum_net_amounts(amounts, "order_month").join(orders, "order_month").join(goods, "order_month", "left")
            .withColumns({"units_sold": F.coalesce("units_sold", F.lit(0)).cast("bigint"),
                          "cost_of_goods": F.coalesce("cost_of_goods", F.lit(0)).cast(MONEY),
                          "_month": F.substring("order_month", 1, 4).cast("int") * 12
                          + F.substring("order_month", 6, 2).cast("int")}))
    net = F.col("net_revenue").cast("double")
    year_ago = F.first(net).over(Window.orderBy("_month").rangeBetween(-12, -12))
    return (kpis.withColumn("_last", year_ago).select(
        "order_month", "order_count", "units_sold", "gross_revenue", "order_discounts", "refunds", "net_revenue",
        "cost_of_goods", F.try_divide(net, F.col("order_count").cast("double")).alias("avg_order_value"),
        F.try_divide((F.col("net_revenue") - F.col("cost_of_goods")).cast("double") * 100, net).alias("gross_margin_pct"),
        F.try_divide((net - F.col("_last")) * 100, F.col("_last")).alias("net_yoy_pct"))
        .orderBy("order_month"))


MONTHLY_KPI_SCORECARD_SQL = """
WITH o AS (SELECT order_id, any_value(order_date) AS order_date, any_value(order_status) AS order_status,
                  any_value(discount_amount) AS discount_amount
           FROM order_headers WHERE order_date IS NOT NULL GROUP BY order_id),
sold AS (SELECT *, strftime(order_date, '%Y-%m') AS m FROM o WHERE order_status IN ('Completed', 'Shipped')),
per_order AS (SELECT m, count(*) AS orders, coalesce(sum(discount_amount), 0) AS discounts FROM sold GROUP BY m),
per_line AS (SELECT m, sum(line_total) AS gross, sum(quantity) AS units, sum(quantity * unit_cost) AS cost
             FROM sold JOIN order_items i USING (order_id)
             LEFT JOIN (SELECT product_id, unit_cost FROM products) p ON p.product_id = i.product_id GROUP BY m),
per_refund AS (SELECT strftime(order_date, '%Y-%m') AS m, coalesce(sum(refund_amount), 0) AS refunds
               FROM o JOIN returns USING (order_id) WHERE refund_status = 'Processed' GROUP BY 1),
months AS (SELECT m AS order_month, coalesce(orders, 0) AS order_count, coalesce(units, 0) AS units_sold,
                  coalesce(gross, 0) AS gross_revenue, coalesce(discounts, 0) AS order_discounts,
                  coalesce(refunds, 0) AS refunds,
                  coalesce(gross, 0) - coalesce(discounts, 0) - coalesce(refunds, 0) AS net_revenue,
                  coalesce(cost, 0) AS cost_of_goods
           FROM per_order FULL JOIN per_line USING (m) FULL JOIN per_refund USING (m))
SELECT a.*, CAST(a.net_revenue AS DOUBLE) / nullif(a.order_count, 0) AS avg_order_value,
       CAST(a.net_revenue - a.cost_of_goods AS DOUBLE) / nullif(CAST(a.net_revenue AS DOUBLE), 0) * 100 AS gross_margin_pct,
       CAST(a.net_revenue - b.net_revenue AS DOUBLE) / nullif(CAST(b.net_revenue AS DOUBLE), 0) * 100 AS net_yoy_pct
FROM months a LEFT JOIN months b
  ON b.order_month = strftime(CAST(a.order_month || '-01' AS DATE) - INTERVAL 1 YEAR, '%Y-%m')
"""
