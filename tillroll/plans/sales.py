"""Shared bases of the revenue, customer and product reports.

Sales lines are order lines whose order has a qualifying status. An order
header may have been loaded more than once (identical copies), so order-level
results first keep one row per order_id; line-level results use a semi join,
which never multiplies lines whatever the copies.

Facts are aggregated at their own grain before they meet: lines are summed
per order (a partial aggregate on order_id) and then joined to the one row per
order, so both sides of the join share the order_id partitioning and no
distinct count over lines is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.tables import RetailTables

SALES_STATUSES = ("Completed", "Shipped")
CUSTOMER_STATUSES = ("Completed", "Shipped", "Processing")
MONEY = DecimalType(38, 2)


def unique_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order_id; copies of a header are identical, so any one serves."""
    return order_headers.dropDuplicates(["order_id"])


def with_status(order_headers: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    """Orders whose status is exactly one of `statuses` (all orders when None)."""
    if statuses is None:
        return order_headers
    return order_headers.filter(F.col("order_status").isin(list(statuses)))


def line_totals_per_order(order_items: DataFrame) -> DataFrame:
    """order_id, revenue (sum of line_total) and line_count per order."""
    return (order_items.groupBy("order_id")
            .agg(F.sum(F.col("line_total").cast(MONEY)).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


def sales_orders(order_headers: DataFrame, order_items: DataFrame,
                 statuses: Sequence[str] | None = SALES_STATUSES,
                 dated: bool = False) -> DataFrame:
    """One row per qualifying order that has lines: the header plus revenue and line_count.

    Orders without lines are absent, as in an inner join of headers to lines.
    With `dated`, orders without an order_date are left out.
    """
    orders = with_status(order_headers, statuses)
    if dated:
        orders = orders.filter(F.col("order_date").isNotNull())
    return unique_orders(orders).join(line_totals_per_order(order_items), "order_id")


def sales_lines(order_headers: DataFrame, order_items: DataFrame,
                statuses: Sequence[str] | None = SALES_STATUSES) -> DataFrame:
    """Order lines whose order exists and has a qualifying status."""
    orders = with_status(order_headers, statuses).select("order_id")
    return order_items.join(orders, "order_id", "left_semi")


def net_amounts(m: RetailTables) -> DataFrame:
    """One row per dated order that was sold or had a refund: its gross revenue, discount and refunds.

    Only orders marked `sold` have gross revenue and a discount; Processed refunds count
    whatever the order's status. Missing amounts are 0.
    """
    refunds = (m.returns.filter(F.col("refund_status") == "Processed").groupBy("order_id")
               .agg(F.sum(F.col("refund_amount").cast(MONEY)).alias("refunds"), F.lit(True).alias("_refunded")))
    orders = (unique_orders(m.order_headers.filter(F.col("order_date").isNotNull()))
              .join(line_totals_per_order(m.order_items), "order_id", "left").join(refunds, "order_id", "left"))
    sold, zero = F.col("order_status").isin(list(SALES_STATUSES)), F.lit(0).cast(MONEY)
    return orders.filter(sold | F.col("_refunded")).select(
        "order_id", "order_date", "customer_id", "sales_rep_id", sold.alias("sold"),
        F.coalesce(F.when(sold, F.col("revenue")), zero).cast(MONEY).alias("gross_revenue"),
        F.coalesce(F.when(sold, F.col("discount_amount")), zero).cast(MONEY).alias("order_discounts"),
        F.coalesce("refunds", zero).cast(MONEY).alias("refunds"))


def sum_net_amounts(amounts: DataFrame, *keys: str) -> DataFrame:
    """Gross revenue, discounts, refunds and what they leave as net revenue, per `keys`."""
    summed = amounts.groupBy(*keys).agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in ("gross_revenue", "order_discounts", "refunds")])
    net = F.col("gross_revenue") - F.col("order_discounts") - F.col("refunds")
    return summed.withColumn("net_revenue", net.cast(MONEY))


def customer_orders(order_headers: DataFrame, order_items: DataFrame,
                    statuses: Sequence[str] = CUSTOMER_STATUSES) -> DataFrame:
    """Qualifying orders of known (non-guest) customers, with revenue and line_count."""
    orders = with_status(order_headers, statuses).filter(F.col("customer_id").isNotNull())
    return unique_orders(orders).join(line_totals_per_order(order_items), "order_id")


def buyer_totals(order_headers: DataFrame, order_items: DataFrame,
                 statuses: Sequence[str] = CUSTOMER_STATUSES) -> DataFrame:
    """Per buying customer: orders, revenue, lines, first and last order date."""
    return (customer_orders(order_headers, order_items, statuses)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("revenue").cast(MONEY).alias("total_revenue"),
                 F.sum("line_count").alias("line_count"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


def product_sales(order_headers: DataFrame, order_items: DataFrame,
                  statuses: Sequence[str] | None = SALES_STATUSES) -> DataFrame:
    """Per sold product: units, distinct orders, revenue, line price sum and count, lines.

    The most popular product may hold a large share of all lines; the partial
    aggregate before the shuffle folds its lines per input partition, and the
    distinct order count is shuffled on (product_id, order_id), which spreads it.
    """
    lines = sales_lines(order_headers, order_items, statuses)
    return (lines.groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.sum(F.col("line_total").cast(MONEY)).alias("revenue"),
                 F.sum(F.col("unit_price").cast(MONEY)).alias("price_sum"),
                 F.count("unit_price").alias("price_count"),
                 F.count(F.lit(1)).alias("line_count")))
