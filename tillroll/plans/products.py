"""Product reports: best and worst sellers, revenue concentration, categories, profit, returns.

Lines are first reduced to one row per product (a partial aggregate, which
folds the lines of a very popular product before the shuffle); only that
per-product result meets the catalog. Unsold products are absent except in
`worst_sellers`; inactive products count. Cost of goods uses the current
catalog cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.contract import CATEGORIES
from tillroll.functions.numeric import (div_half_up, money_avg, pct_half_up, ratio_at_most,
                                        ratio_below)
from tillroll.functions.text import canonical
from tillroll.functions.sqltext import half_up, money, pct
from tillroll.operators.ranking import global_rank
from tillroll.operators.skew import gather, hot_keys, salted_join
from tillroll.plans.sales import (MONEY, SALES_STATUSES, product_sales, sales_lines,
                                  unique_orders, with_status)
from tillroll.tables import RetailTables


def _sold_products(m: RetailTables, statuses=SALES_STATUSES) -> DataFrame:
    return product_sales(m.order_headers, m.order_items, statuses).join(m.products, "product_id")


def best_sellers(m: RetailTables, n: int = 15) -> DataFrame:
    """The n products with most units sold; ties at the cut go to the smaller product_id.

    The mean selling price is the unweighted mean of line prices. Ranks are
    computed after the cut, which keeps every product selling more than a
    kept one, so they equal the ranks among all products.
    """
    top = (_sold_products(m).orderBy(F.desc("units"), F.asc("product_id")).limit(n))
    return (top.select("product_id", "product_name", "category", "subcategory",
                       F.col("units").alias("total_units_sold"), "order_count",
                       F.col("revenue").alias("total_revenue"),
                       money_avg("price_sum", "price_count").alias("avg_selling_price"))
            .withColumn("sales_rank",
                        F.rank().over(Window.orderBy(F.desc("total_units_sold"))).cast("int")))


def worst_sellers(m: RetailTables, n: int = 15, statuses=None) -> DataFrame:
    """The n active products with the fewest units sold, unsold ones at 0.

    By this report's definition lines of every order status count, and lines
    whose order is missing too (`statuses` restricts them to orders with those
    statuses).
    """
    if statuses is None:
        lines = m.order_items
    else:
        lines = sales_lines(m.order_headers, m.order_items, statuses)
    per_product = (lines.groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("units"),
                        F.count_distinct("order_id").alias("orders"),
                        F.sum(F.col("line_total").cast(MONEY)).alias("revenue")))
    active = m.products.filter(F.col("is_active") == 1)
    joined = active.join(per_product, "product_id", "left")
    bottom = (joined.select("product_id", "product_name", "category", "subcategory", "unit_price",
                            F.coalesce("units", F.lit(0).cast("bigint")).alias("total_units_sold"),
                            F.coalesce("orders", F.lit(0).cast("bigint")).alias("order_count"),
                            F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("total_revenue"),
                            F.col("stock_quantity").alias("current_stock"))
              .orderBy(F.asc("total_units_sold"), F.asc("product_id")).limit(n))
    return bottom.withColumn("worst_rank",
                             F.rank().over(Window.orderBy(F.asc("total_units_sold"))).cast("int"))


def product_revenue_pareto(m: RetailTables) -> DataFrame:
    """Every sold product by revenue, with its share and the cumulative share of all revenue.

    The running share follows revenue descending, then product_id; the last
    row reaches 100. Ranking runs over all products without a single-task
    window once the catalog is large (`tillroll.operators.ranking`).
    """
    sold = _sold_products(m).select("product_id", "product_name", "category", "brand",
                                    F.col("units").alias("units_sold"),
                                    F.col("revenue").alias("product_revenue"))
    ranked = global_rank(sold, "product_revenue", "product_id", "revenue_rank",
                         running_col="_running", total_col="_total")
    return ranked.select(
        "product_id", "product_name", "category", "brand", "units_sold", "product_revenue",
        pct_half_up("product_revenue", "_total", part_scale=2, whole_scale=2)
        .alias("revenue_share_pct"),
        pct_half_up("_running", "_total", part_scale=2, whole_scale=2).alias("cumulative_pct"),
        "revenue_rank")


def category_order_counts(m: RetailTables, statuses=SALES_STATUSES) -> DataFrame:
    """Distinct orders per category; an order with several categories counts in each.

    Lines are reduced to distinct (product, order) pairs before they meet the
    catalog, and to distinct (category, order) pairs after; a best-selling
    product's pairs are spread over several tasks (`operators.skew`).
    """
    lines = gather(m.order_items.select("product_id", "order_id"), "order_id", m.order_items.count())
    pairs = sales_lines(m.order_headers, lines, statuses)
    catalog = m.products.select("product_id", "category")
    hot = hot_keys(m.order_items, "product_id")
    return (salted_join(pairs, catalog, "product_id", spread_by="order_id", hot=hot)
            .groupBy("category").agg(F.count_distinct("order_id").alias("order_count")))


def category_revenue(m: RetailTables) -> DataFrame:
    """Per category: products sold, units, orders, revenue, share and per-order and per-line means."""
    per_category = (_sold_products(m).groupBy("category")
                    .agg(F.count(F.lit(1)).alias("product_count"),
                         F.sum("units").cast("bigint").alias("total_units_sold"),
                         F.sum("revenue").cast(MONEY).alias("category_revenue"),
                         F.sum("price_sum").alias("price_sum"),
                         F.sum("price_count").alias("price_count"),
                         F.sum("units").alias("qty_sum"),
                         F.sum("line_count").alias("line_count")))
    joined = per_category.join(category_order_counts(m), "category")
    # Categories are a short list, so the share's window runs over a few rows.
    total = F.sum("category_revenue").over(Window.partitionBy())
    return (joined.select(
        "category", "product_count", "total_units_sold", "order_count", "category_revenue",
        pct_half_up("category_revenue", total, part_scale=2, whole_scale=2)
        .alias("revenue_share_pct"),
        money_avg("category_revenue", "order_count").alias("avg_order_value"),
        money_avg("price_sum", "price_count").alias("avg_unit_price"),
        div_half_up("qty_sum", "line_count", num_scale=0).cast(DoubleType())
        .alias("avg_qty_per_line"))
        .orderBy(F.desc("category_revenue")))


def category_growth(m: RetailTables, base_year: int = 2023, compare_year: int = 2024) -> DataFrame:
    """Category revenue in a base and a comparison year, with change, growth, rank and trend."""
    orders = (unique_orders(with_status(m.order_headers, SALES_STATUSES)
                            .filter(F.year("order_date").isin(base_year, compare_year)))
              .select("order_id", F.year("order_date").alias("year")))
    per_product_year = (m.order_items.join(orders, "order_id")
                        .groupBy("product_id", "year")
                        .agg(F.sum(F.col("line_total").cast(MONEY)).alias("revenue")))
    base_col, cmp_col = f"revenue_{base_year}", f"revenue_{compare_year}"
    zero = F.lit(0).cast(MONEY)
    per_category = (per_product_year.join(m.products.select("product_id", "category"),
                                          "product_id")
                    .groupBy("category")
                    .agg(F.coalesce(F.sum(F.when(F.col("year") == base_year, F.col("revenue"))),
                                    zero).cast(MONEY).alias(base_col),
                         F.coalesce(F.sum(F.when(F.col("year") == compare_year,
                                                 F.col("revenue"))), zero)
                         .cast(MONEY).alias(cmp_col)))
    change = (F.col(cmp_col) - F.col(base_col)).cast(MONEY)
    trend = (F.when(F.col(cmp_col) > F.col(base_col), "Growing")
             .when(F.col(cmp_col) < F.col(base_col), "Declining").otherwise("Stable"))
    return (per_category.withColumn("revenue_change", change)
            .withColumn("yoy_growth_pct", pct_half_up("revenue_change", base_col,
                                                      part_scale=2, whole_scale=2))
            .withColumn(f"rank_{compare_year}",
                        F.rank().over(Window.orderBy(F.desc(cmp_col))).cast("int"))
            .withColumn("trend", trend)
            .orderBy(f"rank_{compare_year}", "category"))


def _margin_tier(profit: str, revenue: str) -> F.Column:
    low = ratio_below(F.col(profit) * 100, F.col(revenue), 20)
    medium = ratio_at_most(F.col(profit) * 100, F.col(revenue), 40)
    return (F.when(low, "Low Margin").when(medium, "Medium Margin").otherwise("High Margin"))


def product_profitability(m: RetailTables) -> DataFrame:
    """Per sold product: revenue, cost of goods at catalog cost, profit, margin, rank and tier.

    A product without a catalog cost has no cost of goods, profit or margin;
    like any product without a margin it lands in the high tier, as the
    tiering defines it.
    """
    sold = _sold_products(m)
    profit = sold.select(
        "product_id", "product_name", "category", "brand",
        F.col("unit_price").alias("list_price"), "unit_cost",
        F.col("units").alias("total_units_sold"), F.col("revenue").alias("total_revenue"),
        (F.col("units") * F.col("unit_cost")).cast(MONEY).alias("total_cogs"))
    profit = profit.withColumn("gross_profit",
                               (F.col("total_revenue") - F.col("total_cogs")).cast(MONEY))
    ranked = global_rank(profit, "gross_profit", "product_id", "profit_rank")
    return ranked.select(
        "product_id", "product_name", "category", "brand", "list_price", "unit_cost",
        "total_units_sold", "total_revenue", "total_cogs", "gross_profit",
        pct_half_up("gross_profit", "total_revenue", part_scale=2, whole_scale=2)
        .alias("gross_margin_pct"),
        "profit_rank", _margin_tier("gross_profit", "total_revenue").alias("margin_tier"))


def category_profitability(m: RetailTables) -> DataFrame:
    """Per category: units, revenue, cost of goods, profit, margin and share of all profit."""
    sold = _sold_products(m).withColumn("cogs", F.col("units") * F.col("unit_cost"))
    per_category = (sold.groupBy("category")
                    .agg(F.sum("units").cast("bigint").alias("total_units_sold"),
                         F.sum("revenue").cast(MONEY).alias("total_revenue"),
                         F.sum("cogs").cast(MONEY).alias("total_cogs"))
                    .withColumn("gross_profit",
                                (F.col("total_revenue") - F.col("total_cogs")).cast(MONEY)))
    all_profit = F.sum("gross_profit").over(Window.partitionBy())
    return (per_category.select(
        "category", "total_units_sold", "total_revenue", "total_cogs", "gross_profit",
        pct_half_up("gross_profit", "total_revenue", part_scale=2, whole_scale=2)
        .alias("gross_margin_pct"),
        pct_half_up("gross_profit", all_profit, part_scale=2, whole_scale=2)
        .alias("profit_share_pct"))
        .orderBy(F.desc("gross_profit")))


def product_return_rate(m: RetailTables,
                        statuses=("Completed", "Shipped", "Returned")) -> DataFrame:
    """Per product: delivered lines and units, returned lines and units, and the return rate.

    A delivered line counts as returned once, however many returns name it.
    """
    delivered = sales_lines(m.order_headers, m.order_items, statuses)
    returned_ids = m.returns.select("order_item_id").distinct().withColumn("_returned", F.lit(1))
    flagged = delivered.join(returned_ids, "order_item_id", "left")
    is_returned = F.col("_returned").isNotNull()
    per_product = (flagged.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("delivered_lines"),
                        F.sum("quantity").cast("bigint").alias("units_delivered"),
                        F.count_if(is_returned).alias("returned_lines"),
                        F.coalesce(F.sum(F.when(is_returned, F.col("quantity"))), F.lit(0))
                        .cast("bigint").alias("units_returned")))
    return (per_product.join(m.products.select("product_id", "product_name", "category"),
                             "product_id")
            .select("product_id", "product_name", "category", "delivered_lines",
                    "units_delivered", "returned_lines", "units_returned",
                    pct_half_up("returned_lines", "delivered_lines").alias("return_rate_pct")))


def category_price_summary(m: RetailTables) -> DataFrame:
    """Per category as stored: product count and mean price, cost and money margin."""
    both = F.col("unit_price").isNotNull() & F.col("unit_cost").isNotNull()
    agg = (m.products.groupBy("category")
           .agg(F.count(F.lit(1)).alias("product_count"),
                F.sum("unit_price").alias("p_sum"), F.count("unit_price").alias("p_n"),
                F.sum("unit_cost").alias("c_sum"), F.count("unit_cost").alias("c_n"),
                F.sum(F.when(both, F.col("unit_price") - F.col("unit_cost"))).alias("m_sum"),
                F.count_if(both).alias("m_n")))
    return agg.select(
        "category", "product_count",
        money_avg("p_sum", "p_n").cast("decimal(12,2)").alias("avg_price"),
        money_avg("c_sum", "c_n").cast("decimal(12,2)").alias("avg_cost"),
        money_avg("m_sum", "m_n").cast("decimal(12,2)").alias("avg_margin")).orderBy("category")


# Reference SQL (DuckDB) for the reports above.

_PRODUCT_LINES_CTE = """
orders_once AS (SELECT DISTINCT * FROM order_headers),
pl AS (SELECT o.order_id, o.order_date, i.order_item_id, i.product_id, i.quantity,
              i.unit_price AS line_price, i.line_total,
              p.product_name, p.category, p.subcategory, p.brand, p.unit_price AS list_price,
              p.unit_cost
       FROM order_items i JOIN orders_once o ON o.order_id = i.order_id
       JOIN products p ON p.product_id = i.product_id
       WHERE o.order_status IN ('Completed', 'Shipped'))
"""

BEST_SELLERS_SQL = f"""
WITH {_PRODUCT_LINES_CTE},
a AS (SELECT product_id, product_name, category, subcategory, sum(quantity) AS total_units_sold,
             count(DISTINCT order_id) AS order_count, sum(line_total) AS total_revenue,
             sum(line_price) AS ps, count(line_price) AS pn
      FROM pl GROUP BY ALL)
SELECT product_id, product_name, category, subcategory, CAST(total_units_sold AS BIGINT)
         AS total_units_sold, order_count, {money('total_revenue')} AS total_revenue,
       {money(half_up('ps', 'pn'))} AS avg_selling_price,
       CAST(rank() OVER (ORDER BY total_units_sold DESC) AS INTEGER) AS sales_rank
FROM a ORDER BY total_units_sold DESC, product_id LIMIT 15
"""

WORST_SELLERS_SQL = f"""
WITH a AS (SELECT product_id, sum(quantity) AS u, count(DISTINCT order_id) AS n,
                  sum(line_total) AS r FROM order_items GROUP BY product_id),
j AS (SELECT p.product_id, p.product_name, p.category, p.subcategory, p.unit_price,
             CAST(coalesce(a.u, 0) AS BIGINT) AS total_units_sold,
             coalesce(a.n, 0) AS order_count, {money('coalesce(a.r, 0)')} AS total_revenue,
             p.stock_quantity AS current_stock
      FROM products p LEFT JOIN a ON a.product_id = p.product_id WHERE p.is_active = 1)
SELECT *, CAST(rank() OVER (ORDER BY total_units_sold) AS INTEGER) AS worst_rank
FROM j ORDER BY total_units_sold, product_id LIMIT 15
"""

PRODUCT_REVENUE_PARETO_SQL = f"""
WITH {_PRODUCT_LINES_CTE},
a AS (SELECT product_id, product_name, category, brand, sum(quantity) AS units_sold,
             sum(line_total) AS product_revenue FROM pl GROUP BY ALL),
r AS (SELECT *, sum(product_revenue) OVER (ORDER BY product_revenue DESC, product_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(product_revenue) OVER () AS total,
             rank() OVER (ORDER BY product_revenue DESC) AS revenue_rank FROM a)
SELECT product_id, product_name, category, brand, CAST(units_sold AS BIGINT) AS units_sold,
       {money('product_revenue')} AS product_revenue,
       {pct('product_revenue', 'total', part_scale=2, whole_scale=2)} AS revenue_share_pct,
       {pct('running', 'total', part_scale=2, whole_scale=2)} AS cumulative_pct,
       CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM r
"""

CATEGORY_REVENUE_SQL = f"""
WITH {_PRODUCT_LINES_CTE},
a AS (SELECT category, count(DISTINCT product_id) AS product_count,
             CAST(sum(quantity) AS BIGINT) AS total_units_sold,
             count(DISTINCT order_id) AS order_count, sum(line_total) AS category_revenue,
             sum(line_price) AS ps, count(line_price) AS pn, sum(quantity) AS qs, count(*) AS ln
      FROM pl GROUP BY category)
SELECT category, product_count, total_units_sold, order_count,
       {money('category_revenue')} AS category_revenue,
       {pct('category_revenue', 'sum(category_revenue) OVER ()', part_scale=2, whole_scale=2)}
         AS revenue_share_pct,
       {money(half_up('category_revenue', 'order_count'))} AS avg_order_value,
       {money(half_up('ps', 'pn'))} AS avg_unit_price,
       {half_up('qs', 'ln', num_scale=0)} AS avg_qty_per_line
FROM a
"""

CATEGORY_GROWTH_SQL = f"""
WITH {_PRODUCT_LINES_CTE},
a AS (SELECT category,
             coalesce(sum(line_total) FILTER (WHERE year(order_date) = 2023), 0) AS b,
             coalesce(sum(line_total) FILTER (WHERE year(order_date) = 2024), 0) AS c
      FROM pl WHERE year(order_date) IN (2023, 2024) GROUP BY category)
SELECT category, {money('b')} AS revenue_2023, {money('c')} AS revenue_2024,
       {money('c - b')} AS revenue_change,
       {pct('c - b', 'b', part_scale=2, whole_scale=2)} AS yoy_growth_pct,
       CAST(rank() OVER (ORDER BY c DESC) AS INTEGER) AS rank_2024,
       CASE WHEN c > b THEN 'Growing' WHEN c < b THEN 'Declining' ELSE 'Stable' END AS trend
FROM a
"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH {_PRODUCT_LINES_CTE},
a AS (SELECT product_id, product_name, category, brand, list_price, unit_cost,
             sum(quantity) AS units, sum(line_total) AS revenue,
             sum(quantity * unit_cost) AS cogs
      FROM pl GROUP BY ALL),
b AS (SELECT *, revenue - cogs AS profit FROM a)
SELECT product_id, product_name, category, brand, list_price, unit_cost,
       CAST(units AS BIGINT) AS total_units_sold, {money('revenue')} AS total_revenue,
       {money('cogs')} AS total_cogs, {money('profit')} AS gross_profit,
       {pct('profit', 'revenue', part_scale=2, whole_scale=2)} AS gross_margin_pct,
       CAST(rank() OVER (ORDER BY profit DESC NULLS LAST) AS INTEGER) AS profit_rank,
       CASE WHEN revenue <> 0 AND profit * 100.0 / revenue < 20 THEN 'Low Margin'
            WHEN revenue <> 0 AND profit * 100.0 / revenue <= 40 THEN 'Medium Margin'
            ELSE 'High Margin' END AS margin_tier
FROM b
"""

CATEGORY_PROFITABILITY_SQL = f"""
WITH {_PRODUCT_LINES_CTE},
a AS (SELECT category, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
             sum(line_total) AS revenue, sum(quantity * unit_cost) AS cogs
      FROM pl GROUP BY category),
b AS (SELECT *, revenue - cogs AS profit FROM a)
SELECT category, total_units_sold, {money('revenue')} AS total_revenue, {money('cogs')} AS total_cogs,
       {money('profit')} AS gross_profit,
       {pct('profit', 'revenue', part_scale=2, whole_scale=2)} AS gross_margin_pct,
       {pct('profit', 'sum(profit) OVER ()', part_scale=2, whole_scale=2)} AS profit_share_pct
FROM b
"""

PRODUCT_RETURN_RATE_SQL = f"""
WITH orders_once AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT i.* FROM order_items i JOIN orders_once o ON o.order_id = i.order_id
      WHERE o.order_status IN ('Completed', 'Shipped', 'Returned')),
f AS (SELECT d.*, d.order_item_id IN (SELECT order_item_id FROM returns) AS ret FROM d),
a AS (SELECT product_id, count(*) AS delivered_lines, CAST(sum(quantity) AS BIGINT) AS units_delivered,
             count(*) FILTER (WHERE ret) AS returned_lines,
             CAST(coalesce(sum(quantity) FILTER (WHERE ret), 0) AS BIGINT) AS units_returned
      FROM f GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, delivered_lines, units_delivered, returned_lines,
       units_returned, {pct('returned_lines', 'delivered_lines')} AS return_rate_pct
FROM a JOIN products p ON p.product_id = a.product_id
"""

CATEGORY_PRICE_SUMMARY_SQL = f"""
SELECT category, count(*) AS product_count,
       CAST({half_up('sum(unit_price)', 'count(unit_price)')} AS DECIMAL(12,2)) AS avg_price,
       CAST({half_up('sum(unit_cost)', 'count(unit_cost)')} AS DECIMAL(12,2)) AS avg_cost,
       CAST({half_up('sum(unit_price - unit_cost)', 'count(unit_price - unit_cost)')}
            AS DECIMAL(12,2)) AS avg_margin
FROM products GROUP BY category
"""


def return_reasons_by_category(m: RetailTables) -> DataFrame:
    """Per product category and return reason (as stored): returned lines, refunds and share.

    Returns are matched to their line by order_item_id and the line to the
    catalog by product_id; returns whose line or product is unknown drop out.
    Refunds sum Processed refunds only. The share is the reason's part of the
    category's returned lines.
    """
    lines = m.order_items.select("order_item_id", "product_id")
    returned = (m.returns.select("return_id", "order_item_id", "reason", "refund_amount",
                                 "refund_status").join(lines, "order_item_id"))
    joined = salted_join(returned, m.products.select("product_id", "category"), "product_id",
                         spread_by="return_id", hot=hot_keys(m.order_items, "product_id"))
    per_reason = (joined.groupBy("category", "reason")
                  .agg(F.count(F.lit(1)).alias("returned_lines"),
                       F.coalesce(F.sum(F.when(F.col("refund_status") == "Processed",
                                               F.col("refund_amount"))), F.lit(0))
                       .cast(MONEY).alias("processed_refunds")))
    share = pct_half_up("returned_lines",
                        F.sum("returned_lines").over(Window.partitionBy("category")))
    return per_reason.withColumn("share_of_category_pct", share).orderBy("category",
                                                                         F.desc("returned_lines"))


RETURN_REASONS_BY_CATEGORY_SQL = f"""
WITH j AS (SELECT p.category, r.reason, r.refund_amount, r.refund_status
           FROM returns r JOIN order_items i ON i.order_item_id = r.order_item_id
           JOIN products p ON p.product_id = i.product_id),
c AS (SELECT category, reason, count(*) AS returned_lines,
             coalesce(sum(refund_amount) FILTER (WHERE refund_status = 'Processed'), 0) AS refunds
      FROM j GROUP BY 1, 2)
SELECT category, reason, returned_lines, {money('refunds')} AS processed_refunds,
       {pct('returned_lines', 'sum(returned_lines) OVER (PARTITION BY category)')}
         AS share_of_category_pct
FROM c
"""


def category_pairs(m: RetailTables) -> DataFrame:
    """How often two product categories are bought in the same sales order.

    Categories are matched to the domain ignoring case and surrounding space
    (others are left out). Each order's categories become a bit mask in one
    aggregate, and every pair of the closed category list is counted with a
    conditional count over the orders, so no per-order pairs are produced.
    Per pair: orders with both, their share of orders with any category,
    confidence of b given a, and lift.
    """
    index = {c: i for i, c in enumerate(CATEGORIES)}
    catalog = m.products.select("product_id", canonical("category", CATEGORIES).alias("category")) \
        .filter(F.col("category").isNotNull())
    bit = F.element_at(F.create_map(*[x for c, i in index.items()
                                      for x in (F.lit(c), F.lit(1 << i).cast("bigint"))]),
                       F.col("category"))
    lines = gather(m.order_items.select("product_id", "order_id"), "order_id", m.order_items.count())
    pairs = sales_lines(m.order_headers, lines)
    per_order = (salted_join(pairs, catalog, "product_id", spread_by="order_id",
                             hot=hot_keys(m.order_items, "product_id"))
                 .groupBy("order_id").agg(F.bit_or(bit).alias("mask")))
    has = {c: (F.col("mask").bitwiseAND(F.lit(1 << i)) != 0) for c, i in index.items()}
    combos = [(a, b) for i, a in enumerate(CATEGORIES) for b in CATEGORIES[i + 1:]]
    counts = per_order.agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(has[c]).alias(f"n{index[c]}") for c in CATEGORIES],
        *[F.count_if(has[a] & has[b]).alias(f"p{index[a]}_{index[b]}") for a, b in combos])
    rows = counts.select("orders", F.inline(F.array(*[
        F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"),
                 F.col(f"p{index[a]}_{index[b]}").alias("orders_with_both"),
                 F.col(f"n{index[a]}").alias("orders_with_a"),
                 F.col(f"n{index[b]}").alias("orders_with_b"))
        for a, b in combos])))
    lift = (F.col("orders_with_both").cast(DoubleType()) * F.col("orders")
            / (F.col("orders_with_a") * F.col("orders_with_b")))
    return rows.select(
        "category_a", "category_b", "orders_with_both",
        pct_half_up("orders_with_both", "orders").alias("pct_of_orders"),
        pct_half_up("orders_with_both", "orders_with_a").alias("confidence_b_given_a_pct"),
        F.round(lift, 4).alias("lift")).orderBy(F.desc("orders_with_both"))
