"""Validation of loaded retail tables: counts, keys, references, domains, ranges and rules.

Checks return their findings as rows and never stop anything; a caller that
wants a failure can test the rows. Rules on the same table share one
aggregation pass (`count_if` per rule) instead of one scan per rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.contract import (CHANNELS, CATEGORIES, CHECKS, CLEAN_SCHEMAS, FOREIGN_KEYS,
                               NULLABLE, ORDER_STATUSES, PAYMENT_METHODS, PRIMARY_KEYS, REFUND_STATUSES,
                               REGIONS, SEGMENTS, STORE_TYPES, TABLE_NAMES, TEXT_LENGTHS,
                               UNIQUE_KEYS)
from tillroll.functions.numeric import money_avg, pct_half_up
from tillroll.functions.sqltext import half_up, pct
from tillroll.operators.profiling import null_counts, repeated_keys, union_all
from tillroll.plans.sales import unique_orders
from tillroll.tables import RetailTables

AS_OF = dt.date(2025, 7, 1)
DATA_START = dt.date(2023, 1, 1)

# Default expectations: the row counts of the retailer's first cleaned extract.
PUBLISHED_CLEAN_COUNTS = {"customers": 4506, "products": 500, "stores": 50, "sales_reps": 80,
                          "order_headers": 50000, "order_items": 104643, "returns": 5979}

# Enumerated columns checked for exact domain membership, by check name.
DOMAIN_CHECKS = (
    ("customer_region", "customers", "region", REGIONS),
    ("customer_segment", "customers", "customer_segment", SEGMENTS),
    ("product_category", "products", "category", CATEGORIES),
    ("store_type", "stores", "store_type", STORE_TYPES),
    ("order_channel", "order_headers", "channel", CHANNELS),
    ("order_status", "order_headers", "order_status", ORDER_STATUSES),
    ("payment_method", "order_headers", "payment_method", PAYMENT_METHODS),
    ("refund_status", "returns", "refund_status", REFUND_STATUSES),
)

# The eight nullable reference and contact columns reported by null_summary.
NULLABLE_COLUMNS = (("customers", "email"), ("customers", "phone"),
                    ("order_headers", "customer_id"), ("order_headers", "store_id"),
                    ("order_headers", "sales_rep_id"), ("order_headers", "marketplace"),
                    ("returns", "customer_id"), ("sales_reps", "manager_id"))


def row_counts(m: RetailTables) -> DataFrame:
    """table_name, row_count for each of the seven tables."""
    return union_all(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count")
                     for name, df in m.items())


def row_count_check(m: RetailTables, expected: dict[str, int] | None = None) -> DataFrame:
    """Row counts beside expected counts: MATCH, MISMATCH, or UNKNOWN without an expectation."""
    expected = PUBLISHED_CLEAN_COUNTS if expected is None else expected
    exp = F.create_map(*[x for k, v in expected.items() for x in (F.lit(k), F.lit(v).cast("bigint"))]) \
        if expected else None
    counts = row_counts(m)
    exp_col = exp[F.col("table_name")] if exp is not None else F.lit(None).cast("bigint")
    return (counts.withColumn("expected_count", exp_col)
            .withColumn("status", F.when(F.col("expected_count").isNull(), "UNKNOWN")
                        .when(F.col("row_count") == F.col("expected_count"), "MATCH")
                        .otherwise("MISMATCH")))


def duplicate_primary_keys(m: RetailTables) -> DataFrame:
    """Primary key values held by two or more rows, per table."""
    return union_all(repeated_keys(df, name, PRIMARY_KEYS[name]) for name, df in m.items())


def orphan_counts(m: RetailTables) -> DataFrame:
    """Dangling references for all nine foreign keys; NULL is an orphan only where the key is required.

    Each child is reduced to distinct key values with counts, then anti-joined
    to the parent's keys.
    """
    rows = []
    for fk in FOREIGN_KEYS:
        child = m.table(fk.child)
        keys = child.groupBy(F.col(fk.column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = m.table(fk.parent).select(F.col(fk.parent_column).alias("_k")).distinct()
        dangling = keys.filter(F.col("_k").isNotNull()).join(parents, "_k", "left_anti")
        if fk.required:
            dangling = dangling.unionByName(keys.filter(F.col("_k").isNull()))
        rows.append(dangling.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")
                                 .alias("orphan_count"))
                    .select(F.lit(fk.name).alias("fk_check"), "orphan_count"))
    return union_all(rows)


def domain_violations(m: RetailTables) -> DataFrame:
    """Values outside eight enumerated domains, compared exactly, with row counts; NULL not reported."""
    rows = []
    for check, table, column, domain in DOMAIN_CHECKS:
        col = F.col(column)
        rows.append(m.table(table).filter(col.isNotNull() & ~col.isin(list(domain)))
                    .groupBy(col.alias("invalid_value")).agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(check).alias("check_name"), "invalid_value", "row_count"))
    return union_all(rows)


def product_range_check(m: RetailTables) -> DataFrame:
    """Price and cost ranges, products costing more than their price, non-positive prices."""
    p = m.products
    return p.agg(F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
                 F.min("unit_cost").alias("min_cost"), F.max("unit_cost").alias("max_cost"),
                 F.count_if(F.col("unit_cost") > F.col("unit_price")).alias("cost_exceeds_price"),
                 F.count_if(F.col("unit_price") <= 0).alias("negative_prices"))


def order_range_check(m: RetailTables) -> DataFrame:
    """Shipping and discount ranges of order rows, with counts of negatives."""
    o = m.order_headers
    return o.agg(F.min("shipping_cost").alias("min_shipping"),
                 F.max("shipping_cost").alias("max_shipping"),
                 F.min("discount_amount").alias("min_discount"),
                 F.max("discount_amount").alias("max_discount"),
                 F.count_if(F.col("shipping_cost") < 0).alias("negative_shipping"),
                 F.count_if(F.col("discount_amount") < 0).alias("negative_discount"))


def item_range_check(m: RetailTables) -> DataFrame:
    """Quantity, price and total ranges of lines, non-positive quantities and negative totals."""
    i = m.order_items
    return i.agg(F.min("quantity").alias("min_qty"), F.max("quantity").alias("max_qty"),
                 F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
                 F.min("line_total").alias("min_total"), F.max("line_total").alias("max_total"),
                 F.count_if(F.col("quantity") <= 0).alias("zero_qty"),
                 F.count_if(F.col("line_total") < 0).alias("negative_totals"))


def _exact_mean(c: str) -> F.Column:
    return (F.sum(F.col(c).cast("decimal(38,2)")).cast("double") / F.count(c))


def refund_range_check(m: RetailTables) -> DataFrame:
    """Refund range, unrounded mean and the count of negative refunds."""
    r = m.returns
    return r.agg(F.min("refund_amount").alias("min_refund"), F.max("refund_amount").alias("max_refund"),
                 _exact_mean("refund_amount").alias("avg_refund"),
                 F.count_if(F.col("refund_amount") < 0).alias("negative_refunds"))


def quota_range_check(m: RetailTables) -> DataFrame:
    """Quota range, unrounded mean and the count of non-positive quotas."""
    s = m.sales_reps
    return s.agg(F.min("quarterly_quota").alias("min_quota"),
                 F.max("quarterly_quota").alias("max_quota"),
                 _exact_mean("quarterly_quota").alias("avg_quota"),
                 F.count_if(F.col("quarterly_quota") <= 0).alias("invalid_quotas"))


def order_date_check(m: RetailTables, start: dt.date = DATA_START, as_of: dt.date = AS_OF) -> DataFrame:
    """Earliest and latest order date, orders before `start` and after `as_of`."""
    d = F.col("order_date")
    return m.order_headers.agg(F.min(d).alias("earliest"), F.max(d).alias("latest"),
                               F.count_if(d < F.lit(start)).alias("before_range"),
                               F.count_if(d > F.lit(as_of)).alias("future_dates"))


def returns_before_order(m: RetailTables) -> DataFrame:
    """Returns dated strictly before their order's date."""
    orders = unique_orders(m.order_headers.select("order_id", "order_date"))
    joined = m.returns.select("order_id", "return_date").join(orders, "order_id")
    return joined.agg(F.count_if(F.col("return_date") < F.col("order_date"))
                      .alias("returns_before_order"))


def registration_date_check(m: RetailTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Earliest and latest registration, and registrations after `as_of`."""
    d = F.col("registration_date")
    return m.customers.agg(F.min(d).alias("earliest"), F.max(d).alias("latest"),
                           F.count_if(d > F.lit(as_of)).alias("future_registrations"))


def store_opening_range(m: RetailTables) -> DataFrame:
    """Earliest and latest store opening date."""
    return m.stores.agg(F.min("opening_date").alias("earliest_opening"),
                        F.max("opening_date").alias("latest_opening"))


def business_rule_checks(m: RetailTables, tolerance: str = "0.01") -> DataFrame:
    """Breaches of the eight order rules, one row per rule.

    The six header rules share one pass over the distinct headers; orders
    without lines use an anti join; line totals are checked in exact decimals.
    """
    o = unique_orders(m.order_headers)
    ch, store, mkt = F.col("channel"), F.col("store_id"), F.col("marketplace")
    header_rules = o.agg(
        F.count_if((ch == "In-Store") & store.isNull()).alias("store_required"),
        F.count_if(ch.isNotNull() & (ch != "In-Store") & store.isNotNull()).alias("store_forbidden"),
        F.count_if((ch == "Marketplace") & mkt.isNull()).alias("marketplace_required"),
        F.count_if(ch.isNotNull() & (ch != "Marketplace") & mkt.isNotNull())
        .alias("marketplace_forbidden"),
        F.count_if((ch == "In-Store") & (F.col("shipping_cost") > 0)).alias("in_store_shipping"),
        F.count_if((F.col("payment_method") == "Cash") & ~F.coalesce(ch == "In-Store", F.lit(False)))
        .alias("cash_in_store_only"))
    names = ["store_required", "store_forbidden", "marketplace_required", "marketplace_forbidden",
             "in_store_shipping", "cash_in_store_only"]
    headers = header_rules.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule_check"), F.col(n).alias("violations")) for n in names])))
    no_items = (o.select("order_id").join(m.order_items.select("order_id"), "order_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit("orders_have_items").alias("rule_check"), "violations"))
    i = m.order_items
    expected = F.col("unit_price") * F.col("quantity") - F.col("line_discount")
    line_total = (i.agg(F.count_if(F.abs(F.col("line_total") - expected)
                                   > F.lit(tolerance).cast("decimal(10,2)")).alias("violations"))
                  .select(F.lit("line_total").alias("rule_check"), "violations"))
    return headers.unionByName(no_items).unionByName(line_total)


def null_summary(m: RetailTables) -> DataFrame:
    """NULL counts and percents of the eight nullable columns, highest percent first."""
    per_table: dict[str, list[str]] = {}
    for table, column in NULLABLE_COLUMNS:
        per_table.setdefault(table, []).append(column)
    counts = union_all(null_counts(m.table(t), t, cols) for t, cols in per_table.items())
    return (counts.select(F.concat_ws(".", "table_name", "column_name").alias("column_name"),
                          "null_count", "total",
                          pct_half_up("null_count", "total").alias("null_pct"))
            .orderBy(F.desc("null_pct"), "column_name"))


def _distribution(df: DataFrame, column: str, count_name: str) -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return (counts.withColumn("pct", pct_half_up(count_name, F.sum(count_name).over(Window.partitionBy())))
            .orderBy(F.desc(count_name)))


def segment_distribution(m: RetailTables) -> DataFrame:
    """Customer count and share per segment as stored; NULL is its own row."""
    return _distribution(m.customers, "customer_segment", "customer_count")


def return_reason_summary(m: RetailTables) -> DataFrame:
    """Per reason as stored: returns, mean refund and share, over all refund statuses."""
    agg = (m.returns.groupBy("reason")
           .agg(F.count(F.lit(1)).alias("return_count"),
                F.sum("refund_amount").alias("refund_sum"), F.count("refund_amount").alias("refund_n")))
    return (agg.select("reason", "return_count",
                       money_avg("refund_sum", "refund_n").cast("decimal(12,2)").alias("avg_refund"),
                       pct_half_up("return_count", F.sum("return_count").over(Window.partitionBy()))
                       .alias("pct"))
            .orderBy(F.desc("return_count")))


def check_constraints(m: RetailTables) -> DataFrame:
    """Violations of every declared constraint: constraint, kind, table_name, column_name, violations.

    Kinds: not_null, length, primary_key, unique, foreign_key and check. As in
    SQL, a NULL passes a CHECK rule and may repeat under UNIQUE; a primary key
    may be neither NULL nor repeated. Row rules of one table share one pass.
    """
    rows = []
    for table in TABLE_NAMES:
        df = m.table(table)
        rules: list[tuple[str, str, str, F.Column]] = []
        for f in CLEAN_SCHEMAS[table].fields:
            if f.name not in NULLABLE[table]:
                rules.append((f"{table}_{f.name}_not_null", "not_null", f.name, F.col(f.name).isNull()))
        for column, limit in TEXT_LENGTHS[table].items():
            rules.append((f"{table}_{column}_length", "length", column,
                          F.length(F.col(column)) > limit))
        for name, predicate in CHECKS[table].items():
            column = predicate.split()[0]
            rules.append((name, "check", column, ~F.coalesce(F.expr(predicate), F.lit(True))))
        counted = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, _, cond) in enumerate(rules)])
        rows.append(counted.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("constraint"), F.lit(k).alias("kind"),
                     F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"r{i}").alias("violations"))
            for i, (n, k, c, _) in enumerate(rules)]))))
        key = PRIMARY_KEYS[table]
        rows.append(df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))),
                                    F.lit(0)).cast("bigint").alias("violations"))
                    .select(F.lit(f"{table}_pk").alias("constraint"), F.lit("primary_key").alias("kind"),
                            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                            "violations"))
        for column in UNIQUE_KEYS.get(table, ()):
            rows.append(df.filter(F.col(column).isNotNull()).groupBy(column)
                        .agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                             .cast("bigint").alias("violations"))
                        .select(F.lit(f"{table}_{column}_unique").alias("constraint"),
                                F.lit("unique").alias("kind"), F.lit(table).alias("table_name"),
                                F.lit(column).alias("column_name"), "violations"))
    orphans = orphan_counts(m)
    by_name = {fk.name: fk for fk in FOREIGN_KEYS}
    fk_meta = F.create_map(*[x for name, fk in by_name.items()
                             for x in (F.lit(name), F.struct(F.lit(fk.child).alias("t"),
                                                             F.lit(fk.column).alias("c")))])
    rows.append(orphans.select(F.concat(F.lit("fk_"), "fk_check").alias("constraint"),
                               F.lit("foreign_key").alias("kind"),
                               fk_meta[F.col("fk_check")]["t"].alias("table_name"),
                               fk_meta[F.col("fk_check")]["c"].alias("column_name"),
                               F.col("orphan_count").alias("violations")))
    return union_all(rows)


# Reference SQL (DuckDB) for the checks above.

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_NAMES)

ROW_COUNT_CHECK_SQL = "WITH c AS (" + ROW_COUNTS_SQL + "), e AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({n} AS BIGINT) AS expected_count"
    for t, n in PUBLISHED_CLEAN_COUNTS.items()) + """)
SELECT c.table_name, c.row_count, e.expected_count,
       CASE WHEN e.expected_count IS NULL THEN 'UNKNOWN'
            WHEN c.row_count = e.expected_count THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM c LEFT JOIN e USING (table_name)
"""

DUPLICATE_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS pk_value, count(*) AS occurrences FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in PRIMARY_KEYS.items())

ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.name}' AS fk_check, count(*) AS orphan_count FROM {fk.child} c "
    f"WHERE " + (f"c.{fk.column} IS NULL OR " if fk.required else "") +
    f"(c.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
    f"WHERE p.{fk.parent_column} = c.{fk.column}))"
    for fk in FOREIGN_KEYS)

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, {column} AS invalid_value, count(*) AS row_count FROM {table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN ("
    + ", ".join("'" + v.replace("'", "''") + "'" for v in domain) + f") GROUP BY {column}"
    for check, table, column, domain in DOMAIN_CHECKS)

PRODUCT_RANGE_CHECK_SQL = """
SELECT min(unit_price) AS min_price, max(unit_price) AS max_price, min(unit_cost) AS min_cost,
       max(unit_cost) AS max_cost, count(*) FILTER (WHERE unit_cost > unit_price) AS cost_exceeds_price,
       count(*) FILTER (WHERE unit_price <= 0) AS negative_prices
FROM products
"""

ORDER_RANGE_CHECK_SQL = """
SELECT min(shipping_cost) AS min_shipping, max(shipping_cost) AS max_shipping,
       min(discount_amount) AS min_discount, max(discount_amount) AS max_discount,
       count(*) FILTER (WHERE shipping_cost < 0) AS negative_shipping,
       count(*) FILTER (WHERE discount_amount < 0) AS negative_discount
FROM order_headers
"""

ITEM_RANGE_CHECK_SQL = """
SELECT min(quantity) AS min_qty, max(quantity) AS max_qty, min(unit_price) AS min_price,
       max(unit_price) AS max_price, min(line_total) AS min_total, max(line_total) AS max_total,
       count(*) FILTER (WHERE quantity <= 0) AS zero_qty,
       count(*) FILTER (WHERE line_total < 0) AS negative_totals
FROM order_items
"""

REFUND_RANGE_CHECK_SQL = """
SELECT min(refund_amount) AS min_refund, max(refund_amount) AS max_refund,
       CAST(avg(refund_amount) AS DOUBLE) AS avg_refund,
       count(*) FILTER (WHERE refund_amount < 0) AS negative_refunds
FROM returns
"""

QUOTA_RANGE_CHECK_SQL = """
SELECT min(quarterly_quota) AS min_quota, max(quarterly_quota) AS max_quota,
       CAST(avg(quarterly_quota) AS DOUBLE) AS avg_quota,
       count(*) FILTER (WHERE quarterly_quota <= 0) AS invalid_quotas
FROM sales_reps
"""

ORDER_DATE_CHECK_SQL = """
SELECT min(order_date) AS earliest, max(order_date) AS latest,
       count(*) FILTER (WHERE order_date < DATE '2023-01-01') AS before_range,
       count(*) FILTER (WHERE order_date > DATE '2025-07-01') AS future_dates
FROM order_headers
"""

RETURNS_BEFORE_ORDER_SQL = """
SELECT count(*) AS returns_before_order
FROM returns r JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) o USING (order_id)
WHERE r.return_date < o.order_date
"""

REGISTRATION_DATE_CHECK_SQL = """
SELECT min(registration_date) AS earliest, max(registration_date) AS latest,
       count(*) FILTER (WHERE registration_date > DATE '2025-07-01') AS future_registrations
FROM customers
"""

STORE_OPENING_RANGE_SQL = """
SELECT min(opening_date) AS earliest_opening, max(opening_date) AS latest_opening FROM stores
"""

BUSINESS_RULE_CHECKS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT 'store_required' AS rule_check, count(*) AS violations FROM o
  WHERE channel = 'In-Store' AND store_id IS NULL
UNION ALL SELECT 'store_forbidden', count(*) FROM o
  WHERE channel <> 'In-Store' AND store_id IS NOT NULL
UNION ALL SELECT 'marketplace_required', count(*) FROM o
  WHERE channel = 'Marketplace' AND marketplace IS NULL
UNION ALL SELECT 'marketplace_forbidden', count(*) FROM o
  WHERE channel <> 'Marketplace' AND marketplace IS NOT NULL
UNION ALL SELECT 'in_store_shipping', count(*) FROM o WHERE channel = 'In-Store' AND shipping_cost > 0
UNION ALL SELECT 'cash_in_store_only', count(*) FROM o
  WHERE payment_method = 'Cash' AND (channel IS NULL OR channel <> 'In-Store')
UNION ALL SELECT 'orders_have_items', count(DISTINCT order_id) FROM o
  WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'line_total', count(*) FROM order_items
  WHERE abs(line_total - (unit_price * quantity - line_discount)) > 0.01
"""

NULL_SUMMARY_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS total FROM {t}"
    for t, c in NULLABLE_COLUMNS) + f""")
SELECT column_name, null_count, total, {pct('null_count', 'total')} AS null_pct FROM c
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT customer_segment, count(*) AS customer_count FROM customers GROUP BY 1)
SELECT customer_segment, customer_count,
       {pct('customer_count', 'sum(customer_count) OVER ()')} AS pct FROM c
"""

RETURN_REASON_SUMMARY_SQL = f"""
WITH c AS (SELECT reason, count(*) AS return_count, sum(refund_amount) AS s,
                  count(refund_amount) AS n FROM returns GROUP BY reason)
SELECT reason, return_count, CAST({half_up('s', 'n')} AS DECIMAL(12,2)) AS avg_refund,
       {pct('return_count', 'sum(return_count) OVER ()')} AS pct FROM c
"""
