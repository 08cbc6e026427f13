"""Quality assessment of the raw retail tables, before any cleaning.

Reports profile what was received: sizes, columns, missing values,
duplicates, key uniqueness, references between tables, numeric ranges,
categorical values and date ranges. Values are taken as stored, so padded or
re-cased text counts as its own value. Each report is a union of per-table
aggregates built by `tillroll.operators.profiling`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.contract import PRIMARY_KEYS, RAW_SCHEMAS
from tillroll.functions.numeric import pct_half_up
from tillroll.functions.sqltext import pct
from tillroll.operators import profiling as P
from tillroll.tables import RetailTables

# Money and quantity columns profiled numerically.
NUMERIC_COLUMNS = {
    "products": ("unit_price", "unit_cost", "stock_quantity"),
    "stores": ("square_footage",),
    "sales_reps": ("quarterly_quota",),
    "order_headers": ("shipping_cost", "discount_amount"),
    "order_items": ("quantity", "unit_price", "line_discount", "line_total"),
    "returns": ("refund_amount",),
}

# Enumerated columns profiled by value counts.
CATEGORICAL_COLUMNS = {
    "customers": ("region", "customer_segment"),
    "products": ("category",),
    "stores": ("store_type",),
    "sales_reps": ("team",),
    "order_headers": ("channel", "order_status", "payment_method", "marketplace"),
    "returns": ("reason", "refund_status"),
}

DATE_COLUMNS = {
    "customers": ("registration_date",),
    "stores": ("opening_date",),
    "sales_reps": ("hire_date",),
    "order_headers": ("order_date",),
    "returns": ("return_date",),
}

# References checked in the raw data, named child.column->parent.
RAW_REFERENCES = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "store_id", "stores", "store_id"),
    ("order_headers", "sales_rep_id", "sales_reps", "sales_rep_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("returns", "order_id", "order_headers", "order_id"),
    ("returns", "customer_id", "customers", "customer_id"),
)

FACT_TABLES = ("order_headers", "order_items", "returns")
QUANTILE_COLUMNS = {"order_items": ("line_total", "quantity", "unit_price"),
                    "order_headers": ("shipping_cost",)}


def table_overview(m: RetailTables) -> DataFrame:
    """Row and column count of each raw table."""
    return P.table_overview(dict(m.items()))


def column_profile(m: RetailTables) -> DataFrame:
    """Per column of every table: type, non-null and null counts, null percent, distinct values."""
    return P.column_profiles(dict(m.items()))


def missing_values_report(m: RetailTables) -> DataFrame:
    """Columns holding NULLs with count, percent and impact, plus an 'ALL' grand total row.

    Impact is graded on the unrounded percent: HIGH above 5, MEDIUM above 1,
    else LOW; the comparisons are exact.
    """
    counts = P.union_all(P.null_counts(df, name) for name, df in m.items())
    nulls, total = F.col("null_count"), F.col("total")
    impact = (F.when(nulls * 100 > total * 5, "HIGH").when(nulls * 100 > total, "MEDIUM")
              .otherwise("LOW"))
    per_column = (counts.filter(nulls > 0)
                  .select("table_name", "column_name", nulls.alias("missing_count"),
                          pct_half_up(nulls, total).alias("missing_pct"), impact.alias("impact")))
    grand = counts.agg(F.coalesce(F.sum("null_count"), F.lit(0)).cast("bigint")
                       .alias("missing_count")) \
        .select(F.lit("ALL").alias("table_name"), F.lit("ALL").alias("column_name"),
                "missing_count", F.lit(None).cast("double").alias("missing_pct"),
                F.lit(None).cast("string").alias("impact"))
    return per_column.unionByName(grand)


def exact_duplicate_report(m: RetailTables) -> DataFrame:
    """Per table: rows, copies of identical rows beyond the first, and their percent."""
    return P.union_all(P.exact_duplicates(df, name) for name, df in m.items())


def pk_uniqueness_report(m: RetailTables) -> DataFrame:
    """Per table: uniqueness of its primary key column, PASS or FAIL."""
    return P.union_all(P.key_uniqueness(df, name, PRIMARY_KEYS[name]) for name, df in m.items())


def business_key_duplicates(m: RetailTables) -> DataFrame:
    """Customer emails (as stored) held by more than one row, and the rows holding them."""
    return P.repeated_values(m.customers, "email").select(
        F.col("repeated_values").alias("repeated_emails"),
        F.col("rows_with_repeated_value").alias("rows_with_repeated_email"))


def referential_integrity_report(m: RetailTables, null_customer_is_orphan: bool = False) -> DataFrame:
    """For seven references: total, NULL, valid and orphaned references and a status.

    With `null_customer_is_orphan=True`, an order without a customer (a guest
    order) also counts as an orphaned order customer.
    """
    rows = []
    for child, column, parent, parent_column in RAW_REFERENCES:
        counts = P.reference_counts(m.table(child), column, m.table(parent), parent_column)
        if null_customer_is_orphan and (child, column) == ("order_headers", "customer_id"):
            counts = counts.withColumn("orphan_refs", F.col("orphan_refs") + F.col("null_refs"))
        rows.append(counts.select(F.lit(f"{child}.{column}->{parent}").alias("fk_name"), "*"))
    return (P.union_all(rows)
            .withColumn("status", F.when(F.col("orphan_refs") == 0, "PASS").otherwise("FAIL")))


def numeric_profile(m: RetailTables) -> DataFrame:
    """Min, max, mean, median, sample standard deviation and zeros of money and quantity columns."""
    return P.numeric_profiles({t: m.table(t).select(*cols) for t, cols in NUMERIC_COLUMNS.items()})


def categorical_profile(m: RetailTables) -> DataFrame:
    """Value counts and percents (1 place) of the enumerated columns, NULL not listed."""
    return P.union_all(P.value_counts(m.table(t), t, cols) for t, cols in CATEGORICAL_COLUMNS.items())


def date_range_profile(m: RetailTables) -> DataFrame:
    """Earliest, latest and span in days of each date column."""
    return P.union_all(P.date_ranges(m.table(t), t, cols) for t, cols in DATE_COLUMNS.items())


def approx_column_profile(m: RetailTables) -> DataFrame:
    """Profile of the fact tables with exact NULL counts and approximate distinct counts."""
    return P.union_all(P.approx_column_profile(m.table(t), t) for t in FACT_TABLES)


def approx_numeric_quantiles(m: RetailTables) -> DataFrame:
    """Approximate quartiles and tail percentiles of line totals, quantities, prices and shipping."""
    return P.union_all(P.approx_quantiles(m.table(t), t, cols)
                       for t, cols in QUANTILE_COLUMNS.items())


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def quality_assessment(m: RetailTables) -> DataFrame:
    """All raw-data profiles in one long table: section, table_name, item, metric, value.

    Sections: overview, columns, missing, duplicates, keys, references,
    numbers, categories and dates; every value is given as text.
    """
    def long(df: DataFrame, section: str, table: str, item: str, metrics: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(k).alias("metric"), _as_text(k).alias("value"))
                          for k in metrics])
        return df.select(F.lit(section).alias("section"), F.col(table).alias("table_name"),
                         F.col(item).cast("string").alias("item"),
                         F.explode(pairs).alias("p")).select("section", "table_name", "item",
                                                             "p.metric", "p.value")

    parts = [
        long(table_overview(m).withColumn("item", F.lit(None)), "overview", "table_name", "item",
             ["row_count", "column_count"]),
        long(column_profile(m), "columns", "table_name", "column_name",
             ["data_type", "non_null_count", "null_count", "null_pct", "distinct_count"]),
        long(missing_values_report(m), "missing", "table_name", "column_name",
             ["missing_count", "missing_pct", "impact"]),
        long(exact_duplicate_report(m).withColumn("item", F.lit(None)), "duplicates",
             "table_name", "item", ["total_rows", "duplicate_rows", "duplicate_pct"]),
        long(pk_uniqueness_report(m), "keys", "table_name", "key_column",
             ["total_rows", "unique_keys", "duplicate_keys", "status"]),
        long(referential_integrity_report(m).withColumn("t", F.split("fk_name", r"\.")[0]),
             "references", "t", "fk_name",
             ["total_rows", "null_refs", "valid_refs", "orphan_refs", "status"]),
        long(business_key_duplicates(m).withColumn("t", F.lit("customers"))
             .withColumn("item", F.lit("email")), "keys", "t", "item",
             ["repeated_emails", "rows_with_repeated_email"]),
        long(numeric_profile(m), "numbers", "table_name", "column_name",
             ["min_value", "max_value", "mean_value", "median_value", "stddev_value",
              "zero_count"]),
        long(categorical_profile(m).withColumn(
            "item", F.concat_ws("=", "column_name", "value")), "categories", "table_name", "item",
            ["value_count", "value_pct"]),
        long(date_range_profile(m), "dates", "table_name", "column_name",
             ["earliest", "latest", "span_days"]),
    ]
    return P.union_all(parts)


# Reference SQL (DuckDB) for the reports above.

def _all_tables_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t, k=k) for t, k in PRIMARY_KEYS.items())


TABLE_OVERVIEW_SQL = _all_tables_sql(
    "SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    "CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count")

EXACT_DUPLICATE_REPORT_SQL = "WITH c AS (" + _all_tables_sql(
    "SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    "(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    "AS duplicate_rows") + f""")
SELECT table_name, total_rows, duplicate_rows,
       coalesce({pct('duplicate_rows', 'total_rows')}, 0.0) AS duplicate_pct FROM c
"""

PK_UNIQUENESS_REPORT_SQL = "WITH c AS (" + _all_tables_sql(
    "SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS total_rows, "
    "count(DISTINCT {k}) AS unique_keys FROM {t}") + """)
SELECT table_name, key_column, total_rows, unique_keys, total_rows - unique_keys AS duplicate_keys,
       CASE WHEN total_rows = unique_keys THEN 'PASS' ELSE 'FAIL' END AS status FROM c
"""

BUSINESS_KEY_DUPLICATES_SQL = """
WITH c AS (SELECT email, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email
           HAVING count(*) > 1)
SELECT count(*) AS repeated_emails, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_with_repeated_email
FROM c
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}->{p}' AS fk_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE x.{col} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE x.{col} IN (SELECT {pc} FROM {p})) AS valid_refs, "
    f"count(*) FILTER (WHERE x.{col} IS NOT NULL AND x.{col} NOT IN "
    f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_refs FROM {c} x"
    for c, col, p, pc in RAW_REFERENCES) + """)
SELECT *, CASE WHEN orphan_refs = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
"""

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min(CAST({c} AS DOUBLE)) AS min_value, "
    f"max(CAST({c} AS DOUBLE)) AS max_value, avg({c}) AS mean_value, "
    f"median(CAST({c} AS DOUBLE)) AS median_value, stddev_samp(CAST({c} AS DOUBLE)) AS stddev_value, "
    f"count(*) FILTER (WHERE {c} = 0) AS zero_count FROM {t}"
    for t, cols in NUMERIC_COLUMNS.items() for c in cols)

CATEGORICAL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS value_count, "
    f"{pct('count(*)', f'(SELECT count(*) FROM {t})', scale=1)} AS value_pct "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, cols in CATEGORICAL_COLUMNS.items() for c in cols)

DATE_RANGE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({c}) AS earliest, max({c}) AS latest, "
    f"CAST(max({c}) - min({c}) AS INTEGER) AS span_days FROM {t}"
    for t, cols in DATE_COLUMNS.items() for c in cols)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null_count, count(*) - count({f.name}) AS null_count, "
    f"coalesce({pct(f'count(*) - count({f.name})', 'count(*)')}, 0.0) AS null_pct, "
    f"count(DISTINCT {f.name}) AS distinct_count FROM {t}"
    for t, schema in RAW_SCHEMAS.items() for f in schema.fields)

MISSING_VALUES_REPORT_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) - count({f.name}) AS missing_count, count(*) AS total FROM {t}"
    for t, schema in RAW_SCHEMAS.items() for f in schema.fields) + f""")
SELECT table_name, column_name, missing_count, {pct('missing_count', 'total')} AS missing_pct,
       CASE WHEN missing_count * 100.0 / total > 5 THEN 'HIGH'
            WHEN missing_count * 100.0 / total > 1 THEN 'MEDIUM' ELSE 'LOW' END AS impact
FROM c WHERE missing_count > 0
UNION ALL
SELECT 'ALL', 'ALL', CAST(sum(missing_count) AS BIGINT), NULL, NULL FROM c
"""
