"""Target tables in the Spark catalog: creation from the contract, loading and post-load checks.

The seven target tables are created from the declared contract (column types
and defaults). Spark's Parquet tables enforce neither keys nor CHECK rules, so
the checks run after loading, as queries, and report PASS or FAIL rows; a
FAIL never stops the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.contract import CLEAN_SCHEMAS, DEFAULTS, DIMENSIONS, FACTS, TABLE_NAMES
from tillroll.operators.profiling import reference_counts
from tillroll.tables import RetailTables


def _ddl(database: str, table: str) -> str:
    cols = []
    for f in CLEAN_SCHEMAS[table].fields:
        default = DEFAULTS[table].get(f.name)
        cols.append(f"{f.name} {f.dataType.simpleString()}"
                    + (f" DEFAULT {default}" if default is not None else ""))
    return f"CREATE TABLE {database}.{table} ({', '.join(cols)}) USING parquet"


def create_tables(spark: SparkSession, database: str, location: str | None = None,
                  replace: bool = False) -> None:
    """Create `database` if needed and the seven empty target tables in it.

    An existing target table is an error unless `replace=True`, which drops
    and recreates it (with its data, if the catalog manages it).
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for table in TABLE_NAMES:
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(_ddl(database, table))


def load_tables(m: RetailTables, database: str) -> DataFrame:
    """Append every row of each table to its target, dimensions first; returns rows per table.

    Columns are matched by name and cast to the declared types; columns the
    target does not declare (such as extraction times) are left out.
    """
    spark = m.customers.sparkSession
    rows = []
    for table in DIMENSIONS + FACTS:
        schema = CLEAN_SCHEMAS[table]
        df = m.table(table).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        df.write.insertInto(f"{database}.{table}")
        rows.append(table)
    return row_counts_in(spark, database, rows)


def row_counts_in(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    parts = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    return reference_counts(child, column, parent, parent_column).select(F.col("orphan_refs").alias("value"))


def post_load_checks(spark: SparkSession, database: str) -> DataFrame:
    """check_order, check_name, value, status for row counts, the order key, four references and shipping.

    Row-count checks pass when rows were loaded; every other check passes when its value is 0.
    """
    t = {name: spark.table(f"{database}.{name}") for name in TABLE_NAMES}
    checks: list[tuple[str, DataFrame, bool]] = []
    for name in TABLE_NAMES:
        checks.append((f"row_count_{name}", t[name].agg(F.count(F.lit(1)).alias("value")), True))
    o = t["order_headers"]
    checks.append(("orders_pk_unique",
                   o.agg((F.count(F.lit(1)) - F.count_distinct("order_id")).alias("value")), False))
    checks.append(("fk_orders_customer", _orphans(o, "customer_id", t["customers"], "customer_id"),
                   False))
    checks.append(("fk_items_order", _orphans(t["order_items"], "order_id", o, "order_id"), False))
    checks.append(("fk_items_product", _orphans(t["order_items"], "product_id", t["products"],
                                                "product_id"), False))
    checks.append(("fk_returns_order", _orphans(t["returns"], "order_id", o, "order_id"), False))
    checks.append(("in_store_shipping",
                   o.agg(F.count_if((F.col("channel") == "In-Store") & (F.col("shipping_cost") > 0))
                         .alias("value")), False))
    parts = []
    for i, (name, df, is_count) in enumerate(checks, start=1):
        ok = (F.col("value") > 0) if is_count else (F.col("value") == 0)
        parts.append(df.select(F.lit(i).alias("check_order"), F.lit(name).alias("check_name"),
                               F.col("value").cast("bigint").alias("value"),
                               F.when(ok, "PASS").otherwise("FAIL").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_and_check(m: RetailTables, database: str, location: str | None = None,
                   replace: bool = False) -> DataFrame:
    """Create the target tables, load dimensions then facts, and return the post-load checks.

    `replace=True` drops and recreates target tables that already exist.
    """
    spark = m.customers.sparkSession
    create_tables(spark, database, location, replace)
    load_tables(m, database)
    return post_load_checks(spark, database)
