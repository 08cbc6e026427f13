"""A stored daily sales summary that late rows keep correct, without computing it all again.

Every load of new rows is turned into changes per day and channel, and a change only ever adds: an
order that arrives late adds to its own day, and so does a line or a refund of an order loaded long
ago. Lines and refunds whose order has not arrived yet wait, and are added with it. After the changes
are stored, the touched days of the summary are replaced by the sum of their changes.

The store is a folder of ordinary Parquet tables:

* `summary`, partitioned by order_date: the result, for any reader;
* `changes`: what each load added, a few rows per day and channel;
* `orders`: day, channel and sale mark of every order seen, to place late lines and refunds;
* `waiting`: amounts per order that no load has brought yet.

Each load writes its rows under its own number and reads only those of smaller numbers, so a load that is
repeated, after a failure or by mistake, replaces its own rows and changes nothing else.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.sales import MONEY, SALES_STATUSES

ORDERS = "order_id string, order_date date, channel string, sold boolean, load long"
WAITING = "order_id string, units long, gross_revenue decimal(38,2), refunds decimal(38,2), refund_count long, load long"
MEASURES = {"order_count": "bigint", "units": "bigint", "gross_revenue": "decimal(38,2)",
            "order_discounts": "decimal(38,2)", "refunds": "decimal(38,2)"}
CHANGES = "order_date date, channel string, " + ", ".join(f"{c} {t}" for c, t in MEASURES.items()) + ", load long"
SUMMARY = "channel string, " + ", ".join(f"{c} {t}" for c, t in MEASURES.items()) \
    + ", net_revenue decimal(38,2), order_date date"


def refresh_daily_sales(order_headers: DataFrame, order_items: DataFrame, returns: DataFrame, store: str,
                        load: int) -> DataFrame:
    """Add one load of newly extracted rows to the summary in the folder `store`, and return the summary.

    Loads are numbered upwards in the order of extraction. Of an order that arrives more than once, the first row
    with a date counts. Sales are orders Completed or Shipped; Processed refunds count on the day and channel of
    their order, whatever its status. Missing amounts are 0. Lines and refunds without an order id are left out.
    """
    spark = order_headers.sparkSession
    known = _stored(spark, store, "orders", ORDERS).filter(F.col("load") < load)
    waiting = _stored(spark, store, "waiting", WAITING).filter(F.col("load") < load)

    first = F.min_by(F.struct("order_date", "channel", "order_status", "discount_amount"),
                     F.struct("extracted_at", "order_date", "channel", "order_status", "discount_amount"))
    arrived = (order_headers.filter(F.col("order_date").isNotNull()).groupBy("order_id").agg(first.alias("o"))
               .select("order_id", "o.order_date", "o.channel", "o.discount_amount",
                       F.coalesce(F.col("o.order_status").isin(list(SALES_STATUSES)), F.lit(False)).alias("sold")))
    old = known.select(F.col("order_id").alias("_old"))
    arrived = arrived.join(old, F.col("order_id").eqNullSafe(F.col("_old")), "left_anti")
    _write(arrived.select("order_id", "order_date", "channel", "sold"), store, "orders", load)
    new = _stored(spark, store, "orders", ORDERS).filter(F.col("load") == load)

    amounts = _amounts_per_order(order_items, returns)
    _write(amounts.join(known.unionByName(new), "order_id", "left_anti"), store, "waiting", load)

    placed = amounts.join(known.unionByName(new).drop("load"), "order_id").unionByName(
        waiting.drop("load").join(new.drop("load"), "order_id"))
    sold, zero = F.col("sold"), F.lit(0).cast(MONEY)
    changes = placed.filter(sold | (F.col("refund_count") > 0)).select(
        "order_date", "channel", F.lit(0).cast("bigint").alias("order_count"),
        F.when(sold, F.col("units")).alias("units"), F.when(sold, F.col("gross_revenue")).alias("gross_revenue"),
        zero.alias("order_discounts"), "refunds")
    changes = changes.unionByName(arrived.filter(sold).select(
        "order_date", "channel", F.lit(1).cast("bigint").alias("order_count"), F.lit(0).cast("bigint").alias("units"),
        zero.alias("gross_revenue"), F.col("discount_amount").cast(MONEY).alias("order_discounts"), zero.alias("refunds")))
    _write(_summed(changes), store, "changes", load)

    changes = _stored(spark, store, "changes", CHANGES)
    touched = changes.filter(F.col("load") == load).select("order_date").distinct()
    days = _summed(changes.join(touched, "order_date", "left_semi"))
    net = F.col("gross_revenue") - F.col("order_discounts") - F.col("refunds")
    (days.withColumn("net_revenue", net.cast(MONEY)).repartition("order_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date")
     .parquet(os.path.join(store, "summary")))
    return daily_sales(spark, store)


def daily_sales(spark: SparkSession, store: str) -> DataFrame:
    """The stored summary: one row per day and channel with a sale or a processed refund."""
    return _stored(spark, store, "summary", SUMMARY).select("order_date", "channel", *MEASURES, "net_revenue")


def _amounts_per_order(order_items: DataFrame, returns: DataFrame) -> DataFrame:
    """Units, revenue, refunds and number of refunds per order id, from lines and processed refunds."""
    zero, none = F.lit(0).cast(MONEY), F.lit(0).cast("bigint")
    lines = order_items.select("order_id", F.col("quantity").cast("bigint").alias("units"),
                               F.col("line_total").cast(MONEY).alias("gross_revenue"),
                               zero.alias("refunds"), none.alias("refund_count"))
    refunds = returns.filter(F.col("refund_status") == "Processed").select(
        "order_id", none.alias("units"), zero.alias("gross_revenue"),
        F.col("refund_amount").cast(MONEY).alias("refunds"), F.lit(1).cast("bigint").alias("refund_count"))
    rows = lines.unionByName(refunds).filter(F.col("order_id").isNotNull())
    return rows.groupBy("order_id").agg(
        F.coalesce(F.sum("units"), none).alias("units"),
        F.coalesce(F.sum("gross_revenue").cast(MONEY), zero).alias("gross_revenue"),
        F.coalesce(F.sum("refunds").cast(MONEY), zero).alias("refunds"), F.sum("refund_count").alias("refund_count"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_date", "channel").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in MEASURES.items()])


def _write(rows: DataFrame, store: str, table: str, load: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(store, table, f"load={load}"))


def _stored(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """A table of the store; empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(store, table))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
