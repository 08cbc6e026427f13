"""Validation of incoming order rows at ingestion, with failing rows set aside.

Every distinct incoming row is checked against all rules at once; a row that
breaks any rule goes to a quarantine table together with the names of the
rules it broke, in a fixed order, and only rows breaking none reach the target.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.contract import CHANNELS, ORDER_STATUSES, PAYMENT_METHODS
from tillroll.functions.text import canonical
from tillroll.operators.cleaning import has_parent
from tillroll.operators.skew import hot_keys
from tillroll.session import materialize, release

AS_OF = dt.date(2025, 7, 1)

# Rule names in the order they are reported.
RULES = ("missing_date", "future_date", "bad_channel", "bad_status", "bad_payment", "store_rule",
         "marketplace_rule", "unknown_customer", "negative_amount")


def check_orders(orders: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct order rows with `failed_rules`, the names of the rules each breaks (empty if none).

    Channel, status and payment are checked against their domains ignoring
    case and surrounding white space (PayPal and Paypal both pass). The store
    and marketplace rules read the channel the same way.
    """
    rows = has_parent(orders.distinct(), "customer_id", customers, "customer_id", "_known",
                      salt_hot=hot_keys(orders, "customer_id"))
    channel = canonical("channel", CHANNELS)
    in_store = F.coalesce(channel == "In-Store", F.lit(False))
    marketplace = F.coalesce(channel == "Marketplace", F.lit(False))
    d = F.col("order_date")
    conditions = {
        "missing_date": d.isNull(),
        "future_date": d > F.lit(as_of),
        "bad_channel": channel.isNull(),
        "bad_status": canonical("order_status", ORDER_STATUSES).isNull(),
        "bad_payment": canonical("payment_method", PAYMENT_METHODS).isNull(),
        "store_rule": (in_store & F.col("store_id").isNull()) | (~in_store & F.col("store_id").isNotNull()),
        "marketplace_rule": (marketplace & F.col("marketplace").isNull())
        | (~marketplace & F.col("marketplace").isNotNull()),
        "unknown_customer": F.col("customer_id").isNotNull() & ~F.col("_known"),
        "negative_amount": F.coalesce((F.col("shipping_cost") < 0) | (F.col("discount_amount") < 0),
                                      F.lit(False)),
    }
    failed = F.array_compact(F.array(*[F.when(F.coalesce(conditions[r], F.lit(False)), F.lit(r))
                                       for r in RULES]))
    return rows.withColumn("failed_rules", failed).drop("_known")


def ingest_orders(orders: DataFrame, customers: DataFrame, target_dir: str, quarantine_dir: str,
                  as_of: dt.date = AS_OF, mode: str = "append") -> DataFrame:
    """Write passing rows to the target and failing rows (with their rules) to quarantine.

    The checked rows are written once and both outputs are split from that
    copy, so the checks run once; the copy is deleted at the end. Every run
    adds its row counts to the runs table (see `runs`).
    Returns this run's run_id, outcome ('passed' or 'quarantined') and rows.
    """
    spark = orders.sparkSession
    run_id = uuid.uuid4().hex
    checked = materialize(check_orders(orders, customers, as_of), "checked-orders")
    passes = F.size("failed_rules") == 0
    checked.filter(passes).drop("failed_rules").write.mode(mode).parquet(target_dir)
    checked.filter(~passes).write.mode(mode).parquet(os.path.join(quarantine_dir, "rows"))
    counts = checked.agg(F.count_if(passes).alias("passed"), F.count_if(~passes).alias("quarantined"))
    counts.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("ran_at"), F.inline(F.array(*[
        F.struct(F.lit(outcome).alias("outcome"), F.col(outcome).alias("rows")) for outcome in counts.columns
    ]))).write.mode("append").parquet(os.path.join(quarantine_dir, "runs"))
    release(checked)
    return runs(spark, quarantine_dir).filter(F.col("run_id") == run_id).select("run_id", "outcome", "rows")


def runs(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """run_id, ran_at, outcome and rows of every ingestion run."""
    return spark.read.parquet(os.path.join(quarantine_dir, "runs"))


def quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """order_id, extracted_at and failed_rules of the quarantined rows."""
    return spark.read.parquet(os.path.join(quarantine_dir, "rows")).select(
        "order_id", "extracted_at", "failed_rules")
