"""Running per-day, per-channel order counts over a feed of order header files.

The feed may repeat an order in the same or a later batch and arrives in no
particular order, so an event-time watermark would drop genuine rows: each
order_id is kept in the deduplication state for good (use the RocksDB state
store so the state lives on disk). The per-(day, channel) aggregate is small,
so every batch writes the complete current table as a new, committed
version; a batch that is replayed after a restart writes a new attempt and
readers take the highest committed batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tillroll.contract import RAW_SCHEMAS
from tillroll.streaming.commits import commit, committed_batches, latest_committed, start_log

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Per (order_date, channel): distinct orders and the sum of their discounts.

    Works on a batch or a streaming DataFrame of order header rows.
    """
    once = orders.dropDuplicates(["order_id"])
    return (once.filter(F.col("order_date").isNotNull())
            .groupBy("order_date", "channel")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("discount_amount"), F.lit(0)).cast(DecimalType(38, 2))
                 .alias("discount_total")))


def start_daily_orders(spark: SparkSession, source_dir: str, output_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the streaming job over Parquet files of order headers arriving in `source_dir`.

    Progress and state live in `checkpoint_dir`; starting again with the same
    folders resumes where the last run stopped.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    start_log(spark, output_dir)
    reader = spark.readStream.schema(RAW_SCHEMAS["order_headers"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = daily_order_counts(reader.parquet(source_dir))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, output_dir):
            return
        folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(os.path.join(output_dir, folder))
        commit(spark, output_dir, batch_id, folder)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_version)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current per-day, per-channel counts: the latest committed version."""
    folder = latest_committed(spark, output_dir)
    if folder is None:
        return spark.createDataFrame([], "order_date date, channel string, order_count bigint, "
                                         "discount_total decimal(38,2)")
    return spark.read.parquet(os.path.join(output_dir, folder))
