"""Incremental loading of order headers: new and late rows merged by order_id into a target.

Merge rule: a new order_id is inserted; for a known one the row with the
later extracted_at replaces the stored row, and an equal extracted_at keeps
the stored row.

The target is kept as a log of committed batches plus optional compacted
snapshots. Each batch costs a write of that batch only (one row per order_id
it carries), not a rewrite of the whole target, and a batch replayed after a
restart is recognised by its commit record and skipped. Reading the target
applies the merge rule across the log (earlier batches count as stored);
`compact` folds the log into a snapshot so reads stay cheap.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.contract import RAW_SCHEMAS
from tillroll.operators.skew import gather
from tillroll.streaming.commits import commit, committed_batches, start_log

LOG = "log"
SNAPSHOTS = "snapshots"


def latest_per_key(rows: DataFrame, key: str = "order_id", version: str = "extracted_at",
                   stored_first: str | None = None) -> DataFrame:
    """One row per key: the greatest `version`; ties go to the smallest `stored_first` (the earlier load).

    An aggregate of the maximum (version, -order, row) struct per key. Rows are brought together by key first:
    most keys have one version, so folding them before that would only sort every row twice.
    """
    cols = [c for c in rows.columns if c != stored_first]
    rank = [F.col(version).alias("v")]
    if stored_first:
        rank.append((-F.col(stored_first)).alias("first"))
    rows = gather(rows, key, rows.count())
    best = F.max(F.struct(*rank, F.struct(*[F.col(c) for c in cols]).alias("row")))
    return rows.groupBy(key).agg(best.alias("_best")).select("_best.row.*")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target_dir: str) -> None:
    """Add one batch to the target's log, unless that batch is already committed."""
    if batch_id in committed_batches(spark, os.path.join(target_dir, LOG)):
        return
    folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
    latest_per_key(batch).withColumn("_batch", F.lit(int(batch_id))) \
        .write.parquet(os.path.join(target_dir, LOG, folder))
    commit(spark, os.path.join(target_dir, LOG), batch_id, folder)


def start_incremental_load(spark: SparkSession, source_dir: str, target_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Stream order header files from `source_dir` into the target; resumable from `checkpoint_dir`."""
    start_log(spark, os.path.join(target_dir, LOG))
    start_log(spark, os.path.join(target_dir, SNAPSHOTS))
    reader = spark.readStream.schema(RAW_SCHEMAS["order_headers"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, i: merge_batch(spark, df, i, target_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshots(spark: SparkSession, target_dir: str) -> dict[int, str]:
    return committed_batches(spark, os.path.join(target_dir, SNAPSHOTS))


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged target: the latest snapshot plus every later committed batch."""
    schema = RAW_SCHEMAS["order_headers"]
    columns = [f.name for f in schema.fields]
    snaps = _snapshots(spark, target_dir)
    upto = max(snaps) if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.parquet(os.path.join(target_dir, SNAPSHOTS, snaps[upto]))
                     .withColumn("_batch", F.lit(-1)))
    logs = committed_batches(spark, os.path.join(target_dir, LOG))
    folders = [os.path.join(target_dir, LOG, f) for b, f in sorted(logs.items()) if b > upto]
    if folders:
        parts.append(spark.read.parquet(*folders))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return latest_per_key(rows.select(*columns, "_batch"), stored_first="_batch").select(*columns)


def compact(spark: SparkSession, target_dir: str) -> None:
    """Fold the log into a new snapshot covering every committed batch so far."""
    logs = committed_batches(spark, os.path.join(target_dir, LOG))
    if not logs:
        return
    upto = max(logs)
    if upto in _snapshots(spark, target_dir):
        return
    folder = f"upto-{upto}-{uuid.uuid4().hex}"
    read_target(spark, target_dir).write.parquet(os.path.join(target_dir, SNAPSHOTS, folder))
    commit(spark, os.path.join(target_dir, SNAPSHOTS), upto, folder)

