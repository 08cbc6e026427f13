"""Commit records for batch outputs, so a replayed batch never applies twice.

A batch writes its data to a fresh folder, then records (batch_id, folder)
under `<output>/_commits/`. Readers trust only recorded folders; a batch found
already recorded is skipped. Records are tiny JSON tables written through
Spark, so they work on any file system the cluster uses.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


SCHEMA = "batch_id bigint, folder string"


def start_log(spark: SparkSession, output_dir: str) -> None:
    """Create an empty commit log under `output_dir` unless one exists."""
    (spark.createDataFrame([], SCHEMA).coalesce(1).write.mode("ignore")
     .json(os.path.join(output_dir, COMMITS, "b-start")))


def commit(spark: SparkSession, output_dir: str, batch_id: int, folder: str) -> None:
    record = spark.createDataFrame([(int(batch_id), folder)], SCHEMA)
    # A stop during an earlier attempt may have left this batch's own record half-written.
    record.coalesce(1).write.mode("overwrite").json(os.path.join(output_dir, COMMITS, f"b-{batch_id}"))


def _records(spark: SparkSession, output_dir: str):
    try:
        return (spark.read.schema(SCHEMA)
                .json(os.path.join(output_dir, COMMITS, "*")).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing was ever committed here


def committed_batches(spark: SparkSession, output_dir: str) -> dict[int, str]:
    """batch_id -> folder of every recorded batch (one small row per batch)."""
    found: dict[int, str] = {}
    for row in _records(spark, output_dir):
        found.setdefault(row["batch_id"], row["folder"])
    return found


def latest_committed(spark: SparkSession, output_dir: str) -> str | None:
    found = committed_batches(spark, output_dir)
    return found[max(found)] if found else None
