"""Spark session settings and the shared work folder.

The settings favour large batch jobs: adaptive execution re-plans joins and
partition counts from measured shuffle sizes, skewed partitions are split,
and timestamps are interpreted in UTC so calendar days do not depend on the
machine that runs the job.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings applied by build_session; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Where `materialize` wrote each table that is still in use, or the tables that it is made of.
_written: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's `spark.checkpoint.dir`. Only a local-mode session,
    where the machine's own disk is the shared disk, may fall back to a fresh
    temporary folder; on a cluster an unset checkpoint folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every "
                "executor can reach")
        current = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work folder for one run's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once and keeps the columnar layout, so later readers prune columns
    and push filters into the scan. Lost executors recompute nothing before it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression="zstd")
    table = spark.read.parquet(path)
    _written[table] = [path]
    return table


def hand_over(table: DataFrame, *sources: DataFrame) -> DataFrame:
    """`table`, with which `release` from now on deletes what `materialize` wrote for its sources."""
    _written[table] = [path for source in sources for path in _written.pop(source, [])]
    return table


def release(*tables: DataFrame) -> None:
    """Delete what `materialize` wrote for these tables; other tables are left alone.

    Call it once every result that reads them has been written itself.
    """
    for table in tables:
        for path in _written.pop(table, []):
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and broadcasts of finished jobs now.

    Spark deletes them when the driver's garbage collector finds them unused, which in a
    large heap may take half an hour; a job of many steps would fill the executors' disks.
    Python's collector goes first, as its unused tables still hold on to those in the driver.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
