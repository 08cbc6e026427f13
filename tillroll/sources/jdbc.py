"""Appending a table to an external relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               batch_size: int = 5000) -> DataFrame:
    """Append every row of `df` to `table` at `url`, inserting in batches; returns table_name, rows_written.

    The target must exist; nothing already in it is removed. Credentials and
    the driver class come from the caller in `properties` (user, password,
    driver). Each task writes its partition over its own connection, so the
    load is spread over the cluster; size the partitions to what the database
    accepts in parallel.
    """
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("append")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))
    spark = df.sparkSession
    return spark.createDataFrame([(table, int(seen.get["rows"]))],
                                 "table_name string, rows_written bigint")
