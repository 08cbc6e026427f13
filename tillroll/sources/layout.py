"""Table layouts for fast access by date and key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, date_col: str = "order_date",
                      sort_col: str = "order_id", files: int | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Write `df` in folders by year and month of `date_col`, rows ascending by `sort_col` in each file.

    Rows are range-partitioned on (year, month, sort key) before writing: a
    busy month is split over several tasks and files instead of landing on
    one, and every file holds a sorted, non-overlapping key range, so Parquet
    statistics let readers skip files by key as well as folders by date. NULL
    dates go to the null partition. Returns the table read back.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = (df.withColumn("order_year", F.year(date_col).cast("int"))
             .withColumn("order_month", F.month(date_col).cast("int")))
    ordered = (keyed.repartitionByRange(n, "order_year", "order_month", sort_col)
               .sortWithinPartitions("order_year", "order_month", sort_col))
    ordered.write.mode(mode).partitionBy("order_year", "order_month").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*df.columns, F.col("order_year").cast("int"),
                       F.col("order_month").cast("int"))
