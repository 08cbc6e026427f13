"""Ranks and running totals over a whole table, in one global order.

A window without a partition sorts every row in a single task. `global_rank` instead
range-partitions the rows on the ordering (ties broken by a unique column, so a large group
of equal values can still be split) and writes them once. Windows then rank and sum inside
each range, and per-range offsets shift the results. The offsets come from one summary row
per range, so what reaches the driver and what is broadcast is bounded by the number of
ranges, not by the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, LongType

from tillroll.session import materialize


def global_rank(df: DataFrame, value: str, tie: str, rank_col: str,
                running_col: str | None = None, total_col: str | None = None,
                ranges: int | None = None, weight: str | None = None) -> DataFrame:
    """Add `rank_col` (rank by `value` descending, with gaps) and optional totals.

    `running_col` sums `weight` (by default `value` itself) in the order
    (value descending, tie ascending) up to and including the row;
    `total_col` holds the sum over all rows. NULL values sort last and tie
    with each other; a NULL weight adds nothing. `tie` must be unique.
    Without `ranges`, Spark chooses their number from the size of the data.
    """
    weight = weight or value
    by_value = F.col(value).desc_nulls_last()
    order = [by_value, F.col(tie).asc_nulls_last()]
    split = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    # Range bounds rest on a sample. Every later step, also one repeated after a lost executor, reads this one split.
    ranged = materialize(split.withColumn("_range", F.spark_partition_id()), "ranked")

    weight_type = df.schema[weight].dataType
    if isinstance(weight_type, DecimalType):
        sum_type, before = DecimalType(38, weight_type.scale), Decimal(0)
    elif isinstance(weight_type, IntegralType):
        sum_type, before = LongType(), 0
    else:
        sum_type, before = weight_type, 0.0

    offsets, rows_before = [], 0
    last_value, last_start = None, 0  # the value that ended the previous range, and the rows before its first copy
    for r in _range_ends(ranged, value, weight):
        tied = rows_before > 0 and r.first.value == last_value
        first_start = last_start if tied else rows_before
        offsets.append((r["_range"], rows_before, before, first_start))
        last_start = first_start if r.last.value == r.first.value else rows_before + r.rows - r.last.n
        last_value = r.last.value
        rows_before += r.rows
        before += r.weight or 0

    offsets = df.sparkSession.createDataFrame(
        offsets, f"_range int, _rows_before long, _before {sum_type.simpleString()}, _first_start long")
    within = Window.partitionBy("_range")
    added = {"_rank": F.rank().over(within.orderBy(by_value))}
    if running_col:
        running = F.sum(weight).over(within.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        added["_running"] = F.coalesce(running.cast(sum_type), F.lit(0).cast(sum_type))
    # The first value of a range may have copies in earlier ranges, where its rank begins.
    start = F.when(F.col("_rank") == 1, F.col("_first_start")).otherwise(F.col("_rows_before"))
    out = {rank_col: (start + F.col("_rank")).cast("int")}
    if running_col:
        out[running_col] = (F.col("_before") + F.col("_running")).cast(sum_type)
    if total_col:
        out[total_col] = F.lit(before).cast(sum_type)
    return (ranged.withColumns(added).join(F.broadcast(offsets), "_range")
            .select(*[F.col(c) for c in df.columns if c not in out], *[c.alias(n) for n, c in out.items()]))


def _range_ends(ranged: DataFrame, value: str, weight: str) -> list:
    """Per range, in order: rows, their weight, and the first and last value with their number of copies."""
    copies = ranged.groupBy("_range", F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"))
    ends = F.struct("value", "n")  # NULL is the smallest value, so it comes last
    return (copies.groupBy("_range").agg(F.sum("n").alias("rows"), F.sum("weight").alias("weight"),
                                         F.max(ends).alias("first"), F.min(ends).alias("last"))
            .orderBy("_range").collect())
