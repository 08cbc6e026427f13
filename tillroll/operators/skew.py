"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. `salted_join` first
finds the keys holding more than `min_share` of the large side's rows (at most
1 / min_share of them, so the list is small by construction), then gives each
row of such a key one of `salts` salt values and copies the matching rows of
the small side once per salt. The hot key is then joined by `salts` tasks,
every other key as before, and the large side is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def gather(df: DataFrame, key: str, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """`df` with all rows of a `key` in one partition, and about `rows_per_task` rows in each partition of a large table.

    Spark merges small partitions by their compressed size. Rows that compress well would fill a task's memory,
    so a large table gets a number of partitions that follows its `rows`, which Spark keeps.
    """
    spark = df.sparkSession
    if rows <= rows_per_task * spark.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task)), key)


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Non-NULL key values held by more than `min_share` of the non-NULL keys (at most 1 / min_share).

    One job: the largest key counts are taken in order, and the total is
    observed on the same pass over the counts.
    """
    seen = Observation()
    counts = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .observe(seen, F.coalesce(F.sum("_n"), F.lit(0)).alias("total")))
    limit = int(1 / min_share)
    top = counts.orderBy(F.desc("_n")).limit(limit).collect()
    total = seen.get["total"]
    return [r[key] for r in top if r["_n"] > min_share * total]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                salts: int = 32, min_share: float = 0.01, spread_by: str | None = None,
                hot: list | None = None) -> DataFrame:
    """`big.join(small, key, how)` with the hot keys of `big` spread over `salts` tasks.

    `how` is 'inner', 'left' or 'left_semi'. The salt of a hot row is a hash
    of `spread_by` (by default every column), so it repeats on recomputation.
    `hot` passes hot keys found earlier, for joins repeated on the same keys.
    """
    if hot is None:
        hot = hot_keys(big, key, min_share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    spread = [F.col(spread_by)] if spread_by else [F.col(c) for c in big.columns]
    salted_big = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*spread), F.lit(salts)))
                                .otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(copies))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
