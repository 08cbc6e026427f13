"""Defect injection for testing quality rules on any table.

Rows are chosen by a hash of (seed, purpose, key), not by sampling, so the
choice repeats exactly, does not depend on partitioning or row order, and
needs no shuffle; the chosen fraction converges to the rate as the table grows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def hash_fraction(seed: int, purpose: str, key: str) -> Column:
    """A number in [0, 1) fixed by seed, purpose and the row's key."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), F.col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def chosen(seed: int, purpose: str, key: str, rate: float) -> Column:
    return hash_fraction(seed, purpose, key) < F.lit(rate)


def inject_nulls(df: DataFrame, key: str, rates: Mapping[str, float], seed: int) -> DataFrame:
    """Clear each named column on a `rates[column]` fraction of rows, chosen per column."""
    out = df
    for column, rate in rates.items():
        out = out.withColumn(column, F.when(~chosen(seed, f"null:{column}", key, rate),
                                            F.col(column)))
    return out.select(*df.columns)


def inject_duplicates(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Every row once, plus one exact copy of a `rate` fraction of rows, like a double load."""
    return df.unionByName(df.filter(chosen(seed, "duplicate", key, rate)))


def inject_reregistrations(df: DataFrame, key: str, date_col: str, rate: float, seed: int,
                           days_later: int = 30, suffix: str = "-R",
                           max_rounds: int = 100) -> DataFrame:
    """Every row, plus for a `rate` fraction a copy under a new key, `days_later` days later.

    A new key is the old one followed by `suffix`, repeated until it clashes
    with no existing key and no other new key; a clash is checked by a join,
    and rare, so the loop normally ends after one round.
    """
    copies = (df.filter(chosen(seed, "reregistration", key, rate))
              .withColumn("_new_key", F.concat(F.col(key), F.lit(suffix))))
    existing = df.select(F.col(key).alias("_new_key")).distinct()
    for _ in range(max_rounds):
        taken = existing.unionByName(
            copies.groupBy("_new_key").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select("_new_key")).distinct().withColumn("_clash", F.lit(True))
        marked = copies.join(taken, "_new_key", "left")
        if marked.filter(F.col("_clash").isNotNull()).isEmpty():
            break
        copies = marked.withColumn("_new_key", F.when(F.col("_clash").isNotNull(),
                                                      F.concat("_new_key", F.lit(suffix)))
                                   .otherwise(F.col("_new_key"))).drop("_clash")
    else:
        raise RuntimeError("could not find unclashing keys")
    new_rows = (copies.withColumn(key, F.col("_new_key"))
                .withColumn(date_col, F.date_add(F.col(date_col), days_later))
                .select(*df.columns))
    return df.unionByName(new_rows)
