"""Table profiling operators, independent of the retail schema.

Each takes a DataFrame (and its name) and returns a small report DataFrame.
Column statistics of one table are computed in one aggregation pass and
reshaped to one row per column with `inline`, so a wide table is scanned
once, not once per column. Reports of several tables are unions of such
per-table results.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from tillroll.functions.numeric import pct_half_up


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_column(df: DataFrame, table: str, stats: dict[str, callable],
                columns: Sequence[str] | None = None) -> DataFrame:
    """One aggregation pass over `df`, reshaped to one row per column.

    `stats` maps an output name to a function of the column name returning
    an aggregate expression.
    """
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        for name, fn in stats.items():
            aggs.append(fn(c).alias(f"{name}__{i}"))
    one_row = df.agg(*aggs)
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        *[F.col(f"{name}__{i}").alias(name) for name in stats])
               for i, c in enumerate(columns)]
    return one_row.select(F.inline(F.array(*structs)))


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count for each table."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items())


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of every table: Spark type, non-null and null counts, null percent, distinct values.

    All tables are unpivoted to (column number, value as text) rows and
    grouped once with a single distinct count, so the plan stays small
    however many and however wide the tables are, and the partial aggregate
    drops repeated values before the shuffle. Text renders the values of one
    type one to one, so distinct counts are exact. Names and types join the
    finished counts, one row per column.
    """
    columns = [(i, table, f.name, f.dataType.simpleString())
               for i, (table, f) in enumerate((t, f) for t, df in tables.items() for f in df.schema.fields)]
    numbers = {(table, name): i for i, table, name, _ in columns}
    cells = union_all(
        df.select(F.inline(F.array(*[F.struct(F.lit(numbers[table, c]).alias("_column"),
                                              F.col(c).cast("string").alias("value")) for c in df.columns])))
        for table, df in tables.items())
    counts = cells.groupBy("_column").agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("filled"),
                                          F.count_distinct("value").alias("distinct_values"))
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(columns, "_column int, table_name string, column_name string, data_type string")
    counted = names.join(counts, "_column", "left").fillna(0, ["rows", "filled", "distinct_values"])
    nulls = F.col("rows") - F.col("filled")
    return counted.select(
        "table_name", "column_name", "data_type", F.col("filled").alias("non_null_count"), nulls.alias("null_count"),
        F.coalesce(pct_half_up(nulls, "rows"), F.lit(0.0)).alias("null_pct"),
        F.col("distinct_values").alias("distinct_count"))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """`column_profiles` of a single table."""
    return column_profiles({table: df})


def null_counts(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: table_name, column_name, null_count, total (rows)."""
    stats = {"null_count": lambda c: F.count_if(F.col(c).isNull()),
             "total": lambda c: F.count(F.lit(1))}
    return _per_column(df, table, stats, columns)


def approx_column_profile(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row and NULL counts and a HyperLogLog++ estimate of distinct values."""
    stats = {"row_count": lambda c: F.count(F.lit(1)),
             "null_count": lambda c: F.count_if(F.col(c).isNull()),
             "approx_distinct": lambda c: F.approx_count_distinct(F.col(c), rsd)}
    return _per_column(df, table, stats)


def exact_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Rows, copies of identical rows beyond the first (NULL equals NULL), and their percent."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table).alias("table_name"), "total_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))
            .withColumn("duplicate_pct",
                        F.coalesce(pct_half_up("duplicate_rows", "total_rows"), F.lit(0.0))))


def key_uniqueness(df: DataFrame, table: str, key: str) -> DataFrame:
    """Total rows, distinct non-NULL keys, their difference and PASS or FAIL (a NULL key is a duplicate)."""
    return (df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_distinct(key).alias("unique_keys"))
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                    "total_rows", "unique_keys",
                    (F.col("total_rows") - F.col("unique_keys")).alias("duplicate_keys"))
            .withColumn("status", F.when(F.col("duplicate_keys") == 0, "PASS").otherwise("FAIL")))


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """table_name, pk_value, occurrences for non-NULL key values held by two or more rows."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("pk_value"),
                    "occurrences"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Number of non-NULL values held by two or more rows, and the rows holding them."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("repeated_values"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_with_repeated_value")))


def reference_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """total_rows, null_refs, valid_refs and orphan_refs of a reference from child to parent.

    The child is reduced to its distinct key values with their row counts
    before the join, so a key held by a large share of rows is folded by the
    partial aggregate; NULL keys never enter the join.
    """
    keys = (child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_column).alias("_k")).filter(F.col("_k").isNotNull()) \
        .distinct().withColumn("_found", F.lit(True))
    matched = keys.join(parents, "_k", "left")
    is_null, found = F.col("_k").isNull(), F.col("_found").isNotNull()
    zero = F.lit(0)
    return matched.agg(
        F.coalesce(F.sum("_n"), zero).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("_n"))), zero).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(found, F.col("_n"))), zero).cast("bigint").alias("valid_refs"),
        F.coalesce(F.sum(F.when(~is_null & ~found, F.col("_n"))), zero).cast("bigint")
        .alias("orphan_refs"))


def exact_medians(tables: Mapping[str, DataFrame], pieces: int = 1000) -> dict[tuple[str, str], float | None]:
    """The exact median of every column of the tables, by (table, column).

    The median is the mean of the two middle non-NULL values, as double; None
    without values. Each round counts the values in `pieces` equal parts of the
    range that still holds a column's middle, then narrows that range to the
    part around it, so a column of prices takes three or four rounds. A round
    reads each table once for all its columns, and only the counts of the
    parts are sent to the driver, whatever the number of rows or distinct values.
    """
    medians: dict[tuple[str, str], float | None] = {(t, c): None for t, df in tables.items() for c in df.columns}
    names = list(medians)
    # Per open column: bounds of the middle, values below them, and the positions of the two middle values.
    bounds: dict[int, tuple] = {i: (None, None, 0, None, None) for i in range(len(names))}
    while bounds:
        parts: dict[int, list] = {}
        for row in _count_parts(tables, names, bounds, pieces).collect():
            parts.setdefault(row.column, []).append(row)
        narrowed = {}
        for i, found in parts.items():
            _, _, below, lower, upper = bounds[i]
            if lower is None:
                n = sum(p.n for p in found)
                lower, upper = (n + 1) // 2, n // 2 + 1
            low = None
            for part in sorted(found, key=lambda p: p.part):
                if low is None and lower <= below + part.n:
                    if upper <= below + part.n and not part.one_value:
                        narrowed[i] = (part.low, part.high, below, lower, upper)
                        break
                    low = part.high
                if low is not None and upper <= below + part.n:
                    medians[names[i]] = (low + part.low) / 2
                    break
                below += part.n
        bounds = narrowed
    return medians


def _count_parts(tables: Mapping[str, DataFrame], names: Sequence[tuple[str, str]], bounds: Mapping[int, tuple],
                 pieces: int) -> DataFrame:
    """column, part, n, low, high, one_value: the values inside each column's bounds, counted by part of the range."""
    def part(i: int) -> F.Column:
        value = F.col(names[i][1]).cast(DoubleType())
        low, high = bounds[i][:2]
        if low is None:
            return F.struct(F.lit(i).alias("column"), F.when(value.isNotNull(), 0).alias("part"), value.alias("value"))
        # Halves keep the width finite; both ends get parts of their own, so every round sets values apart.
        share = F.try_divide(value / 2 - low / 2, F.lit(high / 2 - low / 2))
        inner = 1 + F.floor(F.coalesce(F.nanvl(share, F.lit(0.0)), F.lit(0.0)) * pieces).cast("int")
        number = F.when(value == low, 0).when(value == high, pieces + 2).otherwise(inner)
        return F.struct(F.lit(i).alias("column"), F.when(value.between(low, high), number).alias("part"),
                        value.alias("value"))

    stacked = [df.select(F.inline(F.array(*[part(i) for i in bounds if names[i][0] == table])))
               for table, df in tables.items() if any(names[i][0] == table for i in bounds)]
    return (union_all(stacked).filter(F.col("part").isNotNull()).groupBy("column", "part")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
            .withColumn("one_value", F.col("low") == F.col("high")))


def numeric_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of the tables over non-NULL values: min, max, mean, exact median, sample stddev, zeros."""
    medians = exact_medians(tables)

    def dbl(c: str) -> F.Column:
        return F.col(c).cast(DoubleType())

    def exact_mean(c: str) -> F.Column:
        # The exact sum divided once, so the mean is not an accumulation of rounded doubles.
        return (F.sum(F.col(c).cast(DecimalType(38, 4))).cast(DoubleType())
                / F.count(F.col(c)))

    def profile(table: str) -> DataFrame:
        stats = {"min_value": lambda c: F.min(dbl(c)), "max_value": lambda c: F.max(dbl(c)),
                 "mean_value": exact_mean,
                 "median_value": lambda c: F.first(F.lit(medians[table, c]).cast(DoubleType())),
                 "stddev_value": lambda c: F.stddev_samp(dbl(c)),
                 "zero_count": lambda c: F.count_if(F.col(c) == 0)}
        return _per_column(tables[table], table, stats)

    return union_all(profile(table) for table in tables)


def approx_quantiles(df: DataFrame, table: str, columns: Sequence[str],
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Per column: approximate quantiles (Greenwald-Khanna sketch) as doubles.

    A returned value's rank lies within n / accuracy of the exact rank.
    """
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    stats = {"q": lambda c: F.percentile_approx(F.col(c).cast(DoubleType()), list(probabilities),
                                                accuracy)}
    out = _per_column(df, table, stats, columns)
    return out.select("table_name", "column_name",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def value_counts(df: DataFrame, table: str, columns: Sequence[str], scale: int = 1) -> DataFrame:
    """Per column and non-NULL value as stored: rows holding it and percent of all rows.

    The columns are unpivoted, so the table is read once; NULLs count in the
    denominator and are then left out.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("s")).select("s.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    # Every row holds one value per column, so a column's total is the table's row count.
    totals = df.agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.join(totals.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                                   F.col("_rows").alias("_rows"))
                                                          for c in columns])).alias("t"))
                        .select("t.*"), "column_name")
            .withColumn("value_pct", pct_half_up("value_count", "_rows", scale=scale))
            .filter(F.col("value").isNotNull())
            .select(F.lit(table).alias("table_name"), "column_name", "value", "value_count",
                    "value_pct"))


def date_ranges(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per date column: earliest, latest and span in days over non-NULL values."""
    stats = {"earliest": lambda c: F.min(c), "latest": lambda c: F.max(c)}
    return (_per_column(df, table, stats, columns)
            .withColumn("span_days", F.datediff("latest", "earliest").cast("int")))
