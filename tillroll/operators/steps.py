"""Cleaning steps as standalone table operators: each takes a DataFrame and returns one.

These are the building blocks for cleaning any table outside the retail
cleaners (which apply the same rules but mark rows instead of removing them,
for auditing; see `tillroll.operators.cleaning`). Every step is a built-in
Spark expression, a filter, an aggregate or a join; none collects data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, ShortType, StringType,
                               StructType, TimestampType)

from tillroll.functions.text import (canonical, standardize, strip_edges, valid_email_or_null,
                                     valid_phone_or_null)
from tillroll.operators.cleaning import first_per_key, has_parent
from tillroll.operators.cleaning import impute_by_group_ratio as _impute
from tillroll.operators.cleaning import lookup
from tillroll.operators.cleaning import nullify_orphans as _nullify_orphans
from tillroll.operators.skew import salted_join


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row of each set of identical rows (NULL equals NULL)."""
    return df.dropDuplicates()


def dedup_business_key(df: DataFrame, key: str, order_by: Sequence[Column], row_id: str) -> DataFrame:
    """Keep the first row per non-NULL `key` by `order_by` then `row_id`; NULL keys all stay.

    NULLs in `order_by` come last, so a row with a date beats one without.
    """
    nulls_last = [part for column in order_by for part in (column.isNull(), column)]
    return first_per_key(df, key, nulls_last, row_id).filter(F.col("_first")).drop("_first")


def dedup_keep_first(df: DataFrame, key: str, ordinal: str) -> DataFrame:
    """Keep the row with the smallest `ordinal` (its position in the source) per `key`."""
    return dedup_business_key(df, key, [], ordinal)


def coerce_types(df: DataFrame, schema: StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Convert text columns to the schema's types; a value that does not parse becomes NULL.

    Whole-number columns are parsed through a decimal so that '2.0' and '2'
    agree and a fraction such as '2.5' counts as bad; dates must match
    `date_format`.
    """
    out = []
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        c, t = F.col(field.name), field.dataType
        if isinstance(t, StringType):
            value = c
        elif isinstance(t, DateType):
            value = F.when(c.isNotNull(), F.try_to_timestamp(c, F.lit(date_format))).cast(DateType())
        elif isinstance(t, TimestampType):
            value = F.try_to_timestamp(c)
        elif isinstance(t, (IntegerType, ShortType, LongType)):
            as_dec = c.try_cast(DecimalType(38, 6))
            value = F.when(as_dec == F.floor(as_dec), as_dec).try_cast(t)
        else:
            value = c.try_cast(t)
        out.append(value.alias(field.name))
    return df.select(*out)


def standardize_text(df: DataFrame, columns: Iterable[str], case: str = "title") -> DataFrame:
    """Collapse white space, trim and apply title, upper or lower case to `columns`; NULL stays."""
    return df.withColumns({c: standardize(c, case) for c in columns})


def trim_and_fold(df: DataFrame, cases: Mapping[str, str]) -> DataFrame:
    """Strip edge white space, then lower- or upper-case each column (`cases[column]`)."""
    fold = {"lower": F.lower, "upper": F.upper}
    return df.withColumns({c: fold[k](strip_edges(c)) for c, k in cases.items()})


def nullify_invalid_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """Clear values not shaped local@domain.suffix; the row stays."""
    return df.withColumn(column, valid_email_or_null(column))


def nullify_invalid_phones(df: DataFrame, column: str = "phone") -> DataFrame:
    """Clear values not exactly +1-ddd-ddd-dddd; the row stays."""
    return df.withColumn(column, valid_phone_or_null(column))


def filter_domains(df: DataFrame, domains: Mapping[str, Sequence[str]],
                   nullable: Iterable[str] = ()) -> DataFrame:
    """Keep rows whose columns are in their domains (ignoring case and edge space), in domain spelling.

    NULL fails, except in the `nullable` columns.
    """
    allowed_null = [c for c in nullable if c in domains]
    out = df.withColumns({f"_null_{c}": F.col(c).isNull() for c in allowed_null})
    out = out.withColumns({c: canonical(c, values) for c, values in domains.items()})
    keep = F.lit(True)
    for c in domains:
        ok = F.col(c).isNotNull()
        if c in allowed_null:
            ok = ok | F.col(f"_null_{c}")
        keep = keep & ok
    return out.filter(keep).drop(*[f"_null_{c}" for c in allowed_null])


def drop_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of `columns`."""
    return df.dropna(subset=list(columns))


def filter_ranges(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Keep rows meeting every rule; a rule that is NULL fails."""
    keep = F.lit(True)
    for rule in rules:
        keep = keep & F.coalesce(rule, F.lit(False))
    return df.filter(keep)


def filter_valid_dates(df: DataFrame, column: str, as_of: dt.date) -> DataFrame:
    """Drop rows with no date or a date after `as_of` (the day itself stays)."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) <= F.lit(as_of)))


def impute_by_group_ratio(df: DataFrame, target: str, base: str, group: str,
                          default: float = 0.5) -> DataFrame:
    """Fill a NULL `target` with `base` x the group's median target/base ratio (`default` if none)."""
    return _impute(df, target, base, group, default).drop("_changed_imputed")


def backfill_from_lookup(df: DataFrame, lookup_table: DataFrame, key: str, column: str) -> DataFrame:
    """Fill a NULL `column` from the key-unique `lookup_table`'s column of the same name."""
    joined = lookup(df, lookup_table, key, {column: "_lookup_value"})
    return (joined.withColumn(column, F.coalesce(F.col(column), F.col("_lookup_value")))
            .drop("_lookup_value"))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def apply_conditional_values(df: DataFrame, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """For each (column, condition, value): set the column to value where the condition holds."""
    out = df
    for column, condition, value in rules:
        out = out.withColumn(column, F.when(F.coalesce(condition, F.lit(False)), value)
                             .otherwise(F.col(column)).cast(df.schema[column].dataType))
    return out


def clip_lower(df: DataFrame, columns: Iterable[str], bound: int = 0) -> DataFrame:
    """Raise values below `bound` to it; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c) < bound, F.lit(bound)).otherwise(F.col(c))
                           .cast(df.schema[c].dataType) for c in columns})


def drop_orphans(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Keep rows whose `key` exists in the parent; NULL keys go.

    A key held by more than 1% of the rows is spread over several tasks (`operators.skew`).
    """
    parents = parent.select(F.col(parent_key or key).alias(key)).distinct()
    return salted_join(df, parents, key, "left_semi")


def nullify_orphans(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Keep every row but clear a `key` that has no parent row; hot keys are spread as in `drop_orphans`."""
    return _nullify_orphans(df, key, parent, parent_key or key, "orphan", salt_hot=True).drop("_changed_orphan")


def recompute_line_total(df: DataFrame, price: str = "unit_price", quantity: str = "quantity",
                         discount: str = "line_discount", total: str = "line_total") -> DataFrame:
    """line_total = max(0, round(price x quantity - discount, 2)) in decimal arithmetic."""
    value = F.round(F.col(price) * F.col(quantity) - F.col(discount), 2)
    return df.withColumn(total, F.when(value < 0, F.lit(0)).otherwise(value)
                         .cast(df.schema[total].dataType))


def mark_parents(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean `flag`: the row's key exists in the parent (NULL keys never do)."""
    return has_parent(df, key, parent, key, flag, salt_hot=True)
