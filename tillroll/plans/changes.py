"""A log of what cleaning did: every row removed and every value changed, so that each can be traced.

The log is complete: dropping the removed rows of a raw table and applying the changes gives the cleaned table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.contract import CLEAN_SCHEMAS, TABLE_NAMES
from tillroll.operators.profiling import union_all
from tillroll.operators.skew import gather
from tillroll.plans.cleaners import CLEAN_NAMES, CLEANED_TABLES_CTE
from tillroll.tables import RetailTables


def table_changes(raw: DataFrame, clean: DataFrame, table: str) -> DataFrame:
    """The differences between a raw table and its cleaned version, rows matched on the first column.

    Raw rows repeated in full, apart from columns the cleaned table lacks, count once. Values are compared in the
    cleaned table's types, NULL equal only to NULL, and written as text.
    """
    key, *columns = [f.name for f in CLEAN_SCHEMAS[table].fields]
    types = {f.name: f.dataType for f in CLEAN_SCHEMAS[table].fields}
    before = raw.select(*[F.col(c).cast(types[c]).alias(c) for c in (key, *columns)])
    # Copies share their key, so one shuffle by key serves both the comparison of copies and the join.
    before = gather(before, key, raw.count()).distinct()
    after = clean.select(F.col(key), F.struct(*columns).alias("_clean"))

    def entry(change: str, column: F.Column, old: F.Column, new: F.Column) -> F.Column:
        return F.struct(F.lit(change).alias("change"), column.cast("string").alias("column_name"),
                        old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    none = F.lit(None)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_clean.{c}")), entry("changed", F.lit(c), F.col(c), F.col(f"_clean.{c}")))
        for c in columns]))
    entries = F.when(F.col("_clean").isNull(), F.array(entry("removed", none, none, none))).otherwise(changed)
    return before.join(after, key, "left").select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.inline(entries))


def cleaning_change_log(raw: RetailTables, clean: RetailTables, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the changes of all seven tables to `out_dir` as one table, and return it."""
    path = os.path.join(out_dir, "cleaning_change_log")
    union_all(table_changes(raw.table(t), clean.table(t), t) for t in TABLE_NAMES).write.mode(mode).parquet(path)
    return raw.table(TABLE_NAMES[0]).sparkSession.read.parquet(path)


def _table_changes_sql(table: str) -> str:
    key, *columns = [f.name for f in CLEAN_SCHEMAS[table].fields]
    raw = f"(SELECT DISTINCT {', '.join([key, *columns])} FROM {table})"
    changed = "\n".join(
        f"UNION ALL SELECT '{table}', r.{key}, 'changed', '{c}', CAST(r.{c} AS VARCHAR), CAST(c.{c} AS VARCHAR) "
        f"FROM {raw} r JOIN {CLEAN_NAMES[table]} c ON c.{key} = r.{key} WHERE r.{c} IS DISTINCT FROM c.{c}" for c in columns)
    return (f"SELECT '{table}' AS table_name, r.{key} AS row_key, 'removed' AS change, NULL AS column_name, "
            f"NULL AS old_value, NULL AS new_value FROM {raw} r "
            f"WHERE NOT EXISTS (SELECT 1 FROM {CLEAN_NAMES[table]} c WHERE c.{key} = r.{key})\n{changed}")


CLEANING_CHANGE_LOG_SQL = f"WITH {CLEANED_TABLES_CTE}\n" + "\nUNION ALL\n".join(map(_table_changes_sql, TABLE_NAMES))
