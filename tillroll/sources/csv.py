"""CSV exports: raw files read as text, cleaned files written and read back with types.

Raw files are read with an explicit all-text schema taken from the header, so
nothing is inferred and no value is altered before cleaning. Cleaned exports
are folders of CSV parts (one header per part), never coalesced to one file,
so writing scales with the cluster, and cut to a bounded number of rows, so reading does too.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.contract import RAW_SCHEMAS

# Shared by writing and reading: values keep their edge spaces (Spark's writer trims them by
# default), and quoted values may span lines.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

#: Most rows of one CSV part. Quoted values may span lines, so a part can't be split on reading: one task reads it whole.
ROWS_PER_FILE = 500_000


# Spark writes an empty string as "" and NULL as an empty field; on reading, the quoted
# empty comes back as this marker first, so it can be told apart from NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def _restore_empty_strings(df: DataFrame) -> DataFrame:
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c))
                           for c in text})


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a CSV folder, read as text (no inference)."""
    first = (spark.read.options(header="false", inferSchema="false", sep=",", quote='"',
                                escape='"', multiLine="true").csv(path).limit(1).collect())
    if not first:
        raise ValueError(f"no header in {path}")
    return [str(v) for v in first[0]]


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a raw CSV folder with every column as text; empty fields become NULL.

    The schema is declared, not inferred: all columns are strings, named by
    `columns` or by the header line. Leading and trailing spaces inside
    values are kept.
    """
    names = columns or header_columns(spark, path)
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return _restore_empty_strings(
        spark.read.schema(schema)
        .options(header="true", sep=",", quote='"', escape='"', enforceSchema="false",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                 multiLine="true", mode="FAILFAST", emptyValue=_EMPTY_MARK)
        .csv(path))


def read_clean_csv(spark: SparkSession, path: str, table: str,
                   schema: StructType | None = None) -> DataFrame:
    """Read a cleaned CSV folder with the table's declared types; a malformed value fails the job."""
    declared = schema or RAW_SCHEMAS[table]
    return _restore_empty_strings(
        spark.read.schema(declared)
        .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="false", emptyValue=_EMPTY_MARK)
        .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write `df` as a CSV folder with a header per part; returns the rows written.

    The count is observed while writing, so the data is read once.
    """
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return int(seen.get["rows"])


def write_clean_csv(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str,
                    mode: str = "errorifexists") -> DataFrame:
    """Write each table to `<out_dir>/<table>_clean` as CSV; returns table_name, rows_written.

    By default an existing export is an error; `mode="overwrite"` replaces it.
    """
    rows = [(name, write_csv(df, os.path.join(out_dir, f"{name}_clean"), mode))
            for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
