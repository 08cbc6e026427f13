"""Adding computed columns to a table through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.words import slices

#: Bytes of text that one step of a Python worker holds at a time.
STEP_BYTES = 1 << 18


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or the first of name_1, name_2, ... that is no column of the table."""
    taken = {c.lower() for c in df.columns}
    names = [name, *(f"{name}_{i}" for i in range(1, len(taken) + 2))]
    return next(n for n in names if n.lower() not in taken)


def replace_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """The table without the columns that an operator is about to write."""
    lowered = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered])


def add_columns(df: DataFrame, text: str, schema: T.StructType,
                compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add the columns of `schema`, computed from a text or binary column.

    `compute` gets about STEP_BYTES of values at a time, so memory stays bounded whatever
    the batch; columns that already have one of the names are replaced.
    """
    kept = replace_columns(df, schema.names)
    if text in kept.columns:
        fed, at = kept, kept.columns.index(text)
    else:
        own = [F.col(f"`{c}`") for c in kept.columns]
        fed, at = df.select(*own, F.col(f"`{text}`").alias(free_name(df, "_source"))), len(own)
    width = len(kept.columns)
    out = T.StructType([*kept.schema.fields, *schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = None
            for part in slices(batch, at, STEP_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:width], *compute(part.column(at))], names=out.names)
            # Python workers live on between tasks: hold no batch while the next one is read, and keep no free memory.
            del batch, part
            pa.default_memory_pool().release_unused()

    return fed.mapInArrow(run, out)
