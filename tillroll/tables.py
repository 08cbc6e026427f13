"""The seven-table retail model as one bundle of DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillroll.contract import TABLE_NAMES


class RetailTables:
    """Customers, products, stores and reps (dimensions); orders, lines and returns (facts).

    Tables read from storage are opened on first use, so a report touching two
    tables reads two footers, not seven.
    """

    def __init__(self, customers: DataFrame | None = None, products: DataFrame | None = None,
                 stores: DataFrame | None = None, sales_reps: DataFrame | None = None,
                 order_headers: DataFrame | None = None, order_items: DataFrame | None = None,
                 returns: DataFrame | None = None,
                 loaders: dict[str, Callable[[], DataFrame]] | None = None):
        given = {"customers": customers, "products": products, "stores": stores,
                 "sales_reps": sales_reps, "order_headers": order_headers,
                 "order_items": order_items, "returns": returns}
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loaders = dict(loaders or {})
        missing = [n for n in TABLE_NAMES if n not in self._frames and n not in self._loaders]
        if missing:
            raise ValueError(f"tables missing: {missing}")

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, fmt: str = "parquet") -> "RetailTables":
        """Tables at `<base_dir>/<table>.<fmt>`; each is opened when first used."""
        def loader(name: str) -> Callable[[], DataFrame]:
            return lambda: spark.read.format(fmt).load(os.path.join(base_dir, f"{name}.{fmt}"))
        return cls(loaders={name: loader(name) for name in TABLE_NAMES})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        for name in TABLE_NAMES:
            yield name, self.table(name)

    def with_tables(self, **changes: DataFrame) -> "RetailTables":
        out = RetailTables(loaders=self._loaders, **{**self._frames, **changes}) \
            if self._loaders else RetailTables(**{**self._frames, **changes})
        return out

    def register_views(self, prefix: str = "") -> None:
        """Expose every table to spark.sql under its name (with an optional prefix)."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)

    customers = property(lambda self: self.table("customers"))
    products = property(lambda self: self.table("products"))
    stores = property(lambda self: self.table("stores"))
    sales_reps = property(lambda self: self.table("sales_reps"))
    order_headers = property(lambda self: self.table("order_headers"))
    order_items = property(lambda self: self.table("order_items"))
    returns = property(lambda self: self.table("returns"))


def load_tables(spark: SparkSession, base_dir: str) -> RetailTables:
    return RetailTables.load(spark, base_dir)
