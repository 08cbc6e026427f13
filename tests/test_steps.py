"""Standalone cleaning steps on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.contract import CLEAN_SCHEMAS
from tillroll.operators import steps


def test_coerce_types_turns_bad_values_into_null(spark):
    raw = spark.createDataFrame(
        [("I1", "O1", "P1", "2", "10.50", "0", "21.00"),
         ("I2", "O1", "P1", "2.0", "x", "", "1"),
         ("I3", "O1", "P1", "2.5", "1e3", None, "-1")],
        "order_item_id string, order_id string, product_id string, quantity string, "
        "unit_price string, line_discount string, line_total string")
    typed = steps.coerce_types(raw, CLEAN_SCHEMAS["order_items"]).orderBy("order_item_id").collect()
    assert [r.quantity for r in typed] == [2, 2, None]
    assert typed[0].unit_price == Decimal("10.50") and typed[1].unit_price is None
    dates = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("2024",), (None,)], "d string")
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "d", "type": "date", "nullable": True, "metadata": {}}]})
    assert [r.d for r in steps.coerce_types(dates, schema).collect()] == \
        [dt.date(2024, 2, 29), None, None, None]


def test_domain_filter_and_defaults(spark):
    df = spark.createDataFrame([(" online ", None, None), ("Phone", "Amazon", None),
                                ("In-Store", " EBAY", Decimal("-3.00"))],
                               "channel string, marketplace string, shipping decimal(6,2)")
    kept = steps.filter_domains(df, {"channel": ["Online", "In-Store"],
                                     "marketplace": ["Amazon", "eBay"]}, nullable=["marketplace"])
    rows = sorted(map(tuple, kept.select("channel", "marketplace").collect()))
    assert rows == [("In-Store", "eBay"), ("Online", None)]
    filled = steps.clip_lower(steps.fill_defaults(df, {"shipping": 0}), ["shipping"])
    assert sorted(r.shipping for r in filled.collect()) == [Decimal("0.00")] * 3


def test_orphans_and_backfill(spark):
    lines = spark.createDataFrame([("I1", "P1", None), ("I2", "P9", Decimal("5.00")),
                                   ("I3", None, Decimal("1.00"))],
                                  "order_item_id string, product_id string, unit_price decimal(10,2)")
    catalog = spark.createDataFrame([("P1", Decimal("7.00"))], "product_id string, unit_price decimal(10,2)")
    assert [r.order_item_id for r in steps.drop_orphans(lines, catalog, "product_id").collect()] == ["I1"]
    cleared = {r.order_item_id: r.product_id for r in steps.nullify_orphans(lines, catalog, "product_id").collect()}
    assert cleared == {"I1": "P1", "I2": None, "I3": None}
    filled = {r.order_item_id: r.unit_price
              for r in steps.backfill_from_lookup(lines, catalog, "product_id", "unit_price").collect()}
    assert filled == {"I1": Decimal("7.00"), "I2": Decimal("5.00"), "I3": Decimal("1.00")}


def test_keep_first_and_recompute_total(spark):
    df = spark.createDataFrame([("a", 3, "r3"), ("a", 1, "r1"), (None, 2, "r2"), (None, 4, "r4")],
                               "email string, pos int, rid string")
    kept = steps.dedup_business_key(df, "email", [F.col("pos")], "rid")
    assert sorted(r.rid for r in kept.collect()) == ["r1", "r2", "r4"]
    lines = spark.createDataFrame([(Decimal("10.00"), 2, Decimal("25.00"), Decimal("99.00"))],
                                  "unit_price decimal(10,2), quantity int, line_discount decimal(10,2), "
                                  "line_total decimal(10,2)")
    assert steps.recompute_line_total(lines).first().line_total == Decimal("0.00")
