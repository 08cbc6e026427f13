"""Small retail tables built row by row for hand-computed tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.contract import RAW_SCHEMAS, TABLE_NAMES
from tillroll.tables import RetailTables

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str | int | float | None) -> Decimal | None:
    return None if text is None else Decimal(str(text))


def _row(table: str, values: dict) -> tuple:
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    unknown = set(values) - set(names)
    if unknown:
        raise KeyError(f"{table} has no columns {unknown}")
    defaults = {"extracted_at": TS}
    return tuple(values.get(n, defaults.get(n)) for n in names)


def build(spark, **tables: list[dict]) -> RetailTables:
    """RetailTables with the given rows (dicts of column values); other tables are empty."""
    frames = {}
    for name in TABLE_NAMES:
        rows = [_row(name, r) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, RAW_SCHEMAS[name])
    return RetailTables(**frames)


def order(order_id, status="Completed", date="2024-01-15", customer="C1", channel="Online",
          discount=None, **extra) -> dict:
    row = {"order_id": order_id, "customer_id": customer, "order_date": d(date) if date else None,
           "channel": channel, "payment_method": "Credit Card", "order_status": status,
           "shipping_cost": m(0), "discount_amount": m(discount)}
    row.update(extra)
    return row


def line(item_id, order_id, total, product="P1", quantity=1, price=None, **extra) -> dict:
    row = {"order_item_id": item_id, "order_id": order_id, "product_id": product,
           "quantity": quantity, "unit_price": m(price if price is not None else total),
           "line_discount": m(0), "line_total": m(total)}
    row.update(extra)
    return row
