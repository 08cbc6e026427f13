"""The stored daily sales summary: hand-computed days, and every way of cutting the same rows into loads."""

from __future__ import annotations

import random

from tests.tables import build, d, line, m, order
from tillroll.plans.daily_sales import daily_sales, refresh_daily_sales

# Made-up rows: a repeated order, one without lines, one cancelled with a refund, one undated, missing amounts.
ORDERS = [order("A", discount=1), order("A", discount=1), order("B", status="Shipped", channel=None),
          order("C", status="Cancelled", date="2024-01-16"), order("D", date=None), order("E", status="Returned"),
          order("F", date="2024-01-16", discount="0.50")]
LINES = [line("1", "A", 10, quantity=2), line("2", "A", None, quantity=None, price=1), line("3", "C", 7),
         line("4", "D", 9), line("5", "F", "3.25"), line("6", "GONE", 5), line("7", None, 5)]
RETURNS = [{"return_id": r, "order_id": o, "refund_amount": m(amount), "refund_status": status} for r, o, amount, status in
           [("R1", "A", 4, "Processed"), ("R2", "C", 2, "Processed"), ("R3", "E", None, "Processed"),
            ("R4", "F", 1, "Pending"), ("R5", "D", 1, "Processed")]]
EXPECTED = {
    (d("2024-01-15"), "Online", 1, 2, m("10.00"), m("1.00"), m("4.00"), m("5.00")),
    (d("2024-01-15"), None, 1, 0, m("0.00"), m("0.00"), m("0.00"), m("0.00")),
    (d("2024-01-16"), "Online", 1, 1, m("3.25"), m("0.50"), m("2.00"), m("0.75")),
}


def _load(spark, store, number, orders, lines, returns):
    t = build(spark, order_headers=orders, order_items=lines, returns=returns)
    return {tuple(r) for r in refresh_daily_sales(t.order_headers, t.order_items, t.returns, store, number).collect()}


def test_one_load(spark, tmp_path):
    assert _load(spark, str(tmp_path), 1, ORDERS, LINES, RETURNS) == EXPECTED


def test_any_cut_gives_the_same_summary_and_repeating_changes_nothing(spark, tmp_path):
    rnd = random.Random(4)
    for trial in range(2):
        cut = {id(r): rnd.choice([1, 2, 3]) for r in ORDERS + LINES + RETURNS}
        loads = {n: [[r for r in rows if cut[id(r)] == n] for rows in (ORDERS, LINES, RETURNS)] for n in (1, 2, 3)}
        store = str(tmp_path / str(trial))
        for n, rows in loads.items():
            _load(spark, store, n, *rows)
        assert {tuple(r) for r in daily_sales(spark, store).collect()} == EXPECTED
        assert _load(spark, store, 3, *loads[3]) == EXPECTED
        assert _load(spark, store, 1, *loads[1]) == EXPECTED


def test_only_touched_days_are_rewritten(spark, tmp_path):
    _load(spark, str(tmp_path), 1, ORDERS, LINES, RETURNS)
    files = {p.name for p in (tmp_path / "summary" / "order_date=2024-01-15").glob("*.parquet")}
    after = _load(spark, str(tmp_path), 2, [], [line("8", "F", "1.00")], [])
    assert (d("2024-01-16"), "Online", 1, 2, m("4.25"), m("0.50"), m("2.00"), m("1.75")) in after
    assert {p.name for p in (tmp_path / "summary" / "order_date=2024-01-15").glob("*.parquet")} == files
