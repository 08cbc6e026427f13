"""Jobs that write tables: equal to their reference SQL, and true to what each promises about its sums."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from tests.tables import build, d, order
from tillroll import jobs
from tillroll.plans import accounts


def test_merged_accounts_keep_every_purchase(spark, tmp_path):
    people = [{"customer_id": c, "email": e, "registration_date": d(day) if day else None} for c, e, day in
              [("C1", "ann@x.org", "2024-02-01"), ("C2", " ANN@x.org", "2024-01-01"), ("C3", "ann@x.org", None),
               ("C4", None, None), ("C5", "not an email", None), ("C6", "not an email", None)]]
    t = build(spark, customers=people,
              order_headers=[order("A"), order("A"), order("B", customer="C2", date="2023-05-01"), order("C", customer="C9"),
                             order("D", customer=None), order("E", customer="C3", date=None)],
              returns=[{"return_id": "R1", "customer_id": "C3"}, {"return_id": "R2", "customer_id": "C4"}])
    found = {r.customer_id: tuple(r)[1:] for r in accounts.merge_customer_accounts(t, str(tmp_path)).collect()}
    assert found == {"C2": (2, 3, 1, d("2023-05-01"), d("2024-01-15")), "C4": (0, 0, 1, None, None),
                     "C5": (0, 0, 0, None, None), "C6": (0, 0, 0, None, None)}
    moved = spark.read.parquet(str(tmp_path / "order_headers"))
    assert sorted(str(r.customer_id) for r in moved.collect()) == ["C2", "C2", "C2", "C2", "C9", "None"]


def test_every_grouping_of_the_cube_has_the_same_revenue(spark, sf0001):
    sums = defaultdict(set)
    for r in jobs.sales_cube(spark, sf0001).groupBy("order_month", "grouped_by").sum("gross_revenue", "units").collect():
        sums[r[0]].add((r[2], r[3]))
    assert sums and all(len(s) == 1 for s in sums.values())
