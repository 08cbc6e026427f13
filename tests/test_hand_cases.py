"""Hand-computed cases for the rules that are easiest to misread. All rows are made up."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.tables import build, d, line, m, order
from tillroll.functions.text import standardize
from tillroll.plans import customers, identity, products, quality, reps, revenue, validation


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_title_case_and_white_space(spark):
    df = spark.createDataFrame([("in-store",), ("men's shirts",), ("size/fit issue",), (None,),
                                ("",), ("  damaged  in\ttransit ",), ("3RD place",)], "x string")
    out = [r[0] for r in df.select(standardize("x")).collect()]
    assert out == ["In-Store", "Men'S Shirts", "Size/Fit Issue", None, "", "Damaged In Transit",
                   "3Rd Place"]
    again = df.select(standardize("x").alias("x")).select(standardize("x")).collect()
    assert [r[0] for r in again] == out
    upper = df.selectExpr("upper(x) AS x").select(standardize("x")).collect()
    assert [r[0] for r in upper] == out


def test_total_revenue_subtracts_all_processed_refunds(spark):
    t = build(spark,
              order_headers=[order("O1", discount=10), order("O2", status="Returned")],
              order_items=[line("I1", "O1", 100), line("I2", "O2", 40)],
              returns=[{"return_id": "R1", "order_id": "O2", "order_item_id": "I2",
                        "return_date": d("2024-01-20"), "reason": "Changed Mind",
                        "refund_amount": m(40), "refund_status": "Processed"}])
    r = one(revenue.total_revenue(t))
    assert (r.gross_revenue, r.total_refunds, r.total_discounts, r.net_revenue) == \
        (Decimal("100.00"), Decimal("40.00"), Decimal("10.00"), Decimal("50.00"))
    assert one(revenue.total_revenue(t, refund_scope="qualifying")).net_revenue == Decimal("90.00")


def test_monthly_discounts_are_line_weighted(spark):
    t = build(spark,
              order_headers=[order("O1", discount=10), order("O2")],
              order_items=[line("I1", "O1", 10), line("I2", "O2", 10), line("I3", "O2", 10),
                           line("I4", "O2", 10)])
    assert one(revenue.monthly_revenue(t)).order_discounts == pytest.approx(5.0)
    assert one(revenue.monthly_revenue(t, exact_discounts=True)).order_discounts == pytest.approx(10.0)


def test_copies_of_an_order_count_once(spark):
    t = build(spark, order_headers=[order("O1"), order("O1")],
              order_items=[line("I1", "O1", 25)])
    r = one(revenue.aov_overall(t))
    assert (r.total_orders, r.total_revenue, r.avg_order_value) == (1, Decimal("25.00"), Decimal("25.00"))


def test_growth_uses_previous_month_with_sales(spark):
    t = build(spark,
              order_headers=[order("O1", date="2024-01-10"), order("O3", date="2024-03-10"),
                             order("O4", date="2024-04-10"), order("O5", date="2024-05-10")],
              order_items=[line("I1", "O1", 100), line("I3", "O3", 150), line("I4", "O4", 150),
                           line("I5", "O5", 75)])
    rows = by(revenue.mom_revenue_growth(t), "revenue_month")
    assert rows["2024-01"].trend == "Baseline" and rows["2024-01"].mom_growth_pct is None
    assert (rows["2024-03"].trend, rows["2024-03"].mom_growth_pct) == ("Growth", 50.0)
    assert (rows["2024-04"].trend, rows["2024-04"].mom_growth_pct) == ("Flat", 0.0)
    assert (rows["2024-05"].trend, rows["2024-05"].mom_growth_pct) == ("Decline", -50.0)


def test_half_up_rounding_is_exact(spark):
    # 0.125 per order is exactly halfway: half-up gives 0.13 (binary floating point would give 0.12).
    t = build(spark, order_headers=[order(f"O{i}") for i in range(8)],
              order_items=[line("I1", "O0", 1)] + [line(f"J{i}", f"O{i}", 0) for i in range(1, 8)])
    assert one(revenue.aov_overall(t)).avg_order_value == Decimal("0.13")


def test_order_value_per_line_versus_per_order(spark):
    t = build(spark,
              customers=[{"customer_id": "C1", "first_name": "Ann", "last_name": "Lee",
                          "region": "West", "state": "CA", "city": "X",
                          "customer_segment": "VIP", "is_active": 1}],
              order_headers=[order("O1")],
              order_items=[line("I1", "O1", 10), line("I2", "O1", 30)])
    assert one(customers.top_customers(t)).avg_order_value == Decimal("20.00")
    assert one(customers.customer_lifetime_value(t)).avg_order_value == Decimal("40.00")


def test_lifetime_value_components(spark):
    t = build(spark,
              customers=[{"customer_id": "C1", "first_name": "Ann", "last_name": None,
                          "region": "West", "state": "CA", "city": "X",
                          "customer_segment": "New", "is_active": 1}],
              order_headers=[order("O1", date="2020-01-01"), order("O2", date="2024-01-01")],
              order_items=[line("I1", "O1", 100), line("I2", "O2", 300)])
    r = one(customers.customer_lifetime_value(t))
    assert (r.lifespan_years, r.purchase_frequency, r.customer_lifetime_value) == \
        (4.0, 0.5, Decimal("400.00"))
    assert r.customer_name is None


def test_worst_sellers_count_every_status(spark):
    t = build(spark,
              products=[{"product_id": "A", "product_name": "a", "category": "c", "subcategory": "s",
                         "brand": "b", "unit_price": m(1), "stock_quantity": 3, "is_active": 1},
                        {"product_id": "B", "product_name": "b", "category": "c", "subcategory": "s",
                         "brand": "b", "unit_price": m(1), "stock_quantity": 3, "is_active": 1}],
              order_headers=[order("O1", status="Cancelled")],
              order_items=[line("I1", "O1", 5, product="A", quantity=5)])
    rows = by(products.worst_sellers(t), "product_id")
    assert (rows["B"].total_units_sold, rows["A"].total_units_sold) == (0, 5)
    assert (rows["B"].worst_rank, rows["A"].worst_rank) == (1, 2)
    only_sales = by(products.worst_sellers(t, statuses=("Completed", "Shipped")), "product_id")
    assert only_sales["A"].total_units_sold == 0


def _products(*rows):
    return [{"product_id": p, "product_name": p, "category": c, "subcategory": "s", "brand": "b",
             "unit_price": m(price), "unit_cost": m(cost), "stock_quantity": 1, "is_active": 1}
            for p, c, price, cost in rows]


def test_pareto_ranks_and_running_share(spark):
    t = build(spark, products=_products(("A", "c", 1, 0), ("B", "c", 1, 0), ("C", "c", 1, 0)),
              order_headers=[order("O1")],
              order_items=[line("I1", "O1", 50, product="A"), line("I2", "O1", 25, product="B"),
                           line("I3", "O1", 25, product="C")])
    rows = by(products.product_revenue_pareto(t), "product_id")
    assert [rows[p].revenue_rank for p in "ABC"] == [1, 2, 2]
    assert [rows[p].cumulative_pct for p in "ABC"] == [50.0, 75.0, 100.0]


def test_margin_tiers_on_unrounded_margin(spark):
    # price 10000 per unit; costs give margins 19.99%, 20%, 40%, 40.01%, and no cost at all.
    costs = {"L": "8001", "M1": "8000", "M2": "6000", "H": "5999", "N": None}
    t = build(spark, products=_products(*[(p, "c", 10000, c) for p, c in costs.items()]),
              order_headers=[order("O1")],
              order_items=[line(f"I{p}", "O1", 10000, product=p) for p in costs])
    rows = by(products.product_profitability(t), "product_id")
    assert [rows[p].margin_tier for p in costs] == \
        ["Low Margin", "Medium Margin", "Medium Margin", "High Margin", "High Margin"]
    assert rows["L"].gross_margin_pct == 19.99 and rows["N"].gross_margin_pct is None
    assert rows["N"].profit_rank == 5


def test_category_growth_without_base_year(spark):
    t = build(spark, products=_products(("A", "Toys", 1, 0)),
              order_headers=[order("O1", date="2024-03-01")],
              order_items=[line("I1", "O1", 10, product="A")])
    r = one(products.category_growth(t))
    assert (r.revenue_2023, r.revenue_2024, r.yoy_growth_pct, r.trend) == \
        (Decimal("0.00"), Decimal("10.00"), None, "Growing")


def _customer(cid, email=None, phone=None, date="2024-01-01", segment="Regular", first="ann",
              last="lee", region="West"):
    return {"customer_id": cid, "first_name": first, "last_name": last, "email": email,
            "phone": phone, "region": region, "state": " ca", "city": "  new   york ",
            "customer_segment": segment, "registration_date": d(date) if date else None,
            "is_active": 1}


def test_line_total_rule_tolerance(spark):
    t = build(spark, order_headers=[order("O1")],
              order_items=[line("I1", "O1", "10.01", price=10), line("I2", "O1", "10.02", price=10)])
    rules = by(validation.business_rule_checks(t), "rule_check")
    assert rules["line_total"].violations == 1 and rules["orders_have_items"].violations == 0


def test_missing_value_impact_grades(spark):
    rows = [{"product_id": f"P{i}", "product_name": "n", "category": "c", "subcategory": "s",
             "brand": None if i < 6 else "b", "unit_price": m(1),
             "unit_cost": None if i < 5 else m(1), "stock_quantity": None if i < 1 else 1,
             "is_active": 1} for i in range(100)]
    t = build(spark, products=rows)
    report = {(r.table_name, r.column_name): r for r in quality.missing_values_report(t).collect()}
    assert report[("products", "stock_quantity")].impact == "LOW"
    assert report[("products", "unit_cost")].impact == "MEDIUM"
    assert report[("products", "brand")].impact == "HIGH"
    assert report[("ALL", "ALL")].missing_count == 12


def test_identity_merge_follows_links(spark):
    t = build(spark, customers=[
        _customer("C3", email="x@a.com", phone="555-000-1111"),
        _customer("C1", email=" X@A.com "),
        _customer("C2", phone="(555) 000 1111", email="other@a.com"),
        _customer("C4", phone="123"), _customer("C5")])
    rows = by(identity.customer_identity_merge(t), "customer_id")
    assert {k: (v.identity_id, v.identity_size) for k, v in rows.items()} == {
        "C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1), "C5": ("C5", 1)}


def test_rep_hierarchy_with_cycle(spark):
    def rep(rid, manager):
        return {"sales_rep_id": rid, "first_name": "a", "last_name": "b", "email": f"{rid}@x.com",
                "region": "West", "team": "Team Alpha", "quarterly_quota": m(1), "manager_id": manager,
                "is_active": 1}
    t = build(spark, sales_reps=[rep("TOP", None), rep("MID", "TOP"), rep("LOW", "MID"),
                                 rep("GONE", "REP-999"), rep("X", "Y"), rep("Y", "X"), rep("Z", "X")],
              order_headers=[order("O1", sales_rep_id="LOW"), order("O2", sales_rep_id="TOP"),
                             order("O3", sales_rep_id="Z")],
              order_items=[line("I1", "O1", 10), line("I2", "O2", 5), line("I3", "O3", 7)])
    rows = by(reps.rep_hierarchy_rollup(t), "sales_rep_id")
    assert (rows["LOW"].depth, rows["LOW"].top_manager_id) == (2, "TOP")
    assert rows["TOP"].team_revenue == Decimal("15.00") and rows["MID"].team_revenue == Decimal("10.00")
    assert (rows["GONE"].depth, rows["GONE"].top_manager_id) == (0, "GONE")
    assert rows["X"].depth is None and rows["X"].team_revenue is None
    assert rows["Z"].depth is None and rows["Z"].team_revenue == Decimal("7.00")


def test_identity_merge_with_a_placeholder_email(spark):
    # Made-up registrations: a third share one placeholder email, which merges them all.
    rows = [_customer(f"C{i:03d}", email="none@example.com" if i % 3 == 0 else f"u{i}@x.com",
                      phone=f"555-010-{i % 50:04d}" if i % 5 == 0 else None) for i in range(300)]
    t = build(spark, customers=rows)
    got = {r.customer_id: (r.identity_id, r.identity_size)
           for r in identity.customer_identity_merge(t).collect()}
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups: dict[str, list[str]] = {}
    for r in rows:
        for key in (r["email"], r["phone"] and "".join(ch for ch in r["phone"] if ch.isdigit())):
            if key:
                groups.setdefault(key, []).append(r["customer_id"])
    for members in groups.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    sizes: dict[str, int] = {}
    for cid in parent:
        sizes[find(cid)] = sizes.get(find(cid), 0) + 1
    assert got == {cid: (find(cid), sizes[find(cid)]) for cid in parent}


def test_category_pairs_match_brute_force(spark):
    from itertools import combinations
    from tillroll.contract import CATEGORIES
    cats = list(CATEGORIES)
    prods = [{"product_id": f"P{i}", "product_name": "n", "category": (" " + cats[i % 7].lower()) if i % 4 == 0
              else cats[i % 7], "subcategory": "s", "brand": "b", "unit_price": m(1), "stock_quantity": 1,
              "is_active": 1} for i in range(14)] + [
        {"product_id": "PX", "product_name": "n", "category": "Garden", "subcategory": "s", "brand": "b",
         "unit_price": m(1), "stock_quantity": 1, "is_active": 1}]
    orders = [order(f"O{k}", status="Completed" if k % 5 else "Cancelled") for k in range(40)]
    lines = [line(f"L{k}-{j}", f"O{k}", 1, product=f"P{(k * 3 + j * 5) % 14}")
             for k in range(40) for j in range(k % 4 + 1)] + [line("LX", "O1", 1, product="PX")]
    t = build(spark, products=prods, order_headers=orders, order_items=lines)
    got = {(r.category_a, r.category_b): r.orders_with_both
           for r in products.category_pairs(t).collect()}
    cat_of = {p["product_id"]: p["category"].strip().title() for p in prods}
    per_order: dict[str, set] = {}
    statuses = {o["order_id"]: o["order_status"] for o in orders}
    for ln in lines:
        if statuses[ln["order_id"]] == "Completed" and cat_of[ln["product_id"]] in cats:
            per_order.setdefault(ln["order_id"], set()).add(cat_of[ln["product_id"]])
    expected = {(a, b): sum(1 for s in per_order.values() if a in s and b in s)
                for a, b in combinations(cats, 2)}
    assert got == expected


def _processed(return_id, order_id, amount):
    return {"return_id": return_id, "order_id": order_id, "order_item_id": "I", "return_date": d("2024-03-01"),
            "reason": "Changed Mind", "refund_amount": m(amount), "refund_status": "Processed"}


def test_net_revenue_by_region_and_rep(spark):
    t = build(spark,
              customers=[{"customer_id": "C1", "region": "West", "state": "CA", "city": "X"},
                         {"customer_id": "C2", "region": "West", "state": "OR", "city": "Y"}],
              sales_reps=[{"sales_rep_id": "S1", "team": "T"}],
              order_headers=[order("O1", discount=10, sales_rep_id="S1"), order("O1", discount=10, sales_rep_id="S1"),
                             order("O2", date="2024-01-31", customer="C2", status="Returned", discount=5, sales_rep_id="S1"),
                             order("O3", date="2024-02-01", customer=None, discount=1, sales_rep_id="S9"),
                             order("O4", status="Cancelled"), order("O5", date=None)],
              order_items=[line("I1", "O1", 60), line("I2", "O1", 40), line("I3", "O2", 30), line("I5", "O5", 7)],
              returns=[_processed("R1", "O2", 30), _processed("R2", "O2", None)])
    rows = {(r.period, str(r.period_start), r.level, r.region, r.state, r.city): int(r.net_revenue)
            for r in revenue.net_revenue_by_region(t).collect()}
    assert {k[1:]: v for k, v in rows.items() if k[0] == "month"} == {
        ("2024-01-01", "region", "West", None, None): 60,
        ("2024-01-01", "state", "West", "CA", None): 90, ("2024-01-01", "state", "West", "OR", None): -30,
        ("2024-01-01", "city", "West", "CA", "X"): 90, ("2024-01-01", "city", "West", "OR", "Y"): -30,
        **{("2024-02-01", level, None, None, None): -1 for level in ("region", "state", "city")}}
    assert rows["week", "2024-01-29", "region", None, None, None] == -1
    r = one(reps.net_revenue_by_rep(t))
    assert (r.sales_rep_id, r.revenue_month, r.team) == ("S1", "2024-01", "T")
    assert [int(x) for x in r[3:]] == [100, 10, 30, 60]


def test_retention_compares_with_the_calendar_period_before(spark):
    dates = {"A": ["2024-01-05", "2024-01-09", "2024-02-01", "2024-04-01"], "B": ["2024-01-31"], "C": ["2024-02-29"]}
    t = build(spark, order_headers=[order(f"{c}{i}", date=day, customer=c) for c, days in dates.items()
                                    for i, day in enumerate(days)] + [order("G", customer=None), order("N", date=None)])
    rows = {(r.period, str(r.period_start)): tuple(r)[2:] for r in customers.customer_retention_rate(t).collect()}
    assert rows == {("month", "2024-01-01"): (0, 2, 2, None), ("month", "2024-02-01"): (2, 2, 1, 50.0),
                    ("month", "2024-04-01"): (0, 1, 1, None), ("quarter", "2024-01-01"): (0, 3, 3, None),
                    ("quarter", "2024-04-01"): (3, 1, 0, pytest.approx(100 / 3))}
