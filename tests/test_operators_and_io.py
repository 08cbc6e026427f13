"""Operators, sources and streams: brute-force references, exact round trips and error bounds."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.tables import build, line, d, m, order
from tillroll import session
from tillroll.contract import RAW_SCHEMAS
from tillroll.operators.defects import inject_duplicates, inject_nulls, inject_reregistrations
from tillroll.operators.ranking import global_rank
from tillroll.plans import customers, forecast, quality, revenue
from tillroll.sources import catalog, csv, layout
from tillroll.streaming import daily_orders, incremental, quarantine
from tillroll.tables import RetailTables


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-test-run-")


@pytest.mark.parametrize("ranges", [None, 1, 7])
def test_global_rank_equals_counting_by_hand(spark, ranges):
    rnd = random.Random(3)
    rows = [(f"k{i:05d}", None if rnd.random() < 0.05 else Decimal(rnd.choice([1, 3, 5, 5, 9])))
            for i in range(3000)]
    rows += [(f"hot{i:05d}", Decimal(5)) for i in range(2000)]      # one value held by many rows
    df = spark.createDataFrame(rows, "k string, v decimal(20,2)")
    expected, running = [], Decimal(0)
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total = sum(v or 0 for _, v in rows)
    first_place = {}
    for place, (k, v) in enumerate(ordered, start=1):
        running += v or 0
        expected.append((k, v, first_place.setdefault(v, place), running, total))
    ranked = global_rank(df, "v", "k", "r", running_col="run", total_col="tot", ranges=ranges)
    assert ranked.columns == ["k", "v", "r", "run", "tot"]
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted(expected, key=str)


def test_global_rank_by_other_weight_and_without_rows(spark):
    df = spark.createDataFrame([("a", 1.5, 10), ("b", None, 5), ("c", 2.5, None)], "k string, v double, w int")
    ranked = global_rank(df, "v", "k", "r", running_col="run", total_col="tot", weight="w").collect()
    assert sorted((x.k, x.r, x.run, x.tot) for x in ranked) == [("a", 2, 10, 15), ("b", 3, 15, 15), ("c", 1, 0, 15)]
    assert global_rank(df.limit(0), "v", "k", "r", running_col="run").count() == 0


def test_defect_injection_is_repeatable_and_near_its_rate(spark, data_root):
    people = spark.read.parquet(os.path.join(data_root, "sf0.1", "customers.parquet"))
    n = people.count()
    assert n >= 10_000
    a = inject_nulls(people, "customer_id", {"email": 0.10, "phone": 0.05}, seed=7)
    b = inject_nulls(people.repartition(11), "customer_id", {"email": 0.10, "phone": 0.05}, seed=7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    cleared = (people.alias("p").join(a.alias("a"), "customer_id")
               .agg(F.count_if(F.col("p.email").isNotNull() & F.col("a.email").isNull()),
                    F.count_if(F.col("p.phone").isNotNull() & F.col("a.phone").isNull())).first())
    email_base = people.filter("email IS NOT NULL").count()
    assert abs(cleared[0] / email_base - 0.10) < 0.01
    dup = inject_duplicates(people, "customer_id", 0.02, seed=7)
    assert abs((dup.count() - n) / n - 0.02) < 0.01
    rereg = inject_reregistrations(people, "customer_id", "registration_date", 0.01, seed=7)
    assert rereg.select("customer_id").distinct().count() == rereg.count()
    added = rereg.join(people.select("customer_id"), "customer_id", "left_anti")
    assert abs(added.count() / n - 0.01) < 0.01


def test_csv_round_trips(spark, scratch, sf0001):
    t = RetailTables.load(spark, sf0001)
    written = csv.write_clean_csv(spark, {"order_items": t.order_items}, scratch)
    assert written.first().rows_written == t.order_items.count()
    back = csv.read_clean_csv(spark, os.path.join(scratch, "order_items_clean"), "order_items")
    assert sorted(map(str, back.collect())) == sorted(map(str, t.order_items.collect()))
    raw = csv.read_raw_csv(spark, os.path.join(scratch, "order_items_clean"))
    assert raw.columns == t.order_items.columns
    assert {f.dataType.simpleString() for f in raw.schema.fields} == {"string"}
    again = csv.write_clean_csv(spark, {"order_items": t.order_items.limit(5)}, scratch,
                                mode="overwrite")
    assert again.first().rows_written == 5
    assert csv.read_clean_csv(spark, os.path.join(scratch, "order_items_clean"), "order_items").count() == 5


def test_malformed_csv_value_fails(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("order_item_id,order_id,product_id,quantity,unit_price,line_discount,line_total,"
                "extracted_at\nI1,O1,P1,two,1.00,0.00,1.00,2024-01-01T00:00:00.000000Z\n")
    with pytest.raises(Exception):
        csv.read_clean_csv(spark, path, "order_items").collect()


def test_partitioned_layout_keeps_rows_and_sorts_files(spark, scratch, sf0001):
    orders = RetailTables.load(spark, sf0001).order_headers
    back = layout.write_partitioned(orders, os.path.join(scratch, "orders"))
    assert back.count() == orders.count()
    files = back.select(F.input_file_name().alias("f"), "order_id").collect()
    per_file: dict[str, list[str]] = {}
    for r in files:
        per_file.setdefault(r.f, []).append(r.order_id)
    assert all(ids == sorted(ids) for ids in per_file.values())
    assert back.filter("order_date IS NULL").filter("order_year IS NOT NULL").count() == 0


def test_load_and_check_reports_in_order(spark, scratch, sf0001):
    t = RetailTables.load(spark, sf0001)
    checks = catalog.load_and_check(t, "tillroll_test_load", os.path.join(scratch, "wh")).collect()
    assert [c.check_order for c in checks] == list(range(1, 14))
    counts = {c.check_name: c.value for c in checks}
    assert counts["row_count_order_headers"] == t.order_headers.count()
    assert counts["orders_pk_unique"] == t.order_headers.count() - \
        t.order_headers.select("order_id").distinct().count()


def test_quarantine_lists_rules_in_order(spark, scratch):
    t = build(spark,
              customers=[{"customer_id": "C1", "region": "West", "state": "CA", "city": "x",
                          "customer_segment": "New", "is_active": 1}],
              order_headers=[order("GOOD"), order("GOOD"),
                             order("BAD", date=None, channel="Phone", customer="C9",
                                   discount=-1, store_id="S1"),
                             order("MKT", channel="Marketplace", payment_method=" paypal ")])
    result = quarantine.ingest_orders(t.order_headers, t.customers, os.path.join(scratch, "target"),
                                      os.path.join(scratch, "held"))
    assert {r.outcome: r.rows for r in result.collect()} == {"passed": 1, "quarantined": 2}
    again = quarantine.ingest_orders(t.order_headers.filter("order_id = 'BAD'"), t.customers,
                                     os.path.join(scratch, "target"), os.path.join(scratch, "held2"))
    assert {r.outcome: r.rows for r in again.collect()} == {"passed": 0, "quarantined": 1}
    assert {r.outcome: r.rows for r in quarantine.runs(spark, os.path.join(scratch, "held")).collect()} == \
        {"passed": 1, "quarantined": 2}
    held = {r.order_id: r.failed_rules for r in quarantine.quarantined(spark, os.path.join(scratch, "held")).collect()}
    assert held["BAD"] == ["missing_date", "bad_channel", "store_rule", "unknown_customer",
                           "negative_amount"]
    assert held["MKT"] == ["marketplace_rule"]


def _feed(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_headers"])


def test_streams_resume_without_double_counting(spark, scratch):
    ts = dt.datetime(2024, 1, 1)

    def row(oid, day, channel="Online", disc="1.00", late=0):
        return (oid, "C1", d(day), channel, None, None, None, "Cash", "Completed", m(0), m(disc),
                ts + dt.timedelta(days=late))
    first = [row("A", "2024-01-01"), row("B", "2024-01-01", late=40), row("A", "2024-01-01")]
    second = [row("B", "2024-01-01", late=40), row("C", "2024-01-02", "In-Store", None),
              row("D", "2023-12-31", late=90)]
    source = os.path.join(scratch, "feed")
    out, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "daily-ckpt")
    target, ckpt2 = os.path.join(scratch, "target"), os.path.join(scratch, "target-ckpt")
    for wave in (first, second):
        _feed(spark, wave).repartition(2).write.mode("append").parquet(source)
        daily_orders.start_daily_orders(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
        incremental.start_incremental_load(spark, source, target, ckpt2,
                                           files_per_batch=1).awaitTermination()
    counts = {(r.order_date, r.channel): (r.order_count, r.discount_total)
              for r in daily_orders.read_daily_orders(spark, out).collect()}
    assert counts == {(d("2024-01-01"), "Online"): (2, Decimal("2.00")),
                      (d("2024-01-02"), "In-Store"): (1, Decimal("0.00")),
                      (d("2023-12-31"), "Online"): (1, Decimal("1.00"))}
    loaded = incremental.read_target(spark, target)
    assert sorted(r.order_id for r in loaded.collect()) == ["A", "B", "C", "D"]
    incremental.compact(spark, target)
    assert sorted(r.order_id for r in incremental.read_target(spark, target).collect()) == ["A", "B", "C", "D"]


def test_approximate_profiles_within_bounds(spark, sf001):
    t = RetailTables.load(spark, sf001)
    approx = {(r.table_name, r.column_name): r for r in quality.approx_column_profile(t).collect()}
    for (table, column), r in approx.items():
        exact = t.table(table).select(column).distinct().filter(F.col(column).isNotNull()).count()
        assert abs(r.approx_distinct - exact) <= max(1, 0.05 * exact)
    q = {(r.table_name, r.column_name): r for r in quality.approx_numeric_quantiles(t).collect()}
    values = sorted(float(x[0]) for x in t.order_items.select("line_total").collect())
    n = len(values)
    p50 = q[("order_items", "line_total")].p50
    below = sum(1 for v in values if v < p50)
    at_most = sum(1 for v in values if v <= p50)
    assert below <= 0.51 * n and at_most >= 0.49 * n
    buyers = {r.order_month: r for r in customers.approx_distinct_buyers_by_month(t).collect()}
    exact = {r[0]: r[1] for r in t.order_headers.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
             .groupBy(F.date_format("order_date", "yyyy-MM")).agg(F.count_distinct("customer_id")).collect()}
    assert all(abs(buyers[k].approx_buyers - v) <= max(1, 0.05 * v) for k, v in exact.items())


def test_forecast_backtest_beats_naive(spark, data_root):
    t = RetailTables.load(spark, os.path.join(data_root, "sf0.1"))
    cutoff = dt.date(2025, 1, 1)
    train = t.with_tables(order_headers=t.order_headers.filter(F.col("order_date") < F.lit(cutoff)))
    predicted = {r.forecast_month: r.forecast_revenue
                 for r in forecast.monthly_revenue_forecast(train, horizon=6).collect()}
    actual = {r.revenue_month: float(r.gross_revenue) for r in revenue.mom_revenue_growth(t).collect()}
    months = [f"2025-0{i}" for i in range(1, 7)]
    assert set(months) <= set(predicted)
    model_error = sum(abs(predicted[k] - actual[k]) for k in months) / 6
    naive = actual["2024-12"]
    naive_error = sum(abs(naive - actual[k]) for k in months) / 6
    assert model_error < naive_error


def test_anomalies_flag_a_planted_spike(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(120)]
    spike = start + dt.timedelta(days=100)
    orders = [order(f"O{i}", date=day.isoformat()) for i, day in enumerate(days)]
    lines = [{"order_item_id": f"I{i}", "order_id": f"O{i}", "product_id": "P1", "quantity": 1,
              "unit_price": m(100 + (i % 7) * 10 + (i % 3)),
              "line_discount": m(0),
              "line_total": m(5000 if day == spike else 100 + (i % 7) * 10 + (i % 3))}
             for i, day in enumerate(days)]
    t = build(spark, order_headers=orders, order_items=lines)
    flagged = [r.order_date for r in forecast.daily_revenue_anomalies(t).collect() if r.is_anomaly]
    assert flagged == [spike]


def test_anomalies_after_equal_weeks_and_in_an_outage_month(spark):
    # A shop that sells for 100 every day, but for one day of 90,000 and a month almost without sales.
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(150)]
    open_days = [d for d in days if d.month != 4 or d.day == 10]
    spike = dt.date(2024, 3, 15)
    t = build(spark, order_headers=[order(f"O{d}", date=d.isoformat()) for d in open_days],
              order_items=[line(f"I{d}", f"O{d}", 90000 if d == spike else 100) for d in open_days])
    rows = {r.order_date: r for r in forecast.daily_revenue_anomalies(t).collect()}
    assert rows[spike].direction == "spike"
    assert rows[dt.date(2024, 4, 10)].gross_revenue == 100 and not rows[dt.date(2024, 4, 10)].is_anomaly
    assert rows[dt.date(2024, 4, 2)].gross_revenue == 0 and rows[dt.date(2024, 4, 2)].direction == "drop"


def test_business_key_dedup_prefers_a_known_date(spark):
    from tillroll.operators.steps import dedup_business_key
    rows = [(1, "a", None), (2, "a", dt.date(2024, 1, 2)), (3, "a", dt.date(2024, 1, 1)), (4, None, None)]
    df = spark.createDataFrame(rows, "id int, k string, day date")
    assert {r.id for r in dedup_business_key(df, "k", [F.col("day")], "id").collect()} == {3, 4}


def test_half_written_commit_record_is_replaced(spark, tmp_path):
    from tillroll.streaming.commits import commit, committed_batches, start_log
    start_log(spark, str(tmp_path))
    (tmp_path / "_commits" / "b-3" / "_temporary").mkdir(parents=True)
    commit(spark, str(tmp_path), 3, "three")
    assert committed_batches(spark, str(tmp_path)) == {3: "three"}


def test_exact_medians_equal_sorted_medians(spark):
    import statistics
    from tillroll.operators.profiling import exact_medians
    rnd = random.Random(5)
    tables, expected = {}, {}
    for n in (0, 1, 2, 7, 1000, 1001):
        columns = {"x": [Decimal(rnd.randint(-50, 50)) / 4 for _ in range(n)],
                   "far": [rnd.choice([0.0, 1e-9, 2e-9, 1.0, -1e300, 1e300, float("inf")]) * rnd.random() for _ in range(n)],
                   "one": [7] * n, "halves": [1 if i % 2 else 10 ** 9 for i in range(n)]}
        columns["far"] = [v if v == v else 0.0 for v in columns["far"]]
        rows = [*zip(*columns.values()), (None, None, None, None)]
        tables[f"t{n}"] = spark.createDataFrame(rows, "x decimal(10,2), far double, one int, halves long")
        expected |= {(f"t{n}", c): float(statistics.median(v)) if v else None for c, v in columns.items()}
    assert exact_medians(tables) == expected
    assert exact_medians(tables, pieces=3) == expected


def test_salted_join_equals_plain_join(spark):
    from tillroll.operators.skew import hot_keys, salted_join
    # A third of the rows share one key, as a best-selling product would.
    rows = [(f"L{i}", "HOT" if i % 3 == 0 else f"P{i % 50}" if i % 7 else None) for i in range(3000)]
    big = spark.createDataFrame(rows, "line string, product string")
    small = spark.createDataFrame([("HOT", "toys")] + [(f"P{i}", f"c{i % 4}") for i in range(40)],
                                  "product string, category string")
    assert hot_keys(big, "product") [:1] == ["HOT"]
    for how in ("inner", "left", "left_semi"):
        plain = sorted(map(str, big.join(small, "product", how).collect()))
        salted = sorted(map(str, salted_join(big, small, "product", how, salts=8,
                                             spread_by="line").collect()))
        assert salted == plain


def test_csv_keeps_spaces_empty_strings_and_line_breaks(spark, scratch):
    # Made-up values that CSV handles badly: edge spaces, empty text, quotes, commas, line breaks.
    rows = [(" pad ", ""), (None, 'a,b"c'), ("line\nbreak", None), ("", " ")]
    df = spark.createDataFrame(rows, "a string, b string")
    csv.write_csv(df, os.path.join(scratch, "odd"))
    back = csv.read_raw_csv(spark, os.path.join(scratch, "odd"))
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_hot_keys_on_empty_and_null_input(spark):
    from tillroll.operators.skew import hot_keys
    assert hot_keys(spark.createDataFrame([], "k string"), "k") == []
    assert hot_keys(spark.createDataFrame([(None,), (None,)], "k string"), "k") == []


def test_release_deletes_only_tables_written_by_materialize(spark, tmp_path):
    own = session.materialize(spark.range(3), "own")
    spark.range(4).write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    folder = os.path.dirname(own.inputFiles()[0].removeprefix("file://"))
    assert os.path.exists(folder)
    session.release(own, given)
    assert not os.path.exists(folder)
    assert given.count() == 4


def test_a_hot_parent_is_checked_by_many_tasks(spark):
    from tillroll.operators import steps
    # Made-up orders: a third belong to one customer, some to none, some to an unknown one.
    ids = ["HOT" if i % 3 == 0 else None if i % 7 == 0 else f"C{i % 40}" for i in range(3000)]
    orders = spark.createDataFrame([(f"O{i}", c) for i, c in enumerate(ids)], "order_id string, customer_id string")
    people = spark.createDataFrame([("HOT",), *((f"C{i}",) for i in range(30))], "customer_id string")
    known = {"HOT", *(f"C{i}" for i in range(30))}
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        kept = steps.drop_orphans(orders, people, "customer_id").withColumn("task", F.spark_partition_id()).collect()
        cleared = steps.nullify_orphans(orders, people, "customer_id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.order_id, r.customer_id) for r in kept) == \
        sorted((f"O{i}", c) for i, c in enumerate(ids) if c in known)
    assert {r.order_id: r.customer_id for r in cleared} == \
        {f"O{i}": c if c in known else None for i, c in enumerate(ids)}
    for rows in (kept, cleared):
        assert len({r.task for r in rows if r.customer_id == "HOT"}) == 8


def test_csv_parts_have_a_bounded_number_of_rows(spark, tmp_path):
    path = str(tmp_path / "export")
    rows = csv.ROWS_PER_FILE + 1
    assert csv.write_csv(spark.range(rows).coalesce(1), path) == rows
    assert len(list((tmp_path / "export").glob("*.csv"))) == 2
    assert csv.read_raw_csv(spark, path).count() == rows


def test_buyer_estimate_keeps_no_sketch_per_order(spark, sf0001):
    plan = customers.approx_distinct_buyers_by_month(RetailTables.load(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    aggregates = re.findall(r"keys=\[([^\]]*)\], functions=\[([^\n]*)", plan)
    sketched = [keys for keys, functions in aggregates if "approx_count_distinct" in functions]
    assert sketched and not any("order_id" in keys for keys in sketched)
