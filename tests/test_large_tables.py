"""How much the jobs shuffle, sort and recompute: what keeps them within memory and disk on large tables."""

from __future__ import annotations

import re

import pytest

from tests.tables import build, line, order
from tillroll.functions.text import canonical
from tillroll.operators import skew
from tillroll.plans import changes, products
from tillroll.streaming.incremental import latest_per_key


@pytest.fixture
def plan_of(spark):
    """The physical plan of a DataFrame as text, as for tables too large to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _sales(spark):
    return build(spark, products=[{"product_id": "P1", "category": "Toys"}],
                 order_headers=[order("A"), order("B")], order_items=[line("1", "A", 10), line("2", "B", 5)])


def test_large_tables_are_dealt_by_rows(spark):
    assert skew.gather(spark.range(9), "id", 10 ** 9, rows_per_task=10 ** 7).rdd.getNumPartitions() == 100


def test_change_log_shuffles_each_table_once(spark, plan_of):
    t = _sales(spark)
    assert plan_of(changes.table_changes(t.order_items, t.order_items, "order_items")).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("report", [products.category_revenue, products.category_pairs])
def test_categories_need_no_set_of_all_lines(spark, plan_of, report):
    assert not re.search(r"keys=\[product_id#\d+, order_id#\d+\]", plan_of(report(_sales(spark))))


def test_domain_values_are_normalized_once(spark, plan_of):
    df = spark.createDataFrame([(" b ",), ("C",), (None,)], "v string").select(canonical("v", ["A", "B"]).alias("v"))
    assert [r.v for r in df.collect()] == ["B", None, None]
    assert plan_of(df).count("regexp_replace") == 1


def test_versions_are_sorted_only_where_they_meet(spark, plan_of):
    rows = spark.createDataFrame([("A", 1), ("A", 2)], "order_id string, extracted_at int")
    plan = plan_of(latest_per_key(rows))
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")
