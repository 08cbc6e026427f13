"""Properties that must hold on any data: totals reconcile, cleaning is stable and complete."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import products, revenue
from tillroll.tables import RetailTables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return RetailTables.load(spark, sf001)


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or Decimal(0)


def test_period_totals_reconcile(tables):
    dated = tables.with_tables(order_headers=tables.order_headers.filter("order_date IS NOT NULL"))
    gross = revenue.total_revenue(dated).first().gross_revenue
    assert _total(revenue.monthly_revenue(tables), "gross_revenue") == gross
    assert _total(revenue.quarterly_revenue(tables), "gross_revenue") == gross
    assert _total(revenue.yearly_revenue(tables), "gross_revenue") == gross
    levels = {r.level: r.s for r in revenue.revenue_time_rollup(tables).groupBy("level")
              .agg(F.sum("gross_revenue").alias("s")).collect()}
    assert set(levels.values()) == {gross}


def test_product_and_category_revenue_reconcile(tables):
    pareto = products.product_revenue_pareto(tables)
    last = pareto.orderBy(F.desc("cumulative_pct")).first()
    assert last.cumulative_pct == 100.0
    total = _total(pareto, "product_revenue")
    assert _total(products.category_revenue(tables), "category_revenue") == total
    stores = {r.level: r.s for r in revenue.store_revenue_rollup(tables).groupBy("level")
              .agg(F.sum("revenue").alias("s")).collect()}
    assert stores["store"] == stores["region"] == stores["total"]
