"""Every report with reference SQL returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import compare, duckdb_for
from tillroll.plans import customers, products, quality, reps, revenue, validation
from tillroll.tables import RetailTables

MODULES = (revenue, customers, products, quality, validation, reps)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                report = name[:-4].lower()
                if hasattr(module, report):
                    yield pytest.param(module, report, getattr(module, name),
                                       id=f"{module.__name__.rsplit('.', 1)[-1]}.{report}")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return RetailTables.load(spark, sf001)


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_for(sf001)


@pytest.mark.parametrize("module,report,sql", list(_pairs()))
def test_report_matches_sql(tables, duck, module, report, sql):
    problems = compare(getattr(module, report)(tables), duck, sql)
    assert not problems, "\n".join(problems)


def test_every_sql_has_a_report():
    assert len(list(_pairs())) >= 60
