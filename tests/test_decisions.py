"""Customer records, stock cover and restated report figures."""

from __future__ import annotations

import datetime as dt

import pytest

from storewise import jobs
from storewise.plans import decisions
from storewise.plans import decisions_sql as Q
from storewise.sources.staging import STAGING_NAMES, read_staging
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (jobs.customer_master_build, Q.CUSTOMER_MASTER_SQL),
    (jobs.product_stock_cover, Q.STOCK_COVER_SQL),
    (jobs.report_restatement, Q.RESTATED_FIGURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).collect(), duck(data_dir).execute(sql).fetchall())


def _sales(spark, columns: str, rows: list[tuple]):
    """Made-up sales with some columns set and the others NULL."""
    schema = spark.createDataFrame([], columns)
    given = spark.createDataFrame(rows, columns)
    missing = {"customer_email": "string", "product_price": "decimal(10,2)", "sale_quantity": "int"}
    return given.selectExpr(
        *[c if c in schema.columns else f"cast(null as {missing.get(c, 'string')}) as {c}" for c in STAGING_NAMES]
    )


def test_stock_is_the_smallest_of_the_latest_day_and_needs_sales(spark):
    day = dt.date(2025, 2, 28)
    rows = [
        (1, day, 9, 3), (1, day, 6, None), (1, day, 6, None), (1, dt.date(2024, 12, 1), 99, 6),
        (1, dt.date(2024, 11, 30), 99, 50), (1, dt.date(2099, 1, 1), 0, 50),
        (2, day, None, 5), (3, dt.date(2024, 1, 1), 4, 1), (4, day, 7, -1), (5, None, 7, 1), (None, day, 7, 1),
    ]
    sales = _sales(spark, "sale_product_id int, sale_date date, product_quantity int, sale_quantity int", rows)
    got = {r[0]: tuple(r)[1:] for r in decisions.stock_cover(sales, day).collect()}
    assert got == {
        1: (day, 6, 9, 60.0), 2: (None, None, 5, None), 3: (dt.date(2024, 1, 1), 4, 0, None), 4: (day, 7, -1, None),
    }


def test_reports_on_equal_data_restate_nothing(spark, sf0001):
    staging = read_staging(spark, sf0001)
    assert decisions.restated_figures(staging, staging).count() == 0


@pytest.mark.parametrize("table", [decisions.stock_cover, decisions.customer_master])
def test_unused_columns_are_not_shuffled(spark, sf0001, table):
    plan = table(read_staging(spark, sf0001), dt.date(2025, 2, 28))._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert shuffled and not any("product_description" in line for line in shuffled)
