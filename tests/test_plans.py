"""Physical plan checks: no Python UDFs, no cartesian products, no single-partition exchange."""

from __future__ import annotations

import pytest

from storewise import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.fact_sales_lookup, jobs.fact_sales_exact, jobs.sales_by_time, jobs.sales_by_customer,
     jobs.sales_by_product, jobs.top_products_by_category, jobs.csv_staging_load],
    ids=lambda j: j.__name__,
)
def test_plan_has_no_slow_or_serial_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan"


def test_staging_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.sales_by_time(spark, sf0001))
    assert "product_description" not in plan
    assert "customer_email" not in plan
