"""Star dimensions, both facts and the report marts against their reference SQL."""

from __future__ import annotations

import pytest

from storewise import jobs
from storewise.plans import star_sql as Q
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (jobs.dim_products, Q.DIM_PRODUCTS_SQL),
    (jobs.dim_suppliers, Q.DIM_SUPPLIERS_SQL),
    (jobs.dim_stores, Q.DIM_STORES_SQL),
    (jobs.dim_customers, Q.DIM_CUSTOMERS_SQL),
    (jobs.dim_sellers, Q.DIM_SELLERS_SQL),
    (jobs.dim_time, Q.DIM_TIME_SQL),
    (jobs.fact_sales_lookup, Q.FACT_SALES_LOOKUP_SQL),
    (jobs.fact_sales_exact, Q.FACT_SALES_EXACT_SQL),
    (jobs.sales_by_product, Q.SALES_BY_PRODUCT_SQL),
    (jobs.sales_by_customer, Q.SALES_BY_CUSTOMER_SQL),
    (jobs.sales_by_time, Q.SALES_BY_TIME_SQL),
    (jobs.sales_by_time_exact, Q.SALES_BY_TIME_EXACT_SQL),
    (jobs.sales_by_store, Q.SALES_BY_STORE_SQL),
    (jobs.sales_by_supplier, Q.SALES_BY_SUPPLIER_SQL),
    (jobs.product_quality, Q.PRODUCT_QUALITY_SQL),
    (jobs.sales_by_seller, Q.SALES_BY_SELLER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    actual = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def test_exact_fact_keeps_one_row_per_sale(spark, odd):
    fact = jobs.fact_sales_exact(spark, odd)
    staging = spark.read.parquet(f"{odd}/mock_data.parquet")
    assert fact.count() == staging.count()
    assert fact.filter("supplier_id IS NULL OR product_id IS NULL OR time_id IS NULL").count() == 0
