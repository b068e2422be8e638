"""Sales analytics against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storewise import jobs
from storewise.plans import analytics
from storewise.plans import analytics_sql as Q
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (jobs.calendar_filled_monthly_sales, Q.CALENDAR_FILLED_MONTHLY_SALES_SQL),
    (jobs.customer_rfm, Q.CUSTOMER_RFM_SQL),
    (jobs.cohort_retention, Q.COHORT_RETENTION_SQL),
    (jobs.price_outliers_by_category, Q.PRICE_OUTLIERS_BY_CATEGORY_SQL),
    (jobs.till_revenue_gap, Q.TILL_REVENUE_GAP_SQL),
    (jobs.rating_sales_correlation, Q.RATING_SALES_CORRELATION_SQL),
    (jobs.basket_association_rules, Q.BASKET_ASSOCIATION_RULES_SQL),
    (jobs.supplier_share_by_year, Q.SUPPLIER_SHARE_BY_YEAR_SQL),
    (jobs.product_price_changes, Q.PRODUCT_PRICE_CHANGES_SQL),
    (jobs.top_products_by_category, Q.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (jobs.store_rank_in_country, Q.STORE_RANK_IN_COUNTRY_SQL),
    (jobs.monthly_revenue_growth, Q.MONTHLY_REVENUE_GROWTH_SQL),
    (jobs.running_store_revenue, Q.RUNNING_STORE_REVENUE_SQL),
    (jobs.revenue_rollup, Q.REVENUE_ROLLUP_SQL),
    (jobs.revenue_cube, Q.REVENUE_CUBE_SQL),
    (jobs.sale_price_in_force, Q.SALE_PRICE_IN_FORCE_SQL),
    (jobs.category_month_pivot, Q.CATEGORY_MONTH_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    actual = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def test_top_k_keeps_ties_across_partitions(spark):
    from storewise.operators.ranking import top_k_per_group

    # Made-up revenues: group "a" has a three-way tie at rank 2 spread over partitions.
    rows = [("a", "p1", 10), ("a", "p2", 8), ("a", "p3", 8), ("a", "p4", 8), ("a", "p5", 1), ("b", "q1", 3)]
    df = spark.createDataFrame(rows, "g string, p string, v int").repartition(4)
    got = {(r["p"], r["rank"]) for r in top_k_per_group(df, ["g"], "v", 2).collect()}
    assert got == {("p1", 1), ("p2", 2), ("p3", 2), ("p4", 2), ("q1", 1)}


def test_equal_ratings_have_no_correlation(spark, sf0001):
    staging = spark.read.parquet(f"{sf0001}/mock_data.parquet").withColumn("product_rating", F.lit("3.70").cast("decimal(3,2)"))
    assert not analytics.rating_sales_correlation(staging.repartition(7)).filter("corr is not null").count()
