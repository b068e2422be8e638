"""The star with agreed rows, against reference SQL and made-up conflicts."""

from __future__ import annotations

import pytest

from storewise import jobs
from storewise.plans import golden, golden_sql
from storewise.sources.staging import STAGING_COLUMNS, read_staging
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_products_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.golden_star_build(spark, data_dir).collect(), duck(data_dir).execute(golden_sql.GOLDEN_PRODUCTS_SQL).fetchall())


def test_every_sale_becomes_one_fact_row(spark, odd):
    staging = read_staging(spark, odd)
    star = golden.build_golden_star(staging)
    facts = star["fact_sales"].collect()
    assert len(facts) == staging.count()
    for name, key in (("dim_products", "product_id"), ("dim_suppliers", "supplier_id"), ("dim_stores", "store_id"),
                      ("dim_customers", "customer_id"), ("dim_sellers", "seller_id"), ("dim_time", "time_id")):
        ids = [r[key] for r in star[name].collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1)) and {r[key] for r in facts} == set(ids)


def test_the_most_frequent_spelling_wins_and_ties_go_to_the_smallest(spark):
    # Made-up stores: three spellings of one, a tie for the second, and one without a name.
    rows = [("Zoo ", "Rome", "IT"), ("zoo", "\tRome", "IT"), ("ZOO", "rome", None), (" zoo", "Rome", "IT"),
            ("Ark", "Oslo", "NO"), ("ark", "Oslo", None), (None, "", "x")]
    clean = golden.clean_staging(spark.createDataFrame(rows, "store_name string, store_city string, store_country string").selectExpr(
        "*", *[f"cast(null as {t.simpleString()}) as {c}" for c, t in STAGING_COLUMNS if c not in ("store_name", "store_city", "store_country")]))
    found = {tuple(r) for r in golden.agreed_rows(clean, golden.STORES).select("store_name", "city", "country").collect()}
    assert found == {("zoo", "Rome", "IT"), ("Ark", "Oslo", "NO"), (None, "", "x")}

