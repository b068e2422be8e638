"""Later-delivery jobs: staging merge, late months, customer history, mart merge, identities, star append."""

from __future__ import annotations

import datetime
import re

import pytest

from storewise import jobs
from storewise.plans import late as L
from storewise.plans import late_sql as Q
from storewise.plans import star_sql
from storewise.sources.staging import STAGING_NAMES, STAGING_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (jobs.staging_merge_late_delivery, Q.STAGING_MERGE_LATE_DELIVERY_SQL),
    (jobs.late_rows_by_month, Q.LATE_ROWS_BY_MONTH_SQL),
    (jobs.scd2_customer_history, Q.SCD2_CUSTOMER_HISTORY_SQL),
    (jobs.mart_merge_late_delivery, Q.MART_MERGE_LATE_DELIVERY_SQL),
    (jobs.late_delivery_refresh, Q.LATE_DELIVERY_REFRESH_SQL),
    (jobs.customer_identity_resolution, Q.CUSTOMER_IDENTITY_RESOLUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    actual = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def test_identity_groups_chain_transitively(spark):
    from storewise.plans.late import resolve_identities

    # Made-up ids: 1-2 share a@x, 2-3 share B@x (case and blanks differ), 4 alone, 5 has only ''.
    rows = [(1, "a@x"), (2, " A@x"), (2, "b@x"), (3, "B@X "), (4, "c@x"), (5, ""), (6, None)]
    df = spark.createDataFrame(rows, "sale_customer_id int, customer_email string")
    got = {(r[0], r[1], r[2]) for r in resolve_identities(df).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_star_append_keeps_ids_and_adds_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    fact = jobs.star_incremental_append(spark, data_dir)
    rows = fact.collect()
    main, late = con.execute("SELECT (SELECT count(*) FROM mock_data), (SELECT count(*) FROM mock_data_late)").fetchone()
    assert len(rows) == main + late
    assert all(all(r[c] is not None for c in ("supplier_id", "store_id", "product_id", "customer_id", "seller_id", "time_id"))
               for r in rows)
    revenue = con.execute(
        "SELECT sum(product_price * sale_quantity) FROM (SELECT * FROM mock_data UNION ALL SELECT * FROM mock_data_late)"
    ).fetchone()[0]
    assert sum(r["total_price"] for r in rows if r["total_price"] is not None) == revenue
    # The main delivery's rows are exactly its own exact fact.
    start = con.execute(star_sql.FACT_SALES_EXACT_SQL).fetchall()
    start_keys = {tuple(r) for r in start}
    assert start_keys <= {tuple(r) for r in rows}


def test_large_deliveries_are_compared_by_digest(spark):
    empty = dict.fromkeys(STAGING_NAMES)
    stored = [{**empty, "id": 1, "customer_first_name": "ab", "sale_date": datetime.date(2024, 5, 1)}]
    sent = [*stored, *stored, {**stored[0], "customer_first_name": None, "customer_last_name": "ab"}]
    sent += [{**stored[0], "customer_first_name": "a", "customer_last_name": "b"}, {**stored[0], "customer_last_name": ""}]
    main, late = (spark.createDataFrame(rows, STAGING_SCHEMA) for rows in (stored, sent))
    by_month = L.late_rows_by_month(main, late)
    assert [tuple(r) for r in by_month.collect()] == [(2024, 5, 5, None, 2)]
    new = L.new_rows(main, late)
    names = [(None, "ab"), ("a", "b"), ("ab", "")]
    assert sorted([tuple(r)[1:3] for r in new.collect()], key=str) == sorted(names, key=str)

    def wide_shuffles(df):
        return len(re.findall(r"hashpartitioning\((?:coalesce\()?id#", df._jdf.queryExecution().executedPlan().toString()))

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert wide_shuffles(L.late_rows_by_month(main, late)) == 0
        assert wide_shuffles(L.new_rows(main, late)) <= 1  # to find repeats within the delivery
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
