"""Audits and staging checks against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storewise import jobs
from storewise.plans import checks
from storewise.plans import checks_sql as Q
from storewise.plans.checks import quarantine_report, resent_records
from storewise.sources.staging import read_staging
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (jobs.star_row_counts, Q.STAR_ROW_COUNTS_SQL),
    (jobs.fact_summary, Q.FACT_SUMMARY_SQL),
    (jobs.mart_preview, Q.MART_PREVIEW_SQL),
    (jobs.staging_load_audit, Q.STAGING_LOAD_AUDIT_SQL),
    (jobs.lookup_fanout_keys, Q.LOOKUP_FANOUT_KEYS_SQL),
    (jobs.dim_products_conflicts, Q.DIM_PRODUCTS_CONFLICTS_SQL),
    (jobs.csv_resend_check, Q.CSV_RESEND_CHECK_SQL),
    (jobs.fact_orphan_ids, Q.FACT_ORPHAN_IDS_SQL),
    (jobs.revenue_reconciliation, Q.REVENUE_RECONCILIATION_SQL),
    (jobs.staging_exact_duplicates, Q.STAGING_EXACT_DUPLICATES_SQL),
    (jobs.staging_dedup, Q.STAGING_DEDUP_SQL),
    (jobs.staging_profile, Q.STAGING_PROFILE_SQL),
    (jobs.staging_rule_checks, Q.STAGING_RULE_CHECKS_SQL),
    (jobs.dense_surrogate_ids, Q.DENSE_SURROGATE_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    actual = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def test_reconciliation_laws(spark, odd):
    rows = {r["source"]: r for r in jobs.revenue_reconciliation(spark, odd).collect()}
    assert rows["fact_exact"]["total_revenue"] == rows["staging"]["total_revenue"]
    assert rows["fact_exact"]["row_count"] == rows["staging"]["row_count"]
    for mart in ("sales_by_product", "sales_by_customer", "sales_by_time", "sales_by_store", "sales_by_supplier"):
        assert rows[mart]["total_revenue"] == rows["fact_lookup"]["total_revenue"]


def test_dense_ids_do_not_depend_on_partitioning(spark, sf001):
    from storewise.operators.keys import dense_ids

    base = spark.read.parquet(f"{sf001}/mock_data.parquet").select("customer_email").distinct()
    one = dense_ids(base.coalesce(1), ["customer_email"], "i").collect()
    many = dense_ids(base.repartition(13), ["customer_email"], "i").collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)
    ids = sorted(r["i"] for r in one)
    assert ids == list(range(1, len(ids) + 1))


def test_quarantine_report_names_the_first_fault(spark):
    # records made up for the test
    good = "7" + "," * 49
    records = ["header", good, good, '"' + good, "a,b", "x" + "," * 49, good + ",", good[:-1] + '"' + "," + '"', '7,a"b"c' + "," * 48]
    lines = spark.createDataFrame(
        [("a.csv", i + 1, r) for i, r in enumerate(records)], "file_name string, line_no int, record string"
    ).selectExpr("cast(line_no as long) as line_id", "file_name", "line_no", "cast(null as timestamp) as received_at", "record")
    found = {r["reason"]: (r["bad_records"], r["file_records"], r["share"]) for r in quarantine_report(lines).collect()}
    assert found == {
        "unbalanced_quotes": (1, 8, 1 / 8), "field_count": (4, 8, 4 / 8), "bad_integer": (1, 8, 1 / 8)
    }


def test_resends_count_from_the_second_file_on(spark):
    # File names, times and records made up for the test; b and c arrive together, d holds a header only.
    rows = [("c", 2, "x", 5), ("c", 3, "x", 5), ("b", 2, "x", 5), ("b", 3, "X ", 9), ("b", 4, "y", 5), ("a", 2, "y", 7), ("d", 1, "x", 8)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, record string, t int").selectExpr(
        "file_name", "line_no", "record", "timestamp_seconds(t) as received_at"
    )
    found = {r[0]: tuple(r[2:]) for r in resent_records(lines).collect()}
    assert found == {"b": (3, 0, 0.0), "c": (2, 2, 1.0), "a": (1, 1, 1.0), "d": (0, 0, None)}


def test_only_rows_with_equal_hashes_are_compared_at_full_width(spark, odd, monkeypatch):
    staging = read_staging(spark, odd)
    single, others = checks._apart(staging)
    assert single.count() > 0 and others.count() == sum(r["copies"] for r in checks.exact_duplicates(staging).collect())
    # rows that differ stay apart even if all have the same hash
    monkeypatch.setattr(checks, "_row_hash", lambda: F.lit(1).cast("long"))
    assert_same_rows(checks.deduplicate(staging).collect(), staging.distinct().collect())
