"""Loading, CSV round trips and publishing to catalog storage."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise import jobs
from storewise.plans import marts, publish, star_sql
from storewise.sources import csv_records
from storewise.sources.staging import STAGING_NAMES, read_staging
from storewise.sources.workspace import run_folder
from tests.brute_csv import parse
from tests.compare import assert_same_rows
from tests.conftest import duck


def _brute_staging(data_dir: str) -> list[tuple]:
    lines = duck(data_dir).execute("SELECT line_no, record FROM csv_lines").fetchall()
    rows = [parse(rec) for no, rec in lines if no != 1]
    return [r for r in rows if r is not None]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_load_matches_row_by_row_parse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.csv_staging_load(spark, data_dir).collect(), _brute_staging(data_dir))


def test_reload_twice_keeps_one_load(spark, sf001):
    assert_same_rows(jobs.staging_reload(spark, sf001).collect(), _brute_staging(sf001))


def test_refresh_chain_publishes_monthly_mart_of_loaded_rows(spark, sf001):
    staged = pd.DataFrame(_brute_staging(sf001), columns=STAGING_NAMES)
    con = duckdb.connect()
    con.register("loaded", staged)
    con.execute(
        "CREATE VIEW mock_data AS SELECT * REPLACE (CAST(product_price AS DECIMAL(10,2)) AS product_price, "
        "CAST(product_rating AS DECIMAL(3,2)) AS product_rating, CAST(sale_quantity AS INTEGER) AS sale_quantity, "
        "CAST(product_reviews AS INTEGER) AS product_reviews, CAST(id AS BIGINT) AS id, "
        "CAST(sale_date AS DATE) AS sale_date) FROM loaded"
    )
    expected = con.execute(star_sql.SALES_BY_TIME_SQL).fetchall()
    assert_same_rows(jobs.csv_to_marts_refresh(spark, sf001).collect(), expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_roundtrip_is_lossless(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute("SELECT * FROM mock_data").fetchall()
    assert_same_rows(jobs.staging_csv_roundtrip(spark, data_dir).collect(), expected)


def test_csv_writer_dialect(spark, tmp_path):
    from storewise.sources.csv_files import write_csv_drop
    from storewise.sources.staging import STAGING_SCHEMA

    # Made-up row exercising quoting: commas, quotes, a newline, edge blanks, '' and NULL.
    values = {n: None for n in STAGING_NAMES}
    values.update(id=1, customer_first_name=" Ann", customer_last_name="", product_description='a, "b"\nc')
    df = spark.createDataFrame([tuple(values[n] for n in STAGING_NAMES)], STAGING_SCHEMA)
    write_csv_drop(df, str(tmp_path / "out"), files=2)
    texts = [open(f, encoding="utf-8").read() for f in glob.glob(str(tmp_path / "out" / "*" / "*.txt"))]
    assert len(texts) == 2 and all(t.startswith("id,customer_first_name,") for t in texts)
    body = "".join(t.split("\n", 1)[1] for t in texts)
    assert body.startswith('1," Ann","",')
    assert '"a, ""b""\nc"' in body


def test_star_roundtrip_returns_lookup_fact(spark, odd):
    expected = duck(odd).execute(star_sql.FACT_SALES_LOOKUP_SQL).fetchall()
    assert_same_rows(jobs.star_roundtrip(spark, odd).collect(), expected)


def test_star_build_counts(spark, sf001):
    from storewise.plans import publish_sql

    expected = duck(sf001).execute(publish_sql.STAR_SCHEMA_BUILD_SQL).fetchall()
    assert_same_rows(jobs.star_schema_build(spark, sf001).collect(), expected)


def test_report_publish_and_catalog(spark, sf001):
    from storewise.plans import publish_sql

    expected = duck(sf001).execute(publish_sql.REPORT_MARTS_PUBLISH_SQL).fetchall()
    assert_same_rows(jobs.report_marts_publish(spark, sf001).collect(), expected)
    listed = jobs.catalog_listing(spark, sf001).collect()
    assert_same_rows(listed, duck(sf001).execute(publish_sql.CATALOG_LISTING_SQL).fetchall())


def test_rerun_after_stop_leaves_one_copy(spark, odd):
    expected = duck(odd).execute(star_sql.SALES_BY_CUSTOMER_SQL).fetchall()
    assert_same_rows(jobs.marts_rerun_idempotent(spark, odd).collect(), expected)


def test_conform_types_and_range_check(spark, sf001):
    from pyspark.errors import PySparkException
    from storewise.plans import publish_sql
    from storewise.sources.storage import conform

    expected = duck(sf001).execute(publish_sql.MART_CONFORM_SQL).fetchall()
    assert_same_rows(jobs.mart_conform(spark, sf001).collect(), expected)
    # Made-up monthly row whose month does not fit an unsigned byte.
    bad = spark.createDataFrame([(2024, 300, None, 1, 1, 1.0)],
                                "year int, month int, total_revenue decimal(31,2), order_count bigint, "
                                "item_count bigint, avg_items_per_order double")
    with pytest.raises(PySparkException):
        conform(bad, "sales_by_time").collect()


@pytest.fixture
def many_files(spark):
    """Small results stay in as many files as there are shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _assert_key_order(stored, key):
    """Rows ascend within each file, and the files' ranges don't overlap; NULL comes first."""
    files = {}
    for name, value in stored.select(F.input_file_name(), key).collect():
        files.setdefault(name, []).append((value is not None, value))
    assert len(files) > 1
    assert all(rows == sorted(rows) for rows in files.values())
    ranges = sorted((rows[0], rows[-1]) for rows in files.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_sorted_files_have_disjoint_ranges(spark, sf001, many_files):
    stored = jobs.sorted_mart_files(spark, sf001)
    assert_same_rows(stored.collect(), duck(sf001).execute(star_sql.SALES_BY_STORE_SQL).fetchall())
    _assert_key_order(stored, "store_id")


def test_compacted_reports_keep_every_row_in_key_order(spark, odd, many_files):
    wh = publish.Warehouse(spark, run_folder(spark, "compact-test"))
    wh.prepare()
    main, late = (read_staging(spark, odd, name) for name in ("mock_data", "mock_data_late"))
    for staging in (main, main.union(late)):
        publish.publish_marts(wh, publish.build_star_tables(wh, staging))
    before = {name: wh.read(wh.reports, name).collect() for name in marts.MART_NAMES}
    for _ in range(2):  # compacting again changes nothing
        publish.compact_reports(wh)
        for name, rows in before.items():
            stored = wh.read(wh.reports, name)
            assert_same_rows(stored.collect(), rows)
            assert_same_rows(spark.table(wh.name(wh.reports, name)).collect(), rows)
            _assert_key_order(stored, marts.MART_KEYS[name][0]) if name != "sales_by_time" else None
    publish.publish_marts(wh, publish.read_star(wh), names=["sales_by_time"])  # later runs append to the compacted table
    assert wh.read(wh.reports, "sales_by_time").count() > len(before["sales_by_time"])


def test_csv_files_accept_both_date_forms_and_reject_bad_ones(spark, tmp_path):
    from pyspark.errors import PySparkException

    from storewise.sources.csv_files import read_csv_drop

    header = ",".join(STAGING_NAMES)
    empty = [""] * len(STAGING_NAMES)

    def record(date, price="1.005"):
        fields = list(empty)
        fields[STAGING_NAMES.index("id")] = "1"
        fields[STAGING_NAMES.index("sale_date")] = date
        fields[STAGING_NAMES.index("product_price")] = price
        return ",".join(fields)

    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("\n".join([header, record("2021-05-14"), record("5/14/2021")]) + "\n")
    rows = read_csv_drop(spark, str(good)).select("sale_date", "product_price").collect()
    assert {(str(r[0]), str(r[1])) for r in rows} == {("2021-05-14", "1.01")}
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "b.csv").write_text("\n".join([header, record("2/30/2021")]) + "\n")
    with pytest.raises(PySparkException):
        read_csv_drop(spark, str(bad)).collect()


def test_conform_null_policies(spark):
    from pyspark.errors import PySparkException
    from storewise.sources.storage import conform

    # Made-up monthly row with NULL keys and revenue, like the undated-sales group.
    row = spark.createDataFrame([(None, None, None, 0, 1, 0.0)],
                                "year int, month int, total_revenue decimal(31,2), order_count bigint, "
                                "item_count bigint, avg_items_per_order double")
    assert conform(row, "sales_by_time").first()["year"] is None
    assert conform(row, "sales_by_time", nulls="default").first()["total_revenue"] == 0.0
    with pytest.raises(PySparkException):
        conform(row, "sales_by_time", nulls="error").collect()


def test_numbers_are_whole_fields_and_rounded_once(spark):
    texts = ["12", "12\n", "1.5\n", "1.004999999996", "-1.005", ".5", "7.", "12345678.999", "x"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    whole, bad_whole = csv_records.convert_text(F.col("t"), T.IntegerType())
    money, bad_money = csv_records.convert_text(F.col("t"), T.DecimalType(10, 2))
    rows = frame.select(whole, bad_whole, money.cast("string"), bad_money).collect()
    assert [r[0] for r in rows] == [12] + [None] * 8
    assert [r[2] for r in rows] == ["12.00", None, None, "1.00", "-1.01", "0.50", "7.00", "12345679.00", None]
    assert all(r[1] == (r[0] is None) and r[3] == (r[2] is None) for r in rows)


def test_results_stay_readable_after_later_jobs(spark, odd):
    earlier = jobs.star_roundtrip(spark, odd)
    rows = earlier.count()
    jobs.star_schema_build(spark, odd)
    assert earlier.count() == rows
    refreshed = jobs.csv_to_marts_refresh(spark, odd)
    months = refreshed.count()
    jobs.report_marts_publish(spark, odd)
    assert refreshed.count() == months
    assert dict(spark.table("reports.sales_by_time").dtypes)["total_revenue"] == "double"
