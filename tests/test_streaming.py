"""Stored state of streams: merged batches, restarts, spells in any order of arrival."""

from __future__ import annotations

import itertools

import pytest

from storewise.sources.staging import STAGING_SCHEMA, read_staging
from storewise.sources.workspace import run_folder
from storewise.streaming import jobs as SJ
from tests.compare import assert_same_rows


def _land(spark, rows, folder):
    """Sales made up for the test: customer, day of 2024 or date, price."""
    sales = spark.createDataFrame(rows, "sale_customer_id int, d string, product_price double")
    values = {"sale_customer_id": "sale_customer_id", "sale_date": "cast(d as date)", "product_price": "product_price", "sale_quantity": "1"}
    sales.selectExpr(*[f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in STAGING_SCHEMA]) \
        .coalesce(1).write.mode("append").parquet(folder)


def test_spells_do_not_depend_on_the_order_of_arrival(spark, monkeypatch):
    monkeypatch.setattr(SJ, "MERGE_EVERY", 2)
    batches = [
        [(1, "2024-01-01", 1.0), (1, "2024-03-01", 2.0), (2, "2099-01-01", 5.0), (None, "2024-01-01", 1.0)],
        [(1, "2024-01-31", 4.0), (1, "2024-01-31", 4.0), (2, "2024-05-05", None)],  # joins both spells of customer 1
        [(1, "2024-04-01", 8.0), (3, None, 1.0)],  # 31 days after the last one
    ]
    expected = {(1, "2024-01-01", "2024-03-01", 4, 11.0), (1, "2024-04-01", "2024-04-01", 1, 8.0),
                (2, "2024-05-05", "2024-05-05", 1, None), (2, "2099-01-01", "2099-01-01", 1, 5.0)}
    for order in list(itertools.permutations(batches))[::2]:
        drop, work = run_folder(spark, "spells-test"), run_folder(spark, "spells-test")
        for rows in order:  # every run resumes the one before
            _land(spark, rows, drop)
            found = SJ.stream_buying_spells(spark, drop, work)
        rows = found.collect()
        assert len(rows) == len(expected)
        assert {(r[0], str(r[1]), str(r[2]), r[3], None if r[4] is None else float(r[4])) for r in rows} == expected


@pytest.mark.parametrize("batches", [3, 4, 5])
def test_merged_batches_spare_readers_the_past(spark, batches, monkeypatch):
    monkeypatch.setattr(SJ, "MERGE_EVERY", 2)
    sink = run_folder(spark, "merge-test")
    store = SJ.upsert_batches(sink, ["k"])
    for n in range(batches):
        store(spark.createDataFrame([(None, n), (n % 2, n)], "k int, v int"), n)
    schema = spark.createDataFrame([], "k int, v int").schema
    stored = SJ.read_upserts(spark, sink, ["k"], schema)
    last = batches - 1
    assert {tuple(r) for r in stored.collect()} == {(None, last), (last % 2, last), (1 - last % 2, last - 1)}
    read = {f.split("batch_id=")[1].split("/")[0] for f in stored.inputFiles()}
    assert len(read) <= 3
    rerun = SJ.read_upserts(spark, sink, ["k"], schema, before=last)
    assert {tuple(r) for r in rerun.collect()} == {(None, last - 1), ((last - 1) % 2, last - 1), (last % 2, last - 2)}


def test_monthly_mart_over_merged_batches(spark, odd, monkeypatch):
    monkeypatch.setattr(SJ, "MERGE_EVERY", 2)
    from storewise.plans.late import monthly_sales

    staging, drop = read_staging(spark, odd), run_folder(spark, "monthly-test")
    staging.repartition(5).write.parquet(drop)
    found = SJ.stream_monthly_sales(spark, drop, run_folder(spark, "monthly-test"), max_files=1)
    assert_same_rows(found.collect(), monthly_sales(staging).collect())
