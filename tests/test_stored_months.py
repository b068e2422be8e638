"""The stored monthly mart of the sales stream, and text values that CSV files must keep."""

import datetime as dt
from decimal import Decimal

from storewise.sources.csv_files import read_csv_drop, write_csv_drop
from storewise.sources.staging import STAGING_SCHEMA
from storewise.streaming import jobs

JANUARY, FEBRUARY = dt.date(2024, 1, 5), dt.date(2024, 2, 5)


def test_each_delivery_replaces_the_months_it_touches(spark, tmp_path):
    drop, work = str(tmp_path / "drop"), str(tmp_path / "work")

    def deliver(*sales):
        rows = [dict(id=i, sale_date=day, product_price=Decimal(2), sale_quantity=n) for i, day, n in sales]
        spark.createDataFrame(rows, STAGING_SCHEMA).write.mode("append").parquet(drop)
        mart = jobs.stream_monthly_sales(spark, drop, work)
        return {(r.year, r.month): (r.total_revenue, r.order_count, r.item_count) for r in mart.collect()}

    undated = {(None, None): (2, 1, 1)}
    assert deliver((1, JANUARY, 3), (1, JANUARY, 1), (2, None, 1)) == {(2024, 1): (8, 1, 2)} | undated
    # the second call also resumes the stopped stream
    assert deliver((1, JANUARY, 1), (3, JANUARY, 1), (4, FEBRUARY, 5)) == {
        (2024, 1): (12, 2, 4),
        (2024, 2): (10, 1, 1),
    } | undated
    stored = spark.read.parquet(f"{work}/mart")
    assert stored.where("year is null").count() == 1  # untouched months aren't written again


def test_csv_files_keep_control_characters_and_tell_empty_from_null(spark, tmp_path):
    names = ["\u0001", "", None, "a\nb", '"']
    rows = spark.createDataFrame([dict(id=i, customer_first_name=n) for i, n in enumerate(names)], STAGING_SCHEMA)
    write_csv_drop(rows, str(tmp_path / "csv"), 2)
    loaded = read_csv_drop(spark, str(tmp_path / "csv")).select("id", "customer_first_name").collect()
    assert {r.id: r.customer_first_name for r in loaded} == dict(enumerate(names))
