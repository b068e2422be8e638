"""Sketch error bounds, sampling laws and model outputs, checked against exact answers."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from storewise import jobs
from storewise.plans import estimates, models
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_customer_estimates_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(
        ((y, m), n)
        for y, m, n in duck(data_dir).execute(
            "SELECT year(sale_date), month(sale_date), count(DISTINCT lower(trim(customer_email, ' '))) "
            "FROM mock_data GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r["year"], r["month"]): r["est_customers"] for r in jobs.approx_distinct_customers_by_month(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_price_quantiles_within_rank_error(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT trim(product_category, ' '), product_price FROM mock_data WHERE product_price IS NOT NULL"
    ).fetchall()
    by_cat: dict = {}
    for c, p in rows:
        by_cat.setdefault(c, []).append(p)
    got = {r["category"]: r for r in jobs.approx_price_quantiles_by_category(spark, sf001).collect()}
    assert got.keys() == by_cat.keys()
    for c, prices in by_cat.items():
        prices.sort()
        n = len(prices)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[c][col]
            exact_pos = math.ceil(q * n)
            lo = prices.index(value) + 1
            hi = n - prices[::-1].index(value)
            assert lo - 0.01 * n <= exact_pos <= hi + 0.01 * n


def test_top_products_thresholds(spark, sf001):
    counts = dict(duck(sf001).execute(
        "SELECT sale_product_id, count(*) FROM mock_data WHERE sale_product_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(counts.values())
    got = {r["sale_product_id"]: r["est_rows"] for r in jobs.approx_top_products(spark, sf001).collect()}
    assert {p for p, n in counts.items() if n > 0.01 * total} <= got.keys()
    for p, est in got.items():
        assert counts[p] > 0.005 * total
        assert abs(est - counts[p]) <= 0.005 * total


def test_store_sample_is_reproducible_sub_multiset(spark, sf001):
    sample = jobs.stratified_store_sample(spark, sf001).collect()
    again = jobs.stratified_store_sample(spark, sf001).collect()
    assert Counter(map(tuple, sample)) == Counter(map(tuple, again))
    everything = Counter(tuple(r) for r in duck(sf001).execute("SELECT * FROM mock_data").fetchall())
    assert not Counter(map(tuple, sample)) - everything
    strata = Counter((r["store_name"].strip(" ") if r["store_name"] is not None else None,
                      r["store_city"].strip(" ") if r["store_city"] is not None else None) for r in sample)
    sizes = Counter(duck(sf001).execute(
        "SELECT trim(store_name, ' '), trim(store_city, ' ') FROM mock_data").fetchall())
    for key, n in sizes.items():
        assert abs(strata.get(key, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_rating_model_no_worse_than_mean(spark, sf001):
    rows = jobs.rating_regression(spark, sf001).collect()
    test = [r for r in rows if r["in_test"]]
    train = [r for r in rows if not r["in_test"]]
    assert 0.1 < len(test) / len(rows) < 0.3
    mean = sum(r["actual_rating"] for r in train) / len(train)
    rmse = math.sqrt(sum((r["predicted_rating"] - r["actual_rating"]) ** 2 for r in test) / len(test))
    base = math.sqrt(sum((mean - r["actual_rating"]) ** 2 for r in test) / len(test))
    assert rmse <= 1.02 * base


def test_forecast_covers_three_months_per_category(spark, sf001):
    rows = jobs.monthly_demand_forecast(spark, sf001).collect()
    per_cat = Counter(r["category"] for r in rows)
    assert per_cat and set(per_cat.values()) == {3}
    assert all(r["forecast_units"] >= 0 for r in rows)


def test_segments_and_recommendations(spark, sf001):
    seg = jobs.customer_segments(spark, sf001).collect()
    ids = [r["sale_customer_id"] for r in seg]
    assert len(ids) == len(set(ids)) and len({r["segment"] for r in seg}) == 4
    recs = jobs.product_recommendations(spark, sf001).collect()
    per_customer = Counter(r["sale_customer_id"] for r in recs)
    assert per_customer and max(per_customer.values()) <= 10
    assert {r["rank"] for r in recs} <= set(range(1, 11))


def test_forecast_matches_row_by_row_computation(spark, sf001):
    import pandas as pd

    rows = duck(sf001).execute(
        "SELECT trim(product_category, ' ') AS category, sale_date, sale_quantity FROM mock_data "
        "WHERE sale_date IS NOT NULL AND sale_date <= current_date"
    ).df()
    rows["month"] = pd.to_datetime(rows["sale_date"]).dt.to_period("M")
    units = rows.groupby(["category", "month"], dropna=False)["sale_quantity"].sum().astype(float)
    first, last = rows["month"].min(), rows["month"].max()
    calendar = pd.period_range(first, last, freq="M")
    per_moy = pd.Series(calendar.month).value_counts()
    expected = {}
    for cat, series in units.groupby(level=0, dropna=False):
        s = series.droplevel(0)
        level = s[s.index > last - 12].sum() / 12.0
        overall = s.sum() / len(calendar)
        for h in (1, 2, 3):
            target = last + h
            moy_mean = s[s.index.month == target.month].sum() / per_moy.get(target.month, 1)
            index = moy_mean / overall if overall > 0 else 1.0
            key = (None if pd.isna(cat) else cat, target.year, target.month)
            expected[key] = level * index
    got = {(r["category"], r["year"], r["month"]): r["forecast_units"]
           for r in jobs.monthly_demand_forecast(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-6 * max(1.0, abs(v))



def test_segment_features_are_exact_rfm(spark, sf001):
    expected = {
        r[0]: (r[1], r[2], r[3])
        for r in duck(sf001).execute(
            "SELECT sale_customer_id, greatest((SELECT max(sale_date) FROM mock_data WHERE year(sale_date) < 2099) "
            "- max(sale_date), 0), count(DISTINCT sale_date), "
            "CAST(coalesce(sum(product_price * sale_quantity), 0) AS DECIMAL(31,2)) FROM mock_data "
            "WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    rows = jobs.customer_segments(spark, sf001).collect()
    got = {r["sale_customer_id"]: (r["recency_days"], r["frequency"], r["monetary"]) for r in rows}
    assert got == expected
    mistyped = {r[0] for r in duck(sf001).execute("SELECT sale_customer_id FROM mock_data WHERE year(sale_date) = 2099").fetchall()}
    members = {r["segment"]: set() for r in rows}
    for r in rows:
        members[r["segment"]].add(r["sale_customer_id"])
    assert all(ids - mistyped for ids in members.values())


def test_mistyped_dates_do_not_move_the_end_of_business(spark):
    # Made-up sales: a busy week in 2024, one sale dated a century early and two dated in 2099.
    days = ["1924-05-01", *["2024-05-01"] * 3, "2024-05-08", "2099-12-30", "2099-12-31", None]
    sales = spark.createDataFrame([(d,) for d in days], "d string").selectExpr("cast(d as date) as sale_date")
    assert models.last_regular_date(sales).isoformat() == "2024-05-08"
    assert models.last_regular_date(sales.filter("sale_date is null")) is None


def test_store_sample_does_not_depend_on_file_splits(spark):
    path = f"{data_root()}/sf0.1/mock_data.parquet"
    samples = []
    for split in ("128m", "1m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        samples.append(Counter(map(tuple, estimates.stratified_store_sample(spark.read.parquet(path)).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1]
    kept = Counter((r[25].strip(" ") if r[25] is not None else None, r[27].strip(" ") if r[27] is not None else None)
                   for r in samples[0].elements())
    sizes = duck(f"{data_root()}/sf0.1").execute(
        "SELECT trim(store_name, ' '), trim(store_city, ' '), count(*) FROM mock_data GROUP BY ALL").fetchall()
    assert all(n // 100 <= kept[name, city] <= -(-n // 100) for name, city, n in sizes)


def test_segments_count_every_dated_sale(spark, sf001):
    staging = spark.read.parquet(f"{sf001}/mock_data.parquet")
    one = staging.filter("sale_customer_id is not null and sale_date is not null").limit(1)
    later = one.withColumn("sale_customer_id", F.lit(987654321)).withColumn("sale_date", F.lit("2026-03-01").cast("date"))
    found = models.customer_segments(staging.unionByName(later)).filter("sale_customer_id = 987654321").collect()
    assert [r["frequency"] for r in found] == [1]


def test_return_prediction_beats_the_base_rate_and_sees_no_later_sale(spark, sf001):
    found = {r[0]: tuple(r)[1:] for r in jobs.customer_return_prediction(spark, sf001).collect()}
    expected = duck(sf001).execute(
        "SELECT sale_customer_id, bool_or(sale_date BETWEEN '2024-10-01' AND '2024-12-31') FROM mock_data "
        "WHERE sale_customer_id IS NOT NULL GROUP BY 1 HAVING min(sale_date) < '2024-10-01'").fetchall()
    assert {c: returned for c, (_, returned) in found.items()} == dict(expected)
    rate = sum(returned for _, returned in found.values()) / len(found)
    assert sum((p - returned) ** 2 for p, returned in found.values()) / len(found) <= 0.8 * rate * (1 - rate)

    cut_off = datetime.date(2024, 10, 1)
    sales = spark.read.parquet(f"{sf001}/mock_data.parquet")
    later = F.when(F.col("sale_date") >= F.lit(cut_off), F.lit("2031-01-01").cast("date")).otherwise(F.col("sale_date"))
    moved = models.return_prediction(sales.withColumn("sale_date", later), cut_off).collect()
    assert {r[0]: r[1] for r in moved} == {c: p for c, (p, _) in found.items()} and not any(r[2] for r in moved)
    recent = models.return_prediction(sales.where("sale_date >= date '2024-02-01'"), cut_off)
    assert {r[1] for r in recent.collect()} == {0.5}


def test_return_prediction_works_in_a_session_that_observed_rows(spark):
    days = [(c, datetime.date(year, month, 5)) for c in range(8) for year in (2022, 2023, 2024) for month in (3, 11) if month == 3 or c % 2]
    sales = spark.createDataFrame(days, "sale_customer_id int, sale_date date")
    seen = Observation()
    sales.observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": len(days)}
    found = {r[0]: tuple(r)[1:] for r in models.return_prediction(sales, datetime.date(2024, 10, 1)).collect()}
    assert {c: returned for c, (_, returned) in found.items()} == {c: c % 2 == 1 for c in range(8)}
    assert all((p > 0.5) == returned for p, returned in found.values())


def test_best_products_hold_every_customer_against_every_product(spark, monkeypatch):
    monkeypatch.setattr(models, "CUSTOMERS_AT_ONCE", 7)
    monkeypatch.setattr(models, "PRODUCTS_AT_ONCE", 5)
    rng = np.random.default_rng(3)
    customers, products = rng.normal(size=(40, 4)).astype("f"), (rng.normal(size=(33, 4)) * rng.exponential(size=(33, 1))).astype("f")
    factors = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>") for x in (customers, products)]
    found = {(r["sale_customer_id"], r["rank"]): r["sale_product_id"] for r in models.best_products(*factors, 3).collect()}
    best = np.argsort(-(customers @ products.T), axis=1)[:, :3]
    assert found == {(i, k + 1): int(p) for i, row in enumerate(best) for k, p in enumerate(row)}
    assert models.best_products(*factors, 50).count() == 40 * 33
