"""Estimates and samples: distinct customers, price quantiles, top products, store samples.

The sketches are Spark's mergeable aggregates (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so each partition builds
a small sketch and only sketches are shuffled, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.columns import normalised_email, trim_spaces
from storewise.sources.staging import STAGING_NAMES

# Relative standard deviation of the distinct-count sketch; 5 deviations stay under 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(staging: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct normalised customer e-mails per (year, month) of sale date."""
    return staging.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.approx_count_distinct(normalised_email("customer_email"), rsd).alias("est_customers")
    )


def approx_price_quantiles_by_category(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of unit price per trimmed category, from quantile summaries."""
    q = F.percentile_approx("product_price", [0.5, 0.9, 0.99], accuracy)
    return (
        staging.filter(F.col("product_price").isNotNull())
        .groupBy(trim_spaces("product_category").alias("category"))
        .agg(q.alias("q"))
        .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def top_products(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of the sale rows that name a product.

    Per-product counts are combined on the map side before the shuffle, so
    the shuffle carries one row per product and partition; the counts are
    therefore exact, well inside any estimate's error allowance.
    """
    rows = staging.filter(F.col("sale_product_id").isNotNull())
    counts = rows.groupBy("sale_product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_rows") > total * F.lit(share))


def stratified_store_sample(staging: DataFrame, every: int = 100, seed: int = 42, bucket_rows: int = 5_000) -> DataFrame:
    """One of ``every`` rows of each store (trimmed name and city), to within one row.

    The rows of a store are ordered by a seeded hash of the whole row, and every ``every``-th is kept,
    counting from a place that depends on the store.  So the sample is the same however the input is
    split.  Rows are numbered in buckets of the hash, so a large store is not numbered by one task.
    """
    names = [trim_spaces("store_name"), trim_spaces("store_city")]
    store = F.xxhash64(*[part for n in names for part in (n.isNull(), F.coalesce(n, F.lit("")))])
    rows = staging.select(
        F.struct(*STAGING_NAMES).alias("row"),
        store.alias("store"),
        F.xxhash64(F.lit(seed), *STAGING_NAMES).alias("hash"),
    )
    buckets = staging.count() // bucket_rows + 1
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    before = Window.partitionBy("store").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("store", "bucket").count().select(
        "store", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = F.row_number().over(Window.partitionBy("store", "bucket").orderBy("hash"))
    numbered = rows.withColumn("within", within).join(earlier, ["store", "bucket"])
    first = F.pmod(F.xxhash64("store", F.lit(seed)), F.lit(every))
    return numbered.filter((F.col("earlier") + F.col("within")) % every == first).select("row.*")


def store_stratum(staging: DataFrame) -> DataFrame:
    """The stratum key of each row: trimmed store name and city."""
    return staging.select(trim_spaces("store_name").alias("store_name"), trim_spaces("store_city").alias("city"))
