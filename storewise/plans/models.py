"""Learned models over sales: rating regression, demand forecast, customer segments, recommendations.

Training data are built with DataFrame aggregations (one row per product,
customer or month) and fitted with Spark ML, whose estimators train on the
executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.columns import line_revenue, trim_spaces
from storewise.operators.batches import small_batches
from storewise.sources.workspace import checkpoint_root

SEED = 42


# ---- rating regression ----------------------------------------------------

_CATEGORICAL = ["product_category", "pet_category", "product_material", "supplier_country"]
_NUMERIC = ["product_price", "product_reviews", "product_weight"]


def product_features(staging: DataFrame) -> DataFrame:
    """One row per source product: mean recorded rating and its catalogue attributes."""
    rows = staging.filter(F.col("product_rating").isNotNull() & F.col("sale_product_id").isNotNull())
    return rows.groupBy("sale_product_id").agg(
        F.avg(F.col("product_rating").cast("double")).alias("actual_rating"),
        *[F.mode(trim_spaces(c)).alias(c) for c in _CATEGORICAL],
        *[F.avg(F.col(c).cast("double")).alias(c) for c in _NUMERIC],
    )


def held_out(id_col: str, share: float = 0.2, seed: int = SEED):
    """Deterministic split by a seeded hash of the id, independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(10_000)) < int(share * 10_000)


def rating_regression(staging: DataFrame, seed: int = SEED) -> DataFrame:
    """Predict each product's mean rating from its attributes; 20% of products are held out.

    A gradient-boosted tree model is fitted on the training products.  Its
    predictions are shrunk toward the training mean by a weight chosen on a
    validation slice of the training products, so a model that does not
    generalise falls back to the mean instead of doing worse than it.
    """
    from pyspark.ml.regression import GBTRegressor

    products = product_features(staging).withColumn("in_test", held_out("sale_product_id", 0.2, seed))
    filled = products.fillna("unknown", subset=_CATEGORICAL).fillna(0.0, subset=_NUMERIC)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in _CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORICAL], outputCols=[f"{c}_oh" for c in _CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in _CATEGORICAL] + _NUMERIC, outputCol="features")
    gbt = GBTRegressor(labelCol="actual_rating", featuresCol="features", maxDepth=3, maxIter=30, stepSize=0.1, seed=seed)
    train = filled.filter(~F.col("in_test"))
    validation = held_out("sale_product_id", 0.25, seed + 1)
    fit_part, check_part = train.filter(~validation), train.filter(validation)
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(fit_part)
    mean = train.agg(F.avg("actual_rating")).first()[0]
    weight = _best_shrink(model.transform(check_part), mean)
    final = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(train)
    scored = final.transform(filled)
    predicted = F.lit(weight) * F.col("prediction") + F.lit(1 - weight) * F.lit(mean)
    return scored.select(
        F.col("sale_product_id").cast("int"), "actual_rating", predicted.alias("predicted_rating"), "in_test"
    )


def _best_shrink(checked: DataFrame, mean: float) -> float:
    """Weight w in [0, 1] minimising the squared error of w * prediction + (1 - w) * mean."""
    gap = F.col("prediction") - mean
    shared, squared = checked.agg(F.sum(gap * (F.col("actual_rating") - mean)), F.sum(gap * gap)).first()
    return min(1.0, max(0.0, shared / squared)) if squared else 0.0


# ---- demand forecast ------------------------------------------------------


def last_regular_date(staging: DataFrame, gap_days: int = 366) -> dt.date | None:
    """The last date of regular business; lone dates far from it are typing errors.

    Sale dates fall into stretches wherever more than ``gap_days`` pass without a sale; regular business is the
    stretch with the most sales. At most one row for each calendar day reaches the driver.
    """
    stretches: list[tuple[int, dt.date]] = []
    for day, sales in sorted(staging.filter("sale_date is not null").groupBy("sale_date").count().collect()):
        joined = stretches and (day - stretches[-1][1]).days <= gap_days
        stretches.append((stretches.pop()[0] + sales if joined else sales, day))
    return max(stretches)[1] if stretches else None


def monthly_units(staging: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Units sold per trimmed category and calendar month, up to ``as_of`` (default: :func:`last_regular_date`)."""
    as_of = as_of or last_regular_date(staging)
    return (
        staging.filter(F.col("sale_date") <= F.lit(as_of).cast("date"))
        .groupBy(trim_spaces("product_category").alias("category"), F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("sale_quantity").cast("double").alias("units"))
    )


def monthly_demand_forecast(staging: DataFrame, horizon: int = 3, as_of: dt.date | None = None) -> DataFrame:
    """Units per category for the ``horizon`` months after the last month of history.

    Forecast = recent level x seasonal index: the level is the mean monthly
    units over the last twelve months, the index is the mean of that calendar
    month over all years divided by the overall monthly mean.  Months without
    sales count as zero through the number of calendar months in the range.
    """
    units = monthly_units(staging, as_of)
    span = units.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    months_per_moy = calendar.groupBy(F.month("m").alias("moy")).agg(F.count(F.lit(1)).alias("n_moy"))
    n_months = calendar.agg(F.count(F.lit(1))).scalar()
    last = span.select("last").scalar()
    recent = units.filter(F.col("month") > F.add_months(last, -12))
    level = recent.groupBy("category").agg((F.sum("units") / 12.0).alias("level"))
    overall = units.groupBy("category").agg((F.sum("units") / n_months).alias("overall"))
    by_moy = (
        units.groupBy("category", F.month("month").alias("moy")).agg(F.sum("units").alias("moy_units"))
        .join(months_per_moy, "moy")
        .select("category", "moy", (F.col("moy_units") / F.col("n_moy")).alias("moy_mean"))
    )
    ahead = span.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last").select(
        "h", F.add_months("last", F.col("h")).alias("target")
    )
    # The target months: one small row per forecast step, broadcast to every category.
    targets = ahead.select("h", "target", F.month("target").alias("moy"))
    # Every category with history is forecast; one without recent sales has level 0.
    # Category may be NULL, so category joins are NULL-safe.
    per_category = overall.join(level.withColumnRenamed("category", "__c"),
                                F.col("category").eqNullSafe(F.col("__c")), "left").select(
        "category", F.coalesce(F.col("level"), F.lit(0.0)).alias("level"), "overall"
    )
    horizons = per_category.select(
        "category", "level", "overall", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    seasonal = by_moy.withColumnRenamed("category", "__c").withColumnRenamed("moy", "__moy")
    planned = horizons.join(F.broadcast(targets), "h")
    return (
        planned.join(
            seasonal, F.col("category").eqNullSafe(F.col("__c")) & (F.col("moy") == F.col("__moy")), "left"
        )
        .select(
            "category",
            F.year("target").alias("year"),
            F.month("target").alias("month"),
            F.col("h").cast("int").alias("horizon"),
            (
                F.col("level")
                * F.when(F.col("overall") > 0, F.coalesce(F.col("moy_mean"), F.lit(0.0)) / F.col("overall")).otherwise(1.0)
            ).alias("forecast_units"),
        )
    )


# ---- customer segments ----------------------------------------------------


def customer_segments(staging: DataFrame, k: int = 4, seed: int = SEED, as_of: dt.date | None = None) -> DataFrame:
    """K-means segments of source customers on standardised recency, frequency and spend.

    All dated sales count. Recency is in days before ``as_of``, by default the :func:`last_regular_date`, and 0
    for later sales.
    """
    from pyspark.ml.clustering import KMeans

    rows = staging.filter(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
    as_of = as_of or last_regular_date(rows)
    rfm = rows.groupBy("sale_customer_id").agg(
        F.greatest(F.datediff(F.lit(as_of).cast("date"), F.max("sale_date")), F.lit(0)).cast("double").alias("recency_days"),
        F.countDistinct("sale_date").cast("double").alias("frequency"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("double").alias("monetary"),
    )
    assembler = VectorAssembler(inputCols=["recency_days", "frequency", "monetary"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(rfm)
    return model.transform(rfm).select(
        F.col("sale_customer_id").cast("int"),
        F.col("segment").cast("int"),
        F.col("recency_days").cast("int"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("decimal(31,2)"),
    )


# ---- recommendations ------------------------------------------------------


def product_recommendations(staging: DataFrame, n: int = 10, seed: int = SEED) -> DataFrame:
    """Top ``n`` products per customer from implicit feedback (rows bought), by alternating least squares."""
    from pyspark.ml.recommendation import ALS

    bought = (
        staging.filter(F.col("sale_customer_id").isNotNull() & F.col("sale_product_id").isNotNull())
        .groupBy("sale_customer_id", "sale_product_id")
        .agg(F.count(F.lit(1)).cast("float").alias("strength"))
    )
    als = ALS(
        userCol="sale_customer_id", itemCol="sale_product_id", ratingCol="strength", implicitPrefs=True,
        rank=16, maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop",
    )
    model = als.fit(bought)
    best = best_products(model.userFactors, model.itemFactors, n)
    return best.select("sale_customer_id", "rank", "sale_product_id", F.col("score").cast("double"))


#: Customers and products whose scores are worked out in one go: 32 MB of them.
CUSTOMERS_AT_ONCE, PRODUCTS_AT_ONCE = 2_048, 4_096


def best_products(customers: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with the largest dot product for every customer, from ``id`` and ``features`` of both.

    Every customer is held against every product, in blocks. The products with the longest vectors come first;
    customers whose ``n`` best so far no later product of a block can reach leave out that block.
    """
    spark = customers.sparkSession
    length = F.expr("aggregate(features, 0D, (s, x) -> s + x * x)")
    ordered = products.repartitionByRange(length.desc()).sortWithinPartitions(length.desc())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    few = _in_blocks(customers, CUSTOMERS_AT_ONCE).toDF("customers", "tastes").repartition(tasks).checkpoint()
    pairs = few.crossJoin(_in_blocks(ordered, PRODUCTS_AT_ONCE).toDF("products", "traits").checkpoint())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, best = None, None
        for batch in batches:
            for ids, tastes, product_ids, traits in batch.itertuples(index=False):
                if ids != block:
                    if best:
                        yield best.rows()
                    block, best = ids, _Best(ids, tastes, n)
                best.add(np.frombuffer(product_ids, np.int32), np.frombuffer(traits, np.float32))
        if best:
            yield best.rows()

    with small_batches(spark):
        found = pairs.mapInPandas(search, "sale_customer_id int, sale_product_id int, score float").checkpoint()
    order = Window.partitionBy("sale_customer_id").orderBy(F.desc("score"), "sale_product_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _in_blocks(factors: DataFrame, most: int) -> DataFrame:
    """Ids and vectors of at most ``most`` rows each, as bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [batch.iloc[i : i + most] for i in range(0, len(batch), most)]
            ids = [p["id"].to_numpy(np.int32).tobytes() for p in parts]
            yield pd.DataFrame({"ids": ids, "vectors": [np.stack(p["features"]).astype(np.float32).tobytes() for p in parts]})

    checkpoint_root(factors.sparkSession)
    return factors.select("id", "features").mapInPandas(pack, "ids binary, vectors binary")


class _Best:
    """The best products so far for a block of customers."""

    def __init__(self, ids: bytes, tastes: bytes, n: int):
        self.ids, self.n = np.frombuffer(ids, np.int32), n
        self.tastes = np.frombuffer(tastes, np.float32).reshape(len(self.ids), -1)
        self.length = np.linalg.norm(self.tastes, axis=1) * 1.0001  # more than rounding can add
        self.scores = np.full((len(self.ids), n), -np.inf, np.float32)
        self.products = np.zeros((len(self.ids), n), np.int32)

    def add(self, products: np.ndarray, traits: np.ndarray) -> None:
        traits = traits.reshape(len(products), -1)
        least = self.scores.min(axis=1)
        open_ = np.flatnonzero(self.length * np.linalg.norm(traits, axis=1).max() >= least)
        scores = self.tastes[open_] @ traits.T
        better = scores.max(axis=1, initial=-np.inf) > least[open_]
        open_, scores = open_[better], scores[better]
        scores = np.hstack([self.scores[open_], scores])
        top = np.argpartition(-scores, self.n - 1, axis=1)[:, : self.n]
        known = np.hstack([self.products[open_], np.broadcast_to(products, (len(open_), len(products)))])
        self.scores[open_] = np.take_along_axis(scores, top, 1)
        self.products[open_] = np.take_along_axis(known, top, 1)

    def rows(self) -> pd.DataFrame:
        some = np.isfinite(self.scores)
        ids = np.broadcast_to(self.ids[:, None], some.shape)
        return pd.DataFrame({"sale_customer_id": ids[some], "sale_product_id": self.products[some], "score": self.scores[some]})


# ---- returning customers --------------------------------------------------

_RECENT_DAYS = [91, 365]


def purchase_history(sales: DataFrame, cut_offs: list[dt.date]) -> DataFrame:
    """What was known of every customer at each cut-off, and whether they bought in the quarter from it on.

    Only customers with an earlier purchase have a row. Features are logarithms of the days since the last
    purchase and of the numbers of purchases so far and lately.
    """
    cut_off, day = F.col("cut_off"), F.col("sale_date")
    earlier = day < cut_off
    counts = [F.log1p(F.count_if(earlier & (day >= F.date_sub(cut_off, n)))).alias(f"last_{n}") for n in _RECENT_DAYS]
    return (
        sales.where("sale_customer_id is not null and sale_date is not null")
        .select("sale_customer_id", "sale_date", F.explode(F.array(*[F.lit(c).cast("date") for c in cut_offs])).alias("cut_off"))
        .where(day < F.add_months(cut_off, 3))
        .groupBy("sale_customer_id", "cut_off")
        .agg(
            F.log1p(F.datediff(cut_off, F.max(F.when(earlier, day)))).alias("idle"),
            F.log1p(F.count_if(earlier)).alias("purchases"),
            *counts,
            F.max(~earlier).alias("returned"),
        )
        .where("idle is not null")
    )


def return_prediction(sales: DataFrame, cut_off: dt.date, years: int = 3) -> DataFrame:
    """Each customer's chance to buy in the quarter from ``cut_off`` on, next to what they did.

    A logistic model learns from the same quarter of the ``years`` before, which all ended by the cut-off, so that
    neither features nor labels see later sales. Without customers from back then the chance is 0.5.
    """
    from pyspark.ml.classification import LogisticRegression

    past = [cut_off.replace(year=cut_off.year - n) for n in range(1, years + 1)]
    history = purchase_history(sales, [cut_off, *past])
    features = ["idle", "purchases", *[f"last_{n}" for n in _RECENT_DAYS]]
    now = history.where(F.col("cut_off") == F.lit(cut_off))
    past_rows = history.where(F.col("cut_off") != F.lit(cut_off)).withColumn("label", F.col("returned").cast("double"))
    known = VectorAssembler(inputCols=features, outputCol="features").transform(past_rows)
    if known.isEmpty():
        chance = F.lit(0.5)
    else:
        # A fitted model holds its session, which can't be sent to tasks once an Observation was made in it.
        model = LogisticRegression(regParam=1e-3).fit(known)
        odds = sum((F.col(c) * float(w) for c, w in zip(features, model.coefficients)), F.lit(float(model.intercept)))
        chance = F.round(1 / (1 + F.exp(-odds)), 6)  # beyond the noise of summing in any order
    return now.select("sale_customer_id", chance.alias("return_probability"), "returned")
