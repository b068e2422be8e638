"""Sales analytics straight from staging rows.

All revenue here is ``product_price * sale_quantity`` per row (NULL if either
is NULL), summed with NULLs skipped.  Text keys are trimmed of U+0020 only
and compared case-sensitively.  Every query aggregates before it joins or
ranks, so windows run over per-key summaries, not over sale rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.columns import line_revenue, trim_spaces
from storewise.operators.keys import reliable_checkpoint
from storewise.operators.ranking import count_strictly_below, score_1_to_5, top_k_per_group
from storewise.plans import star as S

_REV = "__rev"


def _with_revenue(staging: DataFrame) -> DataFrame:
    return staging.withColumn(_REV, line_revenue())


def _revenue_sum(name: str = "revenue"):
    return F.sum(_REV).alias(name)


def _share(part: str, total: str):
    """``part`` as a share of ``total``; NULL for a total of zero."""
    return F.when(F.col(total) != 0, F.col(part).cast("double") / F.col(total).cast("double")).alias("share")


def calendar_filled_monthly_sales(staging: DataFrame) -> DataFrame:
    """Rows and revenue for every calendar month between the first and last sale, gaps as zero."""
    dated = _with_revenue(staging).filter(F.col("sale_date").isNotNull())
    monthly = dated.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("row_count"), _revenue_sum())
    bounds = dated.agg(
        F.trunc(F.min("sale_date"), "month").alias("lo"), F.trunc(F.max("sale_date"), "month").alias("hi")
    )
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.year("m").alias("year"), F.month("m").alias("month"))
    return calendar.join(monthly, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(31,2)").alias("revenue"),
    )


# Recency is measured to this day, the first day after the scored period.
RFM_AS_OF = dt.date(2025, 1, 1)


def customer_rfm(staging: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per source customer, each scored 1 to 5."""
    rows = _with_revenue(staging).filter(
        F.col("sale_customer_id").isNotNull() & (F.col("sale_date") < F.lit(as_of))
    )
    per_customer = rows.groupBy("sale_customer_id").agg(
        F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
        F.countDistinct("sale_date").alias("frequency"),
        F.coalesce(F.sum(_REV), F.lit(0)).cast("decimal(31,2)").alias("monetary"),
    )
    per_customer = reliable_checkpoint(per_customer)  # read by each of the three scores
    scored = count_strictly_below(per_customer, "recency_days", "__r", descending=True)
    scored = count_strictly_below(scored, "frequency", "__f")
    scored = count_strictly_below(scored, "monetary", "__m")
    customers = per_customer.agg(F.count(F.lit(1))).scalar()
    return scored.withColumn("__n", customers).select(
        "sale_customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score_1_to_5(F.col("__r"), F.col("__n")).alias("r_score"),
        score_1_to_5(F.col("__f"), F.col("__n")).alias("f_score"),
        score_1_to_5(F.col("__m"), F.col("__n")).alias("m_score"),
    )


def cohort_retention(staging: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying in each later month."""
    active = (
        staging.filter(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("sale_customer_id", F.trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("sale_customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "sale_customer_id")
        .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def price_outliers_by_category(staging: DataFrame) -> DataFrame:
    """Sale rows whose price is more than three population deviations from the category mean.

    Prices whose z score is within a millionth of three are tested exactly: with prices in integer cents p, and per category the
    row count n, sum S and sum of squares Q, a row is an outlier when
    ``(n*p - S)^2 > 9 * (n*Q - S^2)`` and the variance ``n*Q - S^2`` is
    positive.  Should these numbers exceed 38 digits, the z score decides.
    """
    rows = staging.filter(F.col("product_price").isNotNull() & F.col("product_category").isNotNull()).select(
        "id", "product_name", trim_spaces("product_category").alias("category"), "product_price", "sale_date"
    )
    cents = (F.col("product_price") * 100).cast("decimal(38,0)")
    price = F.col("product_price").cast("double")
    stats = rows.groupBy("category").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("__n"),
        F.sum(cents).alias("__s"),
        F.try_sum(F.try_multiply(cents, cents)).alias("__q"),
        F.min(price).alias("__least"),
        F.max(price).alias("__most"),
        F.avg(price).alias("__mean"),
        F.stddev_pop(price).alias("__sd"),
    )
    spread = F.try_subtract(F.try_multiply("__n", "__q"), F.try_multiply("__s", "__s"))
    gap = F.try_subtract(F.try_multiply(F.col("__n"), cents), F.col("__s"))
    exact = F.try_multiply(gap, gap) > F.try_multiply(spread, F.lit(9).cast("decimal(1,0)"))
    z = (price - F.col("__mean")) / F.col("__sd")
    return (
        rows.join(stats, "category")
        .filter(F.col("__most") > F.col("__least"))
        .filter(F.when(F.abs(F.abs(z) - 3) > 1e-6, F.abs(z) > 3).otherwise(F.coalesce(exact, F.abs(z) > 3)))
        .select("id", "product_name", "category", "product_price", "sale_date", z.alias("z"))
    )


def rating_sales_correlation(staging: DataFrame) -> DataFrame:
    """Pearson correlation of recorded rating and units sold over the products of each category."""
    norm = S.normalise_staging(staging)
    grain = [F.col(src).alias(out) for out, src in S.PRODUCTS.attributes]
    products = norm.groupBy(*grain).agg(F.sum("sale_quantity").alias("units"))
    usable = products.filter(F.col("avg_rating").isNotNull() & F.col("units").isNotNull())
    x = F.col("avg_rating").cast("double")
    y = F.col("units").cast("double")
    stats = usable.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.covar_pop(x, y).alias("__cov"),
        F.stddev_pop(x).alias("__sx"),
        F.stddev_pop(y).alias("__sy"),
        (F.max(x) > F.min(x)).alias("__x_varies"),
        (F.max(y) > F.min(y)).alias("__y_varies"),
    )
    # Guarded division: no correlation for one product or a constant variable.
    # Deviations of equal values can come out slightly above zero, so the extremes decide.
    defined = F.col("__x_varies") & F.col("__y_varies")
    corr = F.when(defined, F.col("__cov") / (F.col("__sx") * F.col("__sy")))
    return stats.select("category", "products", corr.cast("double").alias("corr"))


def supplier_share_by_year(staging: DataFrame) -> DataFrame:
    """Each supplier's share of yearly revenue among the suppliers of its country."""
    rows = _with_revenue(staging).filter(
        F.col("sale_date").isNotNull() & F.col("supplier_name").isNotNull() & F.col("supplier_country").isNotNull()
    )
    per_supplier = rows.groupBy(
        F.year("sale_date").alias("year"),
        trim_spaces("supplier_country").alias("supplier_country"),
        trim_spaces("supplier_name").alias("supplier_name"),
    ).agg(_revenue_sum())
    # Totals are joined, not windowed: a country with very many suppliers stays spread over tasks.
    totals = per_supplier.groupBy("year", "supplier_country").agg(F.sum("revenue").alias("__total"))
    return per_supplier.join(totals, ["year", "supplier_country"]).select(
        "year", "supplier_country", "supplier_name", "revenue", _share("revenue", "__total")
    )


def product_price_changes(staging: DataFrame) -> DataFrame:
    """Products sold at two or more unit prices, with the price range and counts at each extreme."""
    per_price = (
        staging.filter(F.col("sale_product_id").isNotNull() & F.col("product_price").isNotNull())
        .groupBy("sale_product_id", "product_price")
        .agg(F.count(F.lit(1)).alias("n"), F.min("sale_date").alias("first_date"))
    )
    return (
        per_price.groupBy("sale_product_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_prices"),
            F.min("product_price").alias("min_price"),
            F.max("product_price").alias("max_price"),
            F.min_by("n", "product_price").alias("rows_at_min"),
            F.max_by("n", "product_price").alias("rows_at_max"),
            F.max_by("first_date", "product_price").alias("first_date_at_max"),
        )
        .filter(F.col("distinct_prices") >= 2)
    )


def top_products_by_category(staging: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue per category, ties sharing a rank."""
    rows = _with_revenue(staging).select(
        trim_spaces("product_category").alias("category"),
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("supplier_name").alias("supplier_name"),
        _REV,
    )
    keys = ["category", "product_name", "supplier_name"]
    present = rows.filter(F.col("category").isNotNull() & F.col("product_name").isNotNull() & F.col("supplier_name").isNotNull())
    per_product = present.groupBy(*keys).agg(_revenue_sum())
    return top_k_per_group(per_product, ["category"], "revenue", k).select(*keys, "revenue", "rank")


def store_rank_in_country(staging: DataFrame) -> DataFrame:
    """Stores ranked by revenue within their country, with their share of it."""
    rows = _with_revenue(staging).select(
        trim_spaces("store_country").alias("country"),
        trim_spaces("store_name").alias("store_name"),
        trim_spaces("store_city").alias("city"),
        _REV,
    )
    present = rows.filter(F.col("country").isNotNull() & F.col("store_name").isNotNull() & F.col("city").isNotNull())
    per_store = present.groupBy("country", "store_name", "city").agg(_revenue_sum())
    # Sorted by country and falling revenue (NULL last), a store's rank is its place in the whole
    # order less that of its country's first store, so no country has to fit one task.
    place = F.struct(
        "country",
        F.col("revenue").isNull().alias("unknown"),
        F.coalesce(-F.col("revenue"), F.lit(0)).alias("falling"),
    )
    placed = count_strictly_below(reliable_checkpoint(per_store.withColumn("__place", place)), "__place", "__before")
    countries = placed.groupBy("country").agg(F.min("__before").alias("__first"), F.sum("revenue").alias("__total"))
    return placed.join(countries, "country").select(
        "country",
        "store_name",
        "city",
        "revenue",
        (F.col("__before") - F.col("__first") + 1).cast("int").alias("rank"),
        _share("revenue", "__total"),
    )


def monthly_revenue_growth(staging: DataFrame) -> DataFrame:
    """Revenue per month with the previous calendar month's revenue and the relative change."""
    monthly = (
        _with_revenue(staging)
        .filter(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(_revenue_sum())
    )
    index = F.col("year") * 12 + F.col("month") - 1
    current = monthly.withColumn("__i", index)
    previous = monthly.select((index + 1).alias("__i"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return current.join(previous, "__i", "left").select(
        "year", "month", "revenue", "prev_revenue", growth.alias("growth")
    )


def running_store_revenue(staging: DataFrame) -> DataFrame:
    """Daily and year-to-date revenue per store for each day it sold."""
    rows = _with_revenue(staging).select(
        trim_spaces("store_name").alias("store_name"), trim_spaces("store_city").alias("city"), "sale_date", _REV
    )
    present = rows.filter(F.col("store_name").isNotNull() & F.col("city").isNotNull() & F.col("sale_date").isNotNull())
    daily = present.groupBy("store_name", "city", "sale_date").agg(_revenue_sum("daily_revenue"))
    year_to_date = (
        Window.partitionBy("store_name", "city", F.year("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "store_name",
        "city",
        "sale_date",
        "daily_revenue",
        F.sum("daily_revenue").over(year_to_date).cast("decimal(31,2)").alias("ytd_revenue"),
    )


def revenue_rollup(staging: DataFrame) -> DataFrame:
    """Revenue by customer country and category, with country subtotals and a grand total."""
    rows = _with_revenue(staging).select(
        trim_spaces("customer_country").alias("country"), trim_spaces("product_category").alias("category"), _REV
    )
    level = (
        F.when(F.grouping_id() == 0, "detail").when(F.grouping_id() == 1, "country").otherwise("total")
    )
    return (
        rows.rollup("country", "category")
        .agg(_revenue_sum(), F.count(F.lit(1)).alias("row_count"), level.alias("level"))
        .select("level", "country", "category", "revenue", "row_count")
    )


def revenue_cube(staging: DataFrame) -> DataFrame:
    """Revenue over every subset of sale year, category and supplier country."""
    rows = _with_revenue(staging).select(
        F.year("sale_date").alias("year"),
        trim_spaces("product_category").alias("category"),
        trim_spaces("supplier_country").alias("supplier_country"),
        _REV,
    )
    return (
        rows.cube("year", "category", "supplier_country")
        .agg(
            (F.grouping("year") == 1).alias("all_years"),
            (F.grouping("category") == 1).alias("all_categories"),
            (F.grouping("supplier_country") == 1).alias("all_countries"),
            _revenue_sum(),
            F.count(F.lit(1)).alias("row_count"),
        )
        .select("year", "category", "supplier_country", "all_years", "all_categories", "all_countries",
                "revenue", "row_count")
    )


def category_month_pivot(staging: DataFrame) -> DataFrame:
    """Revenue per category with one column per calendar month (all years together)."""
    rows = _with_revenue(staging).filter(F.col("sale_date").isNotNull()).select(
        trim_spaces("product_category").alias("category"), F.month("sale_date").alias("month"), _REV
    )
    wide = rows.groupBy("category").pivot("month", list(range(1, 13))).agg(F.sum(_REV))
    return wide.select("category", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def basket_association_rules(
    staging: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Category pair rules over daily customer baskets, with support, confidence and lift.

    A basket is one customer's sales on one date; its items are the distinct
    trimmed categories.  Frequent itemsets are mined with Spark ML's
    parallel FP-growth, so no per-basket pair rows are materialised, and only
    rules with a single antecedent are kept.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = (
        staging.filter(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("sale_customer_id", "sale_date")
        .agg(F.collect_set(trim_spaces("product_category")).alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.size("antecedent") == 1)
    return rules.select(
        F.col("antecedent")[0].alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )


def till_revenue_gap(staging: DataFrame) -> DataFrame:
    """Charged and expected revenue per store and month, over rows that have both.

    A gap shows discounts or wrong totals, which the marts leave out: they multiply price by quantity.
    """
    charged, expected = F.col("charged"), F.col("expected")
    rows = staging.select(
        trim_spaces("store_name").alias("store_name"),
        trim_spaces("store_city").alias("city"),
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.col("sale_total_price").alias("charged"),
        line_revenue().alias("expected"),
    ).where("charged is not null and expected is not null")
    return rows.groupBy("store_name", "city", "year", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(charged).cast("decimal(31,2)").alias("charged"),
        F.sum(expected).cast("decimal(31,2)").alias("expected"),
        F.sum(charged - expected).cast("decimal(31,2)").alias("gap"),
        F.count(F.when(charged < expected, 1)).alias("under_rows"),
        F.count(F.when(charged > expected, 1)).alias("over_rows"),
    )


def sale_price_in_force(sales: DataFrame) -> DataFrame:
    """Every sale next to the price last charged for its product on an earlier day, and the change since.

    The highest price of a day counts. Prices are first reduced to one row per product and day, which bounds the
    window of the most popular product by the calendar.
    """
    sold = sales.where("sale_product_id is not null and sale_date is not null").select(
        "id", "sale_product_id", "sale_date", "product_price"
    )
    highest = F.max("product_price").alias("highest")
    earlier = Window.partitionBy("sale_product_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("highest").isNotNull(), F.struct("sale_date", "highest"))
    days = sold.groupBy("sale_product_id", "sale_date").agg(highest).select(
        "sale_product_id", "sale_date", F.last(priced, ignorenulls=True).over(earlier).alias("before")
    )
    return sold.join(days, ["sale_product_id", "sale_date"]).select(
        "id", "sale_product_id", "sale_date", "product_price", F.col("before.sale_date").alias("price_date"),
        F.col("before.highest").alias("price_before"), (F.col("product_price") - F.col("before.highest")).alias("price_change"),
    )
