"""Folding a later delivery into staging, the star, the monthly mart and customer history.

Every merge touches only what the increment needs: new staging rows are
found with a NULL-safe anti-join, the monthly mart recomputes only the months
the increment falls into, the customer history recomputes only customers
that appear in the increment, and the star appends new dimension members
with ids after the existing ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions.columns import line_revenue, normalised_email, safe_ratio, trim_spaces
from storewise.operators.keys import reliable_checkpoint
from storewise.plans import star as S
from storewise.sources.staging import STAGING_NAMES


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


# ---- staging --------------------------------------------------------------


def row_digest() -> Column:
    """SHA-256 of all fifty columns, each with its length: the same for equal rows only, NULL being equal to NULL.

    Large tables are compared by it, so that 32 bytes of a row are shuffled instead of all columns.
    """
    texts = [F.col(c).cast("string") for c in STAGING_NAMES]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def new_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Distinct rows of ``source`` not present in ``target`` (all columns equal, NULL equal to NULL)."""
    rows = source.select(*STAGING_NAMES).distinct().withColumn("__digest", row_digest())
    return rows.join(target.select(row_digest().alias("__digest")), "__digest", "left_anti").drop("__digest")


def merge_into_staging(target_path: str, source: DataFrame) -> int:
    """Append to the Parquet staging table at ``target_path`` the source rows it lacks.

    The new rows are checkpointed before the append, because the append
    changes the table they were computed against.  Returns the rows added;
    running the same merge again adds none.
    """
    spark = source.sparkSession
    target = spark.read.parquet(target_path)
    added = reliable_checkpoint(new_rows(target, source))
    n = added.count()
    if n:
        added.write.mode("append").parquet(target_path)
    return n


def late_rows_by_month(main: DataFrame, late: DataFrame) -> DataFrame:
    """Late rows falling into months present in the main delivery, with revenue and resent rows."""
    months = (
        main.filter(F.col("sale_date").isNotNull())
        .select(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .distinct()
    )
    seen = main.select(row_digest().alias("__digest")).distinct().withColumn("__seen", F.lit(True))
    sales = late.select("sale_date", line_revenue().alias("__rev"), row_digest().alias("__digest"))
    flagged = sales.join(seen, "__digest", "left").withColumn("__resent", F.col("__seen").isNotNull())
    dated = flagged.filter(F.col("sale_date").isNotNull()).select(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "__rev", "__resent"
    )
    return (
        dated.join(months, ["year", "month"], "left_semi")
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.sum("__rev").alias("late_revenue"),
            F.count(F.when(F.col("__resent"), 1)).alias("resent_rows"),
        )
    )


# ---- monthly mart ---------------------------------------------------------


def monthly_sales(staging: DataFrame) -> DataFrame:
    """The monthly mart over one fact row per sale.

    With the exact fact every staging row is one fact row whose revenue is
    its line revenue and whose month is that of its sale date, so the mart is
    grouped straight from staging without building the star.
    """
    return (
        staging.select(
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
            "id",
            line_revenue().alias("__rev"),
        )
        .groupBy("year", "month")
        .agg(
            F.sum("__rev").alias("total_revenue"),
            F.countDistinct("id").alias("order_count"),
            F.count(F.lit(1)).alias("item_count"),
        )
        .select(
            "year", "month", "total_revenue", "order_count", "item_count",
            safe_ratio("item_count", "order_count").alias("avg_items_per_order"),
        )
    )


def merge_monthly_mart(stored: DataFrame, main: DataFrame, late: DataFrame) -> DataFrame:
    """The stored monthly mart with every month touched by ``late`` recomputed over both deliveries.

    Only the main delivery's rows of touched months are read again; the
    (NULL, NULL) month of undated rows is matched NULL-safely.
    """
    touched = late.select(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).distinct()

    def in_touched(df: DataFrame) -> DataFrame:
        dated = df.withColumn("__y", F.year("sale_date")).withColumn("__m", F.month("sale_date"))
        cond = dated["__y"].eqNullSafe(touched["year"]) & dated["__m"].eqNullSafe(touched["month"])
        return dated.join(touched, cond, "left_semi").drop("__y", "__m")

    recomputed = monthly_sales(in_touched(main).unionByName(late.select(*main.columns)))
    kept = stored.join(touched, _null_safe(stored, touched, ["year", "month"]), "left_anti")
    return kept.unionByName(recomputed)


# ---- customer history (type 2) --------------------------------------------

_TRIPLE = ["country", "postal_code", "email"]


def customer_observations(rows: DataFrame) -> DataFrame:
    """Distinct (customer, date, country, postal code, e-mail) seen in sale rows."""
    return (
        rows.filter(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select(
            "sale_customer_id",
            "sale_date",
            trim_spaces("customer_country").alias("country"),
            F.col("customer_postal_code").alias("postal_code"),
            F.col("customer_email").alias("email"),
        )
        .distinct()
    )


def history_versions(observations: DataFrame) -> DataFrame:
    """Type-2 versions: a new version starts where the attribute triple changes.

    Rows of one customer are ordered by date, then by the triple (NULLs
    first).  The window holds one customer's distinct observations, which
    are bounded by the dates and attribute values it was seen with.
    """
    order = Window.partitionBy("sale_customer_id").orderBy(
        "sale_date", *[F.col(c).asc_nulls_first() for c in _TRIPLE]
    )
    previous = [F.lag(c).over(order) for c in _TRIPLE]
    first = F.row_number().over(order) == 1
    changed = first | ~reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(p) for c, p in zip(_TRIPLE, previous)])
    starts = observations.withColumn("__start", changed).filter("__start")
    versions = Window.partitionBy("sale_customer_id").orderBy("sale_date", *[F.col(c).asc_nulls_first() for c in _TRIPLE])
    nxt = F.lead("sale_date").over(versions)
    return starts.select(
        "sale_customer_id",
        F.row_number().over(versions).cast("int").alias("version"),
        *_TRIPLE,
        F.col("sale_date").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def merge_history(history: DataFrame, observations: DataFrame, increment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold ``increment`` rows into a stored history.

    Customers absent from the increment keep their versions; for the others
    the versions are rebuilt from their observations, which closes the
    previous current version when a change arrives (also for back-dated
    rows).  Returns the new history and the new observations.
    """
    new_obs = customer_observations(increment)
    all_obs = observations.unionByName(new_obs).distinct()
    touched = new_obs.select("sale_customer_id").distinct()
    rebuilt = history_versions(all_obs.join(touched, "sale_customer_id", "left_semi"))
    kept = history.join(touched, "sale_customer_id", "left_anti")
    return kept.unionByName(rebuilt), all_obs


# ---- identity resolution --------------------------------------------------


def resolve_identities(rows: DataFrame) -> DataFrame:
    """Group source customer ids linked by a shared normalised e-mail, transitively.

    Connected components by minimum-label propagation over the id-e-mail
    graph: each round gives every e-mail the smallest label of its ids and
    every id the smallest label of its e-mails, then jumps each label to its
    own label (pointer jumping) to shorten chains.  Labels are checkpointed
    every round so the lineage stays short; the loop ends when no label
    changes.  The final label is the smallest id of the group.
    """
    ids = rows.filter(F.col("sale_customer_id").isNotNull()).select(F.col("sale_customer_id").alias("node")).distinct()
    email = normalised_email("customer_email")
    edges = (
        rows.filter(F.col("sale_customer_id").isNotNull())
        .select(F.col("sale_customer_id").alias("node"), email.alias("email"))
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    edges = reliable_checkpoint(edges)
    labels = reliable_checkpoint(ids.select("node", F.col("node").alias("label")))
    changed = 1
    while changed:
        by_email = edges.join(labels, "node").groupBy("email").agg(F.min("label").alias("email_label"))
        via_email = edges.join(by_email, "email").groupBy("node").agg(F.min("email_label").alias("cand"))
        stepped = labels.join(via_email, "node", "left").select(
            "node", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = reliable_checkpoint(
            stepped.join(parent, "label", "left").select(
                "node", F.least("label", F.coalesce("grand", "label")).alias("label")
            )
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("int").alias("sale_customer_id"),
        F.col("label").cast("int").alias("person_id"),
        "group_size",
    )


# ---- star increment -------------------------------------------------------


def append_to_star(
    dims: dict[str, DataFrame], counts: dict[str, int], fact: DataFrame, increment: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """New dimension members and new fact rows for a later delivery.

    Existing ids stay; members not yet present on a dimension's whole grain
    get the next ids in that dimension's order; every increment row gets one
    exact-match fact row.  Returns (new members, updated dimensions, new fact
    rows).
    """
    norm = S.normalise_staging(increment)
    added, _ = S.extend_dimensions(norm, dims, counts)
    updated = {name: dims[name].unionByName(added[name]) for name in dims}
    new_fact = S.build_fact(norm, updated, "exact")
    return added, updated, new_fact
