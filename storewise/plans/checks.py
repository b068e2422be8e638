"""Audits of the staging table, the star and the marts; each returns a DataFrame.

Several checks only need counts per key, so they work on distinct members
instead of numbered dimensions and avoid the cost of assigning ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise.functions.columns import line_revenue, normalised_email
from storewise.operators.keys import number_rows
from storewise.plans import star as S
from storewise.plans.marts import FANOUT, with_fanout_weight
from storewise.sources import csv_records
from storewise.sources.staging import STAGING_COLUMNS, STAGING_NAMES
from storewise.sources.workspace import run_folder


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_audit(staging: DataFrame) -> DataFrame:
    """One row: 'Rows loaded = <n>' counting every staging row."""
    return staging.agg(
        F.concat(F.lit("Rows loaded = "), F.count(F.lit(1)).cast("string")).alias("info")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def star_row_counts(staging: DataFrame) -> DataFrame:
    """Rows of four dimensions and of the lookup fact, counted without numbering or multiplying any row."""
    norm = S.normalise_staging(staging)
    dims = (S.TIME, S.PRODUCTS, S.CUSTOMERS, S.SELLERS)
    fact = with_fanout_weight(norm).agg(F.coalesce(F.sum(FANOUT), F.lit(0)).alias("row_count"))
    return row_counts({dim.name: S.dimension_members(norm, dim) for dim in dims}).unionByName(
        fact.select(F.lit("fact_sales").alias("table_name"), "row_count")
    )


def fact_summary(staging: DataFrame) -> DataFrame:
    """Earliest and latest sale date, total quantity and total revenue of the lookup fact."""
    rows = with_fanout_weight(S.normalise_staging(staging))
    return rows.agg(
        F.min("sale_date").alias("min_date"),
        F.max("sale_date").alias("max_date"),
        F.sum(F.col("sale_quantity") * F.col(FANOUT)).cast("bigint").alias("total_qty"),
        F.sum(line_revenue() * F.col(FANOUT)).cast("decimal(31,2)").alias("total_revenue"),
    )


def preview(mart: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of a mart in ascending key order, NULLs first (a distributed top-k)."""
    return mart.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def lookup_fanout_keys(staging: DataFrame) -> DataFrame:
    """Lookup keys held by two or more dimension rows, with the staging rows that carry them.

    A dimension row is a distinct grain member, so the check needs no ids.
    """
    norm = S.normalise_staging(staging)
    frames = []
    for label, dim in (("products", S.PRODUCTS), ("suppliers", S.SUPPLIERS), ("stores", S.STORES)):
        key_src = [dim.staging_column(k) for k in dim.lookup]
        members = S.dimension_members(norm, dim)
        key_cols = list(dim.lookup)
        not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols])
        held = (
            members.filter(not_null)
            .groupBy(*key_cols)
            .agg(F.count(F.lit(1)).alias("dim_rows"))
            .filter(F.col("dim_rows") >= 2)
        )
        carried = (
            norm.select([F.col(s).alias(k) for s, k in zip(key_src, key_cols)])
            .filter(not_null)
            .groupBy(*key_cols)
            .agg(F.count(F.lit(1)).alias("staging_rows"))
        )
        joined = held.join(carried, key_cols, "left")
        frames.append(
            joined.select(
                F.lit(label).alias("dimension"),
                F.col(key_cols[0]).alias("key_1"),
                (F.col(key_cols[1]) if len(key_cols) > 1 else F.lit(None).cast("string")).alias("key_2"),
                "dim_rows",
                F.coalesce(F.col("staging_rows"), F.lit(0)).cast("bigint").alias("staging_rows"),
            )
        )
    return _union(frames)


_ORPHAN_DIMS = [
    ("products", S.PRODUCTS),
    ("suppliers", S.SUPPLIERS),
    ("stores", S.STORES),
    ("customers", S.CUSTOMERS),
    ("sellers", S.SELLERS),
    ("time", S.TIME),
]


def fact_orphan_ids(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: fact rows with a NULL id, and fact rows whose id has no dimension row."""
    rows = fact.select([dim.id_col for _, dim in _ORPHAN_DIMS])
    for label, dim in _ORPHAN_DIMS:
        rows = rows.join(dims[dim.name].select(dim.id_col, F.lit(True).alias(f"known_{label}")), dim.id_col, "left")
    counts = [
        F.struct(
            F.lit(label).alias("dimension"),
            F.count(F.when(F.col(dim.id_col).isNull(), 1)).alias("null_id_rows"),
            F.count(F.when(F.col(dim.id_col).isNotNull() & F.col(f"known_{label}").isNull(), 1)).alias("dangling_id_rows"),
        )
        for label, dim in _ORPHAN_DIMS
    ]
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def revenue_reconciliation(
    staging: DataFrame, fact_lookup: DataFrame, fact_exact: DataFrame, marts: dict[str, DataFrame]
) -> DataFrame:
    """Revenue and row counts of staging, both facts and the revenue marts, one row per source."""

    def total(df: DataFrame, name: str, revenue: Column) -> DataFrame:
        return df.agg(
            F.sum(revenue).cast("decimal(38,2)").alias("total_revenue"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(name).alias("source"), "total_revenue", "row_count")

    frames = [
        total(staging, "staging", line_revenue()),
        total(fact_lookup, "fact_lookup", F.col("total_price")),
        total(fact_exact, "fact_exact", F.col("total_price")),
    ]
    for name in ("sales_by_product", "sales_by_customer", "sales_by_time", "sales_by_store", "sales_by_supplier"):
        frames.append(total(marts[name], name, F.col("total_revenue")))
    return _union(frames)


def _row_hash() -> Column:
    return F.xxhash64(*STAGING_NAMES)


def _apart(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that surely occur once, and those that may have copies: another row has the same 64-bit hash.

    Only the latter need comparing on all fifty columns, so a task need not hold all its rows at full width. The
    shared hashes are stored, so that Spark knows their size and sends them to the rows if they are few.
    """
    path = run_folder(staging.sparkSession, "shared-hashes")
    hashes = staging.select(_row_hash().alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("n"))
    hashes.where("n > 1").select("__hash").write.parquet(path)
    shared, hashed = staging.sparkSession.read.parquet(path), staging.withColumn("__hash", _row_hash())
    single, others = (hashed.join(shared, "__hash", how).drop("__hash") for how in ("left_anti", "left_semi"))
    return single, others


def exact_duplicates(staging: DataFrame) -> DataFrame:
    """Distinct full rows occurring at least twice, with their number of copies."""
    _, others = _apart(staging)
    return (
        others.groupBy(*STAGING_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def deduplicate(staging: DataFrame) -> DataFrame:
    """One row per distinct full row (NULL equal to NULL, strings compared exactly)."""
    single, others = _apart(staging)
    return single.unionByName(others.distinct())


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile(staging: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings, exact distinct values, min and max as text.

    Minimum and maximum use the column's own type order in one wide
    aggregation; distinct counts unpivot to (column, value) pairs that are
    deduplicated before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, dtype in STAGING_COLUMNS:
        c = F.col(name)
        aggs += [
            F.count(c).alias(f"{name}__n"),
            (F.count(F.when(c == "", 1)) if isinstance(dtype, T.StringType) else F.lit(0)).alias(f"{name}__e"),
            _as_text(F.min(c), dtype).alias(f"{name}__lo"),
            _as_text(F.max(c), dtype).alias(f"{name}__hi"),
        ]
    wide = staging.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i).alias("position"),
                F.col("__rows").alias("row_count"),
                (F.col("__rows") - F.col(f"{name}__n")).alias("null_count"),
                F.col(f"{name}__e").cast("bigint").alias("empty_count"),
                F.col(f"{name}__lo").alias("min_value"),
                F.col(f"{name}__hi").alias("max_value"),
            )
            for i, (name, _) in enumerate(STAGING_COLUMNS)
        ]
    )
    stats = wide.select(F.explode(per_column).alias("s")).select("s.*")
    values = staging.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), _as_text(F.col(n), t).alias("value"))
                      for n, t in STAGING_COLUMNS])
        ).alias("v")
    ).select("v.*")
    distinct_counts = values.groupBy("column_name").agg(F.countDistinct("value").alias("distinct_count"))
    return (
        stats.join(distinct_counts, "column_name", "left")
        .select(
            "column_name",
            "row_count",
            "null_count",
            "empty_count",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


# Text columns the star trims and matches on; blanks at their edges break lookups.
RULE_TEXT_COLUMNS = [
    "product_name",
    "product_category",
    "supplier_name",
    "supplier_country",
    "store_name",
    "store_city",
    "store_country",
    "customer_first_name",
    "customer_last_name",
    "customer_country",
    "seller_first_name",
    "seller_last_name",
]

# Leading or trailing space, tab or no-break space.
_EDGE_BLANK = "^[ \\t\\u00a0]|[ \\t\\u00a0]\\z"

RULE_NAMES = [
    "null_id",
    "null_sale_date",
    "bad_quantity",
    "null_price",
    "untrimmed_text",
    "expiry_before_release",
]


def rule_violations(staging: DataFrame) -> list[tuple[str, Column]]:
    """(rule name, predicate) for every load rule the star and marts rely on."""
    untrimmed = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(c).rlike(_EDGE_BLANK), F.lit(False)) for c in RULE_TEXT_COLUMNS],
    )
    return [
        ("null_id", F.col("id").isNull()),
        ("null_sale_date", F.col("sale_date").isNull()),
        ("bad_quantity", F.col("sale_quantity").isNull() | (F.col("sale_quantity") < 1)),
        ("null_price", F.col("product_price").isNull()),
        ("untrimmed_text", untrimmed),
        (
            "expiry_before_release",
            F.coalesce(F.col("product_expiry_date") < F.col("product_release_date"), F.lit(False)),
        ),
    ]


def violating_rows(staging: DataFrame) -> DataFrame:
    """Staging rows that break a rule, once per broken rule, with the rule name first."""
    rules = F.array(*[F.when(pred, F.lit(name)) for name, pred in rule_violations(staging)])
    return (
        staging.select(F.explode(F.array_compact(rules)).alias("rule"), *STAGING_NAMES)
    )


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """Violations per rule from a quarantine table, every rule listed even when zero."""
    spark = quarantine.sparkSession
    names = spark.createDataFrame([(r,) for r in RULE_NAMES], "rule string")
    counts = quarantine.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def email_ids(staging: DataFrame) -> DataFrame:
    """Dense bigint ids for distinct normalised e-mails (NULL included), by code point."""
    emails = staging.select(normalised_email("customer_email").alias("email")).distinct()
    return number_rows(emails, ["email"], "email_id", "bigint").df


def product_conflicts(staging: DataFrame) -> DataFrame:
    """Values of each product attribute on which the staging rows of one lookup key differ.

    These are the keys that multiply sales in the lookup fact. NULL counts as a value.
    """
    norm = S.normalise_staging(staging).where("product_name is not null and supplier_name is not null")
    attributes = {"category": "product_category", "avg_rating": "product_rating", "review_count": "product_reviews"}
    values = F.array(
        *[
            F.struct(F.lit(name).alias("attribute"), F.col(source).cast("string").alias("value"))
            for name, source in attributes.items()
        ]
    )
    seen = (
        norm.select("product_name", "supplier_name", F.inline(values))
        .groupBy("product_name", "supplier_name", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("staging_rows"))
    )
    of_key = Window.partitionBy("product_name", "supplier_name", "attribute")  # one row for each value
    return seen.withColumn("n", F.count(F.lit(1)).over(of_key)).where("n > 1").drop("n")


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Bad records per file and kind of fault, with the records of the file and their share of it.

    Quotes are unbalanced if their number is odd; paired quotes in a wrong place leave no fifty proper fields.
    """
    reason = F.col("reason")
    kinds = {"bad_integer": (T.IntegerType, T.LongType), "bad_decimal": T.DecimalType, "bad_date": T.DateType}
    malformed = reason == "malformed quoting"
    quotes = F.length("record") - F.length(F.replace("record", F.lit('"'), F.lit("")))
    fault = F.when(malformed & (quotes % 2 == 1), "unbalanced_quotes").when(malformed | reason.startswith("expected "), "field_count")
    for kind, types in kinds.items():
        columns = [f"bad value in {name}" for name, dtype in STAGING_COLUMNS if isinstance(dtype, types)]
        fault = fault.when(reason.isin(columns), kind)
    counts = (
        csv_records.parse_records(lines)
        .groupBy("file_name", fault.alias("fault"))
        .agg(F.count(F.lit(1)).alias("bad_records"))
    )
    of_file = F.sum("bad_records").over(Window.partitionBy("file_name"))  # at most six rows a file
    return counts.withColumn("file_records", of_file).where("fault is not null").select(
        "file_name", F.col("fault").alias("reason"), "bad_records", "file_records",
        (F.col("bad_records") / F.col("file_records")).alias("share"),
    )


def resent_records(lines: DataFrame) -> DataFrame:
    """Records of every delivery file, and how many of them had already arrived in earlier files.

    Files are in order of arrival, then of name. A file's repeats of its own records are not resends. Records
    are compared by their SHA-256 digest, so that long texts aren't shuffled.
    """
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("arrived_at"))
    counted = (
        lines.where(~F.col("line_no").eqNullSafe(1))
        .groupBy("file_name", F.unhex(F.sha2("record", 256)).alias("digest"))
        .agg(F.count("*").alias("n"))
        .join(files, "file_name")
    )
    arrival = F.struct("arrived_at", "file_name")
    first = F.min(arrival).over(Window.partitionBy("digest"))  # at most one row a file
    seen = (
        counted.select("file_name", "n", F.when(first < arrival, F.col("n")).otherwise(0).alias("seen"))
        .groupBy("file_name")
        .agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    )
    return files.join(seen, "file_name", "left").select(
        "file_name", "arrived_at", F.coalesce("n", F.lit(0)).alias("records"),
        F.coalesce("seen", F.lit(0)).alias("seen_before"), (F.col("seen") / F.col("n")).alias("seen_share"),
    )
