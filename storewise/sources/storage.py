"""Parquet and catalog storage: namespaces, declared tables, sorted marts, storage types.

Mart results carry exact decimals and 64-bit counts; the report tables
declare narrower storage types (unsigned integers, 32- and 64-bit floats).
``conform`` converts to those types and fails the job on a non-NULL value
outside the declared range, rather than storing a wrapped or clipped value.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared storage type of each mart column: unsigned integers of 8, 16 and
# 32 bits, 32- and 64-bit floats, or text.
MART_STORAGE = {
    "sales_by_product": [("product_id", "u32"), ("product_name", "text"), ("category", "text"),
                         ("total_revenue", "f64"), ("sales_count", "u32"), ("avg_rating", "f32"),
                         ("review_count", "u32")],
    "sales_by_customer": [("customer_id", "u32"), ("customer_name", "text"), ("country", "text"),
                          ("total_revenue", "f64"), ("order_count", "u32"), ("avg_check", "f64")],
    "sales_by_time": [("year", "u16"), ("month", "u8"), ("total_revenue", "f64"), ("order_count", "u32"),
                      ("item_count", "u32"), ("avg_items_per_order", "f32")],
    "sales_by_store": [("store_id", "u32"), ("store_name", "text"), ("city", "text"), ("country", "text"),
                       ("total_revenue", "f64"), ("order_count", "u32"), ("avg_check", "f64")],
    "sales_by_supplier": [("supplier_id", "u32"), ("supplier_name", "text"), ("country", "text"),
                          ("total_revenue", "f64"), ("sales_count", "u32"), ("avg_price", "f64")],
    "product_quality": [("product_id", "u32"), ("product_name", "text"), ("category", "text"),
                        ("avg_rating", "f32"), ("review_count", "u32"), ("sales_count", "u32")],
}

# Spark type and inclusive range used for each storage kind.
_KINDS: dict[str, tuple[str, int | None, int | None]] = {
    "u8": ("smallint", 0, 255),
    "u16": ("int", 0, 65_535),
    "u32": ("bigint", 0, 4_294_967_295),
    "f32": ("float", None, None),
    "f64": ("double", None, None),
    "text": ("string", None, None),
}


def storage_schema(mart: str) -> T.StructType:
    """Spark schema of a report table as stored."""
    return T.StructType(
        [T.StructField(c, T._parse_datatype_string(_KINDS[k][0]), True) for c, k in MART_STORAGE[mart]]
    )


def _checked(name: str, kind: str, nulls: str) -> Column:
    spark_type, lo, hi = _KINDS[kind]
    c = F.col(name)
    if lo is not None:
        out_of_range = c.isNotNull() & ((c < lo) | (c > hi))
        message = F.concat(F.lit(f"{name} out of range [{lo}, {hi}]: "), c.cast("string"))
        c = F.when(out_of_range, F.raise_error(message)).otherwise(c)
    c = c.cast(spark_type)
    if nulls == "error":
        c = F.when(F.col(name).isNull(), F.raise_error(F.lit(f"{name} is NULL"))).otherwise(c)
    elif nulls == "default":
        c = F.coalesce(c, F.lit("" if kind == "text" else 0).cast(spark_type))
    return c.alias(name)


def conform(mart: DataFrame, name: str, nulls: str = "keep") -> DataFrame:
    """Convert a mart to its declared storage types; out-of-range values fail the job.

    ``nulls`` decides what happens to NULLs, for targets whose columns are
    not nullable: ``"keep"`` stores them, ``"error"`` fails the job and
    ``"default"`` stores 0 or the empty string instead.
    """
    if nulls not in ("keep", "error", "default"):
        raise ValueError("nulls must be 'keep', 'error' or 'default'")
    return mart.select(*[_checked(c, k, nulls) for c, k in MART_STORAGE[name]])


def sorted_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` in partitions ordered by ``keys`` (NULLs first) that cover disjoint key ranges.

    Written to files, each holds one slice of the key space in order, so
    readers can skip files by their min/max statistics.
    """
    ordering = [F.col(k).asc_nulls_first() for k in keys]
    return df.repartitionByRange(*ordering).sortWithinPartitions(*ordering)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists") -> None:
    """Store ``df`` as files in key order, see :func:`sorted_by`."""
    sorted_by(df, keys).write.mode(mode).parquet(path)


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}{where}")


def declare_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Declare a Parquet table with ``schema`` over the files in ``path``.

    A declaration of the same name over other files gives way; its files stay.
    One over the same files must have the same types.
    """
    if spark.catalog.tableExists(name):
        about = _description(spark, name)
        if _bare(about["Location"]) == _bare(path):
            if [f.dataType for f in spark.table(name).schema] != [f.dataType for f in schema]:
                raise ValueError(f"{name} is stored with other types than declared")
            return
        if about["Type"] != "EXTERNAL":
            raise ValueError(f"{name} exists and owns its files; it is not replaced")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def _description(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def moved_folder(spark: SparkSession, name: str, path: str) -> str:
    """Where the table ``name`` that began in ``path`` keeps its files now, see :func:`compact_table`."""
    location = _description(spark, name)["Location"] if spark.catalog.tableExists(name) else ""
    return location if _bare(location).startswith(f"{_bare(path)}-compacted-") else path


def compact_table(spark: SparkSession, name: str, path: str, keys: Sequence[str]) -> str:
    """Rewrite the files of a declared table in the order of ``keys``, whichever job they came from.

    The rows go to a new folder beside ``path``, where the table began, and the declaration moves there once all
    are written. Running readers finish on the old files, which stay. Returns the new folder.
    """
    rows = spark.read.parquet(moved_folder(spark, name, path))
    target = f"{path}-compacted-{uuid.uuid4().hex[:12]}"
    write_sorted(rows, target, keys)
    declare_table(spark, name, rows.schema, target)
    return target


def _bare(location: str) -> str:
    """A location without its scheme, so that ``file:/x`` equals ``/x``."""
    return location.split(":", 1)[-1].strip("/")


def list_tables(spark: SparkSession, namespaces: Sequence[str]) -> DataFrame:
    """(namespace, table_name) of the permanent tables in ``namespaces``."""
    frames = [
        spark.sql(f"SHOW TABLES IN {ns}")
        .filter(~F.col("isTemporary"))
        .select(F.lit(ns).alias("namespace"), F.col("tableName").alias("table_name"))
        for ns in namespaces
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
