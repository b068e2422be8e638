"""The load, star and report jobs as they run against catalog storage.

A ``Warehouse`` names three catalog namespaces under one root folder:
``staging`` holds the loaded deliveries, ``data_warehouse`` the star and
``reports`` the marts.  The load job writes staging, the star job replaces
the six dimensions and then the fact, and the report job computes the marts
from the stored star, converts them to their storage types and publishes
them in key order.  Every table is Parquet, so later readers get column
pruning, predicate pushdown and vectorised scans.  The files lie under the
root folder, so what one warehouse returned stays readable after another has
taken over the table names.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from storewise.operators.keys import reliable_checkpoint
from storewise.plans import marts as M
from storewise.plans import star as S
from storewise.sources import csv_records, storage
from storewise.sources.staging import conform_staging


@dataclass
class Warehouse:
    """Catalog namespaces for staging, star and reports, stored under ``root``."""

    spark: SparkSession
    root: str
    staging: str = "staging"
    warehouse: str = "data_warehouse"
    reports: str = "reports"
    namespaces: list[str] = field(init=False)

    def __post_init__(self) -> None:
        self.namespaces = [self.staging, self.warehouse, self.reports]

    def prepare(self) -> None:
        """Create the three namespaces if they are missing."""
        for ns in self.namespaces:
            storage.ensure_namespace(self.spark, ns, f"{self.root.rstrip('/')}/{ns}.db")

    def name(self, namespace: str, table: str) -> str:
        return f"{namespace}.{table}"

    def path(self, namespace: str, table: str) -> str:
        """The folder of a table; compacting gives it a new one."""
        return storage.moved_folder(self.spark, self.name(namespace, table), self.first_path(namespace, table))

    def first_path(self, namespace: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{namespace}/{table}"

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(namespace, table))

    def write(self, df: DataFrame, namespace: str, table: str, mode: str = "overwrite") -> None:
        target = df.write.mode(mode).format("parquet").option("path", self.path(namespace, table))
        target.saveAsTable(self.name(namespace, table))


# ---- load -----------------------------------------------------------------


def load_staging(wh: Warehouse, staging: DataFrame, table: str = "mock_data") -> DataFrame:
    """Replace the staging table with ``staging`` and return the stored table."""
    wh.write(conform_staging(staging), wh.staging, table)
    return wh.read(wh.staging, table)


def load_csv_records(wh: Warehouse, lines: DataFrame, quarantine_path: str, table: str = "mock_data") -> DataFrame:
    """Parse landed CSV records once, quarantine bad ones and replace the staging table with the rest.

    The parse is checkpointed so the quarantine and the staging write read
    the same materialised result instead of parsing twice.
    """
    parsed = reliable_checkpoint(csv_records.parse_records(lines))
    csv_records.bad_rows(parsed).write.mode("errorifexists").parquet(quarantine_path)
    return load_staging(wh, csv_records.good_rows(parsed), table)


def reload_staging(wh: Warehouse, lines: DataFrame, quarantine_path: str, table: str = "mock_data") -> DataFrame:
    """Drop and recreate the staging namespace, then load the whole drop afresh."""
    wh.spark.sql(f"DROP NAMESPACE IF EXISTS {wh.staging} CASCADE")
    storage.ensure_namespace(wh.spark, wh.staging, f"{wh.root.rstrip('/')}/{wh.staging}.db")
    return load_csv_records(wh, lines, quarantine_path, table)


# ---- star -----------------------------------------------------------------


def build_star_tables(wh: Warehouse, staging: DataFrame, match: str = "lookup") -> dict[str, DataFrame]:
    """Replace the six dimension tables, then the fact, and return the stored tables."""
    star = S.build_star(staging, match=match)
    for dim in S.DIMENSIONS:
        wh.write(star.dims[dim.name], wh.warehouse, dim.name)
    wh.write(star.fact, wh.warehouse, "fact_sales")
    return read_star(wh)


def read_star(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored star tables by name."""
    return {name: wh.read(wh.warehouse, name) for name in S.star_table_names()}


def stored_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of stored tables."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- reports --------------------------------------------------------------


def declare_report_tables(wh: Warehouse) -> None:
    """Declare the six report tables with their storage schemas if they are missing."""
    for mart in M.MART_NAMES:
        storage.declare_table(wh.spark, wh.name(wh.reports, mart), storage.storage_schema(mart), wh.path(wh.reports, mart))


def publish_marts(
    wh: Warehouse,
    star_tables: dict[str, DataFrame],
    mode: str = "append",
    progress_dir: str | None = None,
    names: Sequence[str] = M.MART_NAMES,
    storage_types: bool = True,
) -> DataFrame:
    """Compute the marts ``names``, convert them to storage types and write them to the report tables.

    Files hold their rows in key order and cover disjoint key ranges.

    ``mode="append"`` adds to the tables and keeps earlier rows (a rerun adds a second copy);
    ``mode="overwrite"`` replaces each table's contents so reruns leave one
    copy.  With ``progress_dir``, each finished mart leaves a marker there and
    a rerun with the same folder skips finished marts, resuming a stopped run.
    ``storage_types=False`` stores the exact result types (decimal revenue,
    double ratios) instead of the declared narrower ones; the tables are
    then replaced, so use it with ``mode="overwrite"``.

    Returns one row per mart written in this call: rows written and the
    mart's total revenue before conversion (NULL for product_quality).
    """
    spark = wh.spark
    if storage_types:
        declare_report_tables(wh)
    marts = M.build_marts(star_tables)
    done = _finished_marts(spark, progress_dir) if progress_dir else set()
    written = []
    for name in names:
        if name in done:
            continue
        mart = storage.sorted_by(marts[name], M.MART_KEYS[name])
        totals = Observation()  # taken while the mart is written, so it is computed once
        revenue = F.sum("total_revenue") if "total_revenue" in mart.columns else F.max(F.lit(None))
        mart = mart.observe(
            totals, F.count(F.lit(1)).alias("rows_written"), revenue.cast("decimal(38,2)").alias("total_revenue")
        )
        stored = storage.conform(mart, name) if storage_types else mart
        wh.write(stored, wh.reports, name, mode)
        if progress_dir:
            spark.createDataFrame([(name,)], "mart string").write.mode("overwrite").parquet(
                f"{progress_dir}/{name}"
            )
        stats = totals.get
        written.append((name, stats["rows_written"], stats["total_revenue"]))
    return spark.createDataFrame(written, "mart string, rows_written bigint, total_revenue decimal(38,2)")


def compact_reports(wh: Warehouse, names: Sequence[str] = M.MART_NAMES) -> None:
    """Rewrite report tables that several runs appended to, so that files are in key order and don't overlap."""
    for mart in names:
        storage.compact_table(wh.spark, wh.name(wh.reports, mart), wh.first_path(wh.reports, mart), M.MART_KEYS[mart])


def _finished_marts(spark: SparkSession, progress_dir: str) -> set[str]:
    try:
        markers = spark.read.parquet(f"{progress_dir}/*").collect()
    except AnalysisException:
        return set()
    return {r["mart"] for r in markers}


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
