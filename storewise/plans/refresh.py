"""A warehouse that takes in one delivery after another: staging, star and marts stay in step.

Every load writes to folders of its own and is entered in the table of loads at its end. Readers see finished
loads only, so a load that stops half way leaves the warehouse as it was and is simply run again. Staging,
dimensions and the fact grow by one folder a load; a mart is replaced by a new version in which only the rows of
touched keys were computed anew. Loads of one warehouse must not overlap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.plans import late as L
from storewise.plans import marts as M
from storewise.plans import star as S
from storewise.sources.staging import STAGING_NAMES, conform_staging
from storewise.sources.storage import write_sorted

# The dimension that each mart groups by, and the columns that name its rows.
_MART_DIMENSIONS = {
    "sales_by_product": (S.PRODUCTS, ["product_id"]),
    "sales_by_customer": (S.CUSTOMERS, ["customer_id"]),
    "sales_by_time": (S.TIME, ["year", "month"]),
    "sales_by_store": (S.STORES, ["store_id"]),
    "sales_by_supplier": (S.SUPPLIERS, ["supplier_id"]),
    "product_quality": (S.PRODUCTS, ["product_id"]),
}


@dataclass(frozen=True)
class GrowingWarehouse:
    """Tables under ``root``, which :meth:`create` prepares."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> GrowingWarehouse:
        """An empty warehouse in a folder that doesn't exist yet."""
        spark.createDataFrame([], "number int, run string, new_rows long").write.parquet(f"{root}/loads")
        return cls(spark, root)

    def loads(self) -> list[str]:
        """The finished loads, oldest first."""
        rows = self.spark.read.parquet(f"{self.root}/loads").select("number", "run").collect()  # one row a load
        return [r["run"] for r in sorted(rows)]

    def read(self, table: str, loads: Sequence[str] | None = None) -> DataFrame:
        """A table over all finished loads, or a mart as the last of them left it."""
        loads = self.loads() if loads is None else loads
        latest = loads[-1:] if table in M.MART_NAMES else loads
        return self.spark.read.parquet(*[self._path(table, run) for run in latest])

    def _path(self, table: str, run: str) -> str:
        return f"{self.root}/{table}/{run}"

    def take_in(self, delivery: DataFrame) -> int:
        """Add the rows of ``delivery`` that staging lacks, each once, and bring star and marts up to date.

        Rows are the same if all fifty columns are, NULL being equal to NULL. New dimension members get the next
        ids. Returns the number of new rows; without any, nothing changes.
        """
        earlier, run = self.loads(), uuid.uuid4().hex[:12]
        delivery = conform_staging(delivery)
        missing = unseen_rows(self.read("staging", earlier), delivery) if earlier else delivery.distinct()
        missing.write.parquet(self._path("staging", run))
        fresh = self.read("staging", [run])
        new_rows = fresh.count()
        if not new_rows:
            return 0
        norm = S.normalise_staging(fresh)
        if earlier:
            known = {dim.name: self.read(dim.name, earlier) for dim in S.DIMENSIONS}
            members, _ = S.extend_dimensions(norm, known, {name: dim.count() for name, dim in known.items()})
        else:
            members, _ = S.build_dimensions(norm)
        for name, rows in members.items():
            rows.write.parquet(self._path(name, run))
        loads = [*earlier, run]
        tables = {dim.name: self.read(dim.name, loads) for dim in S.DIMENSIONS}
        S.build_fact(norm, tables, "exact").write.parquet(self._path("fact_sales", run))
        tables["fact_sales"] = self.read("fact_sales", loads)
        self._refresh_marts(tables, earlier, run)
        entry = self.spark.createDataFrame([(len(earlier), run, new_rows)], "number int, run string, new_rows long")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return new_rows

    def _refresh_marts(self, tables: dict[str, DataFrame], earlier: Sequence[str], run: str) -> None:
        new_fact = self.read("fact_sales", [run])
        for mart in M.MART_NAMES:
            dim, keys = _MART_DIMENSIONS[mart]
            if mart == "product_quality":
                rows = M.product_quality(self.read("sales_by_product", [run]))
            elif not earlier:
                rows = M.build_marts(tables)[mart]
            else:
                touched = new_fact.select(dim.id_col).distinct()
                if dim is S.TIME:  # all days of the touched months
                    touched = touched.join(tables[dim.name], dim.id_col).select(*keys).distinct()
                    days = tables[dim.name]
                    ids = days.join(touched, _equal(days, touched, keys), "left_semi").select(dim.id_col)
                else:
                    ids = touched
                fact = tables["fact_sales"].join(ids, dim.id_col, "left_semi")
                stored = self.read(mart, earlier)
                kept = stored.join(touched, _equal(stored, touched, keys), "left_anti")
                rows = kept.unionByName(M.build_marts({**tables, "fact_sales": fact})[mart])
            write_sorted(rows, self._path(mart, run), M.MART_KEYS[mart])


def _equal(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def unseen_rows(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Distinct rows of ``delivery`` that ``stored`` lacks.

    Only stored rows that share a hash with the delivery are compared with it, so that the large table is
    filtered where it is read.
    """
    row_hash = F.xxhash64(*STAGING_NAMES)
    hashes = delivery.select(row_hash.alias("hash")).distinct()
    return L.new_rows(stored.join(hashes, row_hash == F.col("hash"), "left_semi"), delivery)
