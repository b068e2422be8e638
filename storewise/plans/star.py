"""Staging rows modelled as a star: six dimensions and one sales fact.

Each dimension trims its text attributes (U+0020 only), keeps one row per
distinct combination of its grain (NULL equal to NULL), and numbers the rows
densely from 1 in a total order (see ``storewise.operators.keys``).

The fact comes in two variants:

* ``lookup`` matches each dimension on its lookup key only.  Products, suppliers and stores are distinct on more columns
  than they are matched on, so a sale whose key is held by several dimension
  rows becomes several fact rows, each carrying the full revenue.  NULL key
  parts never match, leaving a NULL id.
* ``exact`` matches on the whole grain with NULL-safe equality and gives
  exactly one fact row per staging row; use it for real revenue figures.

Scale notes: staging is projected to the 18 columns the star reads and
trimmed once; dimensions are joined into the fact as adaptive execution sees
fit: small ones are broadcast, and hot keys of large ones are split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.functions.columns import full_name, line_revenue, trim_spaces
from storewise.operators.keys import number_rows
from storewise.sources.workspace import run_folder

# Staging columns the star reads, and whether they are trimmed first.
_TRIMMED = [
    "customer_first_name",
    "customer_last_name",
    "customer_country",
    "seller_first_name",
    "seller_last_name",
    "product_name",
    "product_category",
    "supplier_name",
    "supplier_country",
    "store_name",
    "store_city",
    "store_country",
]
_AS_IS = ["id", "product_rating", "product_reviews", "sale_date", "product_price", "sale_quantity"]


def normalise_staging(staging: DataFrame) -> DataFrame:
    """Project staging to the columns the star reads, trimming the text ones once."""
    return staging.select(
        *[F.col(c) for c in _AS_IS[:1]],
        *[trim_spaces(c).alias(c) for c in _TRIMMED],
        *[F.col(c) for c in _AS_IS[1:]],
    )


@dataclass(frozen=True)
class Dimension:
    """Declaration of one dimension.

    ``attributes`` maps output column -> normalised staging column, in output
    order.  ``order`` lists output columns in id order and covers the whole
    grain.  ``lookup`` is the part of the grain the lookup fact matches on.
    ``derived`` appends columns computed from the attributes after the id.
    """

    name: str
    id_col: str
    attributes: tuple[tuple[str, str], ...]
    order: tuple[str, ...]
    lookup: tuple[str, ...]
    derived: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())

    @property
    def grain(self) -> tuple[str, ...]:
        return tuple(a for a, _ in self.attributes)

    def staging_column(self, attribute: str) -> str:
        return dict(self.attributes)[attribute]

    @property
    def columns(self) -> list[str]:
        return [*self.grain, self.id_col, *[n for n, _ in self.derived]]


PRODUCTS = Dimension(
    name="dim_products",
    id_col="product_id",
    attributes=(
        ("product_name", "product_name"),
        ("category", "product_category"),
        ("avg_rating", "product_rating"),
        ("review_count", "product_reviews"),
        ("supplier_name", "supplier_name"),
    ),
    order=("product_name", "supplier_name", "category", "avg_rating", "review_count"),
    lookup=("product_name", "supplier_name"),
)

SUPPLIERS = Dimension(
    name="dim_suppliers",
    id_col="supplier_id",
    attributes=(("supplier_name", "supplier_name"), ("country", "supplier_country")),
    order=("supplier_name", "country"),
    lookup=("supplier_name",),
)

STORES = Dimension(
    name="dim_stores",
    id_col="store_id",
    attributes=(("store_name", "store_name"), ("city", "store_city"), ("country", "store_country")),
    order=("store_name", "city", "country"),
    lookup=("store_name", "city"),
)

CUSTOMERS = Dimension(
    name="dim_customers",
    id_col="customer_id",
    attributes=(
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("country", "customer_country"),
    ),
    order=("first_name", "last_name", "country"),
    lookup=("first_name", "last_name", "country"),
    derived=(("customer_name", lambda: full_name("first_name", "last_name")),),
)

SELLERS = Dimension(
    name="dim_sellers",
    id_col="seller_id",
    attributes=(("first_name", "seller_first_name"), ("last_name", "seller_last_name")),
    order=("first_name", "last_name"),
    lookup=("first_name", "last_name"),
    derived=(("seller_name", lambda: full_name("first_name", "last_name")),),
)

TIME = Dimension(
    name="dim_time",
    id_col="time_id",
    attributes=(("date", "sale_date"),),
    order=("date",),
    lookup=("date",),
)

# Output order of the fact's id columns, and the dimension behind each.
FACT_IDS: tuple[Dimension, ...] = (SUPPLIERS, STORES, PRODUCTS, CUSTOMERS, SELLERS, TIME)

# Dimensions in the order the load job writes them.
DIMENSIONS: tuple[Dimension, ...] = (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS, TIME)

FACT_COLUMNS = [
    "row_id",
    "supplier_id",
    "store_id",
    "product_id",
    "customer_id",
    "seller_id",
    "time_id",
    "price",
    "quantity",
    "total_price",
]


def dimension_members(norm: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct grain rows of ``dim`` in normalised staging (partial distinct before the shuffle)."""
    return norm.select([F.col(src).alias(out) for out, src in dim.attributes]).distinct()


def finish_dimension(numbered: DataFrame, dim: Dimension) -> DataFrame:
    """Add derived columns (full names, calendar parts) and put columns in output order."""
    out = numbered
    if dim is TIME:
        return out.select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.col("time_id").cast("int").alias("time_id"),
        )
    for name, make in dim.derived:
        out = out.withColumn(name, make())
    return out.select(dim.columns)


_TAG = "__dim"
_ID = "__id"


def _slot_layout(norm: DataFrame, dims: Sequence[Dimension]):
    """Map every dimension's ordering columns onto shared typed slots.

    Slots are filled left to right in each dimension's id order, so sorting
    the union by (tag, slots...) sorts every dimension by its own order;
    slots a dimension does not use hold a constant NULL.
    """
    types = {f.name: f.dataType for f in norm.schema.fields}
    slots: list[tuple[str, object]] = []
    layout: dict[str, dict[str, str]] = {}
    for dim in dims:
        mapping: dict[str, str] = {}
        pos = 0
        for attr in dim.order:
            dtype = types[dim.staging_column(attr)]
            idx = next((i for i in range(pos, len(slots)) if slots[i][1] == dtype), None)
            if idx is None:
                slots.append((f"__k{len(slots)}", dtype))
                idx = len(slots) - 1
            mapping[attr] = slots[idx][0]
            pos = idx + 1
        layout[dim.name] = mapping
    return slots, layout


def _tagged(dims: Sequence[Dimension], slots, layout, column_for) -> Column:
    """Array of one tagged struct per dimension, filling each dimension's slots."""
    return F.array(
        *[
            F.struct(
                F.lit(dim.name).alias(_TAG),
                *[
                    (column_for(dim, _attr_for(layout[dim.name], slot)) if slot in layout[dim.name].values()
                     else F.lit(None)).cast(dtype).alias(slot)
                    for slot, dtype in slots
                ],
            )
            for dim in dims
        ]
    )


def _split(numbered: DataFrame, dims: Sequence[Dimension], layout) -> dict[str, DataFrame]:
    """Each dimension's own rows; several dimensions are stored apart, so that one is read without the others."""
    spark = numbered.sparkSession
    if len(dims) > 1:
        folder = run_folder(spark, "members")
        numbered.write.partitionBy(_TAG).parquet(folder)
        numbered = spark.read.schema(numbered.schema).parquet(folder)
    out = {}
    for dim in dims:
        mapping = layout[dim.name]
        part = numbered.filter(F.col(_TAG) == dim.name).select(
            *[F.col(mapping[a]).alias(a) for a in dim.grain], F.col(_ID).alias(dim.id_col)
        )
        out[dim.name] = finish_dimension(part, dim)
    return out


def build_dimensions(
    norm: DataFrame, dims: Sequence[Dimension] = DIMENSIONS
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Dimensions from normalised staging, numbered together in one pass.

    Every staging row is exploded into one tagged member row per dimension,
    deduplicated (partially before the shuffle), range-partitioned on (tag,
    ordering) and numbered once.  Returns the dimensions by table name and
    their row counts.
    """
    slots, layout = _slot_layout(norm, dims)
    members = _tagged(dims, slots, layout, lambda dim, a: F.col(dim.staging_column(a)))
    union = norm.select(F.explode(members).alias("m")).select("m.*").distinct()
    numbered = number_rows(union, [s for s, _ in slots], _ID, "int", group_by=[_TAG])
    counts = {dim.name: numbered.counts.get((dim.name,), 0) for dim in dims}
    return _split(numbered.df, dims, layout), counts


def extend_dimensions(
    norm: DataFrame, existing: dict[str, DataFrame], counts: dict[str, int],
    dims: Sequence[Dimension] = DIMENSIONS,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """New members of ``norm`` not yet in the ``existing`` dimensions, with ids after the current ones.

    A member is new when no existing row equals it on the whole grain (NULL
    equal to NULL).  Ids continue from each dimension's row count (ids are
    dense, so that is its maximum) in the dimension's own order; existing
    rows keep their ids.  Returns the new rows per dimension and their counts.
    """
    slots, layout = _slot_layout(norm, dims)
    incoming = norm.select(
        F.explode(_tagged(dims, slots, layout, lambda dim, a: F.col(dim.staging_column(a)))).alias("m")
    ).select("m.*").distinct()
    known = None
    for dim in dims:
        rows = existing[dim.name].select(
            F.explode(_tagged([dim], slots, layout, lambda d, a: F.col(a))).alias("m")
        ).select("m.*")
        known = rows if known is None else known.unionByName(rows)
    keys = [_TAG, *[s for s, _ in slots]]
    cond = None
    for k in keys:
        c = incoming[k].eqNullSafe(known[k])
        cond = c if cond is None else cond & c
    fresh = incoming.join(known, cond, "left_anti")
    start = {(dim.name,): counts.get(dim.name, 0) + 1 for dim in dims}
    numbered = number_rows(fresh, [s for s, _ in slots], _ID, "int", group_by=[_TAG], start=start)
    added = {dim.name: numbered.counts.get((dim.name,), 0) for dim in dims}
    return _split(numbered.df, dims, layout), added


def _attr_for(mapping: dict[str, str], slot: str) -> str:
    return next(a for a, s in mapping.items() if s == slot)


def build_dimension(norm: DataFrame, dim: Dimension) -> DataFrame:
    """One dimension from normalised staging, with dense ids 1..n in its declared order."""
    dims, _ = build_dimensions(norm, [dim])
    return dims[dim.name]


def attach(
    facts: DataFrame,
    dim_table: DataFrame,
    dim: Dimension,
    match: str,
) -> DataFrame:
    """``facts`` with the ids of one dimension, matched on its lookup key or, for ``exact``, its whole grain."""
    keys = dim.lookup if match == "lookup" else dim.grain
    prefix = f"__{dim.id_col}_"
    right = dim_table.select(*[F.col(k).alias(prefix + k) for k in keys], F.col(dim.id_col))
    conds = []
    for k in keys:
        left_col = F.col(dim.staging_column(k))
        right_col = F.col(prefix + k)
        conds.append(left_col == right_col if match == "lookup" else left_col.eqNullSafe(right_col))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return facts.join(right, cond, "left").drop(*[prefix + k for k in keys])


def build_fact(
    norm: DataFrame,
    dims: dict[str, DataFrame],
    match: str = "lookup",
) -> DataFrame:
    """The sales fact: six surrogate ids, unit price as double, quantity and exact line revenue.

    ``match="lookup"`` matches on lookup keys only (can fan out);
    ``match="exact"`` gives one row per staging row.  Dimensions that cannot
    fan out are joined first so the multiplied rows travel through fewer
    shuffles.  Adaptive execution broadcasts a dimension whose measured size
    allows it and splits the skewed keys of the others.
    """
    if match not in ("lookup", "exact"):
        raise ValueError("match must be 'lookup' or 'exact'")
    facts = norm
    for dim in (CUSTOMERS, SELLERS, TIME, SUPPLIERS, STORES, PRODUCTS):
        facts = attach(facts, dims[dim.name], dim, match)
    return facts.select(
        F.col("id").alias("row_id"),
        "supplier_id",
        "store_id",
        "product_id",
        "customer_id",
        "seller_id",
        "time_id",
        F.col("product_price").cast("double").alias("price"),
        F.col("sale_quantity").cast("int").alias("quantity"),
        line_revenue("product_price", "sale_quantity").alias("total_price"),
    )


@dataclass
class Star:
    """The six dimensions and the fact of one staging table, with dimension row counts."""

    dims: dict[str, DataFrame]
    fact: DataFrame
    dim_rows: dict[str, int] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.fact if name == "fact_sales" else self.dims[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {**self.dims, "fact_sales": self.fact}


def build_star(
    staging: DataFrame,
    match: str = "lookup",
) -> Star:
    """Dimensions and fact from one staging DataFrame."""
    norm = normalise_staging(staging)
    dims, rows = build_dimensions(norm)
    return Star(dims, build_fact(norm, dims, match), rows)


def star_table_names() -> list[str]:
    """Warehouse tables in the order they are written: six dimensions, then the fact."""
    return [d.name for d in DIMENSIONS] + ["fact_sales"]


def dimension_by_name(name: str) -> Dimension:
    for d in DIMENSIONS:
        if d.name == name:
            return d
    raise KeyError(name)


def fact_id_columns() -> Sequence[str]:
    return [d.id_col for d in FACT_IDS]
