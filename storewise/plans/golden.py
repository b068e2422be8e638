"""A star with one agreed row for each real product, supplier and store.

Deliveries spell the same product in several ways and record it with different ratings or categories. Here such
rows share one dimension row, which shows their most frequent combination of attributes, and every sale becomes
exactly one fact row. Text loses spaces, tabs and no-break spaces at both ends; names are the same if they differ
only in case, and NULL is the same as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions.columns import line_revenue
from storewise.operators.keys import dense_ids
from storewise.plans import star as S

BLANKS = " \t\u00a0"


@dataclass(frozen=True)
class Entity:
    """A dimension whose rows are told apart by the names in ``keys``; ``attributes`` map its columns to staging."""

    name: str
    id_col: str
    keys: tuple[str, ...]
    attributes: dict[str, str]


PRODUCTS = Entity("dim_products", "product_id", ("product_name", "supplier_name"), {
    "product_name": "product_name", "supplier_name": "supplier_name", "category": "product_category",
    "avg_rating": "product_rating", "review_count": "product_reviews",
})
SUPPLIERS = Entity("dim_suppliers", "supplier_id", ("supplier_name",), {
    "supplier_name": "supplier_name", "country": "supplier_country",
})
STORES = Entity("dim_stores", "store_id", ("store_name", "store_city"), {
    "store_name": "store_name", "city": "store_city", "country": "store_country",
})
ENTITIES = (PRODUCTS, SUPPLIERS, STORES)


def clean_staging(staging: DataFrame) -> DataFrame:
    """The staging columns that the star reads, their texts without blanks at the ends."""
    norm = S.normalise_staging(staging)
    return norm.select([F.trim(c, F.lit(BLANKS)).alias(c) if kind == "string" else F.col(c) for c, kind in norm.dtypes])


def _key_columns(entity: Entity) -> list[str]:
    return [f"__key_{k}" for k in entity.keys]


def agreed_rows(clean: DataFrame, entity: Entity) -> DataFrame:
    """One numbered row per entity, with its keys in lower case.

    It shows the most frequent combination of attributes; of equally frequent ones the smallest, column by column
    with NULL first. Repeats are counted before anything is shuffled by key, so that no key is too frequent.
    """
    keys = [F.lower(k).alias(name) for k, name in zip(entity.keys, _key_columns(entity))]
    attributes = [F.col(source).alias(name) for name, source in entity.attributes.items()]
    counted = clean.select(*keys, *attributes).groupBy(*_key_columns(entity), *entity.attributes).agg(F.count("*").alias("__n"))
    best = F.min(F.struct(-F.col("__n"), *entity.attributes)).alias("best")
    rows = counted.groupBy(*_key_columns(entity)).agg(best)
    rows = rows.select(*_key_columns(entity), *[F.col(f"best.{name}").alias(name) for name in entity.attributes])
    return dense_ids(rows, _key_columns(entity), entity.id_col)


def build_golden_star(staging: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions and ``fact_sales``, which has one row per staging row and no NULL ids.

    Customers, sellers and days keep one row per different combination of their attributes.
    """
    clean = clean_staging(staging)
    facts, tables = clean, {}
    for entity in ENTITIES:
        rows = agreed_rows(clean, entity)
        tables[entity.name] = rows.select(entity.id_col, *entity.attributes)
        same = [F.lower(k).eqNullSafe(F.col(name)) for k, name in zip(entity.keys, _key_columns(entity))]
        ids = rows.select(*_key_columns(entity), entity.id_col)
        facts = facts.join(ids, reduce(lambda a, b: a & b, same), "left").drop(*_key_columns(entity))
    others = [S.CUSTOMERS, S.SELLERS, S.TIME]
    members, _ = S.build_dimensions(clean, others)
    for dim in others:
        facts = S.attach(facts, members[dim.name], dim, "exact")
    facts = facts.select(
        F.col("id").alias("row_id"),
        *S.fact_id_columns(),
        F.col("product_price").cast("double").alias("price"),
        F.col("sale_quantity").alias("quantity"),
        line_revenue().alias("total_price"),
    )
    return {**tables, **members, "fact_sales": facts}


def product_sales(star_tables: dict[str, DataFrame]) -> DataFrame:
    """Sales and revenue of every product of a golden star, with its agreed attributes."""
    sales = star_tables["fact_sales"].groupBy("product_id").agg(
        F.count("*").alias("sales_count"), F.sum("total_price").alias("total_revenue")
    )
    return star_tables["dim_products"].join(sales, "product_id").select(*PRODUCTS.attributes, "sales_count", "total_revenue")
