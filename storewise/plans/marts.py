"""Report marts over the sales fact.

Rules shared by all marts:

* ``total_revenue`` is ``sum(total_price)``: NULLs skipped, NULL when all are.
* ``order_count`` is the exact number of distinct non-NULL ``row_id`` values.
* ``sales_count`` and ``item_count`` count fact rows, not units.
* Ratios go through ``safe_ratio`` (0.0 for a zero denominator).
* A NULL id forms one group whose descriptive columns are NULL.

The entity marts aggregate the fact on its id first and join the dimension
afterwards, so only one row per id crosses the join.  The monthly mart must
join ``dim_time`` first, because distinct order counts per day cannot be
added up into months.

The ``*_from_staging`` variants give the same marts without materialising
the lookup fact's fan-out rows, numbering one dimension at most (see below).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions.columns import line_revenue, safe_ratio
from storewise.plans import star as S

MART_NAMES = [
    "sales_by_product",
    "sales_by_customer",
    "sales_by_time",
    "sales_by_store",
    "sales_by_supplier",
    "product_quality",
]

# Storage sort key of each mart.
MART_KEYS = {
    "sales_by_product": ["product_id"],
    "sales_by_customer": ["customer_id"],
    "sales_by_time": ["year", "month"],
    "sales_by_store": ["store_id"],
    "sales_by_supplier": ["supplier_id"],
    "product_quality": ["product_id"],
    "sales_by_seller": ["seller_id"],
}


def _revenue():
    return F.sum("total_price").alias("total_revenue")


def _orders():
    return F.countDistinct("row_id").alias("order_count")


def _rows(name: str):
    return F.count(F.lit(1)).alias(name)


def sales_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and fact rows per product, with its name, category, rating and review count."""
    metrics = fact.groupBy("product_id").agg(_revenue(), _rows("sales_count"))
    return metrics.join(products, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "total_revenue",
        "sales_count",
        "avg_rating",
        "review_count",
    )


def sales_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average check per customer, with name and country."""
    metrics = fact.groupBy("customer_id").agg(_revenue(), _orders())
    return metrics.join(customers, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "country",
        "total_revenue",
        "order_count",
        safe_ratio("total_revenue", "order_count").alias("avg_check"),
    )


def sales_by_time(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Revenue, distinct orders, fact rows and rows per order for each calendar month."""
    dated = fact.join(time.select("time_id", "year", "month"), "time_id", "left")
    return (
        dated.groupBy("year", "month")
        .agg(_revenue(), _orders(), _rows("item_count"))
        .select(
            "year",
            "month",
            "total_revenue",
            "order_count",
            "item_count",
            safe_ratio("item_count", "order_count").alias("avg_items_per_order"),
        )
    )


def sales_by_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average check per store, with name, city and country."""
    metrics = fact.groupBy("store_id").agg(_revenue(), _orders())
    return metrics.join(stores, "store_id", "left").select(
        "store_id",
        "store_name",
        "city",
        "country",
        "total_revenue",
        "order_count",
        safe_ratio("total_revenue", "order_count").alias("avg_check"),
    )


def sales_by_supplier(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Revenue, fact rows and revenue per fact row for each supplier, with name and country."""
    metrics = fact.groupBy("supplier_id").agg(_revenue(), _rows("sales_count"))
    return metrics.join(suppliers, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "country",
        "total_revenue",
        "sales_count",
        safe_ratio("total_revenue", "sales_count").alias("avg_price"),
    )


def product_quality(by_product: DataFrame) -> DataFrame:
    """The product mart without revenue: recorded rating and reviews next to fact rows sold."""
    return by_product.select(
        "product_id", "product_name", "category", "avg_rating", "review_count", "sales_count"
    )


def sales_by_seller(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average check per seller."""
    metrics = fact.groupBy("seller_id").agg(_revenue(), _orders())
    return metrics.join(sellers, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        "total_revenue",
        "order_count",
        safe_ratio("total_revenue", "order_count").alias("avg_check"),
    )


def build_marts(star_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six report marts from a star's tables (fact_sales plus dimensions)."""
    fact = star_tables["fact_sales"]
    by_product = sales_by_product(fact, star_tables["dim_products"])
    return {
        "sales_by_product": by_product,
        "sales_by_customer": sales_by_customer(fact, star_tables["dim_customers"]),
        "sales_by_time": sales_by_time(fact, star_tables["dim_time"]),
        "sales_by_store": sales_by_store(fact, star_tables["dim_stores"]),
        "sales_by_supplier": sales_by_supplier(fact, star_tables["dim_suppliers"]),
        "product_quality": product_quality(by_product),
    }


# ---- marts straight from staging ------------------------------------------
#
# In the lookup fact a sale becomes one row per combination of matching
# product, supplier and store rows; customers, sellers and dates match at most
# one row.  The marts therefore equal weighted aggregates of staging, each row
# weighted by the number of dimension rows its product, supplier and store keys
# match (1 when a key part is NULL).  A mart of one of these three leaves that
# dimension out of the weight and joins its rows to the totals of each key.
# The fan-out rows, which grow with the product of those counts,
# are never materialised; the key counts come from distinct dimension members
# with a map-side combine, and adaptive execution broadcasts them when small.

FANOUT = "__w"


def with_fanout_weight(norm: DataFrame, without: S.Dimension | None = None) -> DataFrame:
    """Normalised staging plus ``__w``, the number of lookup-fact rows each staging row becomes.

    The rows that ``without`` matches don't count.
    """
    weighted = norm.withColumn(FANOUT, F.lit(1).cast("long"))
    for dim in (S.PRODUCTS, S.SUPPLIERS, S.STORES):
        if dim is without:
            continue
        keys = [dim.staging_column(k) for k in dim.lookup]
        members = S.dimension_members(norm, dim)
        present = members.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in dim.lookup]))
        counts = present.groupBy(*[F.col(k).alias(s) for k, s in zip(dim.lookup, keys)]).agg(
            F.count(F.lit(1)).alias("__n")
        )
        weighted = weighted.join(counts, keys, "left").withColumn(
            FANOUT, F.col(FANOUT) * F.coalesce(F.col("__n"), F.lit(1))
        ).drop("__n")
    return weighted


def _weighted_revenue():
    return F.sum(F.col("total_price") * F.col(FANOUT)).cast("decimal(31,2)").alias("total_revenue")


def sales_by_time_from_staging(staging: DataFrame, each_sale_once: bool = False) -> DataFrame:
    """``sales_by_time`` of the lookup fact, computed from staging without building the star.

    With ``each_sale_once``, that of the exact fact: every staging row counts once.
    """
    norm = S.normalise_staging(staging)
    norm = norm.withColumn(FANOUT, F.lit(1).cast("long")) if each_sale_once else with_fanout_weight(norm)
    rows = norm.select(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        F.col("id").alias("row_id"), line_revenue().alias("total_price"), FANOUT,
    )
    return (
        rows.groupBy("year", "month")
        .agg(_weighted_revenue(), _orders(), F.sum(FANOUT).alias("item_count"))
        .select("year", "month", "total_revenue", "order_count", "item_count",
                safe_ratio("item_count", "order_count").alias("avg_items_per_order"))
    )


def _entity_from_staging(staging: DataFrame, dim: S.Dimension) -> DataFrame:
    """Rows of ``dim`` with their revenue, orders and fact rows; sales without a whole key form one more."""
    norm = S.normalise_staging(staging)
    sources = [dim.staging_column(k) for k in dim.lookup]
    whole = reduce(lambda a, b: a & b, [F.col(s).isNotNull() for s in sources])
    keys = [f"__key_{k}" for k in dim.lookup]
    metrics = (
        with_fanout_weight(norm, without=dim)
        .select(*[F.when(whole, F.col(s)).alias(k) for s, k in zip(sources, keys)],
                F.col("id").alias("row_id"), line_revenue().alias("total_price"), FANOUT)
        .groupBy(*keys)
        .agg(_weighted_revenue(), _orders(), F.sum(FANOUT).alias("sales_count"))
    )
    same = reduce(lambda a, b: a & b, [F.col(key) == F.col(k) for key, k in zip(keys, dim.lookup)])
    return metrics.join(S.build_dimension(norm, dim), same, "left").drop(*keys)


def sales_by_customer_from_staging(staging: DataFrame) -> DataFrame:
    """``sales_by_customer`` of the lookup fact; only the customer dimension is numbered."""
    return _entity_from_staging(staging, S.CUSTOMERS).select(
        "customer_id", "customer_name", "country", "total_revenue", "order_count",
        safe_ratio("total_revenue", "order_count").alias("avg_check"),
    )


def sales_by_seller_from_staging(staging: DataFrame) -> DataFrame:
    """``sales_by_seller`` of the lookup fact; only the seller dimension is numbered."""
    return _entity_from_staging(staging, S.SELLERS).select(
        "seller_id", "seller_name", "total_revenue", "order_count",
        safe_ratio("total_revenue", "order_count").alias("avg_check"),
    )


def sales_by_product_from_staging(staging: DataFrame) -> DataFrame:
    """``sales_by_product`` of the lookup fact; only the product dimension is numbered."""
    return _entity_from_staging(staging, S.PRODUCTS).select(
        "product_id", "product_name", "category", "total_revenue", "sales_count", "avg_rating", "review_count"
    )


def sales_by_store_from_staging(staging: DataFrame) -> DataFrame:
    """``sales_by_store`` of the lookup fact; only the store dimension is numbered."""
    return _entity_from_staging(staging, S.STORES).select(
        "store_id", "store_name", "city", "country", "total_revenue", "order_count",
        safe_ratio("total_revenue", "order_count").alias("avg_check"),
    )


def sales_by_supplier_from_staging(staging: DataFrame) -> DataFrame:
    """``sales_by_supplier`` of the lookup fact; only the supplier dimension is numbered."""
    return _entity_from_staging(staging, S.SUPPLIERS).select(
        "supplier_id", "supplier_name", "country", "total_revenue", "sales_count",
        safe_ratio("total_revenue", "sales_count").alias("avg_price"),
    )
