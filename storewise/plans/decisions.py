"""Tables that people act on: customer records, stock to reorder, and figures restated by a later delivery.

All take sale rows of one or more deliveries. Dates after ``as_of`` are typing errors and are left out; rows
sent again count once where a function says so.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions.columns import line_revenue, trim_spaces
from storewise.plans import marts as M
from storewise.plans.late import resolve_identities, row_digest

_CONTACT = ("first_name", "last_name", "country", "postal_code", "email")
_CONTACT_COLUMNS = [f"customer_{c}" for c in _CONTACT]
_MARTS = {
    "sales_by_time": (M.sales_by_time_from_staging, {"year": "year", "month": "month"}, "order_count"),
    "sales_by_store": (
        M.sales_by_store_from_staging,
        {"store_name": "name", "city": "city", "country": "country"},
        "order_count",
    ),
    "sales_by_supplier": (M.sales_by_supplier_from_staging, {"supplier_name": "name", "country": "country"}, "sales_count"),
}
_KEYS = {"year": "int", "month": "int", "name": "string", "city": "string", "country": "string"}


def _sent_once(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every distinct full row; a digest stands for the others, so that rows stay narrow."""
    return rows.select(row_digest().alias("digest"), *columns).distinct()


def customer_master(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """One current record per person, whichever of their customer ids a sale was made under.

    Ids that share an e-mail belong to one person. The contact details come together from one sale of the
    latest day; of several, from the smallest in column order, missing values last. Rows sent again count once.
    Sales are added up per id before ids are joined to persons, so a frequent buyer is no larger a group.
    """
    contact = {
        "first_name": trim_spaces("customer_first_name"),
        "last_name": trim_spaces("customer_last_name"),
        "country": trim_spaces("customer_country"),
        "postal_code": F.col("customer_postal_code"),
        "email": F.col("customer_email"),
    }
    ordered = [c for name in _CONTACT for c in (contact[name].isNull().alias(f"no_{name}"), contact[name].alias(name))]
    known = F.col("sale_date") <= F.lit(as_of)
    latest = F.struct((-F.unix_date("sale_date")).alias("age"), *ordered)
    used = [*_CONTACT_COLUMNS, "sale_customer_id", "sale_date", "product_price", "sale_quantity"]
    per_id = (
        _sent_once(rows.where("sale_customer_id is not null"), *used)
        .groupBy("sale_customer_id")
        .agg(
            F.min(F.when(known, F.col("sale_date"))).alias("first_sale"),
            F.max(F.when(known, F.col("sale_date"))).alias("last_sale"),
            F.min(F.when(known, latest)).alias("latest"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    return (
        per_id.join(resolve_identities(rows), "sale_customer_id")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("source_ids"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.min("latest").alias("latest"),
            F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"),
        )
        .select(
            "person_id", "source_ids", *[F.col("latest").getField(c).alias(c) for c in _CONTACT],
            "first_sale", "last_sale", "total_revenue",
        )
    )


def stock_cover(rows: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Days until each product's stock runs out at the pace of the last ``days`` days.

    The stock is the one recorded with the latest sale, the smallest if several were recorded that day.
    ``days_left`` is NULL for products of unknown stock or without sales. Rows sent again count once.
    """
    recent = F.col("sale_date") > F.lit(as_of - dt.timedelta(days=days))
    recorded = F.when(
        F.col("product_quantity").isNotNull(),
        F.struct("sale_date", (-F.col("product_quantity").cast("long")).alias("less")),
    )
    dated = rows.where(F.col("sale_product_id").isNotNull() & (F.col("sale_date") <= F.lit(as_of)))
    return (
        _sent_once(dated, "sale_product_id", "sale_date", "product_quantity", "sale_quantity")
        .groupBy("sale_product_id")
        .agg(
            F.max(recorded).alias("recorded"),
            F.coalesce(F.sum(F.when(recent, F.col("sale_quantity"))), F.lit(0)).alias("units_sold"),
        )
        .select(
            "sale_product_id",
            F.col("recorded.sale_date").alias("stock_date"),
            (-F.col("recorded.less")).cast("int").alias("stock"),
            "units_sold",
        )
        .withColumn("days_left", F.expr(f"if(units_sold > 0, cast(stock * {days}L as double) / units_sold, null)"))
    )


def restated_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly, store and supplier figures that differ between reports on two states of staging.

    Reports number their stores and suppliers anew each time, so rows are matched on names and places. A row that
    only the later report has comes with NULL as its earlier figures.
    """
    changed = []
    for mart, (build, keys, count) in _MARTS.items():
        old, new = (
            build(rows).select(
                *[F.col(c).alias(k) for c, k in keys.items()],
                F.col("total_revenue").alias(f"revenue_{when}"),
                F.col(count).alias(f"count_{when}"),
            )
            for when, rows in (("before", before), ("after", after))
        )
        same = reduce(lambda a, b: a & b, [new[k].eqNullSafe(old[k]) for k in keys.values()])
        changed.append(
            new.join(old, same, "left")
            .where("not (revenue_before <=> revenue_after and count_before <=> count_after)")
            .select(
                F.lit(mart).alias("mart"),
                *[(new[k] if k in keys.values() else F.lit(None)).cast(t).alias(k) for k, t in _KEYS.items()],
                "revenue_before", "revenue_after", "count_before", "count_after",
            )
        )
    return reduce(DataFrame.unionByName, changed)
