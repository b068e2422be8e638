"""Runnable jobs: each takes a SparkSession and the folder holding the Parquet tables.

The folder holds ``mock_data.parquet`` (the staging delivery),
``mock_data_late.parquet`` (a later delivery) and ``csv_lines.parquet``
(raw records of a CSV file drop).  Every job reads whole tables and returns
a DataFrame; jobs that publish tables write them under a fresh folder of the
session's checkpoint location and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storewise.operators.keys import reliable_checkpoint
from storewise.plans import analytics as A
from storewise.plans import checks as C
from storewise.plans import decisions as D
from storewise.plans import estimates as E
from storewise.plans import golden as G
from storewise.plans import late as L
from storewise.plans import marts as M
from storewise.plans import models as Mo
from storewise.plans import publish as P
from storewise.plans import star as S
from storewise.plans.refresh import GrowingWarehouse
from storewise.sources import storage
from storewise.sources.csv_files import read_csv_drop, write_csv_drop
from storewise.sources.staging import read_staging, read_table
from storewise.sources.workspace import run_folder


def _star(spark: SparkSession, data_dir: str, match: str = "lookup") -> S.Star:
    return S.build_star(read_staging(spark, data_dir), match=match)


def _dimension(spark: SparkSession, data_dir: str, dim: S.Dimension) -> DataFrame:
    norm = S.normalise_staging(read_staging(spark, data_dir))
    return S.build_dimension(norm, dim)


# ---- star -----------------------------------------------------------------


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: distinct trimmed product attributes with dense ids."""
    return _dimension(spark, data_dir, S.PRODUCTS)


def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier dimension: distinct trimmed supplier name and country."""
    return _dimension(spark, data_dir, S.SUPPLIERS)


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension: distinct trimmed store name, city and country."""
    return _dimension(spark, data_dir, S.STORES)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: distinct trimmed names and country, with a full name."""
    return _dimension(spark, data_dir, S.CUSTOMERS)


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension: distinct trimmed names, with a full name."""
    return _dimension(spark, data_dir, S.SELLERS)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the sale dates that occur, with year and month."""
    return _dimension(spark, data_dir, S.TIME)


def fact_sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact matched on lookup keys; conflicting dimension rows multiply a sale."""
    return _star(spark, data_dir, "lookup").fact


def fact_sales_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with exactly one row per staging row, matched on whole grains."""
    return _star(spark, data_dir, "exact").fact


# ---- marts ----------------------------------------------------------------


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and fact rows per product."""
    return M.sales_by_product_from_staging(read_staging(spark, data_dir))


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and average check per customer (fan-out weighted, only customers numbered)."""
    return M.sales_by_customer_from_staging(read_staging(spark, data_dir))


def sales_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, items and items per order per calendar month (fan-out weighted, no ids needed)."""
    return M.sales_by_time_from_staging(read_staging(spark, data_dir))


def sales_by_time_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart with every sale counted once: the revenue figure for finance."""
    return M.sales_by_time_from_staging(read_staging(spark, data_dir), each_sale_once=True)


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and average check per store."""
    return M.sales_by_store_from_staging(read_staging(spark, data_dir))


def sales_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, fact rows and revenue per fact row per supplier."""
    return M.sales_by_supplier_from_staging(read_staging(spark, data_dir))


def product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded rating and reviews next to fact rows sold, per product."""
    return M.product_quality(sales_by_product(spark, data_dir))


def sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and average check per seller (fan-out weighted, only sellers numbered)."""
    return M.sales_by_seller_from_staging(read_staging(spark, data_dir))


# ---- audits and checks ----------------------------------------------------


def staging_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Rows loaded = <n>' for the staging table."""
    return C.load_audit(read_staging(spark, data_dir))


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the date, product, customer and seller dimensions and of the lookup fact."""
    return C.star_row_counts(read_staging(spark, data_dir))


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, total quantity and total revenue of the lookup fact."""
    return C.fact_summary(read_staging(spark, data_dir))


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten rows of the monthly mart in key order."""
    return C.preview(sales_by_time(spark, data_dir), M.MART_KEYS["sales_by_time"], 10)


def lookup_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys that match several dimension rows and so multiply sales."""
    return C.lookup_fanout_keys(read_staging(spark, data_dir))


def dim_products_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lookup keys recorded with different attributes, with every value seen."""
    return C.product_conflicts(read_staging(spark, data_dir))


def staging_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad CSV records per file and kind of fault, with their share of the file."""
    return C.quarantine_report(read_table(spark, data_dir, "csv_lines"))


def csv_resend_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each delivery file that had already arrived in earlier files."""
    return C.resent_records(read_table(spark, data_dir, "csv_lines"))


def fact_orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and dangling ids of the lookup fact, per dimension."""
    star = _star(spark, data_dir)
    return C.fact_orphan_ids(star.fact, star.dims)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and rows of staging, both facts and the revenue marts."""
    staging = read_staging(spark, data_dir)
    norm = S.normalise_staging(staging)
    dims, _ = S.build_dimensions(norm)
    lookup = reliable_checkpoint(S.build_fact(norm, dims, "lookup"))  # read by its total and five marts
    exact = S.build_fact(norm, dims, "exact")
    marts = M.build_marts({**dims, "fact_sales": lookup})
    return C.revenue_reconciliation(staging, lookup, exact, marts)


def staging_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full staging rows occurring more than once, with their copies."""
    return C.exact_duplicates(read_staging(spark, data_dir))


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging with exact repeat rows removed."""
    return C.deduplicate(read_staging(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, empties, distinct values, min and max of every staging column."""
    return C.profile(read_staging(spark, data_dir))


def staging_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per load rule; the violating rows are written to a quarantine table."""
    quarantine_path = run_folder(spark, "rule-quarantine")
    C.violating_rows(read_staging(spark, data_dir)).write.mode("errorifexists").parquet(quarantine_path)
    return C.rule_counts(spark.read.parquet(quarantine_path))


def dense_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ordered bigint ids for the distinct normalised customer e-mails."""
    return C.email_ids(read_staging(spark, data_dir))


# ---- analytics ------------------------------------------------------------


def calendar_filled_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue for every calendar month from the first to the last sale."""
    return A.calendar_filled_monthly_sales(read_staging(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per source customer."""
    return A.customer_rfm(read_staging(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return A.cohort_retention(read_staging(spark, data_dir))


def price_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows priced more than three deviations from their category mean."""
    return A.price_outliers_by_category(read_staging(spark, data_dir))


def till_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the tills charged against price times quantity, per store and month."""
    return A.till_revenue_gap(read_staging(spark, data_dir))


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of recorded rating and units sold, per category."""
    return A.rating_sales_correlation(read_staging(spark, data_dir))


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs bought together in daily baskets, with support, confidence and lift."""
    return A.basket_association_rules(read_staging(spark, data_dir))


def supplier_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier share of yearly revenue within its country."""
    return A.supplier_share_by_year(read_staging(spark, data_dir))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold at more than one unit price."""
    return A.product_price_changes(read_staging(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products by revenue in each category."""
    return A.top_products_by_category(read_staging(spark, data_dir))


def store_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue rank and share within its country."""
    return A.store_rank_in_country(read_staging(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change."""
    return A.monthly_revenue_growth(read_staging(spark, data_dir))


def running_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and year-to-date revenue per store."""
    return A.running_store_revenue(read_staging(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by country and category with subtotals and a grand total."""
    return A.revenue_rollup(read_staging(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over all subsets of year, category and supplier country."""
    return A.revenue_cube(read_staging(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category with one column per calendar month."""
    return A.category_month_pivot(read_staging(spark, data_dir))


# ---- loading and publishing -----------------------------------------------


def _warehouse(spark: SparkSession, label: str) -> P.Warehouse:
    wh = P.Warehouse(spark, run_folder(spark, label))
    wh.prepare()
    return wh


def csv_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV drop into the typed staging table, quarantining malformed records."""
    wh = _warehouse(spark, "csv-load")
    lines = read_table(spark, data_dir, "csv_lines")
    return P.load_csv_records(wh, lines, f"{wh.root}/quarantine")


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and reload the staging area from the CSV drop; run twice, the table holds one load."""
    wh = _warehouse(spark, "staging-reload")
    lines = read_table(spark, data_dir, "csv_lines")
    P.reload_staging(wh, lines, f"{wh.root}/quarantine-1")
    return P.reload_staging(wh, lines, f"{wh.root}/quarantine-2")


def csv_to_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV drop -> staging -> star -> six published marts; returns the published monthly mart."""
    wh = _warehouse(spark, "refresh")
    staging = P.load_csv_records(wh, read_table(spark, data_dir, "csv_lines"), f"{wh.root}/quarantine")
    star_tables = P.build_star_tables(wh, staging)
    P.publish_marts(wh, star_tables, mode="overwrite", storage_types=False)
    return wh.read(wh.reports, "sales_by_time")


def staging_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging as ten CSV files with headers and load them back."""
    path = run_folder(spark, "csv-drop")
    write_csv_drop(read_staging(spark, data_dir), path, files=10)
    return read_csv_drop(spark, path)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the six dimension tables and then the fact; returns stored row counts."""
    wh = _warehouse(spark, "star")
    return P.stored_row_counts(P.build_star_tables(wh, read_staging(spark, data_dir)))


def star_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star as tables and read the fact back as the report job does."""
    wh = _warehouse(spark, "star-roundtrip")
    P.build_star_tables(wh, read_staging(spark, data_dir))
    return P.read_star(wh)["fact_sales"]


def golden_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a star with one agreed row per product, supplier and store; returns the sales of each product."""
    root = run_folder(spark, "golden-star")
    tables = G.build_golden_star(read_staging(spark, data_dir))
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}")
    return G.product_sales({name: spark.read.parquet(f"{root}/{name}") for name in tables})


def report_marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star, then append the six conformed marts to the report tables."""
    wh = _warehouse(spark, "reports")
    P.build_star_tables(wh, read_staging(spark, data_dir))
    return P.publish_marts(wh, P.read_star(wh), mode="append")


def report_tables_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the marts of the main delivery and then of both, and put the tables in key order; returns products."""
    wh = _warehouse(spark, "compact")
    main = read_staging(spark, data_dir)
    for staging in (main, main.unionByName(_late(spark, data_dir))):
        P.publish_marts(wh, P.build_star_tables(wh, staging), mode="append")
    P.compact_reports(wh)
    return wh.read(wh.reports, "sales_by_product")


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run load, star and report jobs, then list the namespaces and tables they created."""
    wh = _warehouse(spark, "catalog")
    staging = P.load_staging(wh, read_staging(spark, data_dir))
    P.publish_marts(wh, P.build_star_tables(wh, staging), mode="overwrite")
    return storage.list_tables(spark, wh.namespaces)


def marts_rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two marts, then resume with the same progress folder for the rest; returns the stored customer mart."""
    wh = _warehouse(spark, "rerun")
    star_tables = P.build_star_tables(wh, read_staging(spark, data_dir))
    progress = f"{wh.root}/progress-{P.new_run_id()}"
    P.publish_marts(
        wh, star_tables, mode="overwrite", progress_dir=progress, names=M.MART_NAMES[:2], storage_types=False
    )
    P.publish_marts(wh, star_tables, mode="overwrite", progress_dir=progress, storage_types=False)
    return wh.read(wh.reports, "sales_by_customer")


def mart_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart converted to its declared storage types."""
    return storage.conform(sales_by_time(spark, data_dir), "sales_by_time")


def sorted_mart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store mart stored in store_id order with disjoint file key ranges, read back."""
    path = run_folder(spark, "sorted-store-mart")
    storage.write_sorted(sales_by_store(spark, data_dir), path, ["store_id"])
    return spark.read.parquet(path)


# ---- later deliveries -----------------------------------------------------


def _late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir, "mock_data_late")


def staging_merge_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated staging with the late delivery merged in (rows already present skipped)."""
    path = run_folder(spark, "staging-merge")
    C.deduplicate(read_staging(spark, data_dir)).write.mode("errorifexists").parquet(path)
    late = _late(spark, data_dir)
    L.merge_into_staging(path, late)
    L.merge_into_staging(path, late)
    return spark.read.parquet(path)


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows, revenue and resent rows per month already present in the main delivery."""
    return L.late_rows_by_month(read_staging(spark, data_dir), _late(spark, data_dir))


def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of customer country, postal code and e-mail over both deliveries."""
    root = run_folder(spark, "customer-history")
    observations = L.customer_observations(read_staging(spark, data_dir))
    observations.write.parquet(f"{root}/observations-1")
    stored_obs = spark.read.parquet(f"{root}/observations-1")
    L.history_versions(stored_obs).write.parquet(f"{root}/history-1")
    history, obs = L.merge_history(spark.read.parquet(f"{root}/history-1"), stored_obs, _late(spark, data_dir))
    history.write.parquet(f"{root}/history-2")
    obs.write.parquet(f"{root}/observations-2")
    return spark.read.parquet(f"{root}/history-2")


def mart_merge_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mart with the months touched by the late delivery recomputed."""
    root = run_folder(spark, "monthly-merge")
    main = read_staging(spark, data_dir)
    L.monthly_sales(main).write.parquet(f"{root}/mart-1")
    merged = L.merge_monthly_mart(spark.read.parquet(f"{root}/mart-1"), main, _late(spark, data_dir))
    merged.write.parquet(f"{root}/mart-2")
    return spark.read.parquet(f"{root}/mart-2")


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source customer ids grouped by shared normalised e-mail, transitively."""
    both = read_staging(spark, data_dir).unionByName(_late(spark, data_dir))
    return L.resolve_identities(both)


def star_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact star of the main delivery, then the late delivery appended; returns the fact."""
    root = run_folder(spark, "star-append")
    star = S.build_star(read_staging(spark, data_dir), match="exact")
    for name, df in star.tables.items():
        df.write.parquet(f"{root}/{name}")
    dims = {name: spark.read.parquet(f"{root}/{name}") for name in star.dims}
    fact = spark.read.parquet(f"{root}/fact_sales")
    added, _, new_fact = L.append_to_star(dims, star.dim_rows, fact, _late(spark, data_dir))
    new_fact.write.mode("append").parquet(f"{root}/fact_sales")  # before the members, which it finds among the old and new
    for name, df in added.items():
        df.write.mode("append").parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/fact_sales")


def sale_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale of both deliveries next to the price last charged for its product before that day."""
    return A.sale_price_in_force(read_staging(spark, data_dir).unionByName(_late(spark, data_dir)))


def late_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer mart of a warehouse that took in the main delivery, the late one, and the late one again."""
    warehouse = GrowingWarehouse.create(spark, run_folder(spark, "growing"))
    warehouse.take_in(read_staging(spark, data_dir))
    late = _late(spark, data_dir)
    warehouse.take_in(late)
    warehouse.take_in(late)
    return warehouse.read("sales_by_customer")


#: Last day of business in the later delivery; sales dated after it are typing errors.
LATE_DELIVERY_END = dt.date(2025, 2, 28)


def customer_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current record per person over both deliveries; returns the stored table."""
    path = run_folder(spark, "customer-master")
    both = read_staging(spark, data_dir).unionByName(_late(spark, data_dir))
    D.customer_master(both, LATE_DELIVERY_END).write.parquet(path)
    return spark.read.parquet(path)


def product_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that each product's stock will last at the pace of the last 90 days, for buyers to reorder in time."""
    return D.stock_cover(read_staging(spark, data_dir).unionByName(_late(spark, data_dir)), LATE_DELIVERY_END)


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published monthly, store and supplier figures that the late delivery changed."""
    main = read_staging(spark, data_dir)
    return D.restated_figures(main, main.unionByName(_late(spark, data_dir)))


# ---- estimates, samples and models ----------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer e-mails per month (HyperLogLog++, 1% deviation)."""
    return E.approx_distinct_customers_by_month(read_staging(spark, data_dir))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile unit price per category."""
    return E.approx_price_quantiles_by_category(read_staging(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding more than one percent of sale rows."""
    return E.top_products(read_staging(spark, data_dir))


def stratified_store_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible one-percent sample of sale rows, drawn independently in every store."""
    return E.stratified_store_sample(read_staging(spark, data_dir))


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted product ratings from catalogue attributes, with a held-out fifth of products."""
    return Mo.rating_regression(read_staging(spark, data_dir))


def monthly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category forecast for the next three months."""
    return Mo.monthly_demand_forecast(read_staging(spark, data_dir))


def customer_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each customer to buy in the last quarter of 2024, and whether they did."""
    return Mo.return_prediction(read_staging(spark, data_dir), dt.date(2024, 10, 1))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of customers by recency, frequency and spend."""
    return Mo.customer_segments(read_staging(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended products per customer from purchase history."""
    return Mo.product_recommendations(read_staging(spark, data_dir))
