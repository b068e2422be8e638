"""Reference SQL (DuckDB dialect) for the audits in ``checks``, used to test them."""

from storewise.plans.star_sql import SALES_BY_TIME_SQL, STAR_CTES
from storewise.sources.staging import STAGING_COLUMNS

STAR_ROW_COUNTS_SQL = STAR_CTES + """
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM dim_time
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

FACT_SUMMARY_SQL = STAR_CTES + """
SELECT min(t.date) AS min_date, max(t.date) AS max_date, CAST(sum(f.quantity) AS BIGINT) AS total_qty,
       CAST(sum(f.total_price) AS DECIMAL(31,2)) AS total_revenue
FROM fact_sales f LEFT JOIN dim_time t ON f.time_id = t.time_id"""

MART_PREVIEW_SQL = (
    "SELECT * FROM (" + SALES_BY_TIME_SQL + ") m ORDER BY year NULLS FIRST, month NULLS FIRST LIMIT 10"
)

STAGING_LOAD_AUDIT_SQL = "SELECT 'Rows loaded = ' || CAST(count(*) AS VARCHAR) AS info FROM mock_data"

LOOKUP_FANOUT_KEYS_SQL = """
WITH s AS (
    SELECT trim(product_name, ' ') AS product_name, trim(product_category, ' ') AS category,
           product_rating, product_reviews, trim(supplier_name, ' ') AS supplier_name,
           trim(supplier_country, ' ') AS supplier_country, trim(store_name, ' ') AS store_name,
           trim(store_city, ' ') AS store_city, trim(store_country, ' ') AS store_country
    FROM mock_data
),
p AS (SELECT product_name AS k1, supplier_name AS k2, count(*) AS dim_rows
      FROM (SELECT DISTINCT product_name, category, product_rating, product_reviews, supplier_name FROM s) d
      WHERE product_name IS NOT NULL AND supplier_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2),
su AS (SELECT supplier_name AS k1, count(*) AS dim_rows
       FROM (SELECT DISTINCT supplier_name, supplier_country FROM s) d
       WHERE supplier_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
st AS (SELECT store_name AS k1, store_city AS k2, count(*) AS dim_rows
       FROM (SELECT DISTINCT store_name, store_city, store_country FROM s) d
       WHERE store_name IS NOT NULL AND store_city IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT 'products' AS dimension, p.k1 AS key_1, p.k2 AS key_2, p.dim_rows,
       (SELECT count(*) FROM s WHERE s.product_name = p.k1 AND s.supplier_name = p.k2) AS staging_rows
FROM p
UNION ALL
SELECT 'suppliers', su.k1, NULL, su.dim_rows, (SELECT count(*) FROM s WHERE s.supplier_name = su.k1) FROM su
UNION ALL
SELECT 'stores', st.k1, st.k2, st.dim_rows,
       (SELECT count(*) FROM s WHERE s.store_name = st.k1 AND s.store_city = st.k2) FROM st"""

_ORPHAN_PARTS = [
    ("products", "product_id", "dim_products"),
    ("suppliers", "supplier_id", "dim_suppliers"),
    ("stores", "store_id", "dim_stores"),
    ("customers", "customer_id", "dim_customers"),
    ("sellers", "seller_id", "dim_sellers"),
    ("time", "time_id", "dim_time"),
]

FACT_ORPHAN_IDS_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS dimension, count(*) FILTER (WHERE f.{id_col} IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE f.{id_col} IS NOT NULL AND f.{id_col} NOT IN (SELECT {id_col} FROM {table})) AS dangling_id_rows
FROM fact_sales f"""
    for label, id_col, table in _ORPHAN_PARTS
)

REVENUE_RECONCILIATION_SQL = STAR_CTES + """
SELECT 'staging' AS source, CAST(sum(product_price * sale_quantity) AS DECIMAL(38,2)) AS total_revenue,
       count(*) AS row_count FROM mock_data
UNION ALL SELECT 'fact_lookup', CAST(sum(total_price) AS DECIMAL(38,2)), count(*) FROM fact_sales
UNION ALL SELECT 'fact_exact', CAST(sum(total_price) AS DECIMAL(38,2)), count(*) FROM fact_exact
UNION ALL SELECT 'sales_by_product', CAST(sum(r) AS DECIMAL(38,2)), count(*)
          FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY product_id)
UNION ALL SELECT 'sales_by_customer', CAST(sum(r) AS DECIMAL(38,2)), count(*)
          FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY customer_id)
UNION ALL SELECT 'sales_by_time', CAST(sum(r) AS DECIMAL(38,2)), count(*)
          FROM (SELECT sum(f.total_price) AS r FROM fact_sales f LEFT JOIN dim_time t ON f.time_id = t.time_id
                GROUP BY t.year, t.month)
UNION ALL SELECT 'sales_by_store', CAST(sum(r) AS DECIMAL(38,2)), count(*)
          FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY store_id)
UNION ALL SELECT 'sales_by_supplier', CAST(sum(r) AS DECIMAL(38,2)), count(*)
          FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY supplier_id)"""

STAGING_EXACT_DUPLICATES_SQL = (
    "SELECT *, count(*) AS copies FROM mock_data GROUP BY ALL HAVING count(*) >= 2"
)

STAGING_DEDUP_SQL = "SELECT DISTINCT * FROM mock_data"


def _profile_part(name: str, dtype) -> str:
    is_text = dtype.typeName() == "string"
    empty = f"count(*) FILTER (WHERE {name} = '')" if is_text else "0"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
        f"CAST({empty} AS BIGINT) AS empty_count, count(DISTINCT {name}) AS distinct_count, "
        f"CAST(min({name}) AS VARCHAR) AS min_value, CAST(max({name}) AS VARCHAR) AS max_value FROM mock_data"
    )


STAGING_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(n, t) for n, t in STAGING_COLUMNS)

_TEXT = [
    "product_name", "product_category", "supplier_name", "supplier_country", "store_name", "store_city",
    "store_country", "customer_first_name", "customer_last_name", "customer_country",
    "seller_first_name", "seller_last_name",
]
_UNTRIMMED = " OR ".join(
    f"coalesce(regexp_matches({c}, '^[ \\t\\x{{00A0}}]|[ \\t\\x{{00A0}}]$'), false)" for c in _TEXT
)

STAGING_RULE_CHECKS_SQL = f"""
SELECT 'null_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM mock_data
UNION ALL SELECT 'null_sale_date', count(*) FILTER (WHERE sale_date IS NULL) FROM mock_data
UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE sale_quantity IS NULL OR sale_quantity < 1) FROM mock_data
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE product_price IS NULL) FROM mock_data
UNION ALL SELECT 'untrimmed_text', count(*) FILTER (WHERE {_UNTRIMMED}) FROM mock_data
UNION ALL SELECT 'expiry_before_release', count(*) FILTER (WHERE product_expiry_date < product_release_date)
          FROM mock_data"""

DENSE_SURROGATE_IDS_SQL = """
SELECT email, row_number() OVER (ORDER BY email NULLS FIRST) AS email_id
FROM (SELECT DISTINCT lower(trim(customer_email, ' ')) AS email FROM mock_data)"""


DIM_PRODUCTS_CONFLICTS_SQL = """
WITH seen AS (
    SELECT trim(product_name, ' ') AS product_name, trim(supplier_name, ' ') AS supplier_name,
           unnest(['category', 'avg_rating', 'review_count']) AS attribute,
           unnest([trim(product_category, ' '), CAST(product_rating AS VARCHAR),
                   CAST(product_reviews AS VARCHAR)]) AS value
    FROM mock_data
    WHERE product_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT product_name, supplier_name, attribute, value, count(*) AS staging_rows
FROM seen
GROUP BY 1, 2, 3, 4
QUALIFY count(*) OVER (PARTITION BY product_name, supplier_name, attribute) > 1
"""


CSV_RESEND_CHECK_SQL = """
WITH f AS (SELECT file_name, min(received_at) AS arrived_at FROM csv_lines GROUP BY 1),
d AS (SELECT f.file_name, f.arrived_at, record,
             EXISTS (SELECT 1 FROM csv_lines e JOIN f g ON e.file_name = g.file_name
                     WHERE e.line_no <> 1 AND e.record = l.record
                       AND (g.arrived_at, g.file_name) < (f.arrived_at, f.file_name)) AS seen
      FROM csv_lines l JOIN f ON l.file_name = f.file_name WHERE l.line_no <> 1)
SELECT f.file_name, f.arrived_at, count(d.file_name) AS records, count(*) FILTER (d.seen) AS seen_before,
       CASE WHEN count(d.file_name) > 0 THEN count(*) FILTER (d.seen)::DOUBLE / count(d.file_name) END AS seen_share
FROM f LEFT JOIN d ON f.file_name = d.file_name GROUP BY 1, 2"""
