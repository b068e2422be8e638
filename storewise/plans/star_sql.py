"""Reference SQL (DuckDB dialect) for the star and its marts, used to test the Spark plans.

Each constant is a complete query over a view named ``mock_data``.  The
common table expressions rebuild the star exactly as the Spark code defines
it: trim of U+0020 only, NULLs first in every id ordering, lookup-key joins
for the lookup fact and NULL-safe whole-grain joins for the exact fact.
"""

_NORMALISED_STAGING = """
s AS (
    SELECT id,
           trim(customer_first_name, ' ') AS customer_first_name,
           trim(customer_last_name, ' ') AS customer_last_name,
           trim(customer_country, ' ') AS customer_country,
           trim(seller_first_name, ' ') AS seller_first_name,
           trim(seller_last_name, ' ') AS seller_last_name,
           trim(product_name, ' ') AS product_name,
           trim(product_category, ' ') AS product_category,
           trim(supplier_name, ' ') AS supplier_name,
           trim(supplier_country, ' ') AS supplier_country,
           trim(store_name, ' ') AS store_name,
           trim(store_city, ' ') AS store_city,
           trim(store_country, ' ') AS store_country,
           product_rating, product_reviews, sale_date, product_price, sale_quantity
    FROM mock_data
)"""

_DIMENSIONS = """
dim_products AS (
    SELECT product_name, category, avg_rating, review_count, supplier_name,
           CAST(row_number() OVER (ORDER BY product_name NULLS FIRST, supplier_name NULLS FIRST,
                category NULLS FIRST, avg_rating NULLS FIRST, review_count NULLS FIRST) AS INTEGER) AS product_id
    FROM (SELECT DISTINCT product_name, product_category AS category, product_rating AS avg_rating,
                 product_reviews AS review_count, supplier_name FROM s) d
),
dim_suppliers AS (
    SELECT supplier_name, country,
           CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, country NULLS FIRST) AS INTEGER) AS supplier_id
    FROM (SELECT DISTINCT supplier_name, supplier_country AS country FROM s) d
),
dim_stores AS (
    SELECT store_name, city, country,
           CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST) AS INTEGER) AS store_id
    FROM (SELECT DISTINCT store_name, store_city AS city, store_country AS country FROM s) d
),
dim_customers AS (
    SELECT first_name, last_name, country,
           CAST(row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST) AS INTEGER) AS customer_id,
           concat_ws(' ', first_name, last_name) AS customer_name
    FROM (SELECT DISTINCT customer_first_name AS first_name, customer_last_name AS last_name,
                 customer_country AS country FROM s) d
),
dim_sellers AS (
    SELECT first_name, last_name,
           CAST(row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST) AS INTEGER) AS seller_id,
           concat_ws(' ', first_name, last_name) AS seller_name
    FROM (SELECT DISTINCT seller_first_name AS first_name, seller_last_name AS last_name FROM s) d
),
dim_time AS (
    SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS INTEGER) AS time_id
    FROM (SELECT DISTINCT sale_date AS date FROM s) d
)"""

_FACT_MEASURES = """
           CAST(s.product_price AS DOUBLE) AS price,
           s.sale_quantity AS quantity,
           CAST(s.product_price * s.sale_quantity AS DECIMAL(21,2)) AS total_price"""

_FACT_LOOKUP = f"""
fact_sales AS (
    SELECT s.id AS row_id, su.supplier_id, st.store_id, p.product_id, c.customer_id, se.seller_id, t.time_id,
           {_FACT_MEASURES}
    FROM s
    LEFT JOIN dim_customers c ON s.customer_first_name = c.first_name AND s.customer_last_name = c.last_name
                             AND s.customer_country = c.country
    LEFT JOIN dim_sellers se ON s.seller_first_name = se.first_name AND s.seller_last_name = se.last_name
    LEFT JOIN dim_time t ON s.sale_date = t.date
    LEFT JOIN dim_suppliers su ON s.supplier_name = su.supplier_name
    LEFT JOIN dim_stores st ON s.store_name = st.store_name AND s.store_city = st.city
    LEFT JOIN dim_products p ON s.product_name = p.product_name AND s.supplier_name = p.supplier_name
)"""

_FACT_EXACT = f"""
fact_exact AS (
    SELECT s.id AS row_id, su.supplier_id, st.store_id, p.product_id, c.customer_id, se.seller_id, t.time_id,
           {_FACT_MEASURES}
    FROM s
    LEFT JOIN dim_customers c ON s.customer_first_name IS NOT DISTINCT FROM c.first_name
         AND s.customer_last_name IS NOT DISTINCT FROM c.last_name AND s.customer_country IS NOT DISTINCT FROM c.country
    LEFT JOIN dim_sellers se ON s.seller_first_name IS NOT DISTINCT FROM se.first_name
         AND s.seller_last_name IS NOT DISTINCT FROM se.last_name
    LEFT JOIN dim_time t ON s.sale_date IS NOT DISTINCT FROM t.date
    LEFT JOIN dim_suppliers su ON s.supplier_name IS NOT DISTINCT FROM su.supplier_name
         AND s.supplier_country IS NOT DISTINCT FROM su.country
    LEFT JOIN dim_stores st ON s.store_name IS NOT DISTINCT FROM st.store_name
         AND s.store_city IS NOT DISTINCT FROM st.city AND s.store_country IS NOT DISTINCT FROM st.country
    LEFT JOIN dim_products p ON s.product_name IS NOT DISTINCT FROM p.product_name
         AND s.product_category IS NOT DISTINCT FROM p.category AND s.product_rating IS NOT DISTINCT FROM p.avg_rating
         AND s.product_reviews IS NOT DISTINCT FROM p.review_count AND s.supplier_name IS NOT DISTINCT FROM p.supplier_name
)"""

# All star tables (both facts) as common table expressions over mock_data.
STAR_CTES = "WITH " + ",".join([_NORMALISED_STAGING, _DIMENSIONS, _FACT_LOOKUP, _FACT_EXACT])


def _mart(select: str) -> str:
    return STAR_CTES + "\n" + select


DIM_PRODUCTS_SQL = _mart("SELECT * FROM dim_products")
DIM_SUPPLIERS_SQL = _mart("SELECT * FROM dim_suppliers")
DIM_STORES_SQL = _mart("SELECT * FROM dim_stores")
DIM_CUSTOMERS_SQL = _mart("SELECT * FROM dim_customers")
DIM_SELLERS_SQL = _mart("SELECT * FROM dim_sellers")
DIM_TIME_SQL = _mart("SELECT * FROM dim_time")
FACT_SALES_LOOKUP_SQL = _mart("SELECT * FROM fact_sales")
FACT_SALES_EXACT_SQL = _mart("SELECT * FROM fact_exact")

_SAFE = "CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / {den} ELSE 0.0 END"

SALES_BY_PRODUCT_SQL = _mart(
    """
SELECT m.product_id, p.product_name, p.category, m.total_revenue, m.sales_count, p.avg_rating, p.review_count
FROM (SELECT product_id, CAST(sum(total_price) AS DECIMAL(31,2)) AS total_revenue, count(*) AS sales_count
      FROM fact_sales GROUP BY product_id) m
LEFT JOIN dim_products p ON m.product_id = p.product_id"""
)

PRODUCT_QUALITY_SQL = _mart(
    """
SELECT m.product_id, p.product_name, p.category, p.avg_rating, p.review_count, m.sales_count
FROM (SELECT product_id, count(*) AS sales_count FROM fact_sales GROUP BY product_id) m
LEFT JOIN dim_products p ON m.product_id = p.product_id"""
)

SALES_BY_CUSTOMER_SQL = _mart(
    f"""
SELECT m.customer_id, c.customer_name, c.country, m.total_revenue, m.order_count,
       {_SAFE.format(num="m.total_revenue", den="m.order_count")} AS avg_check
FROM (SELECT customer_id, CAST(sum(total_price) AS DECIMAL(31,2)) AS total_revenue,
             count(DISTINCT row_id) AS order_count FROM fact_sales GROUP BY customer_id) m
LEFT JOIN dim_customers c ON m.customer_id = c.customer_id"""
)

SALES_BY_TIME_SQL = _mart(
    f"""
SELECT t.year, t.month, CAST(sum(f.total_price) AS DECIMAL(31,2)) AS total_revenue,
       count(DISTINCT f.row_id) AS order_count, count(*) AS item_count,
       {_SAFE.format(num="count(*)", den="count(DISTINCT f.row_id)")} AS avg_items_per_order
FROM fact_sales f LEFT JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.year, t.month"""
)

SALES_BY_STORE_SQL = _mart(
    f"""
SELECT m.store_id, st.store_name, st.city, st.country, m.total_revenue, m.order_count,
       {_SAFE.format(num="m.total_revenue", den="m.order_count")} AS avg_check
FROM (SELECT store_id, CAST(sum(total_price) AS DECIMAL(31,2)) AS total_revenue,
             count(DISTINCT row_id) AS order_count FROM fact_sales GROUP BY store_id) m
LEFT JOIN dim_stores st ON m.store_id = st.store_id"""
)

SALES_BY_SUPPLIER_SQL = _mart(
    f"""
SELECT m.supplier_id, su.supplier_name, su.country, m.total_revenue, m.sales_count,
       {_SAFE.format(num="m.total_revenue", den="m.sales_count")} AS avg_price
FROM (SELECT supplier_id, CAST(sum(total_price) AS DECIMAL(31,2)) AS total_revenue, count(*) AS sales_count
      FROM fact_sales GROUP BY supplier_id) m
LEFT JOIN dim_suppliers su ON m.supplier_id = su.supplier_id"""
)

SALES_BY_SELLER_SQL = _mart(
    f"""
SELECT m.seller_id, se.seller_name, m.total_revenue, m.order_count,
       {_SAFE.format(num="m.total_revenue", den="m.order_count")} AS avg_check
FROM (SELECT seller_id, CAST(sum(total_price) AS DECIMAL(31,2)) AS total_revenue,
             count(DISTINCT row_id) AS order_count FROM fact_sales GROUP BY seller_id) m
LEFT JOIN dim_sellers se ON m.seller_id = se.seller_id"""
)


SALES_BY_TIME_EXACT_SQL = """
SELECT year(sale_date) AS year, month(sale_date) AS month,
       CAST(sum(product_price * sale_quantity) AS DECIMAL(31,2)) AS total_revenue,
       count(DISTINCT id) AS order_count, count(*) AS item_count,
       CASE WHEN count(DISTINCT id) = 0 THEN 0.0 ELSE count(*)::DOUBLE / count(DISTINCT id) END AS avg_items_per_order
FROM mock_data
GROUP BY 1, 2
"""
