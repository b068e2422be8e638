"""Reference SQL (DuckDB dialect) for the publishing jobs in ``publish``, used to test them."""

from storewise.plans.star_sql import STAR_CTES

STAR_SCHEMA_BUILD_SQL = STAR_CTES + """
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_stores', count(*) FROM dim_stores
UNION ALL SELECT 'dim_suppliers', count(*) FROM dim_suppliers
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

REPORT_MARTS_PUBLISH_SQL = STAR_CTES + """
SELECT 'sales_by_product' AS mart, count(*) AS rows_written, CAST(sum(r) AS DECIMAL(38,2)) AS total_revenue
FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY product_id)
UNION ALL SELECT 'sales_by_customer', count(*), CAST(sum(r) AS DECIMAL(38,2))
FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY customer_id)
UNION ALL SELECT 'sales_by_time', count(*), CAST(sum(r) AS DECIMAL(38,2))
FROM (SELECT sum(f.total_price) AS r FROM fact_sales f LEFT JOIN dim_time t ON f.time_id = t.time_id
      GROUP BY t.year, t.month)
UNION ALL SELECT 'sales_by_store', count(*), CAST(sum(r) AS DECIMAL(38,2))
FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY store_id)
UNION ALL SELECT 'sales_by_supplier', count(*), CAST(sum(r) AS DECIMAL(38,2))
FROM (SELECT sum(total_price) AS r FROM fact_sales GROUP BY supplier_id)
UNION ALL SELECT 'product_quality', count(*), NULL FROM (SELECT 1 FROM fact_sales GROUP BY product_id)"""

CATALOG_LISTING_SQL = """
SELECT * FROM (VALUES ('staging', 'mock_data'),
    ('data_warehouse', 'dim_customers'), ('data_warehouse', 'dim_sellers'), ('data_warehouse', 'dim_products'),
    ('data_warehouse', 'dim_stores'), ('data_warehouse', 'dim_suppliers'), ('data_warehouse', 'dim_time'),
    ('data_warehouse', 'fact_sales'),
    ('reports', 'sales_by_product'), ('reports', 'sales_by_customer'), ('reports', 'sales_by_time'),
    ('reports', 'sales_by_store'), ('reports', 'sales_by_supplier'), ('reports', 'product_quality'))
    AS t(namespace, table_name)"""

MART_CONFORM_SQL = STAR_CTES + """
SELECT t.year, CAST(t.month AS SMALLINT) AS month, CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.row_id) AS order_count, count(*) AS item_count,
       CAST(CASE WHEN count(DISTINCT f.row_id) > 0 THEN count(*)::DOUBLE / count(DISTINCT f.row_id) ELSE 0.0 END
            AS FLOAT) AS avg_items_per_order
FROM fact_sales f LEFT JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.year, t.month"""

STAGING_ROWS_SQL = "SELECT * FROM mock_data"
