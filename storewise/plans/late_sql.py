"""Reference SQL (DuckDB dialect) for the later-delivery jobs in ``late``, used to test them."""

from storewise.sources.staging import STAGING_NAMES

_BOTH = "(SELECT * FROM mock_data UNION ALL SELECT * FROM mock_data_late)"

STAGING_MERGE_LATE_DELIVERY_SQL = f"SELECT DISTINCT * FROM {_BOTH}"

_SAME_ROW = " AND ".join(f"s.{c} IS NOT DISTINCT FROM l.{c}" for c in STAGING_NAMES)

LATE_ROWS_BY_MONTH_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month
           FROM mock_data WHERE sale_date IS NOT NULL),
s AS (SELECT DISTINCT * FROM mock_data),
l AS (SELECT CAST(year(l.sale_date) AS INTEGER) AS year, CAST(month(l.sale_date) AS INTEGER) AS month,
             l.product_price * l.sale_quantity AS rev,
             EXISTS (SELECT 1 FROM s WHERE {_SAME_ROW}) AS resent
      FROM mock_data_late l WHERE l.sale_date IS NOT NULL)
SELECT l.year, l.month, count(*) AS late_rows, CAST(sum(l.rev) AS DECIMAL(31,2)) AS late_revenue,
       count(*) FILTER (WHERE l.resent) AS resent_rows
FROM l JOIN m ON l.year = m.year AND l.month = m.month
GROUP BY l.year, l.month"""

SCD2_CUSTOMER_HISTORY_SQL = f"""
WITH o AS (SELECT DISTINCT sale_customer_id, sale_date, trim(customer_country, ' ') AS country,
                  customer_postal_code AS postal_code, customer_email AS email
           FROM {_BOTH} b WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
w AS (SELECT *, row_number() OVER k AS rn,
             lag(country) OVER k AS pc, lag(postal_code) OVER k AS pp, lag(email) OVER k AS pe
      FROM o WINDOW k AS (PARTITION BY sale_customer_id ORDER BY sale_date, country NULLS FIRST,
                          postal_code NULLS FIRST, email NULLS FIRST)),
st AS (SELECT * FROM w WHERE rn = 1 OR country IS DISTINCT FROM pc OR postal_code IS DISTINCT FROM pp
                            OR email IS DISTINCT FROM pe)
SELECT sale_customer_id, CAST(row_number() OVER v AS INTEGER) AS version, country, postal_code, email,
       sale_date AS valid_from, lead(sale_date) OVER v AS valid_to, lead(sale_date) OVER v IS NULL AS is_current
FROM st WINDOW v AS (PARTITION BY sale_customer_id ORDER BY sale_date, country NULLS FIRST,
                     postal_code NULLS FIRST, email NULLS FIRST)"""

MART_MERGE_LATE_DELIVERY_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(product_price * sale_quantity) AS DECIMAL(31,2)) AS total_revenue,
       count(DISTINCT id) AS order_count, count(*) AS item_count,
       CASE WHEN count(DISTINCT id) > 0 THEN count(*)::DOUBLE / count(DISTINCT id) ELSE 0.0 END AS avg_items_per_order
FROM {_BOTH} b GROUP BY 1, 2"""

CUSTOMER_IDENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE
b AS (SELECT * FROM {_BOTH} x),
n AS (SELECT DISTINCT sale_customer_id AS id FROM b WHERE sale_customer_id IS NOT NULL),
e AS (SELECT DISTINCT sale_customer_id AS id, lower(trim(customer_email, ' ')) AS em FROM b
      WHERE sale_customer_id IS NOT NULL AND customer_email IS NOT NULL AND trim(customer_email, ' ') <> ''),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM e x JOIN e y ON x.em = y.em),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
p AS (SELECT n.id, coalesce(min(r.b), n.id) AS person_id FROM n LEFT JOIN reach r ON r.a = n.id GROUP BY n.id)
SELECT id AS sale_customer_id, CAST(person_id AS INTEGER) AS person_id,
       count(*) OVER (PARTITION BY person_id) AS group_size
FROM p"""


# Customers of the main delivery come first in id order, then those that only the late one has.
LATE_DELIVERY_REFRESH_SQL = f"""
WITH b AS (SELECT *, 0 AS late FROM mock_data UNION ALL SELECT *, 1 FROM mock_data_late),
members AS (SELECT trim(customer_first_name, ' ') AS f, trim(customer_last_name, ' ') AS l,
                   trim(customer_country, ' ') AS country, min(late) AS late FROM b GROUP BY 1, 2, 3),
d AS (SELECT *, CAST(row_number() OVER (ORDER BY late, f NULLS FIRST, l NULLS FIRST, country NULLS FIRST) AS INTEGER)
             AS customer_id FROM members),
m AS (SELECT d.customer_id, CAST(sum(r.product_price * r.sale_quantity) AS DECIMAL(31,2)) AS total_revenue,
             count(DISTINCT r.id) AS order_count
      FROM (SELECT DISTINCT * FROM {_BOTH}) r
      JOIN d ON trim(r.customer_first_name, ' ') IS NOT DISTINCT FROM d.f
            AND trim(r.customer_last_name, ' ') IS NOT DISTINCT FROM d.l
            AND trim(r.customer_country, ' ') IS NOT DISTINCT FROM d.country
      GROUP BY 1)
SELECT customer_id, concat_ws(' ', f, l) AS customer_name, country, total_revenue, order_count,
       CASE WHEN order_count > 0 THEN total_revenue::DOUBLE / order_count ELSE 0.0 END AS avg_check
FROM m JOIN d USING (customer_id)"""
