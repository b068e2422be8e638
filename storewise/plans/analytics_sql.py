"""Reference SQL (DuckDB dialect) for the analytics in ``analytics``, used to test them."""

_REV = "product_price * sale_quantity"

CALENDAR_FILLED_MONTHLY_SALES_SQL = f"""
WITH d AS (SELECT sale_date, {_REV} AS rev FROM mock_data WHERE sale_date IS NOT NULL),
months AS (
    SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
    FROM (SELECT unnest(generate_series(date_trunc('month', min(sale_date)), date_trunc('month', max(sale_date)),
                                        INTERVAL 1 MONTH)) AS m FROM d)
),
agg AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
               count(*) AS row_count, sum(rev) AS revenue FROM d GROUP BY 1, 2)
SELECT m.year, m.month, coalesce(a.row_count, 0) AS row_count,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(31,2)) AS revenue
FROM months m LEFT JOIN agg a ON m.year = a.year AND m.month = a.month"""

CUSTOMER_RFM_SQL = f"""
WITH c AS (
    SELECT sale_customer_id, CAST(DATE '2025-01-01' - max(sale_date) AS INTEGER) AS recency_days,
           count(DISTINCT sale_date) AS frequency, CAST(coalesce(sum({_REV}), 0) AS DECIMAL(31,2)) AS monetary
    FROM mock_data WHERE sale_customer_id IS NOT NULL AND sale_date <= DATE '2024-12-31'
    GROUP BY sale_customer_id
),
n AS (SELECT count(*) AS n FROM c)
SELECT sale_customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM c, n"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT sale_customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month
           FROM mock_data WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
c AS (SELECT sale_customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
k AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
             count(*) AS customers
      FROM a JOIN c USING (sale_customer_id) GROUP BY 1, 2)
SELECT k.cohort_month, k.month_offset, k.customers, s.cohort_size,
       CAST(k.customers AS DOUBLE) / s.cohort_size AS retention
FROM k JOIN s USING (cohort_month)"""

PRICE_OUTLIERS_BY_CATEGORY_SQL = """
WITH r AS (SELECT id, product_name, trim(product_category, ' ') AS category, product_price, sale_date,
                  CAST(product_price AS DOUBLE) AS p, CAST(product_price * 100 AS DECIMAL(38,0)) AS c
           FROM mock_data WHERE product_price IS NOT NULL AND product_category IS NOT NULL),
s AS (SELECT category, CAST(count(*) AS DECIMAL(38,0)) AS n, CAST(sum(c) AS DECIMAL(38,0)) AS sc,
             CAST(sum(c * c) AS DECIMAL(38,0)) AS q, avg(p) AS mu, stddev_pop(p) AS sd FROM r GROUP BY 1)
SELECT r.id, r.product_name, r.category, r.product_price, r.sale_date, (r.p - s.mu) / s.sd AS z
FROM r JOIN s USING (category)
WHERE s.n * s.q - s.sc * s.sc > 0 AND (s.n * r.c - s.sc) * (s.n * r.c - s.sc) > 9 * (s.n * s.q - s.sc * s.sc)"""

RATING_SALES_CORRELATION_SQL = """
WITH p AS (
    SELECT trim(product_name, ' ') AS product_name, trim(product_category, ' ') AS category,
           product_rating AS avg_rating, product_reviews AS review_count, trim(supplier_name, ' ') AS supplier_name,
           sum(sale_quantity) AS units
    FROM mock_data GROUP BY 1, 2, 3, 4, 5
),
u AS (SELECT category, CAST(avg_rating AS DOUBLE) AS x, CAST(units AS DOUBLE) AS y FROM p
      WHERE avg_rating IS NOT NULL AND units IS NOT NULL)
SELECT category, count(*) AS products,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS corr
FROM u GROUP BY category"""

SUPPLIER_SHARE_BY_YEAR_SQL = f"""
WITH s AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, trim(supplier_country, ' ') AS supplier_country,
           trim(supplier_name, ' ') AS supplier_name, CAST(sum({_REV}) AS DECIMAL(31,2)) AS revenue
    FROM mock_data
    WHERE sale_date IS NOT NULL AND supplier_name IS NOT NULL AND supplier_country IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT year, supplier_country, supplier_name, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year, supplier_country) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, supplier_country) AS DOUBLE)
       END AS share
FROM s"""

PRODUCT_PRICE_CHANGES_SQL = """
WITH r AS (SELECT sale_product_id, product_price, sale_date FROM mock_data
           WHERE sale_product_id IS NOT NULL AND product_price IS NOT NULL),
e AS (SELECT sale_product_id, count(DISTINCT product_price) AS distinct_prices,
             min(product_price) AS min_price, max(product_price) AS max_price FROM r GROUP BY 1)
SELECT e.sale_product_id, e.distinct_prices, e.min_price, e.max_price,
       (SELECT count(*) FROM r WHERE r.sale_product_id = e.sale_product_id AND r.product_price = e.min_price) AS rows_at_min,
       (SELECT count(*) FROM r WHERE r.sale_product_id = e.sale_product_id AND r.product_price = e.max_price) AS rows_at_max,
       (SELECT min(sale_date) FROM r WHERE r.sale_product_id = e.sale_product_id AND r.product_price = e.max_price)
           AS first_date_at_max
FROM e WHERE e.distinct_prices >= 2"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH p AS (
    SELECT trim(product_category, ' ') AS category, trim(product_name, ' ') AS product_name,
           trim(supplier_name, ' ') AS supplier_name, CAST(sum({_REV}) AS DECIMAL(31,2)) AS revenue
    FROM mock_data
    WHERE product_category IS NOT NULL AND product_name IS NOT NULL AND supplier_name IS NOT NULL
    GROUP BY 1, 2, 3
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank
      FROM p WHERE revenue IS NOT NULL)
SELECT category, product_name, supplier_name, revenue, rank FROM r WHERE rank <= 5"""

STORE_RANK_IN_COUNTRY_SQL = f"""
WITH s AS (
    SELECT trim(store_country, ' ') AS country, trim(store_name, ' ') AS store_name, trim(store_city, ' ') AS city,
           CAST(sum({_REV}) AS DECIMAL(31,2)) AS revenue
    FROM mock_data
    WHERE store_country IS NOT NULL AND store_name IS NOT NULL AND store_city IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT country, store_name, city, revenue,
       CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE) END AS share
FROM s"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(sum({_REV}) AS DECIMAL(31,2)) AS revenue
    FROM mock_data WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.year * 12 + a.month - 1 = b.year * 12 + b.month"""

RUNNING_STORE_REVENUE_SQL = f"""
WITH d AS (
    SELECT trim(store_name, ' ') AS store_name, trim(store_city, ' ') AS city, sale_date,
           CAST(sum({_REV}) AS DECIMAL(31,2)) AS daily_revenue
    FROM mock_data
    WHERE store_name IS NOT NULL AND store_city IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT store_name, city, sale_date, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY store_name, city, year(sale_date) ORDER BY sale_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,2)) AS ytd_revenue
FROM d"""

REVENUE_ROLLUP_SQL = f"""
WITH r AS (SELECT trim(customer_country, ' ') AS country, trim(product_category, ' ') AS category, {_REV} AS rev
           FROM mock_data)
SELECT CASE grouping(country, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, category, CAST(sum(rev) AS DECIMAL(31,2)) AS revenue, count(*) AS row_count
FROM r GROUP BY ROLLUP (country, category)"""

REVENUE_CUBE_SQL = f"""
WITH r AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, trim(product_category, ' ') AS category,
                  trim(supplier_country, ' ') AS supplier_country, {_REV} AS rev FROM mock_data)
SELECT year, category, supplier_country,
       grouping(year) = 1 AS all_years, grouping(category) = 1 AS all_categories,
       grouping(supplier_country) = 1 AS all_countries,
       CAST(sum(rev) AS DECIMAL(31,2)) AS revenue, count(*) AS row_count
FROM r GROUP BY CUBE (year, category, supplier_country)"""

CATEGORY_MONTH_PIVOT_SQL = "SELECT trim(product_category, ' ') AS category, " + ", ".join(
    f"CAST(sum({_REV}) FILTER (WHERE month(sale_date) = {m}) AS DECIMAL(31,2)) AS m{m:02d}" for m in range(1, 13)
) + " FROM mock_data WHERE sale_date IS NOT NULL GROUP BY 1"

BASKET_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT sale_customer_id, sale_date FROM mock_data
           WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM b),
i AS (SELECT DISTINCT sale_customer_id, sale_date, trim(product_category, ' ') AS item FROM mock_data
      WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL AND product_category IS NOT NULL),
one AS (SELECT item, count(*) AS c FROM i GROUP BY 1),
two AS (SELECT x.item AS a, y.item AS c, count(*) AS both_count
        FROM i x JOIN i y ON x.sale_customer_id = y.sale_customer_id AND x.sale_date = y.sale_date AND x.item <> y.item
        GROUP BY 1, 2)
SELECT two.a AS antecedent, two.c AS consequent, two.both_count / n.n AS support,
       CAST(two.both_count AS DOUBLE) / oa.c AS confidence,
       (CAST(two.both_count AS DOUBLE) / oa.c) / (oc.c / n.n) AS lift
FROM two JOIN one oa ON two.a = oa.item JOIN one oc ON two.c = oc.item, n
WHERE two.both_count / n.n >= 0.01 AND CAST(two.both_count AS DOUBLE) / oa.c >= 0.2"""


TILL_REVENUE_GAP_SQL = """
SELECT trim(store_name, ' ') AS store_name, trim(store_city, ' ') AS city, year(sale_date) AS year,
       month(sale_date) AS month, count(*) AS row_count,
       CAST(sum(sale_total_price) AS DECIMAL(31,2)) AS charged,
       CAST(sum(product_price * sale_quantity) AS DECIMAL(31,2)) AS expected,
       CAST(sum(sale_total_price) - sum(product_price * sale_quantity) AS DECIMAL(31,2)) AS gap,
       count(*) FILTER (sale_total_price < product_price * sale_quantity) AS under_rows,
       count(*) FILTER (sale_total_price > product_price * sale_quantity) AS over_rows
FROM mock_data
WHERE sale_total_price IS NOT NULL AND product_price IS NOT NULL AND sale_quantity IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


SALE_PRICE_IN_FORCE_SQL = """
WITH b AS (SELECT id, sale_product_id, sale_date, product_price
           FROM (SELECT * FROM mock_data UNION ALL SELECT * FROM mock_data_late) x
           WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL),
d AS (SELECT sale_product_id AS p, sale_date AS price_date, max(product_price) AS price_before
      FROM b WHERE product_price IS NOT NULL GROUP BY 1, 2)
SELECT b.*, price_date, price_before, CAST(product_price - price_before AS DECIMAL(11,2)) AS price_change
FROM b ASOF LEFT JOIN d ON sale_product_id = p AND sale_date > price_date"""
