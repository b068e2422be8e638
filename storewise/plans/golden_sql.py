"""Reference SQL (DuckDB dialect) for the golden star, used to test it."""

_CLEAN = "trim({}, ' ' || chr(9) || chr(160))"

GOLDEN_PRODUCTS_SQL = f"""
WITH s AS (SELECT {_CLEAN.format("product_name")} AS product_name, {_CLEAN.format("supplier_name")} AS supplier_name,
                  {_CLEAN.format("product_category")} AS category, product_rating AS avg_rating,
                  product_reviews AS review_count, product_price * sale_quantity AS revenue FROM mock_data),
c AS (SELECT lower(product_name) AS p, lower(supplier_name) AS s, product_name, supplier_name, category, avg_rating,
             review_count, count(*) AS n, sum(revenue) AS revenue FROM s GROUP BY ALL),
r AS (SELECT *, sum(n) OVER k AS sales_count, sum(revenue) OVER k AS total_revenue,
             row_number() OVER (PARTITION BY p, s ORDER BY n DESC, product_name NULLS FIRST, supplier_name NULLS FIRST,
                                category NULLS FIRST, avg_rating NULLS FIRST, review_count NULLS FIRST) AS place
      FROM c WINDOW k AS (PARTITION BY p, s))
SELECT product_name, supplier_name, category, avg_rating, review_count, CAST(sales_count AS BIGINT) AS sales_count,
       CAST(total_revenue AS DECIMAL(31,2)) AS total_revenue
FROM r WHERE place = 1"""
