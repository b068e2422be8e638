"""Reference SQL (DuckDB dialect) for the tables in ``decisions``, used to test them."""

from storewise.plans.late_sql import CUSTOMER_IDENTITY_RESOLUTION_SQL
from storewise.plans.star_sql import SALES_BY_STORE_SQL, SALES_BY_SUPPLIER_SQL, SALES_BY_TIME_SQL

_ALL = "(SELECT * FROM mock_data UNION ALL SELECT * FROM mock_data_late)"
_ONCE = "(SELECT * FROM mock_data UNION SELECT * FROM mock_data_late)"

CUSTOMER_MASTER_SQL = f"""
WITH p AS ({CUSTOMER_IDENTITY_RESOLUTION_SQL}),
s AS (SELECT p.person_id, b.*, b.sale_date <= DATE '2025-02-28' AS known
      FROM {_ONCE} b JOIN p USING (sale_customer_id)),
t AS (SELECT person_id, count(DISTINCT sale_customer_id) AS source_ids,
             min(sale_date) FILTER (WHERE known) AS first_sale, max(sale_date) FILTER (WHERE known) AS last_sale,
             CAST(sum(product_price * sale_quantity) AS DECIMAL(31,2)) AS total_revenue
      FROM s GROUP BY person_id),
c AS (SELECT person_id, sale_date, trim(customer_first_name, ' ') AS first_name, trim(customer_last_name, ' ') AS last_name,
             trim(customer_country, ' ') AS country, customer_postal_code AS postal_code, customer_email AS email
      FROM s WHERE known
      QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY sale_date DESC, first_name NULLS LAST,
              last_name NULLS LAST, country NULLS LAST, postal_code NULLS LAST, email NULLS LAST) = 1)
SELECT t.person_id, source_ids, first_name, last_name, country, postal_code, email, first_sale, last_sale, total_revenue
FROM t LEFT JOIN c USING (person_id)"""

STOCK_COVER_SQL = f"""
WITH s AS (SELECT * FROM {_ONCE} b WHERE sale_product_id IS NOT NULL AND sale_date <= DATE '2025-02-28'),
d AS (SELECT sale_product_id, max(sale_date) AS stock_date FROM s WHERE product_quantity IS NOT NULL GROUP BY 1),
q AS (SELECT sale_product_id, stock_date, min(product_quantity) AS stock
      FROM s JOIN d USING (sale_product_id) WHERE sale_date = stock_date GROUP BY 1, 2),
u AS (SELECT sale_product_id,
             CAST(coalesce(sum(sale_quantity) FILTER (WHERE sale_date >= DATE '2024-12-01'), 0) AS BIGINT) AS units_sold
      FROM s GROUP BY 1)
SELECT sale_product_id, stock_date, stock, units_sold,
       CASE WHEN units_sold > 0 THEN CAST(stock * 90 AS DOUBLE) / units_sold END AS days_left
FROM u LEFT JOIN q USING (sale_product_id)"""


def _restated(mart: str, sql: str, keys: dict[str, str], count: str) -> str:
    shown = ", ".join(f"{keys.get(k, 'NULL')} AS {k}" for k in ("year", "month", "name", "city", "country"))
    old, new = (
        f"(SELECT {shown}, total_revenue AS revenue, {count} AS n FROM ({text}) m)"
        for text in (sql, sql.replace("FROM mock_data", f"FROM {_ALL}"))
    )
    same = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    return f"""
SELECT '{mart}' AS mart, a.year, a.month, a.name, a.city, a.country, b.revenue AS revenue_before,
       a.revenue AS revenue_after, b.n AS count_before, a.n AS count_after
FROM {new} a LEFT JOIN {old} b ON {same}
WHERE a.revenue IS DISTINCT FROM b.revenue OR a.n IS DISTINCT FROM b.n"""


RESTATED_FIGURES_SQL = "\nUNION ALL\n".join(
    [
        _restated("sales_by_time", SALES_BY_TIME_SQL, {"year": "year", "month": "month"}, "order_count"),
        _restated(
            "sales_by_store", SALES_BY_STORE_SQL, {"name": "store_name", "city": "city", "country": "country"}, "order_count"
        ),
        _restated("sales_by_supplier", SALES_BY_SUPPLIER_SQL, {"name": "supplier_name", "country": "country"}, "sales_count"),
    ]
)
