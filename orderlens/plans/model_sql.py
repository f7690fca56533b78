"""The model written as DuckDB SQL, shared by the analyses' reference SQL.

Each analysis module states its result as SQL over the raw tables (registered as views
under their own names) so that tests can compare the Spark plan with an independent
engine. This prefix applies the model's rules: distinct rows, customer ids without
trailing blanks, exact 2-place price and discount, per-line gross and net amounts.
"""

MODEL_SQL = """
WITH
m_lines AS (
    SELECT order_id, product_id, quantity,
           round(CAST(unit_price AS DECIMAL(30,12)), 2) AS price,
           round(CAST(discount AS DECIMAL(30,12)), 2) AS disc
    FROM (SELECT DISTINCT * FROM order_lines)
),
m_order_lines AS (
    SELECT order_id, product_id, quantity, price, disc,
           CAST(price * quantity AS DECIMAL(18,2)) AS gross,
           price * quantity * (1 - disc) AS net_exact,
           CAST(round(price * quantity * (1 - disc), 2) AS DECIMAL(18,2)) AS net,
           CAST(round(disc * 100, 0) AS INTEGER) AS discount_percentage
    FROM m_lines
),
m_orders AS (
    SELECT DISTINCT * REPLACE (rtrim(customer_id, ' ') AS customer_id) FROM order_headers
),
m_customers AS (
    SELECT DISTINCT * REPLACE (rtrim(customer_id, ' ') AS customer_id) FROM customers
),
m_products AS (SELECT DISTINCT * FROM products),
m_categories AS (SELECT DISTINCT category_id, category_name FROM categories),
m_employees AS (SELECT DISTINCT * EXCLUDE (photo) FROM employees),
m_shippers AS (SELECT DISTINCT * FROM shippers),
m_suppliers AS (SELECT DISTINCT * FROM suppliers)
"""


def sql_rounded_ratio(num: str, den: str, digits: int = 0) -> str:
    """DuckDB text for ``round(num / den, digits)`` half away from zero, exactly.

    ``num`` and ``den`` must be integral expressions; NULL unless ``den > 0``.
    """
    n = f"(CAST({num} AS HUGEINT) * {10 ** digits})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return (f"(CASE WHEN {d} > 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) "
            f"/ {10 ** digits} AS DECIMAL(38,{digits})) END)") if digits else \
        f"(CASE WHEN {d} > 0 THEN {q} END)"
