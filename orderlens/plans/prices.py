"""How the prices of products move from sale to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ranking import previous_in_group
from orderlens.plans.common import typed
from orderlens.session import stage_table
from orderlens.sources.model import load_model, money


def price_since_last_sale(spark: SparkSession, root: str,
                          rows_per_part: int = 1_000_000) -> DataFrame:
    """Every sale of a product beside the price at which it was last sold before.

    A sale is an order and one of its products, at the highest price if the order lists the
    product several times. Sales of a product follow each other by the latest order date among
    the order's headers, then by order id; orders without a date are left out. The columns about
    the sale before are NULL for a product's first one.

    A product on a large share of all lines is spread over tasks (``previous_in_group``).
    """
    m = load_model(spark, root)
    dates = m.distinct_values("order_headers", "order_id", "order_date") \
        .groupBy("order_id").agg(F.max("order_date").alias("order_date")).where("order_date is not null")
    sales = m.raw("order_lines").groupBy("order_id", "product_id") \
        .agg(money(F.max("unit_price")).alias("price")).join(dates, "order_id")
    found = previous_in_group(stage_table(sales), "product_id", [("order_date", False), ("order_id", False)],
                              {"previous_order_id": "order_id", "previous_price": "price",
                               "previous_date": "order_date"}, rows_per_part)
    return typed(found.withColumns({
        "price_change": F.col("price") - F.col("previous_price"),
        "days_between": F.datediff("order_date", "previous_date")}), [
        ("order_id", "bigint"), ("product_id", "bigint"), ("order_date", "date"),
        ("price", "decimal(12,2)"), ("previous_order_id", "bigint"),
        ("previous_price", "decimal(12,2)"), ("price_change", "decimal(12,2)"),
        ("days_between", "int")])


PRICE_SINCE_LAST_SALE_SQL = """
WITH o AS (SELECT order_id, max(order_date) AS order_date FROM order_headers GROUP BY order_id),
s AS (SELECT l.order_id, l.product_id, o.order_date,
             max(CAST(round(CAST(l.unit_price AS DECIMAL(30,12)), 2) AS DECIMAL(12,2))) AS price
      FROM order_lines l JOIN o ON l.order_id = o.order_id
      WHERE o.order_date IS NOT NULL GROUP BY ALL)
SELECT order_id, product_id, order_date, price, lag(order_id) OVER w, lag(price) OVER w,
       price - lag(price) OVER w, order_date - lag(order_date) OVER w
FROM s WINDOW w AS (PARTITION BY product_id ORDER BY order_date, order_id)
"""
