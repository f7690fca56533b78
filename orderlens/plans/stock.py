"""Which open orders the stock on hand can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ranking import exact_positions
from orderlens.plans.common import typed
from orderlens.session import stage_table
from orderlens.sources.model import load_model


def allot_stock_to_open_orders(spark: SparkSession, root: str,
                               rows_per_part: int = 1_000_000) -> DataFrame:
    """The stock of each product, handed to the orders not yet shipped, first come, first served.

    An order is open if none of its headers has a shipping date; its date is the latest among
    them. Orders without a date come last, equal dates go by order id. An order can be served in
    part; ``can_ship`` tells whether it gets all it asks for. Stock below zero or unknown is none.

    What earlier orders take is a running total over all products at once, less the total at
    which the product starts: a product wanted by a large share of all orders is spread over
    tasks like any other (``exact_positions``).
    """
    m = load_model(spark, root)
    waiting = m.raw("order_headers").groupBy("order_id").agg(
        F.max("order_date").alias("order_date"), F.count("shipped_date").alias("shipped")) \
        .where("shipped = 0").drop("shipped")
    stock = m.products.select("product_id", F.greatest(
        F.coalesce("unit_in_stock", F.lit(0)), F.lit(0)).cast("bigint").alias("stock"))
    wanted = m.order_lines.select("order_id", "product_id", "quantity") \
        .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("ordered")) \
        .where("ordered >= 1").join(waiting, "order_id").join(stock, "product_id") \
        .withColumn("undated", F.col("order_date").isNull())
    queue = stage_table(exact_positions(
        stage_table(wanted), [(c, False) for c in ("product_id", "undated", "order_date", "order_id")],
        "place", {"up_to_here": "ordered"}, rows_per_part))

    starts = queue.groupBy("product_id").agg(F.min(F.col("up_to_here") - F.col("ordered")).alias("start"))
    left = F.col("stock") - (F.col("up_to_here") - F.col("ordered") - F.col("start"))
    served = queue.join(starts, "product_id") \
        .withColumn("allotted", F.greatest(F.least("ordered", left), F.lit(0)))
    short = served.where("allotted < ordered").select("order_id").distinct().withColumn("short", F.lit(True))
    out = served.join(short, "order_id", "left").withColumn("can_ship", F.col("short").isNull())
    return typed(out, [("order_id", "bigint"), ("product_id", "bigint"), ("order_date", "date"),
                       ("ordered", "bigint"), ("allotted", "bigint"), ("can_ship", "boolean")])


ALLOT_STOCK_TO_OPEN_ORDERS_SQL = """
WITH o AS (SELECT order_id, max(order_date) AS order_date FROM order_headers
           GROUP BY order_id HAVING count(shipped_date) = 0),
w AS (SELECT l.order_id, l.product_id, o.order_date, sum(l.quantity) AS ordered
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN o ON l.order_id = o.order_id
      GROUP BY ALL HAVING sum(l.quantity) >= 1),
q AS (SELECT w.*, greatest(coalesce(p.unit_in_stock, 0), 0)
                  - coalesce(sum(ordered) OVER (PARTITION BY w.product_id
                        ORDER BY order_date NULLS LAST, order_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS remaining
      FROM w JOIN products p ON w.product_id = p.product_id)
SELECT order_id, product_id, order_date, CAST(ordered AS BIGINT),
       CAST(greatest(least(ordered, remaining), 0) AS BIGINT),
       bool_and(remaining >= ordered) OVER (PARTITION BY order_id)
FROM q
"""
