"""Sales by several dimensions with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.common import typed
from orderlens.plans.model_sql import MODEL_SQL
from orderlens.session import input_bytes
from orderlens.sources.model import load_model
from orderlens.sources.tables import table_path

STORED_BYTES_PER_TASK = 1 << 20   # of order lines: a task holds eight rows for each of them

DIMENSIONS = {"by_country": "country", "by_category": "category_name", "by_year": "year"}


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross sales for every way to keep some of country, category and year and to
    total the others. A flag for each dimension tells a total from a group without a value.

    Orders are counted exactly: a subtotal counts an order once, however many categories it
    spans. Lines and orders are joined once. Their rows then lie together by order, and there each
    order is reduced to one row for every group it belongs to. The final count only adds these up,
    so no order id is shuffled once more for each of the subtotals. The orders are dealt over
    enough tasks for these rows to stay in memory.
    """
    m = load_model(spark, root)
    tasks = max(-(-input_bytes(spark, table_path(root, "order_lines")) // STORED_BYTES_PER_TASK),
                spark.sparkContext.defaultParallelism)
    orders = m.orders_with_country("order_date") \
        .select("order_id", "country", F.year("order_date").alias("year")).repartition(tasks, "order_id")
    lines = m.lines_with_category("gross").select("order_id", "category_name", "gross")
    cells = lines.repartition(tasks, "order_id").join(orders, "order_id") \
        .groupBy("order_id", *DIMENSIONS.values()).agg(F.sum("gross").alias("gross"))
    kept = cells.withColumn("kept", F.explode(F.array(*[F.lit(i) for i in range(2 ** len(DIMENSIONS))])))
    for bit, (flag, column) in enumerate(DIMENSIONS.items()):
        kept = kept.withColumn(flag, F.col("kept").bitwiseAND(2 ** bit) > 0) \
            .withColumn(column, F.when(F.col(flag), F.col(column)))
    groups = [*DIMENSIONS, *DIMENSIONS.values()]
    once = kept.groupBy("order_id", *groups).agg(F.sum("gross").alias("gross"))
    return typed(once.groupBy(*groups).agg(F.count("*").alias("orders"), F.sum("gross").alias("gross_sales")), [
        *[(flag, "boolean") for flag in DIMENSIONS], ("country", "string"), ("category_name", "string"),
        ("year", "int"), ("orders", "bigint"), ("gross_sales", "decimal(18,2)")])


SALES_CUBE_SQL = MODEL_SQL + """
, s AS (SELECT l.order_id, l.gross, c.country, k.category_name, year(o.order_date)::INTEGER AS year
        FROM m_order_lines l JOIN m_orders o ON l.order_id = o.order_id
        JOIN m_customers c ON o.customer_id = c.customer_id
        JOIN m_products p ON l.product_id = p.product_id
        JOIN m_categories k ON p.category_id = k.category_id)
SELECT grouping(country) = 0, grouping(category_name) = 0, grouping(year) = 0, country, category_name,
       year, count(DISTINCT order_id) AS orders, CAST(sum(gross) AS DECIMAL(18,2)) AS gross_sales
FROM s GROUP BY CUBE (country, category_name, year) HAVING count(*) > 0
"""
