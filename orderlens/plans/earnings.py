"""What products earn: supplier margins, response to discounts, and the few products that
carry most of the sales.

Lines are first summed per product, which collapses a product on a large share of all lines
inside each task; the catalogue, prices and costs then meet one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import rounded_ratio
from orderlens.operators.ranking import exact_positions
from orderlens.plans.common import typed
from orderlens.plans.model_sql import MODEL_SQL, sql_rounded_ratio
from orderlens.session import stage_table
from orderlens.sources.model import load_model, money


def product_margin_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: gross sales, their value at list price and at purchase cost, and the margin.

    Only products with a list price, a cost and a known supplier count, so that all sums
    cover the same lines.
    """
    m = load_model(spark, root)
    sold = m.order_lines.groupBy("product_id").agg(
        F.sum("gross").alias("gross"), F.sum("quantity").cast("decimal(20,0)").alias("units"))
    listed = m.products.select("product_id", "supplier_id", money("unit_price").alias("price")) \
        .where("price is not null")
    costs = m.raw("product_costs").select("product_id", money("unit_cost").alias("cost")) \
        .where("cost is not null")
    agg = sold.join(listed, "product_id").join(costs, "product_id").groupBy("supplier_id").agg(
        F.sum("gross").alias("gross_sales"), F.sum(F.col("price") * F.col("units")).alias("list_value"),
        F.sum(F.col("cost") * F.col("units")).alias("cost_value"))
    amounts = typed(agg.join(m.suppliers.select("supplier_id", "company_name"), "supplier_id"),
                    [("supplier_id", "bigint"), ("company_name", "string"),
                     ("gross_sales", "decimal(18,2)"), ("list_value", "decimal(18,2)"),
                     ("cost_value", "decimal(18,2)")])
    margin = (F.col("gross_sales") - F.col("cost_value")).cast("decimal(18,2)")
    return amounts.withColumn("margin", margin).withColumn(
        "margin_percentage", rounded_ratio(F.col("margin") * 100, "gross_sales", 2, 2, 2)
        .cast("decimal(18,2)")).orderBy(F.col("margin").desc(), "supplier_id")


def discount_response_by_product(spark: SparkSession, root: str) -> DataFrame:
    """How units and net sales per line change with each point of discount, per product.

    The slope of the least-squares line over the product's lines, from exact sums; positive
    where the product sells better at deeper discounts. Products sold at a single discount
    level have no slope and are left out.
    """
    m = load_model(spark, root)
    d = F.col("discount_percentage").cast("decimal(20,0)")
    levels = m.order_lines.groupBy("product_id", "discount_percentage").agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("n"),
        F.sum("quantity").cast("decimal(20,0)").alias("units"), F.sum("net").alias("net"))
    sums = levels.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("discount_levels"), F.sum("n").alias("n"),
        F.sum(d * F.col("n")).alias("d"), F.sum(d * d * F.col("n")).alias("dd"),
        F.sum("units").alias("units"), F.sum(d * F.col("units")).alias("d_units"),
        F.sum("net").alias("net"), F.sum(d * F.col("net")).alias("d_net")) \
        .where("discount_levels >= 2")

    def slope(y: str, scale: int):
        exact = f"decimal(38,{scale})"
        over = (F.col("n") * F.col(f"d_{y}")).cast(exact) - (F.col("d") * F.col(y)).cast(exact)
        under = (F.col("n") * F.col("dd")).cast("decimal(38,0)") \
            - (F.col("d") * F.col("d")).cast("decimal(38,0)")
        return rounded_ratio(over, under, 4, num_scale=scale)

    out = sums.join(m.products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", F.col("n").alias("lines"), "discount_levels",
        slope("units", 0).alias("quantity_per_point"), slope("net", 2).alias("net_sales_per_point"))
    return typed(out, [("product_id", "bigint"), ("product_name", "string"), ("lines", "bigint"),
                       ("discount_levels", "bigint"), ("quantity_per_point", "decimal(18,4)"),
                       ("net_sales_per_point", "decimal(18,4)")]) \
        .orderBy(F.col("net_sales_per_point").desc(), "product_id")


def product_abc_classes(spark: SparkSession, root: str, a_share: int = 80,
                        b_share: int = 95) -> DataFrame:
    """Products by gross sales with their running share of the total, in three classes.

    A product is in class A while those before it hold less than ``a_share`` percent of all
    sales, in B while they hold less than ``b_share``, else in C.
    """
    m = load_model(spark, root)
    sales = m.order_lines.groupBy("product_id").agg(F.sum("gross").alias("gross_sales")) \
        .join(m.products.select("product_id", "product_name"), "product_id")
    sales = stage_table(typed(sales, [("product_id", "bigint"), ("product_name", "string"),
                                      ("gross_sales", "decimal(18,2)")]))
    total = F.lit(sales.agg(F.sum("gross_sales")).first()[0]).cast("decimal(28,2)")
    placed = exact_positions(sales, [("gross_sales", True), ("product_id", False)], "place",
                             running={"reached": "gross_sales"})
    before = (F.col("reached") - F.col("gross_sales")) * 100
    out = placed.withColumns({
        "cumulative_percentage": rounded_ratio(F.col("reached") * 100, total, 2, 2, 2),
        "abc_class": F.when((total > 0) & (before < total * a_share), "A")
        .when((total > 0) & (before < total * b_share), "B").otherwise("C")})
    return typed(out, [("product_id", "bigint"), ("product_name", "string"), ("place", "bigint"),
                       ("gross_sales", "decimal(18,2)"), ("cumulative_percentage", "decimal(10,2)"),
                       ("abc_class", "string")]).orderBy("place")


PRODUCT_MARGIN_BY_SUPPLIER_SQL = MODEL_SQL + f"""
, priced AS (
    SELECT s.supplier_id, s.company_name, l.gross, l.quantity,
           round(CAST(p.unit_price AS DECIMAL(30,12)), 2) AS list_price,
           round(CAST(c.unit_cost AS DECIMAL(30,12)), 2) AS cost
    FROM m_order_lines l JOIN m_products p USING (product_id)
    JOIN product_costs c USING (product_id) JOIN m_suppliers s ON p.supplier_id = s.supplier_id
    WHERE p.unit_price IS NOT NULL AND c.unit_cost IS NOT NULL),
t AS (SELECT supplier_id, company_name, CAST(sum(gross) AS DECIMAL(18,2)) AS gross_sales,
             CAST(sum(list_price * quantity) AS DECIMAL(18,2)) AS list_value,
             CAST(sum(cost * quantity) AS DECIMAL(18,2)) AS cost_value
      FROM priced GROUP BY ALL)
SELECT *, gross_sales - cost_value AS margin,
       {sql_rounded_ratio("(gross_sales - cost_value) * 10000", "gross_sales * 100", 2)}
FROM t
"""

DISCOUNT_RESPONSE_BY_PRODUCT_SQL = MODEL_SQL + f"""
, t AS (SELECT product_id, count(*) AS n, count(DISTINCT discount_percentage) AS levels,
               sum(discount_percentage) AS d, sum(discount_percentage * discount_percentage) AS dd,
               sum(quantity) AS q, sum(discount_percentage * quantity) AS dq,
               CAST(sum(net) * 100 AS HUGEINT) AS c,
               CAST(sum(discount_percentage * net) * 100 AS HUGEINT) AS dc
        FROM m_order_lines GROUP BY product_id)
SELECT p.product_id, p.product_name, n, levels,
       {sql_rounded_ratio("(n * dq - d * q)", "(n * dd - d * d)", 4)},
       {sql_rounded_ratio("(n * dc - d * c)", "(100 * (n * dd - d * d))", 4)}
FROM t JOIN m_products p ON t.product_id = p.product_id WHERE levels >= 2
"""

PRODUCT_ABC_CLASSES_SQL = MODEL_SQL + f"""
, s AS (SELECT p.product_id, p.product_name, CAST(sum(l.gross) AS DECIMAL(18,2)) AS g
        FROM m_order_lines l JOIN m_products p ON l.product_id = p.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER o AS place, sum(g) OVER () AS total,
             sum(g) OVER (o ROWS UNBOUNDED PRECEDING) AS reached
      FROM s WINDOW o AS (ORDER BY g DESC, product_id))
SELECT product_id, product_name, place, g AS gross_sales,
       {sql_rounded_ratio("(reached * 10000)", "(total * 100)", 2)},
       CASE WHEN total > 0 AND (reached - g) * 100 < total * 80 THEN 'A'
            WHEN total > 0 AND (reached - g) * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM r
"""
