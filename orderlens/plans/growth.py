"""What lies behind a change in sales from one year to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.common import typed, year_range
from orderlens.sources.model import load_model, trim_trailing


def yoy_change_drivers(spark: SparkSession, root: str, base: int = 2021,
                       target: int = 2022) -> DataFrame:
    """The change in sales between two years per customer country, split into its causes.

    For products sold in both years, ``volume_effect`` is what the change in units is worth at the
    base year's mean price, ``price_effect`` the rest; ``new_products`` and ``dropped_products``
    are the sales of products sold in one year only. The four add up to the change, but for
    rounding. Sales are before discounts; lines without a positive quantity are left out. An
    order counts by its latest date and its largest customer id.

    A mean price seldom ends after two places. Each product's volume is therefore kept as whole
    cents and a fraction of a cent with 18 places, which are summed apart; the sum is cut to 12
    places before it is rounded, so that thirds and sixths that make up half a cent count as half.
    """
    m = load_model(spark, root)
    orders = m.raw("order_headers").groupBy("order_id").agg(
        F.max("order_date").alias("order_date"),
        F.max(trim_trailing("customer_id")).alias("customer_id")) \
        .where(year_range("order_date", base, base) | year_range("order_date", target, target)) \
        .join(m.customers.select("customer_id", "country"), "customer_id") \
        .select("order_id", "country", (F.year("order_date") == target).alias("later"))

    def total(col: str, later: bool):
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.col(col))), F.lit(0))

    cents = (F.col("gross") * 100).cast("decimal(18,0)")
    products = m.order_lines.where("quantity >= 1").withColumn("cents", cents) \
        .select("order_id", "product_id", "quantity", "cents").join(orders, "order_id") \
        .groupBy("country", "product_id").agg(
            total("quantity", False).cast("decimal(18,0)").alias("q_base"),
            total("quantity", True).cast("decimal(18,0)").alias("q_target"),
            total("cents", False).cast("decimal(20,0)").alias("s_base"),
            total("cents", True).cast("decimal(20,0)").alias("s_target"))

    both = (F.col("q_base") > 0) & (F.col("q_target") > 0)
    at_old_price = F.col("q_target") * F.col("s_base")
    split = products.withColumns({
        "both": both,
        "whole": F.when(both, F.expr("(q_target * s_base) div q_base")),
        "part": F.when(both, (at_old_price % F.col("q_base")).cast("decimal(18,0)") / F.col("q_base"))})

    def over(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    sums = split.groupBy("country").agg(
        F.sum("s_base").alias("base"), F.sum("s_target").alias("target"),
        over(F.col("both"), F.col("whole") - F.col("s_base")).alias("volume"),
        over(F.col("both"), F.col("s_target") - F.col("whole")).alias("price"),
        over(F.col("both"), F.col("part")).cast("decimal(30,12)").alias("part"),
        over(F.col("q_base") == 0, F.col("s_target")).alias("new"),
        over(F.col("q_target") == 0, -F.col("s_base")).alias("dropped"))

    def money(value):
        return (F.round(value, 0) / 100).cast("decimal(18,2)")

    volume, price = (F.col(c).cast("decimal(24,0)") for c in ("volume", "price"))
    out = sums.select("country", money(F.col("base")).alias(f"sales_{base}"),
                      money(F.col("target")).alias(f"sales_{target}"),
                      money(volume + F.col("part")).alias("volume_effect"),
                      money(price - F.col("part")).alias("price_effect"),
                      money(F.col("new")).alias("new_products"),
                      money(F.col("dropped")).alias("dropped_products"))
    return typed(out, [("country", "string"), *[(c, "decimal(18,2)") for c in out.columns[1:]]]) \
        .orderBy(F.col("country").asc_nulls_last())


YOY_CHANGE_DRIVERS_SQL = """
WITH o AS (SELECT order_id, max(order_date) AS d, max(rtrim(customer_id, ' ')) AS customer_id
           FROM order_headers GROUP BY order_id),
l AS (SELECT order_id, product_id, quantity,
             round(CAST(unit_price AS DECIMAL(30,12)), 2) * quantity * 100 AS cents
      FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity >= 1),
p AS (SELECT c.country, l.product_id,
             CAST(coalesce(sum(quantity) FILTER (year(d) = 2021), 0) AS HUGEINT) AS qb,
             CAST(coalesce(sum(quantity) FILTER (year(d) = 2022), 0) AS HUGEINT) AS qt,
             CAST(coalesce(sum(cents) FILTER (year(d) = 2021), 0) AS HUGEINT) AS sb,
             CAST(coalesce(sum(cents) FILTER (year(d) = 2022), 0) AS HUGEINT) AS st
      FROM l JOIN o ON l.order_id = o.order_id
             JOIN customers c ON rtrim(c.customer_id, ' ') = o.customer_id
      WHERE year(d) IN (2021, 2022) GROUP BY ALL),
e AS (SELECT country, sum(sb) AS sb, sum(st) AS st,
             -- units at each product's old price, in 10^-14 of a cent
             coalesce(sum((qt * sb * 100000000000000) // nullif(qb, 0)) FILTER (qt > 0), 0) AS old_price,
             coalesce(sum(sb) FILTER (qb > 0 AND qt > 0), 0) AS both_b,
             coalesce(sum(st) FILTER (qb > 0 AND qt > 0), 0) AS both_t,
             coalesce(sum(st) FILTER (qb = 0), 0) AS added, coalesce(sum(sb) FILTER (qt = 0), 0) AS gone
      FROM p GROUP BY country),
-- effects in millionths of a cent
x AS (SELECT *, (CAST(old_price AS HUGEINT) + 50000000) // 100000000 - CAST(both_b AS HUGEINT) * 1000000 AS v,
             CAST(both_t AS HUGEINT) * 1000000 - (CAST(old_price AS HUGEINT) + 50000000) // 100000000 AS r
      FROM e)
SELECT country, CAST(sb AS DECIMAL(18,0)) * 0.01, CAST(st AS DECIMAL(18,0)) * 0.01,
       CAST(sign(v) * ((abs(v) + 500000) // 1000000) AS DECIMAL(18,0)) * 0.01,
       CAST(sign(r) * ((abs(r) + 500000) // 1000000) AS DECIMAL(18,0)) * 0.01,
       CAST(added AS DECIMAL(18,0)) * 0.01, CAST(-gone AS DECIMAL(18,0)) * 0.01
FROM x
"""
