"""How steadily customers order: their longest streaks, and how long new ones wait to reorder.

Customer ids are compared without trailing blanks. Orders are first reduced to the months or days
on which a customer ordered, within each task, so a customer with very many orders never carries
more rows than the calendar has months or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.common import typed
from orderlens.plans.model_sql import MODEL_SQL
from orderlens.sources.model import load_model


def _dated(m) -> DataFrame:
    return m.distinct_values("order_headers", "customer_id", "order_date") \
        .where("customer_id is not null and order_date is not null")


def customer_order_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's longest run of consecutive months with orders, the latest of equally long
    ones, and all its months with orders."""
    number = F.year("order_date") * 12 + F.month("order_date")
    months = _dated(load_model(spark, root)).select("customer_id", number.alias("month")).distinct()
    # Months in a row keep their distance to the row number.
    row = F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    streaks = months.withColumn("island", F.col("month") - row).groupBy("customer_id", "island").agg(
        F.count("*").alias("length"), F.min("month").alias("first"), F.max("month").alias("last"))
    best = streaks.groupBy("customer_id").agg(F.max(F.struct("length", "last", "first")).alias("best"),
                                              F.sum("length").alias("active_months"))

    def first_day(month: str):
        return F.expr(f"make_date(({month} - 1) div 12, ({month} - 1) % 12 + 1, 1)")

    return typed(best.withColumns({
        "streak_months": F.col("best.length"), "first_month": first_day("best.first"),
        "last_month": first_day("best.last")}), [
        ("customer_id", "string"), ("streak_months", "int"), ("first_month", "date"),
        ("last_month", "date"), ("active_months", "int")])


def reorder_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of new customers who have not ordered again after each number of days.

    A customer waits from its first order date to its next one. Those that have not reordered are
    followed up to the last order date of all and then leave the count without lowering the
    share (the Kaplan-Meier estimate): leaving them out, or taking them for lost, would bend it.
    """
    days = _dated(load_model(spark, root))
    end = days.agg(F.max("order_date")).scalar()
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    first_two = days.withColumn("place", place).where("place <= 2").groupBy("customer_id") \
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("next"), F.count("*").alias("orders"))
    waits = first_two.select(
        (F.col("orders") == 2).cast("int").alias("reordered"),
        F.datediff(F.when(F.col("orders") == 2, F.col("next")).otherwise(end), "first").alias("days"))
    # From here on one row for each number of days.
    per_day = waits.groupBy("days").agg(F.sum("reordered").alias("reordered"), F.count("*").alias("customers"))
    at_risk = per_day.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("days")))) \
        .where("reordered > 0")
    left = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return typed(at_risk.withColumn("share_waiting", left), [
        ("days", "int"), ("reordered", "bigint"), ("at_risk", "bigint"), ("share_waiting", "double")])


CUSTOMER_ORDER_STREAKS_SQL = MODEL_SQL + """
, months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM m_orders
             WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
begins AS (SELECT *, CASE WHEN lag(month) OVER w = (month - INTERVAL 1 MONTH)::DATE THEN 0 ELSE 1 END AS new
           FROM months WINDOW w AS (PARTITION BY customer_id ORDER BY month)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY month) AS streak FROM begins),
streaks AS (SELECT customer_id, count(*) AS n, min(month) AS first_month, max(month) AS last_month,
                   sum(count(*)) OVER (PARTITION BY customer_id) AS active
            FROM numbered GROUP BY customer_id, streak)
SELECT customer_id, n::INTEGER, first_month, last_month, active::INTEGER FROM streaks
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, last_month DESC) = 1
"""

REORDER_SURVIVAL_CURVE_SQL = MODEL_SQL + """
, d AS (SELECT DISTINCT customer_id, order_date FROM m_orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first FROM d GROUP BY customer_id),
w AS (SELECT f.customer_id, min(d.order_date) IS NOT NULL AS ended,
             coalesce(min(d.order_date), (SELECT max(order_date) FROM d)) - f.first AS days
      FROM f LEFT JOIN d ON d.customer_id = f.customer_id AND d.order_date > f.first GROUP BY f.customer_id, f.first),
r AS (SELECT days, count(*) AS reordered, (SELECT count(*) FROM w a WHERE a.days >= w.days) AS at_risk
      FROM w WHERE ended GROUP BY days)
SELECT days::INTEGER, reordered, at_risk,
       (SELECT product(1 - b.reordered / b.at_risk) FROM r b WHERE b.days <= r.days) FROM r
"""
