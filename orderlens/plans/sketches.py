"""Approximate analyses built on mergeable sketches: distinct customers per category
(HyperLogLog++), order-value quantiles per country (Greenwald-Khanna summaries as in
``percentile_approx``), and the products on at least 1% of all order lines.

Sketches are partial aggregates: each task builds one per group, only the sketches
cross the shuffle, and they merge in any order, so a group holding a third of all rows
costs the same per row as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.common import typed
from orderlens.sources.model import load_model
from orderlens.sources.tables import read_table


def approx_distinct_customers_by_category(spark: SparkSession, root: str,
                                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers buying each category (relative error ``rsd``).

    Lines meet their order's customer on ``order_id`` and the catalogue through a
    dimension join; the HyperLogLog++ sketch per category
    is combined map-side.
    """
    m = load_model(spark, root)
    orders = m.distinct_values("order_headers", "order_id", "customer_id") \
        .where(F.col("customer_id").isNotNull())
    joined = m.orders_with_category().join(orders, "order_id")
    agg = joined.groupBy("category_name").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"))
    return typed(agg, [("category_name", "string"), ("customers", "bigint")]) \
        .orderBy(F.col("customers").desc(), "category_name")


def approx_order_value_quantiles(spark: SparkSession, root: str,
                                 accuracy: int = 1000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of order gross
    value per customer country; rank error at most ``1 / accuracy`` of the orders.

    Order values are summed per order first (combined map-side), so the join with
    headers moves one row per order and the quantile sketch sees one value per order.
    """
    m = load_model(spark, root)
    values = m.order_lines.groupBy("order_id").agg(F.sum("gross").alias("value"))
    # One row per order and country, so every order counts once in its country's
    # sketch even where the order header is stored twice.
    orders = m.distinct_values("order_headers", "order_id", "customer_id") \
        .join(m.customers.select("customer_id", "country"), "customer_id") \
        .select("order_id", "country").distinct()
    joined = orders.join(values, "order_id")
    agg = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
    out = agg.select("country", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    return typed(out, [("country", "string"), ("orders", "bigint"),
                       ("p50", "decimal(18,2)"), ("p90", "decimal(18,2)")]) \
        .orderBy(F.col("country").asc_nulls_last())


def approx_heavy_hitter_products(spark: SparkSession, root: str,
                                 share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all stored order lines, with their line counts.

    The counts here are exact: counting per product reads one column and combines
    map-side into at most one row per product per task, which is no more work than
    building and merging a frequency sketch, and leaves no error to bound. The total
    comes from a separate count (answered from Parquet footers), so no task ever sees
    all per-product rows together.
    """
    lines = read_table(spark, root, "order_lines")
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    out = counts.where(F.col("lines") >= F.lit(share * total))
    return typed(out, [("product_id", "bigint"), ("lines", "bigint")]) \
        .orderBy(F.col("lines").desc(), "product_id")
