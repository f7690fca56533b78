"""A product on very many order lines is joined by several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans.baskets import without_rare_products
from orderlens.session import fit_shuffles

KEYS = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.files.maxPartitionBytes", "spark.sql.autoBroadcastJoinThreshold"]


@pytest.fixture()
def large_tables(spark):
    """Session settings as for large tables, none small enough to send to every task."""
    before = {k: spark.conf.get(k) for k in KEYS}
    fit_shuffles(spark, 64 << 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _lines(spark):
    """Nine of ten lines are of product 7."""
    return spark.range(0, 4_000_000, 1, 8).select(
        F.xxhash64("id").alias("order_id"),
        F.when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(7).alias("product_id"))


def _count_and_plan(df):
    counted = df.agg(F.count("product_id"), F.max("order_id"))
    rows = counted.collect()[0][0]
    return rows, counted._jdf.queryExecution().executedPlan().toString()


def test_catalogue_join_splits_a_heavy_product(spark, large_tables):
    products = spark.range(1000).select(F.col("id").alias("product_id"), F.lit("x").alias("name"))
    rows, plan = _count_and_plan(_lines(spark).join(products, "product_id"))
    assert rows == 4_000_000
    assert "SortMergeJoin(skew=true)" in plan


def test_filter_of_rare_products_splits_a_heavy_product(spark, large_tables):
    rows, plan = _count_and_plan(without_rare_products(_lines(spark), 2))
    assert rows == 4_000_000
    assert "SortMergeJoin(skew=true)" in plan
