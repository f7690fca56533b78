"""Exact tiles over many parts must equal SQL ``ntile`` over one global ordering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import exact_ntile, exact_positions, previous_in_group


@pytest.mark.parametrize("tiles,rows_per_part", [(7, 40), (5, 1), (3, 10_000), (200, 13)])
def test_exact_ntile_matches_a_global_window(spark, tiles, rows_per_part):
    # Many repeated first keys, a descending second key and negative values; the id
    # ends the ordering so that every position is fixed.
    rows = [(i, (i * 13) % 37 - 18, float((i * 7) % 11) - 5.5) for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, a int, b double")
    keys = [("a", False), ("b", True), ("id", False)]
    got = exact_ntile(df, keys, tiles, "t", rows_per_part=rows_per_part)
    order = Window.orderBy(F.col("a").asc(), F.col("b").desc(), F.col("id").asc())
    want = df.withColumn("t", F.ntile(tiles).over(order))
    assert sorted(got.select("id", "t").collect()) == sorted(want.select("id", "t").collect())


def test_exact_ntile_of_no_rows(spark):
    df = spark.createDataFrame([], "id long, a int")
    assert exact_ntile(df, [("a", False), ("id", False)], 4, "t").collect() == []


def test_exact_ntile_orders_nulls_alike_in_one_and_many_parts(spark):
    rows = [(i, None if i % 5 == 0 else i % 17, None if i % 7 == 0 else float(i % 3))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, a int, b double")
    keys = [("a", False), ("b", True), ("id", False)]
    order = Window.orderBy(F.col("a").asc(), F.col("b").desc(), F.col("id").asc())
    want = sorted(df.select("id", F.ntile(6).over(order)).collect())
    for rows_per_part in (20, 1000):
        got = exact_ntile(df, keys, 6, "t", rows_per_part=rows_per_part)
        assert sorted(got.select("id", "t").collect()) == want


def test_the_plan_does_not_grow_with_the_number_of_parts(spark):
    df = spark.range(3000).withColumn("v", F.col("id") % 7)
    sizes = []
    for rows_per_part in (300, 3):
        placed = exact_positions(df, [("v", True), ("id", False)], "p", {"total": "v"}, rows_per_part)
        sizes.append(len(placed._jdf.queryExecution().optimizedPlan().toString().splitlines()))
    assert sizes[0] == sizes[1]


def test_previous_row_is_carried_over_the_cuts_of_a_frequent_group(spark):
    # Group 1 holds most rows and spans many parts; group 2 has a single row.
    rows = [(1 if i % 5 else 3 + i % 4, i * 37 % 1009, i) for i in range(800)] + [(2, 5, 900)]
    df = spark.createDataFrame(rows, "g long, at long, id long")
    keys = [("at", False), ("id", False)]
    back = Window.partitionBy("g").orderBy("at", "id")
    want = sorted(df.select("g", "id", F.lag("id").over(back)).collect(), key=str)
    for rows_per_part in (25, 5000):
        got = previous_in_group(df, "g", keys, {"before": "id"}, rows_per_part)
        assert sorted(got.select("g", "id", "before").collect(), key=str) == want
