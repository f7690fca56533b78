"""Frequent product sets against counting every subset of small baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from orderlens.plans.baskets import frequent_product_sets


def test_equals_counting_all_subsets(spark, scratch_dir):
    rng = random.Random(4)
    baskets = {o: set(rng.sample(range(1, 9), rng.randrange(1, 8))) for o in range(150)}
    lines = [(o, p, 1) for o, items in baskets.items() for p in items for _ in range(rng.choice((1, 1, 2)))]
    spark.createDataFrame(lines, "shop_order_id long, product_id long, quantity short") \
        .selectExpr("*", "timestamp_ntz'2024-01-01' as arrived_at").write.parquet(f"{scratch_dir}/shop_lines.parquet")
    count = Counter(s for items in baskets.values() for n in range(1, len(items) + 1)
                    for s in combinations(sorted(items), n))
    for least in (20, 30):
        want = {}
        for items, orders in count.items():
            if len(items) >= 3 and orders >= least:
                for p in items:
                    others = tuple(i for i in items if i != p)
                    sure = orders / count[others]
                    want[others, p] = (orders, sure, sure / (count[p,] / len(baskets)))
        got = {(tuple(r[0]), r[1]): tuple(r)[2:] for r in frequent_product_sets(spark, scratch_dir, least).collect()}
        assert got.keys() == want.keys() and want
        assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_no_baskets(spark, scratch_dir):
    spark.createDataFrame([], "shop_order_id long, product_id long, quantity short, arrived_at timestamp_ntz") \
        .write.parquet(f"{scratch_dir}/shop_lines.parquet")
    assert frequent_product_sets(spark, scratch_dir).collect() == []


def test_more_baskets_are_dealt_over_more_tasks(spark):
    from orderlens.plans.baskets import frequent_sets
    baskets = spark.createDataFrame([([1, 2, 3],), ([1, 2],)] * 50, "items array<long>")
    found = frequent_sets(baskets, 50, baskets_per_task=5)
    assert found.rdd.getNumPartitions() >= 20
    assert {tuple(r["items"]): r["orders"] for r in found.collect()} == {
        (1,): 100, (2,): 100, (3,): 50, (1, 2): 100, (1, 3): 50, (2, 3): 50, (1, 2, 3): 50}
