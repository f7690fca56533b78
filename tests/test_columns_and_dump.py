"""Column operators and the dump parser on small rows built here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators.columns import (add_column, out_of_range_counts, preview,
                                         rename_column, update_column)
from orderlens.sources.dump import insert_lines, parsed_table


def test_column_changes(spark):
    df = spark.createDataFrame([(1, 2.5), (2, None)], "id bigint, price double")
    added = add_column(df, "note", "string")
    assert added.schema["note"].dataType.simpleString() == "string"
    assert added.where(F.col("note").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        add_column(df, "price", "int")
    assert [r.price for r in update_column(df, "price", F.lit(1)).collect()] == [1.0, 1.0]
    with pytest.raises(ValueError):
        update_column(df, "missing", F.lit(1))
    assert rename_column(df, "price", "list_price").columns == ["id", "list_price"]
    with pytest.raises(ValueError):
        rename_column(df, "prize", "list_price")
    assert preview(df.orderBy("id"), 1).collect()[0].id == 1


def test_out_of_range(spark):
    df = spark.createDataFrame([(0,), (5,), (40000,), (None,)], "q int")
    row = out_of_range_counts(df, {"q": (1, 32767)}).collect()[0]
    assert row.out_of_range_rows == 2


def test_dump_lines_parse(spark):
    # Made-up dump lines for the test: quoting, NULLs, a cut line, a short line.
    lines = [
        (1, "-- a comment"),
        (2, "SET client_encoding = 'UTF8';"),
        (3, "INSERT INTO customers VALUES ('AB''C', 'O''Hara, Inc.', 'NULL', NULL, "
            "'1 Quay\\Side', 'Köln', NULL, '007', 'Germany', '555', NULL);"),
        (4, "INSERT INTO order_details VALUES (10, 7, 12.5, 3, 0.05);"),
        (5, "INSERT INTO order_details VALUES (10, 8, 12.5, 3"),
        (6, "INSERT INTO order_details VALUES (11, 8, 1, 2);"),
        (7, "ALTER TABLE ONLY orders ADD CONSTRAINT pk_orders PRIMARY KEY (order_id);"),
        (8, "INSERT INTO order_details VALUES (10, 7, 12.5, 3, 0.05);"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    ins = insert_lines(df)
    rejected = {r.line_no: r.reason for r in ins.where("reason IS NOT NULL").collect()}
    assert rejected == {5: "truncated", 6: "value_count"}
    cust = parsed_table(ins, "customers").collect()[0]
    assert cust.customer_id == "AB'C" and cust.company_name == "O'Hara, Inc."
    assert cust.contact_name == "NULL" and cust.contact_title is None
    assert cust.address == "1 Quay\\Side" and cust.postal_code == "007"
    details = parsed_table(ins, "order_details").orderBy("line_no").collect()
    assert [d.line_no for d in details] == [4, 8]
    assert str(details[0].unit_price) == "12.500000000" and details[0].quantity == 3


def test_scale_conf_grows_with_input():
    from orderlens.session import scale_conf
    small, big = scale_conf(10 << 20), scale_conf(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_input_bytes(spark, small_dir):
    import os
    from orderlens.session import input_bytes
    path = os.path.join(small_dir, "order_lines.parquet")
    assert input_bytes(spark, path) == os.path.getsize(path)


def test_extra_copies_of_a_hugely_repeated_line(spark):
    from orderlens.plans.quality import _extra_copies
    # Made-up lines: one stored 2_501 times, one twice, one once.
    rows = [(1, 7, 1.5, 2, 0.0, 2501), (2, 7, 1.5, 1, 0.0, 2), (3, 8, 2.0, 1, 0.1, 1)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint, unit_price float, "
                                     "quantity smallint, discount float, _copies bigint")
    got = _extra_copies(df, chunk=1000).groupBy("order_id").count()
    assert {r.order_id: r["count"] for r in got.collect()} == {1: 2500, 2: 1}


def test_pair_counts_with_big_orders_match_brute_force(spark, scratch_dir):
    import itertools
    import os
    import random
    from collections import Counter

    from orderlens.plans.baskets import pair_counts

    # Made-up baskets: many small orders and a few very large ones sharing products.
    rng = random.Random(5)
    rows = []
    for order in range(300):
        size = 40 if order % 50 == 0 else rng.randint(1, 5)
        for product in rng.sample(range(60), size):
            rows.append((order, product, 1.0, 1, 0.0))
    rows += rows[:30]
    root = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, "order_id bigint, product_id bigint, unit_price float, "
                                "quantity smallint, discount float") \
        .write.parquet(os.path.join(root, "order_lines.parquet"))
    baskets: dict = {}
    for order, product, *_ in rows:
        baskets.setdefault(order, set()).add(product)
    want = Counter()
    for products in baskets.values():
        want.update(itertools.combinations(sorted(products), 2))
    want = {k: v for k, v in want.items() if v >= 2}
    for block in (4, 16, 256):
        got = {(r.product_a, r.product_b): r.orders
               for r in pair_counts(spark, root, 2, block=block).collect()}
        assert got == want, block


def test_tasks_stay_small_as_tables_grow(spark):
    from orderlens.session import fit_shuffles
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.files.maxPartitionBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        fit_shuffles(spark, 1 << 20)
        assert {k: spark.conf.get(k) for k in keys} == before
        fit_shuffles(spark, 1 << 30)
        large = {k: int(spark.conf.get(k)) for k in keys}
        assert large == {keys[0]: 256, keys[1]: 8 << 20, keys[2]: 16 << 20}
        fit_shuffles(spark, 100 << 20)  # a smaller table does not take tasks back
        assert {k: int(spark.conf.get(k)) for k in keys} == large
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
