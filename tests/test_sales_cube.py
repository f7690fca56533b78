"""Subtotals of sales keep their tasks small as the order lines grow."""

from __future__ import annotations

import os

from orderlens.plans import cube
from tests.oracle import diff, duck, duck_rows, same, spark_rows


def test_orders_are_dealt_by_the_size_of_their_lines(spark, small_dir, monkeypatch):
    size = os.path.getsize(os.path.join(small_dir, "order_lines.parquet"))
    monkeypatch.setattr(cube, "STORED_BYTES_PER_TASK", -(-size // 37))
    sales = cube.sales_cube(spark, small_dir)
    plan = sales._jdf.queryExecution().optimizedPlan().toString()
    assert sum("RepartitionByExpression [order_id" in row and "], 37" in row for row in plan.splitlines()) == 2
    got, want = spark_rows(sales), duck_rows(duck(small_dir), cube.SALES_CUBE_SQL)
    assert same(got, want), diff(got, want)
