"""Model tables are stored so that order lines and headers join without a shuffle."""

from __future__ import annotations

import pytest
from orderlens.sources.colocated import read_colocated
from tests.oracle import diff


def test_tables_without_buckets_are_read_as_they_are(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/order_lines.parquet"
    spark.read.parquet(f"{small_dir}/order_lines.parquet").write.parquet(path)
    assert read_colocated(spark, scratch_dir, "order_lines").count() == spark.read.parquet(path).count()
