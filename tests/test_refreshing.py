"""Stored category totals after changes in several batches must equal a full recount."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import refreshing
from orderlens.sources.tables import read_table
from orderlens.sources.versions import complete_version, latest_version, new_version
from tests.oracle import diff, duck, duck_rows, same, spark_rows


def test_batches_in_any_order_and_repeated_equal_a_recount(spark, small_dir, scratch_dir):
    changes = read_table(spark, small_dir, "order_line_changes")
    refreshing.start_totals(spark, small_dir, scratch_dir)
    # The later changes come first; the second batch repeats a part of the first.
    for part in ("change_no % 3 = 2", "change_no % 3 > 0", "true", "change_no % 3 = 1"):
        refreshing.apply_changes(spark, small_dir, scratch_dir, changes.where(part))
    got = spark_rows(refreshing.category_totals(spark, small_dir, scratch_dir))
    want = duck_rows(duck(small_dir), refreshing.REFRESH_CATEGORY_SALES_SQL)
    assert same(got, want), diff(got, want)
    # The last batch held nothing new, so it wrote no version.
    assert latest_version(spark, scratch_dir)[0] == 3


def test_unchanged_lines_are_not_summed_again(spark, small_dir, scratch_dir):
    refreshing.start_totals(spark, small_dir, scratch_dir)
    _, folder = latest_version(spark, scratch_dir)
    totals = spark.read.parquet(f"{folder}/totals")
    # A total that no line explains survives a refresh, as only changes are added to it.
    altered = new_version(scratch_dir, 1)
    totals.withColumn("lines", F.col("lines") + 1000).write.parquet(f"{altered}/totals")
    spark.read.schema(refreshing.CHANGED).parquet(f"{folder}/changed").write.parquet(f"{altered}/changed")
    complete_version(spark, altered)
    products = totals.join(read_table(spark, small_dir, "products").where("category_id is not null"), "product_id")
    refreshing.apply_changes(spark, small_dir, scratch_dir, read_table(spark, small_dir, "order_line_changes"))
    got = refreshing.category_totals(spark, small_dir, scratch_dir).agg(F.sum("lines")).first()[0]
    want = sum(r[2] for r in duck(small_dir).execute(refreshing.REFRESH_CATEGORY_SALES_SQL).fetchall())
    assert got == want + 1000 * products.count()


def test_a_version_without_its_marker_is_not_read(spark, small_dir, scratch_dir):
    refreshing.start_totals(spark, small_dir, scratch_dir)
    spark.range(1).write.parquet(f"{new_version(scratch_dir, 5)}/totals")
    assert latest_version(spark, scratch_dir)[0] == 0


@pytest.mark.parametrize("name", ["missing", ""])
def test_a_store_without_versions(spark, scratch_dir, name):
    assert latest_version(spark, f"{scratch_dir}/{name}") is None
