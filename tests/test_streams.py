"""Streaming jobs stopped and restarted part-way give the batch answer exactly once."""

from __future__ import annotations

import glob
import os
import shutil
from orderlens.sources.tables import read_table
from orderlens.streaming import jobs
from tests.oracle import diff, duck, duck_rows, same, spark_rows


def _split(spark, root, table, scratch, parts=4):
    """Write ``table`` as ``parts`` files and return their paths in order."""
    folder = os.path.join(scratch, f"{table}_parts")
    read_table(spark, root, table).repartition(parts).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "*.parquet")))


def _arrive(files, incoming, first, rest):
    """Copy files ``first`` into ``incoming`` now; return a function copying ``rest``."""
    os.makedirs(incoming, exist_ok=True)
    for i in first:
        shutil.copy(files[i], os.path.join(incoming, f"f{i}.parquet"))

    def later(tag="late"):
        for i in rest:
            shutil.copy(files[i], os.path.join(incoming, f"{tag}{i}.parquet"))
    return later


def test_category_sales_restart(spark, odd_dir, scratch_dir):
    files = _split(spark, odd_dir, "order_lines", scratch_dir)
    incoming = os.path.join(scratch_dir, "in")
    # Part of the files arrive, then the job stops; the rest arrive (one file twice).
    later = _arrive(files, incoming, [0, 1], [2, 3, 0])
    out = os.path.join(scratch_dir, "job")
    jobs.stream_category_sales(spark, odd_dir, out_dir=out, source=incoming)
    later()
    got = spark_rows(jobs.stream_category_sales(spark, odd_dir, out_dir=out, source=incoming))
    want = duck_rows(duck(odd_dir), jobs.STREAM_CATEGORY_SALES_SQL)
    assert same(got, want), diff(got, want)


def test_orders_per_day_restart(spark, odd_dir, scratch_dir):
    files = _split(spark, odd_dir, "order_headers", scratch_dir)
    incoming = os.path.join(scratch_dir, "in")
    later = _arrive(files, incoming, [3], [0, 1, 2])
    out = os.path.join(scratch_dir, "job")
    jobs.stream_orders_per_day(spark, odd_dir, out_dir=out, source=incoming)
    later()
    got = spark_rows(jobs.stream_orders_per_day(spark, odd_dir, out_dir=out, source=incoming))
    want = duck_rows(duck(odd_dir), jobs.STREAM_ORDERS_PER_DAY_SQL)
    assert same(got, want), diff(got, want)


def test_dedup_sink_restart(spark, odd_dir, scratch_dir):
    files = _split(spark, odd_dir, "order_lines", scratch_dir)
    incoming = os.path.join(scratch_dir, "in")
    later = _arrive(files, incoming, [1], [0, 2, 3, 1])
    out = os.path.join(scratch_dir, "job")
    jobs.stream_dedup_order_lines(spark, odd_dir, out_dir=out, source=incoming)
    later()
    got = spark_rows(jobs.stream_dedup_order_lines(spark, odd_dir, out_dir=out,
                                                   source=incoming))
    want = duck_rows(duck(odd_dir), jobs.STREAM_DEDUP_ORDER_LINES_SQL)
    assert same(got, want), diff(got, want)


def test_stream_with_no_input_yet_gives_no_rows(spark, odd_dir, scratch_dir):
    incoming = os.path.join(scratch_dir, "empty")
    os.makedirs(incoming)
    got = jobs.stream_orders_per_day(spark, odd_dir, out_dir=os.path.join(scratch_dir, "job"),
                                     source=incoming)
    assert got.count() == 0 and got.columns == ["order_date", "orders"]
