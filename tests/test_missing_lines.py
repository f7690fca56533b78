"""Alerts about orders without lines survive stops, late rows and any batching."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from orderlens.sources.schemas import SCHEMAS
from orderlens.streaming.alerts import STREAM_ORDERS_MISSING_LINES_SQL, stream_orders_missing_lines
from tests.oracle import diff, duck, duck_rows, same, spark_rows

START = datetime(2024, 1, 1)


def _arrive(root, table, folder, parts, chosen):
    """Put some of ``parts`` equal pieces of a stored table into ``folder``, in stored order."""
    os.makedirs(folder, exist_ok=True)
    rows = pq.read_table(os.path.join(root, f"{table}.parquet"))
    size = -(-len(rows) // parts)
    for i in chosen:
        pq.write_table(rows.slice(i * size, size), os.path.join(folder, f"part{i}.parquet"))
        time.sleep(0.02)  # a stream takes files by their time; those of one instant have no order


def test_a_batch_run_again_neither_loses_nor_repeats_alerts(spark, small_dir, scratch_dir):
    orders, lines, out = (os.path.join(scratch_dir, d) for d in ("orders", "lines", "job"))

    def run():
        return spark_rows(stream_orders_missing_lines(
            spark, small_dir, out_dir=out, orders=orders, lines=lines, files_per_batch=1))

    _arrive(small_dir, "shop_orders", orders, 6, [0, 1, 2])
    _arrive(small_dir, "shop_lines", lines, 6, [0, 1])
    before = run()
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # as if the job had stopped just before it noted the batch
        os.remove(os.path.join(commits, name))
    assert same(run(), before)
    _arrive(small_dir, "shop_orders", orders, 6, [3, 4, 5])
    _arrive(small_dir, "shop_lines", lines, 6, [2, 3, 4, 5])
    got, want = run(), duck_rows(duck(small_dir), STREAM_ORDERS_MISSING_LINES_SQL)
    assert same(got, want), diff(got, want)

    stored = os.path.join(out, "waiting")
    newest = max(os.listdir(stored), key=lambda d: int(d.split("=")[1]))
    oldest = spark.read.parquet(os.path.join(stored, newest)).selectExpr("min(at)").first()[0]
    reached = duck(small_dir).execute("""SELECT least((SELECT max(placed_at) FROM shop_orders),
                                                      (SELECT max(arrived_at) FROM shop_lines))""").fetchone()[0]
    assert oldest >= reached - timedelta(days=30 + 3)  # all older rows are forgotten


def _write(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_limits_late_rows_and_unknown_orders(spark, scratch_dir):
    # Made-up orders: (id, hours after the start); each with lines (order, hours after the start).
    def order(i, hours):
        return (i, None, "Firm", None, None, None, None, None, START + timedelta(hours=hours))

    def line(i, hours):
        return (i, 1, 1, START + timedelta(hours=hours))

    orders, lines, out = (os.path.join(scratch_dir, d) for d in ("orders", "lines", "job"))

    def run():
        found = stream_orders_missing_lines(spark, "", out_dir=out, orders=orders, lines=lines,
                                            disorder_hours=48)
        return sorted(r["shop_order_id"] for r in found.collect())

    _write(spark, orders, "shop_orders", [order(1, 0), order(2, 0), order(3, 1), order(4, 10), order(9, 100)])
    os.makedirs(lines)
    assert run() == []  # no line has come yet: too early to tell for any order
    _write(spark, lines, "shop_lines", [line(1, 72), line(2, 73), line(3, 0), line(77, 90), line(77, 90)])
    assert run() == [2, 3, 4]  # in time at the limit, too late, before the order, none at all
    _write(spark, lines, "shop_lines", [line(4, 20), line(9, 101)])  # a line that was held up
    assert run() == [2, 3]
    _write(spark, orders, "shop_orders", [order(10, 400)])
    _write(spark, lines, "shop_lines", [line(10, 401), line(2, 402)])
    assert run() == [2, 3]
