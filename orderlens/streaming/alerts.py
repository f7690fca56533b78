"""Alerts about web shop orders whose lines do not arrive, while both stream in.

Orders and lines arrive apart and only roughly in order of time. The job's clock is therefore the
time that both streams have reached, less the disorder it allows for. Each micro-batch settles
the orders whose waiting time has run out by that clock and stores the rows that can still
matter: those of the last few days, however long the stream has run.

A batch reads what the batch before it stored and writes under its own number, so a batch that is
run again after a stop writes the same rows in the same place: no alert is lost or doubled.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import run_folder
from orderlens.sources.tables import file_system, read_stream, table_path
from orderlens.streaming.jobs import _latest

ROWS = "shop_order_id bigint, account_id bigint, at timestamp_ntz, is_order boolean"
ALERTS = "shop_order_id bigint, account_id bigint"


def _clock(rows: DataFrame, behind: timedelta = timedelta(0)):
    """The time that orders and lines have both reached, less ``behind``; NULL before that."""
    newest = tuple(rows.agg(F.max(F.when(F.col("is_order"), F.col("at"))),
                            F.max(F.when(~F.col("is_order"), F.col("at")))).first())
    reached = None if None in newest else min(newest) - behind
    return F.lit(reached and reached.isoformat(" ")).cast("timestamp_ntz")


def _unserved(rows: DataFrame, clock, wait: timedelta) -> DataFrame:
    """Orders whose waiting time ended before ``clock`` without a line having come in time."""
    lines = rows.where(~F.col("is_order")).select(
        F.col("shop_order_id").alias("line_of"), F.col("at").alias("arrived_at"))
    in_time = F.col("arrived_at").between(F.col("at"), F.col("at") + F.lit(wait))
    return rows.where(F.col("is_order") & (F.col("at") + F.lit(wait) < clock)) \
        .join(lines, (F.col("shop_order_id") == F.col("line_of")) & in_time, "left_anti") \
        .select("shop_order_id", "account_id")


def stream_orders_missing_lines(spark: SparkSession, root: str, out_dir: str | None = None,
                                orders: str | None = None, lines: str | None = None,
                                files_per_batch: int | None = None, wait_hours: int = 72,
                                disorder_hours: int = 30 * 24) -> DataFrame:
    """One row for each web shop order without a line in the ``wait_hours`` after it was placed.

    Orders still within that time are left out, by the earlier of the latest order and the latest
    line. A line that comes afterwards does not take the alert back; repeated lines and lines of
    unknown orders change nothing. ``orders`` and ``lines`` name the folders where files arrive.

    Rows may come up to ``disorder_hours`` after later ones of their stream. Alerts younger than
    that are judged anew with each batch and final after it. An order that comes later still is
    judged at once, by the lines that are then stored.
    """
    out_dir = out_dir or run_folder(spark, "stream_orders_missing_lines")
    stored, settled = os.path.join(out_dir, "waiting"), os.path.join(out_dir, "alerts")
    wait, disorder = timedelta(hours=wait_hours), timedelta(hours=disorder_hours)
    placed = read_stream(spark, orders or table_path(root, "shop_orders"), "shop_orders", files_per_batch) \
        .select("shop_order_id", "account_id", F.col("placed_at").alias("at"), F.lit(True).alias("is_order"))
    arrived = read_stream(spark, lines or table_path(root, "shop_lines"), "shop_lines", files_per_batch) \
        .select("shop_order_id", F.lit(None).cast("bigint").alias("account_id"),
                F.col("arrived_at").alias("at"), F.lit(False).alias("is_order"))
    written: list[str] = []

    def settle(batch: DataFrame, batch_id: int) -> None:
        rows = _latest(spark, stored, ROWS, before=batch_id).unionByName(batch).distinct().persist()
        clock = _clock(rows, disorder)
        _unserved(rows, clock, wait).write.mode("overwrite").parquet(f"{settled}/batch={batch_id}")
        # Lines older than every order still waiting go together with the orders just settled.
        kept = rows.where(clock.isNull() | (F.col("at") + F.lit(wait) >= clock))
        kept.write.mode("overwrite").parquet(f"{stored}/batch={batch_id}")
        rows.unpersist()
        written.append(f"{stored}/batch={batch_id}")
        if len(written) > 2:  # a batch that runs again needs the one before it, no older ones
            fs, path = file_system(spark, written.pop(0))
            fs.delete(path, True)

    placed.unionByName(arrived).writeStream.foreachBatch(settle) \
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint")) \
        .trigger(availableNow=True).start().awaitTermination()

    waiting = _latest(spark, stored, ROWS)
    recent = _unserved(waiting, _clock(waiting), wait)
    fs, path = file_system(spark, settled)
    if not fs.exists(path):
        return recent
    return spark.read.schema(ALERTS).parquet(settled).select("shop_order_id", "account_id") \
        .unionByName(recent).distinct()


STREAM_ORDERS_MISSING_LINES_SQL = """
SELECT DISTINCT shop_order_id, account_id FROM shop_orders o
WHERE placed_at + INTERVAL 72 HOUR < least((SELECT max(placed_at) FROM shop_orders),
                                           (SELECT max(arrived_at) FROM shop_lines))
  AND NOT EXISTS (SELECT 1 FROM shop_lines l WHERE l.shop_order_id = o.shop_order_id
                  AND l.arrived_at BETWEEN o.placed_at AND o.placed_at + INTERVAL 72 HOUR)
"""
