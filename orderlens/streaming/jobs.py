"""Streaming versions of the running sales and shipping figures, and a deduplicating
sink for order lines.

Each job reads a table's files as a file stream with the declared schema and keeps its
state (the rows already seen, running sums) in the checkpoint folder, so a stopped job
restarted on the same checkpoint resumes where the last committed batch ended: no row
is lost and none is counted twice. Rows are deduplicated in state without a
watermark, because a repeat may arrive at any distance from its first copy; the
state grows with the distinct rows, which the RocksDB state store (set by
``orderlens.session``) keeps on local disk rather than in executor memory.

Aggregated results are small (one row per category, day or carrier). Each batch
publishes the complete result under its batch id; replaying a batch after a failure
rewrites the same folder, and readers take the highest committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.common import typed
from orderlens.plans.logistics import SHIPPER_PERFORMANCE_SQL, _mean_cols
from orderlens.session import run_folder
from orderlens.sources.model import load_model, money, with_line_amounts
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import read_stream, table_path

LINE_COLUMNS = SCHEMAS["order_lines"].fieldNames()
HEADER_COLUMNS = SCHEMAS["order_headers"].fieldNames()


def _snapshot_sink(folder: str):
    """A foreachBatch writer publishing each batch's complete result under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
    return write


def _latest(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """The complete result published by the highest batch id in ``folder`` (below ``before``, if
    given) whose write has finished.

    Batch folders are listed from the file system, so only the latest one is read,
    however many batches the stream has run.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        # No batch has run yet: no input has arrived, so the result has no rows.
        return spark.createDataFrame([], schema)
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
           if st.isDirectory() and st.getPath().getName().startswith("batch=")
           and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(folder, f"batch={max(ids)}"))


def _run_complete(df: DataFrame, out_dir: str) -> str:
    results = os.path.join(out_dir, "results")
    query = df.writeStream.outputMode("complete") \
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint")) \
        .foreachBatch(_snapshot_sink(results)).trigger(availableNow=True).start()
    query.awaitTermination()
    return results


def stream_category_sales(spark: SparkSession, root: str, out_dir: str | None = None,
                          source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running distinct line count and gross sales per category over streamed lines.

    Repeats are dropped in state before the catalogue join; the product and category
    tables are static and joined to every batch.
    """
    out_dir = out_dir or run_folder(spark, "stream_category_sales")
    m = load_model(spark, root)
    lines = read_stream(spark, source or table_path(root, "order_lines"), "order_lines",
                        files_per_batch).dropDuplicates(LINE_COLUMNS)
    joined = with_line_amounts(lines).join(m.products_with_category(), "product_id")
    agg = joined.groupBy("category_name").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("gross").alias("total_sales"))
    result = _latest(spark, _run_complete(agg, out_dir), agg.schema)
    return typed(result, [("category_name", "string"), ("lines", "bigint"),
                          ("total_sales", "decimal(18,2)")]).orderBy("category_name")


def stream_orders_per_day(spark: SparkSession, root: str, out_dir: str | None = None,
                          source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running distinct orders per order date; late rows update their date's count."""
    out_dir = out_dir or run_folder(spark, "stream_orders_per_day")
    headers = read_stream(spark, source or table_path(root, "order_headers"),
                          "order_headers", files_per_batch)
    pairs = headers.where(F.col("order_date").isNotNull()) \
        .select("order_id", "order_date").dropDuplicates(["order_id", "order_date"])
    agg = pairs.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    result = _latest(spark, _run_complete(agg, out_dir), agg.schema)
    return typed(result, [("order_date", "date"), ("orders", "bigint")]).orderBy("order_date")


def stream_shipper_performance(spark: SparkSession, root: str, out_dir: str | None = None,
                               source: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running mean shipping days, delay and freight per carrier over streamed headers.

    The state holds sums and counts; the rounded means are computed from them when the
    result is read, so they are exact however the rows were batched.
    """
    out_dir = out_dir or run_folder(spark, "stream_shipper_performance")
    m = load_model(spark, root)
    headers = read_stream(spark, source or table_path(root, "order_headers"),
                          "order_headers", files_per_batch)
    shipped = F.rtrim("customer_id")
    rows = headers.withColumn("customer_id", shipped).dropDuplicates(HEADER_COLUMNS) \
        .where(F.col("shipped_date").isNotNull()).select(
            "ship_via",
            F.datediff("shipped_date", "order_date").alias("days_to_ship"),
            F.datediff("required_date", "shipped_date").alias("delay_days"),
            money("freight").alias("freight"))
    carriers = m.shippers.select(F.col("shipper_id").alias("ship_via"), "company_name")
    agg = rows.join(carriers, "ship_via").groupBy("ship_via", "company_name").agg(
        F.sum("days_to_ship").alias("ds_sum"), F.count("days_to_ship").alias("ds_n"),
        F.sum("delay_days").alias("dd_sum"), F.count("delay_days").alias("dd_n"),
        F.sum("freight").alias("fr_sum"), F.count("freight").alias("fr_n"))
    result = _latest(spark, _run_complete(agg, out_dir), agg.schema)
    return result.select("ship_via", "company_name", *_mean_cols()).orderBy("ship_via")


def stream_dedup_order_lines(spark: SparkSession, root: str, out_dir: str | None = None,
                             source: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Write each distinct order line once to a Parquet sink as lines stream in.

    The file sink commits each batch in its log, and the deduplication state is
    committed with it, so after a restart only unseen rows of uncommitted batches are
    written.
    """
    out_dir = out_dir or run_folder(spark, "stream_dedup_order_lines")
    sink = os.path.join(out_dir, "order_lines")
    lines = read_stream(spark, source or table_path(root, "order_lines"), "order_lines",
                        files_per_batch).dropDuplicates(LINE_COLUMNS)
    query = lines.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint")) \
        .trigger(availableNow=True).start(sink)
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["order_lines"]).parquet(sink)


STREAM_CATEGORY_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
l AS (SELECT product_id, CAST(round(CAST(unit_price AS DECIMAL(30,12)), 2) * quantity
                              AS DECIMAL(18,2)) AS gross FROM d),
p AS (SELECT DISTINCT product_id, category_id FROM products),
k AS (SELECT DISTINCT category_id, category_name FROM categories)
SELECT k.category_name, count(*) AS lines, CAST(sum(l.gross) AS DECIMAL(18,2)) AS total_sales
FROM l JOIN p ON l.product_id = p.product_id JOIN k ON p.category_id = k.category_id
GROUP BY k.category_name
"""

STREAM_ORDERS_PER_DAY_SQL = """
SELECT order_date, count(DISTINCT order_id) AS orders FROM order_headers
WHERE order_date IS NOT NULL GROUP BY order_date
"""

STREAM_DEDUP_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

STREAM_SHIPPER_PERFORMANCE_SQL = SHIPPER_PERFORMANCE_SQL
