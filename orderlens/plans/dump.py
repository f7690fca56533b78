"""Loading the text dump: typed customers, orders and order lines from its insert
statements, and a report of the insert lines that cannot be loaded.

Comment, setting and constraint lines are ignored. A line that is cut short or holds
the wrong number of values is reported with its line number and never loaded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.common import typed
from orderlens.session import run_folder
from orderlens.sources.dump import insert_lines, parsed_table
from orderlens.sources.tables import read_table, table_path


def _inserts(spark: SparkSession, root: str) -> DataFrame:
    return insert_lines(read_table(spark, root, "dump_lines"))


def dump_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Insert lines that are cut short (``truncated``) or hold the wrong number of
    values for their table (``value_count``)."""
    bad = _inserts(spark, root).where(F.col("reason").isNotNull())
    return typed(bad, [("line_no", "bigint"), ("table_name", "string"),
                       ("reason", "string")]).orderBy("line_no")


def dump_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders from the well-formed order insert lines."""
    orders = parsed_table(_inserts(spark, root), "orders")
    return orders.select("line_no", "order_id", "customer_id", "employee_id", "order_date",
                         "required_date", "shipped_date", "ship_via", "freight",
                         "ship_name", "ship_city", "ship_country").orderBy("line_no")


def load_insert_dump(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write typed ``customers``, ``orders`` and ``order_details`` tables and a
    ``rejected`` report from the dump; return the order lines as written.

    The parsed lines are written once to a staging table and each output is split
    from it, so the dump is parsed a single time however many tables it yields.
    """
    out_dir = out_dir or run_folder(spark, "dump_tables")
    staged_path = os.path.join(out_dir, "_parsed")
    _inserts(spark, root).write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    for table in ("customers", "orders", "order_details"):
        parsed_table(staged, table).write.mode("errorifexists") \
            .parquet(table_path(out_dir, table))
    staged.where(F.col("reason").isNotNull()).select("line_no", "table_name", "reason") \
        .write.mode("errorifexists").parquet(table_path(out_dir, "rejected"))
    return spark.read.parquet(table_path(out_dir, "order_details"))


_TOKENS = r"""
WITH ins AS (
    SELECT line_no, line, regexp_extract(line, '^INSERT INTO (\S+)', 1) AS table_name,
           suffix(line, ');') AS complete
    FROM dump_lines WHERE starts_with(line, 'INSERT INTO ')
),
tok AS (
    SELECT *, CASE WHEN complete THEN regexp_extract_all(
                  regexp_extract(line, '^INSERT INTO (\S+) VALUES \((.*)\);$', 2),
                  '(''[^'']*(?:''''[^'']*)*''|[^,''\s][^,'']*)', 1) END AS tokens
    FROM ins
),
chk AS (
    SELECT *, CASE WHEN NOT complete THEN 'truncated'
                   WHEN len(tokens) <> CASE table_name WHEN 'customers' THEN 11
                        WHEN 'orders' THEN 14 WHEN 'order_details' THEN 5 END
                        OR table_name NOT IN ('customers', 'orders', 'order_details')
                   THEN 'value_count' END AS reason
    FROM tok
),
val AS (
    SELECT line_no, table_name, reason,
           list_transform(tokens, lambda t: CASE WHEN starts_with(t, '''')
               THEN replace(t[2:len(t) - 1], '''''', '''')
               WHEN trim(t) = 'NULL' THEN NULL ELSE trim(t) END) AS v
    FROM chk
)
"""

DUMP_REJECTED_LINES_SQL = _TOKENS + "SELECT line_no, table_name, reason FROM val " \
                                    "WHERE reason IS NOT NULL"

DUMP_ORDERS_SQL = _TOKENS + """
SELECT line_no, TRY_CAST(v[1] AS BIGINT) AS order_id, v[2] AS customer_id,
       TRY_CAST(v[3] AS BIGINT) AS employee_id, TRY_CAST(v[4] AS DATE) AS order_date,
       TRY_CAST(v[5] AS DATE) AS required_date, TRY_CAST(v[6] AS DATE) AS shipped_date,
       TRY_CAST(v[7] AS BIGINT) AS ship_via, TRY_CAST(v[8] AS DECIMAL(18,9)) AS freight,
       v[9] AS ship_name, v[11] AS ship_city, v[14] AS ship_country
FROM val WHERE table_name = 'orders' AND reason IS NULL
"""

LOAD_INSERT_DUMP_SQL = _TOKENS + """
SELECT line_no, TRY_CAST(v[1] AS BIGINT) AS order_id, TRY_CAST(v[2] AS BIGINT) AS product_id,
       TRY_CAST(v[3] AS DECIMAL(18,9)) AS unit_price, TRY_CAST(v[4] AS INTEGER) AS quantity,
       TRY_CAST(v[5] AS DECIMAL(18,9)) AS discount
FROM val WHERE table_name = 'order_details' AND reason IS NULL
"""
