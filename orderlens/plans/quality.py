"""Integrity reports over the stored tables: key violations, orphans, missing required
values, over-long text, column profiles, and the quarantine of bad order lines.

The source database declared its keys, NOT NULL columns and character limits, but the
Parquet tables enforce none of them. These jobs report where the stored rows break those
declarations without changing any table. They read stored rows as they are (exact
repeats included), so a repeated row counts every time it is stored.

Each report is a union of small per-table aggregations: every table is scanned once
per report, the aggregates combine map-side, and only one row per offending key value
(or one row per column) reaches the result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans.common import typed
from orderlens.session import run_folder
from orderlens.sources.schemas import (FOREIGN_KEYS, LENGTH_LIMITS, MODEL_TABLES,
                                       PADDED_COLUMNS, PRIMARY_KEYS, REQUIRED_COLUMNS,
                                       SCHEMAS)
from orderlens.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_text(df: DataFrame, col: str) -> Column:
    """A key value as text: numbers in decimal, strings without trailing blanks."""
    if isinstance(df.schema[col].dataType, T.StringType):
        return F.rtrim(F.col(col))
    return F.col(col).cast("string")


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one stored row, or containing a NULL.

    ``key_value`` joins the key's parts with ``|`` (NULL written as empty); ``rows``
    counts the stored rows holding it.
    """
    frames = []
    for table in MODEL_TABLES:
        keys = PRIMARY_KEYS[table]
        df = read_table(spark, root, table)
        parts = [_key_text(df, k).alias(k) for k in keys]
        grouped = df.select(*parts).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        bad = grouped.where((F.col("rows") > 1) | any_null)
        frames.append(bad.select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
            .alias("key_value"),
            "rows"))
    out = typed(_union(frames), [("table_name", "string"), ("key_value", "string"),
                                 ("rows", "bigint")])
    return out.orderBy("table_name", "key_value")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL child key values that match no parent key, with their stored row counts.

    Child values are counted first (one row per distinct value, combined map-side), so
    the anti-join against the parent's distinct keys moves one row per value, however
    many child rows share it. Customer ids are compared without trailing blanks; other
    strings exactly.
    """
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        cdf = read_table(spark, root, child)
        pdf = read_table(spark, root, parent)
        trim = col in PADDED_COLUMNS.get(child, [])
        cval = F.rtrim(F.col(col)) if trim else F.col(col)
        pval = F.rtrim(F.col(pcol)) if pcol in PADDED_COLUMNS.get(parent, []) else F.col(pcol)
        counts = cdf.where(F.col(col).isNotNull()).select(cval.alias("v")) \
            .groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
        keys = pdf.select(pval.alias("v")).where(F.col("v").isNotNull()).distinct()
        orphans = counts.join(keys, "v", "left_anti")
        text = F.rtrim(F.col("v")) if isinstance(cdf.schema[col].dataType, T.StringType) \
            else F.col("v").cast("string")
        frames.append(orphans.select(F.lit(f"{child}.{col}").alias("relation"),
                                     text.alias("key_value"), "rows"))
    out = typed(_union(frames), [("relation", "string"), ("key_value", "string"),
                                 ("rows", "bigint")])
    return out.orderBy("relation", "key_value")


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column declared NOT NULL, zero counts included.

    One aggregation per table counts all its required columns in a single scan.
    """
    frames = []
    for table in MODEL_TABLES:
        cols = REQUIRED_COLUMNS[table]
        df = read_table(spark, root, table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for c in cols])))
        frames.append(stacked.select(F.lit(table).alias("table_name"), "column_name",
                                     "null_rows"))
    out = typed(_union(frames), [("table_name", "string"), ("column_name", "string"),
                                 ("null_rows", "bigint")])
    return out.orderBy("table_name", "column_name")


def check_value_limits(spark: SparkSession, root: str) -> DataFrame:
    """Stored values longer than their column's declared character limit.

    Length is in characters (code points), blanks counted; NULLs never count.
    """
    frames = []
    for table, limits in LENGTH_LIMITS.items():
        df = read_table(spark, root, table)
        counts = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits.items()])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_length"),
                     F.col(c).alias("over_limit_rows"))
            for c, n in limits.items()])))
        frames.append(stacked.select(F.lit(table).alias("table_name"), "column_name",
                                     "max_length", "over_limit_rows"))
    out = typed(_union(frames), [("table_name", "string"), ("column_name", "string"),
                                 ("max_length", "int"), ("over_limit_rows", "bigint")])
    return out.orderBy("table_name", "column_name")


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-NULL values and exact distinct non-NULL values of every column.

    Each column is counted per value on its own: its scan reads nothing else, repeats are
    combined inside each task, and only distinct values are shuffled.
    """
    frames = []
    for table in MODEL_TABLES:
        rows = read_table(spark, root, table)
        for column in rows.columns:
            values = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            frames.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
                .alias("non_null"),
                F.count("value").alias("distinct_values"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "rows", "non_null", "distinct_values"))
    out = typed(_union(frames), [("table_name", "string"), ("column_name", "string"),
                                 ("rows", "bigint"), ("non_null", "bigint"),
                                 ("distinct_values", "bigint")])
    return out.orderBy("table_name", "column_name")


LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]


def classify_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored order line with the first reason it cannot be used, or NULL.

    Reasons, first that applies: ``duplicate_row`` for each extra copy of an exactly
    repeated row; ``duplicate_key`` for every remaining row sharing its
    (order_id, product_id) with a different row; ``orphan_order``; ``orphan_product``;
    ``bad_quantity`` (below 1).

    Stored rows are first grouped by all five columns (copies collapse inside each task
    before the shuffle), one row per distinct line with its copy count. Rows per key
    come from a grouped count joined back, so a key with very many distinct rows is
    split by adaptive skew handling rather than held by one window task. Order and
    product checks are left joins against distinct id lists.
    """
    lines = read_table(spark, root, "order_lines")
    copies = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("_key_rows"))
    distinct = copies.join(per_key, ["order_id", "product_id"])
    orders = read_table(spark, root, "order_headers").select("order_id").distinct() \
        .withColumn("_has_order", F.lit(True))
    products = read_table(spark, root, "products").select("product_id").distinct() \
        .withColumn("_has_product", F.lit(True))
    flagged = distinct.join(orders, "order_id", "left").join(products, "product_id", "left")
    first_reason = F.when(F.col("_key_rows") > 1, "duplicate_key") \
        .when(F.col("_has_order").isNull(), "orphan_order") \
        .when(F.col("_has_product").isNull(), "orphan_product") \
        .when(F.col("quantity") < 1, "bad_quantity")
    # One survivor per distinct line carries the line's own reason; the extra copies of
    # a repeated line are produced from its copy count, never collected per group.
    survivors = flagged.select(*LINE_COLUMNS, first_reason.alias("reason"))
    return survivors.unionByName(_extra_copies(flagged))


def _extra_copies(flagged: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """``_copies - 1`` rows of every repeated line, reason ``duplicate_row``.

    The extra copies are cut into chunks of at most ``chunk`` rows; the chunks are
    spread over tasks by hash before each is expanded, so a line stored a huge number
    of times is written by many tasks in parallel.
    """
    extra = F.col("_copies") - 1
    chunks = flagged.where(F.col("_copies") > 1).select(
        *LINE_COLUMNS, extra.alias("_extra"),
        F.explode(F.sequence(F.lit(0), ((extra - 1) / chunk).cast("long"))).alias("_chunk"))
    spread = chunks.repartition("_chunk", "order_id", "product_id")
    size = F.least(F.lit(chunk).cast("long"), F.col("_extra") - F.col("_chunk") * chunk)
    return spread.select(*LINE_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), size))
                         .alias("_n")).select(*LINE_COLUMNS,
                                              F.lit("duplicate_row").alias("reason"))


def quarantine_order_lines(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    """Quarantined order lines (the five stored columns and a reason).

    The classification is written once to ``out_dir/classified``, in a new folder of
    this run if none is given, and split from there into ``out_dir/clean`` (the five columns) and
    ``out_dir/quarantined`` (with ``reason``); the returned frame reads the written
    quarantine. Clean plus quarantined rows always equal the stored rows.
    """
    out_dir = out_dir or run_folder(spark, "quarantine")
    staged = os.path.join(out_dir, "classified")
    classify_order_lines(spark, root).write.mode("errorifexists").parquet(staged)
    classified = spark.read.parquet(staged)
    classified.where(F.col("reason").isNull()).select(*LINE_COLUMNS) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "clean"))
    classified.where(F.col("reason").isNotNull()) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantined"))
    out = spark.read.parquet(os.path.join(out_dir, "quarantined"))
    return typed(out, [("order_id", "bigint"), ("product_id", "bigint"),
                       ("unit_price", "float"), ("quantity", "smallint"),
                       ("discount", "float"), ("reason", "string")])


# Reference SQL ------------------------------------------------------------------------

def _sql_key_text(table: str, col: str) -> str:
    dtype = SCHEMAS[table][col].dataType
    if isinstance(dtype, T.StringType):
        return f"rtrim({col}, ' ')"
    return f"CAST({col} AS VARCHAR)"


def _primary_keys_sql() -> str:
    parts = []
    for table in MODEL_TABLES:
        keys = PRIMARY_KEYS[table]
        texts = [_sql_key_text(table, k) for k in keys]
        sel = ", ".join(f"{t} AS k{i}" for i, t in enumerate(texts))
        joined = " || '|' || ".join(f"coalesce(k{i}, '')" for i in range(len(keys)))
        nulls = " OR ".join(f"k{i} IS NULL" for i in range(len(keys)))
        group = ", ".join(f"k{i}" for i in range(len(keys)))
        parts.append(f"SELECT '{table}' AS table_name, {joined} AS key_value, count(*) AS rows "
                     f"FROM (SELECT {sel} FROM {table}) GROUP BY {group} "
                     f"HAVING count(*) > 1 OR {nulls}")
    return "\nUNION ALL\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        cv = f"rtrim({col}, ' ')" if col in PADDED_COLUMNS.get(child, []) else col
        pv = f"rtrim({pcol}, ' ')" if pcol in PADDED_COLUMNS.get(parent, []) else pcol
        text = "rtrim(v, ' ')" if isinstance(SCHEMAS[child][col].dataType, T.StringType) \
            else "CAST(v AS VARCHAR)"
        parts.append(
            f"SELECT '{child}.{col}' AS relation, {text} AS key_value, count(*) AS rows "
            f"FROM (SELECT {cv} AS v FROM {child} WHERE {col} IS NOT NULL) c "
            f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {pv} = c.v) GROUP BY v")
    return "\nUNION ALL\n".join(parts)


def _required_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
        f"AS null_rows FROM {t}"
        for t in MODEL_TABLES for c in REQUIRED_COLUMNS[t])


def _limits_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS over_limit_rows FROM {t}"
        for t, limits in LENGTH_LIMITS.items() for c, n in limits.items())


def _profiles_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
        f"count({f.name}) AS non_null, count(DISTINCT {f.name}) AS distinct_values FROM {t}"
        for t in MODEL_TABLES for f in SCHEMAS[t].fields)


CHECK_PRIMARY_KEYS_SQL = _primary_keys_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
CHECK_REQUIRED_COLUMNS_SQL = _required_sql()
CHECK_VALUE_LIMITS_SQL = _limits_sql()
TABLE_PROFILES_SQL = _profiles_sql()

QUARANTINE_ORDER_LINES_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id, unit_price, quantity,
                                              discount) AS copy
    FROM order_lines
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS key_rows
    FROM numbered WHERE copy = 1
),
reasons AS (
    SELECT order_id, product_id, unit_price, quantity, discount, 'duplicate_row' AS reason
    FROM numbered WHERE copy > 1
    UNION ALL
    SELECT order_id, product_id, unit_price, quantity, discount,
           CASE WHEN key_rows > 1 THEN 'duplicate_key'
                WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = k.order_id)
                     THEN 'orphan_order'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = k.product_id)
                     THEN 'orphan_product'
                WHEN quantity < 1 THEN 'bad_quantity' END AS reason
    FROM kept k
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""
