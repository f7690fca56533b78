"""Stored sales totals that are brought up to date from changes instead of counted again.

The store keeps, per version, two tables:

* ``totals``: lines and gross sales per product;
* ``changed``: for every order line that a change has touched, the number of the last change
  applied to it and what the line now adds to the totals.

A refresh takes the latest change to each line, skips those it has applied already, takes away
what their lines added so far and adds what they add now. Lines without a change are neither
summed nor moved: the stored order lines are only searched for the rows of changed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.common import typed
from orderlens.session import run_folder, stage_table
from orderlens.sources.model import load_model, money
from orderlens.sources.tables import read_table
from orderlens.sources.versions import complete_version, latest_version, new_version

LINE = ["order_id", "product_id"]
TOTALS = "product_id bigint, lines bigint, gross decimal(28,2)"
CHANGED = "order_id bigint, product_id bigint, change_no bigint, lines bigint, gross decimal(28,2)"


def _gross() -> Column:
    """What a row adds to gross sales; nothing if its price or quantity is NULL."""
    gross = (money("unit_price") * F.col("quantity").cast("int")).cast("decimal(18,2)")
    return F.coalesce(gross, F.lit(0).cast("decimal(18,2)"))


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("lines").alias("lines"),
                                   F.sum("gross").cast("decimal(28,2)").alias("gross"))


def _stored_rows(lines: DataFrame) -> DataFrame:
    """Distinct order lines as (order_id, product_id, lines, gross), one row each."""
    return lines.select(*LINE, F.lit(1).cast("bigint").alias("lines"), _gross().alias("gross"))


def _write_version(spark: SparkSession, store: str, number: int, totals: DataFrame,
                   changed: DataFrame) -> str:
    folder = new_version(store, number)
    totals.write.parquet(f"{folder}/totals")
    changed.write.parquet(f"{folder}/changed")
    complete_version(spark, folder)
    return folder


def start_totals(spark: SparkSession, root: str, store: str) -> str:
    """Count the stored order lines once and keep their totals as the first version."""
    lines = read_table(spark, root, "order_lines").distinct()
    return _write_version(spark, store, 0, _summed(_stored_rows(lines), "product_id"),
                          spark.createDataFrame([], CHANGED))


def apply_changes(spark: SparkSession, root: str, store: str, changes: DataFrame) -> str:
    """Write the next version of the totals with ``changes`` applied; returns its folder.

    ``changes`` has the columns of ``order_line_changes``. Batches may overlap, repeat or come
    late: of all changes to a line, the one with the highest number decides, in whichever batch
    it came. A batch that brings nothing new writes no version.
    """
    number, folder = latest_version(spark, store)
    before = spark.read.schema(CHANGED).parquet(f"{folder}/changed")
    latest = changes.groupBy(*LINE).agg(
        F.max("change_no").alias("change_no"),
        F.max_by(F.struct("removed", "unit_price", "quantity"), "change_no").alias("now"))
    state = before.select(*LINE, F.col("change_no").alias("applied_no"), F.col("lines").alias("old_lines"),
                          F.col("gross").alias("old_gross"))
    # Read three times below, and compared with what the store held when the batch began.
    news = stage_table(latest.join(state, LINE, "left")
                       .where("applied_no is null or change_no > applied_no")
                       .select(*LINE, "change_no", "applied_no", "old_lines", "old_gross", "now.*"))
    if news.isEmpty():
        return folder
    kept = ~F.col("removed")
    now = news.select(*LINE, "change_no", kept.cast("bigint").alias("lines"),
                      F.when(kept, _gross()).otherwise(0).cast("decimal(28,2)").alias("gross"))
    first_touched = news.where("applied_no is null").select(*LINE)
    stored = _stored_rows(read_table(spark, root, "order_lines").join(first_touched, LINE, "left_semi").distinct())
    again = news.where("applied_no is not null") \
        .select("product_id", F.col("old_lines").alias("lines"), F.col("old_gross").alias("gross"))
    taken_away = stored.drop("order_id").unionByName(again) \
        .select("product_id", (-F.col("lines")).alias("lines"), (-F.col("gross")).alias("gross"))
    totals = spark.read.schema(TOTALS).parquet(f"{folder}/totals")
    moved = totals.unionByName(_summed(taken_away.unionByName(now.select("product_id", "lines", "gross")),
                                       "product_id"))
    changed = before.join(news.select(*LINE), LINE, "left_anti").unionByName(now)
    return _write_version(spark, store, number + 1, _summed(moved, "product_id"), changed)


def category_totals(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Lines and gross sales per category from the newest stored totals.

    Totals are kept per product, so a product that has moved to another category takes its sales
    along without any line being read.
    """
    _, folder = latest_version(spark, store)
    m = load_model(spark, root)
    per_product = spark.read.schema(TOTALS).parquet(f"{folder}/totals")
    placed = per_product.join(m.products.select("product_id", "category_id"), "product_id")
    out = _summed(placed, "category_id").where("lines > 0") \
        .join(m.categories.select("category_id", "category_name"), "category_id")
    return typed(out.withColumnRenamed("gross", "gross_sales"), [
        ("category_id", "bigint"), ("category_name", "string"), ("lines", "bigint"),
        ("gross_sales", "decimal(18,2)")])


def refresh_category_sales(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the category totals kept in ``store`` up to date with ``order_line_changes``.

    A store without totals yet is first filled from the stored order lines. Running again with
    the same changes alters nothing.
    """
    store = store or run_folder(spark, "category_sales")
    if latest_version(spark, store) is None:
        start_totals(spark, root, store)
    apply_changes(spark, root, store, read_table(spark, root, "order_line_changes"))
    return category_totals(spark, root, store)


REFRESH_CATEGORY_SALES_SQL = """
WITH latest AS (SELECT * FROM order_line_changes QUALIFY
                row_number() OVER (PARTITION BY order_id, product_id ORDER BY change_no DESC) = 1),
now AS (
    SELECT order_id, product_id, unit_price, quantity
    FROM (SELECT DISTINCT * FROM order_lines) l WHERE NOT EXISTS (
        SELECT 1 FROM latest c WHERE c.order_id = l.order_id AND c.product_id = l.product_id)
    UNION ALL SELECT order_id, product_id, unit_price, quantity FROM latest WHERE NOT removed)
SELECT k.category_id, k.category_name, count(*) AS lines, CAST(sum(coalesce(
           round(CAST(n.unit_price AS DECIMAL(30,12)), 2) * n.quantity, 0)) AS DECIMAL(18,2)) AS gross_sales
FROM now n JOIN products p ON n.product_id = p.product_id
JOIN categories k ON p.category_id = k.category_id GROUP BY k.category_id, k.category_name
"""
