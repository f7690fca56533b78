"""Running analyses as a batch: every report written to its own folder, resumable; SQL
text over the model tables; and reading a source table from a relational database.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import categories, countries, customers, periods, products, staff
from orderlens.plans import logistics
from orderlens.session import run_folder
from orderlens.plans.loading import load_model_tables
from orderlens.sources.model import is_model_folder, load_model

# The standard reports, in the order they are run, and the year-over-year chart data.
ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "top_products_by_orders": products.top_products_by_orders,
    "top_products_by_quantity": products.top_products_by_quantity,
    "product_sales_by_discount": products.product_sales_by_discount,
    "orders_by_country": countries.orders_by_country,
    "product_quantity_by_country": countries.product_quantity_by_country,
    "top_product_per_country": countries.top_product_per_country,
    "sales_by_country": countries.sales_by_country,
    "top_employees_by_orders": staff.top_employees_by_orders,
    "order_lead_times": logistics.order_lead_times,
    "employee_scorecard": staff.employee_scorecard,
    "shipper_performance": logistics.shipper_performance,
    "top_shipper_per_country": logistics.top_shipper_per_country,
    "orders_by_category": categories.orders_by_category,
    "orders_by_category_year": categories.orders_by_category_year,
    "sales_by_category": categories.sales_by_category,
    "sales_by_category_year": categories.sales_by_category_year,
    "top_product_per_category": categories.top_product_per_category,
    "top_product_per_category_year": categories.top_product_per_category_year,
    "top_country_per_category": categories.top_country_per_category,
    "product_sales_by_year": periods.product_sales_by_year,
    "yoy_matched_months": periods.yoy_matched_months,
    "yoy_base_months": periods.yoy_base_months,
    "rfm_metrics": customers.rfm_metrics,
    "rfm_scores": customers.rfm_scores,
    "yoy_chart_series": periods.yoy_chart_series,
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a completely written folder to its final name in one rename."""
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if not fs.rename(src, dst):
        raise IOError(f"could not publish {staged} as {final}")


def _write_one(spark: SparkSession, root: str, out_dir: str, name: str,
               fn: Callable[[SparkSession, str], DataFrame]) -> tuple[str, int]:
    final = f"{out_dir.rstrip('/')}/{name}"
    if not _exists(spark, final):
        staged = f"{out_dir.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        fn(spark, root).write.mode("errorifexists").parquet(staged)
        _publish(spark, staged, final)
    return name, spark.read.parquet(final).count()


def run_analyses(spark: SparkSession, root: str, out_dir: str,
                 analyses: dict[str, Callable[[SparkSession, str], DataFrame]] | None = None,
                 parallel: int = 4) -> list[tuple[str, int]]:
    """Write each analysis to ``out_dir/<name>``; return (name, rows) per analysis, in
    the order the analyses are listed.

    A result is written under a staging name and renamed into place only once the
    write has committed, so a folder under its final name is always complete. On a
    rerun after a stop, analyses whose folder exists are not run again. The analyses
    are independent, so up to ``parallel`` of them run as concurrent Spark jobs: a
    small report leaves most of the cluster idle, and its neighbours fill it. The
    first failure cancels the analyses not yet started and is raised.
    """
    todo = list((analyses or ANALYSES).items())
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_write_one, spark, root, out_dir, name, fn)
                   for name, fn in todo]
        try:
            return [f.result() for f in futures]
        except BaseException:
            for f in futures:
                f.cancel()
            raise


def run_all_analyses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the standard reports and the chart data; one row per analysis with the number
    of rows written.

    The raw tables are first written once as model tables (trimmed, repeats removed)
    under ``out_dir/model``; every report then reads those, so the repeat removal is
    paid once for the whole batch instead of once per report, and each report's scans
    read only the columns it uses. A rerun reuses a complete model folder.
    """
    out_dir = out_dir or run_folder(spark, "analyses")
    model_dir = f"{out_dir.rstrip('/')}/model"
    if not is_model_folder(spark, model_dir):
        staged = f"{out_dir.rstrip('/')}/_staging/model-{uuid.uuid4().hex[:8]}"
        load_model_tables(spark, root, staged)
        _publish(spark, staged, model_dir)
    summary = run_analyses(spark, model_dir, out_dir)
    return spark.createDataFrame(summary, "analysis string, rows bigint")


DEFAULT_SQL = """
SELECT k.category_name, year(o.order_date) AS year, count(DISTINCT o.order_id) AS orders,
       sum(l.gross) AS gross_sales
FROM order_lines l
JOIN order_headers o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
JOIN categories k ON p.category_id = k.category_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY k.category_name, year(o.order_date)
"""


def register_model_views(spark: SparkSession, root: str) -> list[str]:
    """Register the model tables as temporary views under their own names.

    The views carry the model's rules (distinct rows, trimmed ids, exact ``price``,
    ``disc``, ``gross`` and ``net`` on order lines), so SQL text sees what the
    analyses see, and Spark plans the text with the same optimizer as any DataFrame.
    """
    m = load_model(spark, root)
    views = {"order_lines": m.order_lines, "order_headers": m.order_headers,
             "customers": m.customers, "products": m.products, "categories": m.categories,
             "suppliers": m.suppliers, "employees": m.employees, "shippers": m.shippers,
             "employee_territories": m.employee_territories, "territories": m.territories,
             "sales_regions": m.sales_regions}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql_text(spark: SparkSession, root: str, text: str = DEFAULT_SQL) -> DataFrame:
    """Run SQL text, given at run time, over the model tables registered as views."""
    register_model_views(spark, root)
    return spark.sql(text)


def read_database_table(spark: SparkSession, url: str, table: str, partition_column: str,
                        num_partitions: int, properties: dict | None = None,
                        bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` parallel slices of
    ``partition_column`` (a numeric, date or timestamp column).

    Without ``bounds``, the column's minimum and maximum are first asked of the database
    (one small pushed-down query). Each slice is one range query run by one task; the
    bounds only set slice widths, so rows outside them are still read. Credentials
    and the driver class come in ``properties``, never from the library.
    """
    props = dict(properties or {})
    if bounds is None:
        probe = f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi " \
                f"FROM {table}) bounds"
        row = spark.read.jdbc(url, probe, properties=props).first()
        bounds = (row["lo"], row["hi"])
    lo, hi = bounds
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo,
                           upperBound=hi, numPartitions=num_partitions, properties=props)
