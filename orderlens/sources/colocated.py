"""Order lines and order headers stored so that they join without a shuffle.

Both tables are cut into the same number of buckets by the hash of their order id. Spark then
reads bucket after bucket of both sides into the same task and joins them there. The catalogue
has to say that a folder is bucketed, so each session declares the tables it reads: an external
table over the stored files, which costs no scan. Dropping it leaves the files alone.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import input_bytes
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import file_system, read_table, table_path

KEY = "order_id"
# The two tables, and the column that their rows are sorted by within a bucket: filters on it
# skip parts of each file.
COLOCATED = {"order_lines": "order_id", "order_headers": "order_date"}
BUCKET_BYTES = 256 << 20


def bucket_count(spark: SparkSession, paths: list[str]) -> int:
    """Buckets for tables stored under ``paths``: as many as a shuffle of the session would have
    partitions, and enough that a bucket of the largest table holds ``BUCKET_BYTES`` at most."""
    largest = max(input_bytes(spark, p) for p in paths)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-largest // BUCKET_BYTES))


def _catalogue_name(spark: SparkSession, path: str, buckets: int) -> str:
    fs, hadoop = file_system(spark, path)
    full = f"{fs.makeQualified(hadoop).toString()} {buckets}"
    return f"orderlens_{hashlib.sha256(full.encode()).hexdigest()[:24]}"


def write_colocated(rows: DataFrame, out_dir: str, name: str, buckets: int) -> None:
    """Write ``rows`` as table ``name`` under ``out_dir``, one file for each bucket."""
    spark, path = rows.sparkSession, table_path(out_dir, name)
    table = _catalogue_name(spark, path, buckets)
    # The bucket of a row is where a shuffle by the same key sends it.
    rows.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(COLOCATED[name]) \
        .format("parquet").option("path", path).mode("errorifexists").saveAsTable(table)
    spark.sql(f"DROP TABLE {table}")
    fs, marker = file_system(spark, f"{path}/_buckets_{buckets}")
    fs.create(marker, False).close()


def _stored_buckets(spark: SparkSession, path: str) -> int | None:
    fs, hadoop = file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hadoop)]
    found = [re.fullmatch(r"_buckets_(\d+)", n) for n in names]
    return next((int(m[1]) for m in found if m), None)


def read_colocated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` with its buckets made known to Spark; a table stored without
    buckets is read as any other."""
    path = table_path(root, name)
    buckets = _stored_buckets(spark, path)
    if buckets is None:
        return read_table(spark, root, name)
    read_table(spark, root, name)  # fails if the stored columns are not the declared ones
    table = _catalogue_name(spark, path, buckets)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    location = file_system(spark, path)[1].toString().replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"CLUSTERED BY ({KEY}) SORTED BY ({COLOCATED[name]}) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    return spark.table(table)
