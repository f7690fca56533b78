"""Exact removal of repeated texts against a persistent digest index.

The index is a table bucketed and sorted by text digest. A batch of new documents is
reduced to its distinct digests, a sort-merge anti-join finds those the index lacks, and
only these are appended. The index side of that join is never shuffled: each of its buckets
meets the digests that belong there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import run_folder, stage_table
from orderlens.sources.tables import file_system


def create_digest_index(spark: SparkSession, name: str, location: str,
                        buckets: int | None = None) -> str:
    """Registers the digest index ``name`` at ``location``, new or written earlier.

    ``buckets`` fixes how many sorted runs each append writes; it defaults to the session's
    shuffle partitions and must stay the same for an index that already holds data.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name}
                  (text_sha256 STRING, keep_id BIGINT, batch STRING) USING parquet
                  CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS
                  LOCATION '{location}'""")
    return name


def deduplicate_batch(docs: DataFrame, index: str, id_col: str = "doc_id",
                      text_col: str = "text", batch: str | None = None) -> DataFrame:
    """Adds a batch to the index and returns one row per document with its fate.

    ``batch`` names the batch. A job that may be stopped and run again gives the same documents
    the same name each time: what the first attempt has put into the index is then the batch's
    own, and the answer is the same. Without a name, every call is a batch of its own.

    Of equal texts in the batch the largest id stays, unless an earlier batch already holds
    the text: then none does, and ``keep_id`` names the earlier document. A null text counts
    as empty. Rows repeated with the same id and text are one document, counted in
    ``group_size`` each time. Null ids stay only where all ids of a text are null.
    """
    spark = docs.sparkSession
    batch = batch or uuid.uuid4().hex
    rows = stage_table(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))
        .groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies")))
    groups = stage_table(rows.groupBy("text_sha256").agg(
        F.max("doc_id").alias("max_id"), F.sum("copies").alias("group_size")))

    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'")
                  .first()["data_type"])
    fresh = groups.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    fresh.select("text_sha256", F.col("max_id").alias("keep_id"), F.lit(batch).alias("batch")) \
        .repartition(buckets, "text_sha256").write.insertInto(index)

    decided = stage_table(groups.join(spark.table(index).hint("merge"), "text_sha256").select(
        "text_sha256", "keep_id", "group_size", (F.col("batch") == batch).alias("fresh")))
    # Both sides are plain tables here, so adaptive execution can split a text that holds
    # a large share of all documents.
    return rows.join(decided, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("fresh") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256", "copies")


def _once(docs: DataFrame, **columns: str) -> DataFrame:
    """``deduplicate_batch`` against an index made for this call alone. The index is removed once
    all is decided: the result rests on stored tables of its own."""
    spark = docs.sparkSession
    name, folder = f"text_digests_{uuid.uuid4().hex}", run_folder(spark, "text-digests")
    fate = deduplicate_batch(docs, create_digest_index(spark, name, folder), **columns)
    spark.sql(f"DROP TABLE {name}")
    fs, path = file_system(spark, folder)
    fs.delete(path, True)
    return fate


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents`` with the copy that stays, through a new index."""
    return _once(spark.read.parquet(f"{root}/documents.parquet"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    fate = _once(docs, id_col=id_col, text_col=text_col).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"),
        F.col("copies").alias("__copies"))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    kept = docs.join(fate, F.col(id_col).eqNullSafe(F.col("__id")) & (digest == F.col("__sha")))
    once = kept.where("__copies = 1").drop("__copies")
    more = kept.where("__copies > 1").drop("__copies").dropDuplicates(["__id", "__sha"])
    return once.unionByName(more).drop("__id", "__sha")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
