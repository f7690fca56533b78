"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.session import fit_shuffles, input_bytes
from orderlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root`` (one Parquet dataset per table)."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema; no inference.

    The stored schema (Parquet footers, no data scan) is checked first, so a missing
    or mistyped column fails here instead of turning into silent NULLs. The frame is
    then read with the declared schema, so column order and types are always the same.
    Shuffles of the session get as many partitions as a table of this size needs.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(root, name)
    key = (name, path, _modified(spark, path), declared.json())
    if key not in _CHECKED:
        check_schema(name, spark.read.parquet(path).schema, declared)
        _CHECKED.add(key)
    fit_shuffles(spark, input_bytes(spark, path))
    return spark.read.schema(declared).parquet(path)


# Tables whose stored schema has been checked, by path and modification time, so a
# batch of analyses reads each table's footers once rather than once per analysis.
_CHECKED: set[tuple] = set()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its calls take it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def _modified(spark: SparkSession, path: str) -> int:
    fs, hadoop = file_system(spark, path)
    return int(fs.getFileStatus(hadoop).getModificationTime())


def stream_source(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source lists a folder; a table stored as one file is given as a glob
    that matches exactly that file (its last character as a one-letter class).
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name``'s files under ``path`` as a stream with the declared schema.

    A batch takes all files that have arrived, or ``files_per_batch`` of them at most.
    """
    schema = SCHEMAS[name]
    # State may hold every distinct row: on local disk, not in the executors' heaps.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(path)).select(*schema.fieldNames())
