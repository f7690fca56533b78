"""Schema changes on DataFrames: add, set and rename columns, range checks, previews.

Spark silently ignores a rename of a column that does not exist and replaces a column
that does; these helpers fail instead, so a misspelt name cannot pass unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add ``name`` as a typed column of NULLs; fails if it exists."""
    if name in df.columns:
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def update_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set existing column ``name`` to ``value`` on every row, keeping its type."""
    if name not in df.columns:
        raise ValueError(f"no column {name}")
    return df.withColumn(name, value.cast(df.schema[name].dataType))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new``; fails if ``old`` is missing or ``new`` exists."""
    if old not in df.columns:
        raise ValueError(f"no column {old}")
    if new in df.columns:
        raise ValueError(f"column {new} already exists")
    return df.withColumnRenamed(old, new)


def out_of_range_counts(df: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """One row per column: how many non-NULL values fall outside ``[low, high]``.

    All columns are counted in one aggregation, so the table is read once.
    """
    counts = df.agg(*[F.count_if(~F.col(c).between(lo, hi)).alias(c)
                      for c, (lo, hi) in ranges.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(lo).cast("bigint").alias("low"),
                 F.lit(hi).cast("bigint").alias("high"), F.col(c).alias("out_of_range_rows"))
        for c, (lo, hi) in ranges.items()])))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a sorted frame (a top-n of its order, not a sample)."""
    return df.limit(n)


__all__ = ["add_column", "update_column", "rename_column", "out_of_range_counts", "preview"]
