"""Helpers shared by the analysis plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` (name, Spark SQL type) in order, cast to their output types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def year_range(col: str, first_year: int, last_year: int):
    """``first_year <= year(col) <= last_year`` written as a date range.

    A comparison on ``year(col)`` reaches the Parquet scan as no filter; a date range is
    pushed down and skips row groups by their statistics.
    """
    return (F.col(col) >= F.lit(f"{first_year:04d}-01-01").cast("date")) & \
        (F.col(col) < F.lit(f"{last_year + 1:04d}-01-01").cast("date"))
