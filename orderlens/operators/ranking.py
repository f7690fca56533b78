"""Ordering operators: top-k, top-per-group with ties, exact positions and tiles over all rows,
and the row before each row of a group, none of which sends a large group to one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stage_table


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``; ties at the cut are broken by ``order`` itself.

    ``orderBy`` followed by ``limit`` plans as a single top-k operator: each task keeps
    its own best ``n`` rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(n)


def top_per_group(df: DataFrame, partition: list[str], measure: str,
                  rank_col: str = "_rank") -> DataFrame:
    """Every row tied for the largest ``measure`` within its ``partition`` group.

    A dense rank filtered on 1 plans as a window group limit: each task first keeps
    only its local leaders per group before the shuffle, so a group holding a large
    share of the rows never travels to one task whole.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w)) \
        .where(F.col(rank_col) == 1).drop(rank_col)


def tile_of_position(position: Column, total: int, tiles: int) -> Column:
    """Tile (1..tiles) of 1-based ``position`` among ``total`` rows, as SQL ``ntile``.

    With ``q, x = divmod(total, tiles)`` the first ``x`` tiles hold ``q + 1`` rows and
    the rest ``q`` rows.
    """
    q, x = divmod(total, tiles)
    big = x * (q + 1)
    first = F.floor((position - 1) / F.lit(q + 1)) + 1
    if q == 0:
        return first.cast("int")
    rest = F.floor((position - 1 - F.lit(big)) / F.lit(q)) + 1 + F.lit(x)
    return F.when(position <= F.lit(big), first).otherwise(rest).cast("int")


def _ordering(keys: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c, descending in keys]


def ordered_parts(df: DataFrame, keys: list[tuple[str, bool]],
                  rows_per_part: int = 1_000_000) -> DataFrame:
    """A stored copy of ``df``, cut into parts of about ``rows_per_part`` rows that follow each
    other in the order of ``keys``.

    ``keys`` lists (column, descending); NULL counts as smaller than any value. Adds ``_part``
    (0, 1, 2, ...) and ``_place``, the row's place within its part from 0. A key value that
    holds a large share of the rows is spread over several parts as long as later keys tell its
    rows apart. The copy keeps parts and places fixed when a task runs again. ``df`` is read
    three times: pass a stored table if it is costly to compute.
    """
    parts = max(1, math.ceil(df.count() / rows_per_part))
    order = _ordering(keys)
    # The id that Spark gives a row holds its partition above bit 33 and its place below.
    placed = df.repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .withColumn("_row", F.monotonically_increasing_id())
    return stage_table(placed).withColumns({
        "_part": F.shiftright("_row", 33).cast("int"),
        "_place": F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_row")


def exact_positions(df: DataFrame, keys: list[tuple[str, bool]], out: str,
                    running: dict[str, str] | None = None,
                    rows_per_part: int = 1_000_000) -> DataFrame:
    """Add column ``out``: each row's place (1, 2, 3, ...) among all rows ordered by ``keys``.

    ``keys`` are as in ``ordered_parts``; their combined value is unique (end them with a
    unique id). ``running`` maps new columns to numeric ones: each gets the total over all rows
    up to and including its own.

    An unpartitioned window would send every row to one task; instead each ordered part is
    numbered on its own, and a small table with one row per part adds what the parts before
    hold. The plan has the same size for any number of parts.
    """
    running = running or {}
    rows = ordered_parts(df, keys, rows_per_part)
    sums = rows.groupBy("_part").agg(F.count(F.lit(1)).alias(out),
                                     *[F.sum(c).alias(name) for name, c in running.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}")
                                    for c in (out, *running)])
    up_to_here = Window.partitionBy("_part").orderBy("_place") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = {name: F.coalesce(F.sum(c).over(up_to_here), F.lit(0)) for name, c in running.items()}
    placed = rows.withColumns({out: F.col("_place") + 1, **within}).join(before, "_part")
    return placed.withColumns({c: F.col(f"_before_{c}") + F.col(c) for c in (out, *running)}) \
        .drop("_part", "_place", *before.columns)


def exact_ntile(df: DataFrame, keys: list[tuple[str, bool]], tiles: int, out: str,
                rows_per_part: int = 1_000_000) -> DataFrame:
    """Add column ``out``: the SQL ``ntile(tiles)`` over all rows ordered by ``keys``, which
    are as in ``exact_positions``."""
    placed = exact_positions(df, keys, "_position", None, rows_per_part)
    return placed.withColumn(out, tile_of_position(F.col("_position"), df.count(), tiles)) \
        .drop("_position")


def previous_in_group(df: DataFrame, group: str, keys: list[tuple[str, bool]],
                      carried: dict[str, str], rows_per_part: int = 1_000_000) -> DataFrame:
    """Add to each row values of the row before it in its ``group``, ordered by ``keys``.

    ``carried`` maps new columns to those whose earlier value they take; they are NULL on the
    first row of a group. ``keys`` are as in ``ordered_parts`` and unique within a group, whose
    own value is not NULL.

    A window over the group alone would send all rows of a frequent value to one task. Here the
    rows are cut into ordered parts whatever their group, each part looks back on its own, and
    where a group runs over a cut, its last row is carried into the part that follows.
    """
    rows = ordered_parts(df, [(group, False), *keys], rows_per_part)
    values = F.struct(*[F.col(source).alias(name) for name, source in carried.items()])
    here = rows.withColumn("_values", values)
    # One row for each part and group; a group in several parts hands its last row on.
    last = here.groupBy(group, "_part").agg(F.max_by("_values", "_place").alias("_values"))
    onward = last.withColumn("_part", F.lead("_part").over(Window.partitionBy(group).orderBy("_part"))) \
        .where("_part is not null").withColumn("_place", F.lit(-1).cast("long"))
    back = Window.partitionBy(group, "_part").orderBy("_place")
    found = here.unionByName(onward, allowMissingColumns=True) \
        .withColumn("_before", F.lag("_values").over(back)).where("_place >= 0")
    return found.select(*df.columns, *[F.col(f"_before.{name}").alias(name) for name in carried])


__all__ = ["top_k", "top_per_group", "tile_of_position", "ordered_parts", "exact_positions",
           "exact_ntile", "previous_in_group"]
