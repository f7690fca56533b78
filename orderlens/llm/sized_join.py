"""Joins of wide documents with short lists of ids, without shuffling the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

BROADCAST_VALUES = 2_000_000


def join_ids(docs: DataFrame, ids: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Joins ``docs`` with a stored table of narrow rows. The table goes to every task only if
    a count of its rows and of the values in their arrays shows at most ``BROADCAST_VALUES``;
    else both sides are shuffled."""
    arrays = [F.coalesce(F.size(f.name), F.lit(0)) for f in ids.schema
              if isinstance(f.dataType, ArrayType)]
    values = ids.agg(F.sum(sum(arrays, F.lit(1)))).first()[0] or 0
    return docs.join(F.broadcast(ids) if values <= BROADCAST_VALUES else ids, on, how)
