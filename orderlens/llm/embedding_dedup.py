"""Near duplicates among embedding vectors, by passes over sorted random projections.

Each pass gives every vector a string of bits, one for the side of each of several random
planes it lies on, and sorts the vectors by it. Vectors at a small angle mostly agree on the
leading bits and so come to lie close together. The sorted vectors are cut into blocks, and each
block is compared in full with itself and the next one; where more vectors than that agree on
all leading bits, the window reaches as far as they do. A pair that one pass separates meets in
another, and the links of all passes are united. Identical vectors are compared as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.graph import connected_components
from orderlens.operators.ranking import exact_positions
from orderlens.session import stage_table

THRESHOLD = 0.95
WINDOW = 512      # vectors in a block, and about as many agree on all leading bits by chance
FINER = 8         # further bits, which only bring the more similar vectors closer together
MISSED = 1e-3     # chance that no pass brings a pair right at the threshold together


def plan_passes(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Leading bits for each pass, so that about ``WINDOW`` vectors agree on them, and the
    passes needed to miss no more than ``MISSED`` of the pairs at the threshold."""
    bits = max(1, math.ceil(math.log2(max(vectors, 1) / WINDOW))) if vectors > WINDOW else 1
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def _units(raw: pd.Series, dtype: str) -> np.ndarray:
    """Vectors of one length, given as bytes, scaled to length 1 in double precision."""
    vectors = np.frombuffer(b"".join(raw), dtype).reshape(len(raw), -1).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_direction(vectors: DataFrame, dtype: str) -> DataFrame:
    """(vec_id, dim, raw): the vectors that have a direction, as bytes."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, v in zip(batch["vec_id"], batch["vector"]):
                v = np.array([np.nan if x is None else x for x in v], dtype)
                if np.isfinite(v).all() and v.any():
                    rows.append((i, len(v), v.tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "dim", "raw"])

    return vectors.mapInPandas(pack, "vec_id long, dim int, raw binary")


def _sorted_blocks(classes: DataFrame, dtype: str, count: int, bits: int, passes: int) -> DataFrame:
    """(class, turn, block, run): each vector's block in every pass. Vectors with the same ``run``
    have the same length and leading bits."""
    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        depth = bits + FINER
        for batch in batches:
            for dim, same in batch.groupby("dim"):
                planes = np.random.default_rng(dim).normal(size=(passes * depth, dim))
                sides = (_units(same["raw"], dtype) @ planes.T > 0).reshape(-1, passes, depth)
                code = sides @ (1 << np.arange(depth)[::-1]) | dim % 65_536 << 46
                yield pd.DataFrame({"class": np.repeat(same["class"].to_numpy(), passes),
                                    "turn": np.tile(np.arange(passes), len(same)), "code": code.ravel()})

    coded = stage_table(classes.select("class", "dim", "raw").mapInPandas(
        codes, "class long, turn int, code long"))
    placed = exact_positions(coded, [("turn", False), ("code", False), ("class", False)], "place")
    # Every pass holds each vector once, so places count through the passes evenly.
    return stage_table(placed.select("class", "turn", F.shiftright("code", FINER).alias("run"), F.floor(
        F.pmod(F.col("place") - 1, F.lit(max(count, 1))) / WINDOW).alias("block")))


def _windows(places: DataFrame) -> DataFrame:
    """(turn, block, low, high): the first and last block that each block is compared with."""
    runs = places.groupBy("turn", "run").agg(F.min("block").alias("begin"), F.max("block").alias("end"))
    return places.groupBy("turn", "block").agg(F.min("run").alias("first"), F.max("run").alias("last")) \
        .join(runs.select("turn", F.col("run").alias("first"), "begin"), ["turn", "first"]) \
        .join(runs.select("turn", F.col("run").alias("last"), "end"), ["turn", "last"]) \
        .select("turn", "block", F.least("begin", F.col("block") - 1).alias("low"),
                F.greatest("end", F.col("block") + 1).alias("high"))


def _compare(threshold: float, dtype: str):
    """Links of the vectors in block ``low`` with those in block ``high`` and, if that is the next
    one, with each other: for each vector their number and the smallest id they reach. Pairs
    that an earlier pass compared are left to it."""
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        turn, low, high = (int(tile[c].iloc[0]) for c in ("turn", "low", "high"))
        block, reach = np.stack(tile["blocks"].to_numpy()), np.stack(tile["reaches"].to_numpy())
        ids, copies, own = tile["vec_id"].to_numpy(), tile["copies"].to_numpy(), block[:, turn] == low
        pairs = [np.empty((2, 0), int)]
        for dim in np.unique(tile["dim"]):
            here = np.flatnonzero(tile["dim"] == dim)
            unit, mine = _units(tile["raw"].iloc[here], dtype), own[here]
            a, b = np.nonzero(unit[mine] @ unit.T >= threshold)
            pairs.append(np.stack([here[mine][a], here[b]]))
        a, b = np.concatenate(pairs, axis=1)
        new = (~own[b] | (a < b) & (high == low + 1)) & (ids[a] != ids[b])
        a, b = a[new], b[new]
        for t in range(turn):
            first = block[a, t] <= block[b, t]
            new = np.where(first, block[b, t] > reach[a, t], block[a, t] > reach[b, t])
            a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = ids.copy()
        while True:
            least = np.minimum(root[a], root[b])
            after = root.copy()
            np.minimum.at(after, a, least)
            np.minimum.at(after, b, least)
            if (after == root).all():
                break
            root = after
        has = links > 0
        return pd.DataFrame({"class": tile["class"].to_numpy()[has], "links": links[has].astype(int),
                             "vec_id": ids[has], "root": root[has]})

    return compare


def near_duplicate_groups(vectors: DataFrame, threshold: float = THRESHOLD,
                          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector id.

    Vectors that are null, empty, zero or not finite throughout have no links. Vectors of
    different length are never linked. Rows repeated in full count once; an id that stands for
    several vectors has the links of all of them. Rows without an id are passed over. No rows in,
    none out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).alias("vector")).where("vec_id is not null")
    dtype = "<f4" if rows.schema["vector"].dataType.elementType.typeName() == "float" else "<f8"
    members = stage_table(_with_direction(rows.where("vector is not null"), dtype).distinct())
    classes = stage_table(members.groupBy("dim", "raw").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("class", F.monotonically_increasing_id()))
    count = classes.count()
    places = _sorted_blocks(classes, dtype, count, *plan_passes(count, threshold))
    spans = places.join(_windows(places), ["turn", "block"]).groupBy("class").agg(
        F.sort_array(F.collect_list(F.struct("turn", "block", "low", "high"))).alias("spans"))

    # A vector meets the blocks after its own as one of the lower block, those before as a guest.
    spread = classes.join(spans, "class").select(
        "class", F.col("first_id").alias("vec_id"), "copies", "dim", "raw",
        F.col("spans.block").alias("blocks"), F.col("spans.high").alias("reaches"), F.explode("spans").alias("at"))
    tiles = spread.withColumn("other", F.explode(F.sequence("at.low", "at.high"))) \
        .where("other >= 0 and other <> at.block").select(
            "*", "at.turn", F.least("other", "at.block").alias("low"), F.greatest("other", "at.block").alias("high"))
    found = stage_table(tiles.drop("at", "other").groupBy("turn", "low", "high").applyInPandas(
        _compare(threshold, dtype), "class long, links long, vec_id long, root long"))

    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    classed = stage_table(members.join(classes, ["dim", "raw"]).join(links, "class", "left").select(
        "vec_id", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    each = classed.groupBy("vec_id").agg(F.sum("links").alias("n_links"), F.min("first_id").alias("first_id"),
                                         F.count("*").alias("vectors"))
    several = classed.join(each.where("vectors > 1").select("vec_id"), "vec_id", "left_semi")
    parts = connected_components(found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))
                                 .unionByName(several.select(F.col("vec_id").alias("src"),
                                                             F.col("first_id").alias("dst"))))
    return rows.select("vec_id").distinct().join(each, "vec_id", "left") \
        .join(parts.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "first_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among all ``embeddings``."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
