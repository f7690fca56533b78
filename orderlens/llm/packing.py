"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are range-sorted by length and matched, longest first, with the smallest gap that
holds them. Documents of one length are interchangeable, and so are sequences with equal
gaps, so each round matches a whole length class with its successor gaps: the rank of a
document within its class decides which sequence it gets, the gaps shrink, and the next
round follows. The rounds run on counts per length, at most one per token of capacity; the
documents themselves are only ranked, which needs no single task to see a whole class.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.bpe import _byte_symbols, vocabulary_path
from orderlens.session import stage_table

BYTE_FILE = "byte_bpe_50k.json"
CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# How the vocabulary's training split texts: contractions, letters, digits, other, spaces.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def load_byte_encoder(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level vocabulary file of the tokenizers library, with the same ids."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {s: b for b, s in enumerate(_byte_symbols())}
    ranks = {bytes(map(byte.__getitem__, token)): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = 0,
                 with_ids: bool = False, id_col: str = "doc_id",
                 text_col: str = "text", kept_col: str | None = None) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where they exceed
    ``capacity``; then all pieces but the first are full. A null text counts as empty.
    ``with_ids`` adds the token ids of each piece, ``kept_col`` a text column of ``docs``."""
    schema = PIECE_SCHEMA + ", ids array<int>" * with_ids + (f", `{kept_col}` string" if kept_col else "")
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")] + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_byte_encoder(path)
        for batch in batches:
            rows, kept = [], []
            for doc, text, value in zip(batch["doc_id"], batch["text"], batch["kept"]):
                ids = np.array([*encoder.encode(text, allowed_special="all"), end_id], "<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                kept += [value] * (len(edges) - 1)
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    row = (doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                    rows.append((*row, ids[a:b].astype(np.int32)) if with_ids else row)
            pieces = pd.DataFrame(rows, columns=names)
            yield pieces.assign(**{kept_col: kept}) if kept_col else pieces

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        (F.col(kept_col) if kept_col else F.lit(None)).cast("string").alias("kept"))
    return texts.mapInPandas(cut, schema)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where each document goes, from the number of documents of each length.

    Returns rows (length, first rank, first sequence, documents per sequence, offset): the
    documents of ``length`` from ``first rank`` on fill the sequences from ``first sequence``
    on, so many in each, from ``offset`` on, up to the next row of that length.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, how many)
    gaps: list[int] = []                               # the gaps that have sequences, sorted
    plan, sequences = [], 0

    def put_back(gap: int, run: tuple[int, int]) -> None:
        if gap and run[1]:
            if gap not in open_runs:
                insort(gaps, gap)
            open_runs.setdefault(gap, []).append(run)

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap]
                    gaps.pop(at)
            else:
                gap, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            each = gap // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, first, each, capacity - gap))
                put_back(gap - each * length, (first, full))
                rank, left = rank + full * each, left - full * each
            if full < many:
                if left:  # the last documents of this length share one sequence
                    plan.append((length, rank, first + full, each, capacity - gap))
                    put_back(gap - left * length, (first + full, 1))
                    full, left = full + 1, 0
                put_back(gap, (first + full, many - full))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, apart: str | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read several times and should be a stored table. No piece is split, and the
    pieces of a sequence follow each other without gaps. Rows repeated in full are pieces of
    their own. No rows in, none out. Pieces that differ in the text column ``apart`` share no
    sequence; those without a value there are kept together.
    """
    spark = pieces.sparkSession
    salts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    group = F.coalesce(F.col(apart), F.lit("")) if apart else F.lit("")
    salted = pieces.withColumn("group", group) \
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    held = salted.groupBy("group", "length", "salt").agg(F.count("*").alias("held"))
    counts: dict[str, dict[int, int]] = {}
    for r in held.groupBy("group", "length").agg(F.sum("held").alias("n")).collect():
        counts.setdefault(r["group"], {})[r["length"]] = r["n"]
    if not all(1 <= length <= capacity for lengths in counts.values() for length in lengths):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    # A class is a length within a group. Each group numbers its sequences after those before it.
    number = {name: k for k, name in enumerate(sorted(counts))}
    rows, sequences = [], 0
    for name, k in number.items():
        rows += [(k * (capacity + 1) + length, rank, sequences + first, each, offset)
                 for length, rank, first, each, offset in best_fit_plan(counts[name], capacity)]
        sequences += sum(counts[name].values())
    plan = np.array(sorted(rows), np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 40 | plan[:, 1]

    before = held.withColumn("before", F.sum("held").over(
        Window.partitionBy("group", "length").orderBy("salt")) - F.col("held")).drop("held")
    own = Window.partitionBy("group", "length", "salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(own) - 1) \
        .join(before, ["group", "length", "salt"]) \
        .withColumn("rank", F.col("rank") + F.col("before")).drop("salt", "before")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            of_class = batch.pop("group").map(number).to_numpy(np.int64) * (capacity + 1) + length
            row = plan[np.searchsorted(keys, of_class << 40 | rank, side="right") - 1]
            nth = rank - row[:, 1]
            batch["sequence_id"] = row[:, 2] + nth // row[:, 3]
            batch["offset"] = row[:, 4] + nth % row[:, 3] * length
            yield batch

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("rank", "group").schema]
    return ranked.mapInPandas(place, ", ".join([*columns, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY,
                   apart: str | None = None, **columns: str) -> DataFrame:
    """Tokenizes and packs ``docs``: one row per piece with its place in a sequence. Documents that
    differ in the text column ``apart`` share no sequence, and the rows show its value."""
    pieces = stage_table(token_pieces(docs, path or vocabulary_path(BYTE_FILE), capacity,
                                      kept_col=apart, **columns))
    return pack(pieces, capacity, apart).select("doc_id", "piece", "start", "length", "ids_crc32",
                                                "sequence_id", "offset", *[apart] * bool(apart))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
