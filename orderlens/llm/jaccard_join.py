"""Near duplicates: documents whose sets of word sequences are similar, found exactly.

Sets are ordered by token hash. Two sets with a similarity of at least ``threshold`` share
most of their tokens, so they share several among the first ones of each. The prefix that is
indexed grows with the size of a set, and so does the number of matches it must have before
the document is compared at all: long documents, which cost most to compare, need the most.
Texts that only share a passage drop out there, and what is left is verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.sized_join import join_ids
from orderlens.operators.graph import connected_components
from orderlens.session import stage_table

WORDS = 5
PERCENT = 80
SMALL_GROUP = 16
COMPARISON_ROWS = 4     # what comparing two sets costs, in rows of a join
_ODD = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word sequences of a text: A-Z are lower-cased, words end
    at ASCII white space, and a shorter text is one sequence. Empty without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=len(found))], np.uint64)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    last = len(word) - words + 1
    mixed = np.zeros(last, np.uint64)
    for k in range(words):
        mixed += word[k:last + k] * _ODD[k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _ODD[words])


def needed_matches(size: np.ndarray | int) -> np.ndarray | int:
    """Tokens that the prefix of a set holds beyond those that a similar set may lack."""
    return 1 + size // 10


def prefix_length(size: int, percent: int = PERCENT) -> int:
    return min(size, size - -(-percent * size // 100) + needed_matches(size))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, size, digest) of every document; equal digests mean equal sets."""
    def summarize(batches):
        for batch in batches:
            rows = [(len(s), xxhash.xxh3_128_hexdigest(s.tobytes()))
                    for s in (shingle_set(t, words) for t in batch["text"])]
            out = pd.DataFrame(rows, columns=["size", "digest"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.mapInPandas(summarize, "doc_id long, size long, digest string")


def _few_at_once(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, where each of them is about to give hundreds."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows].reset_index(drop=True)


def _matches(docs: DataFrame, sets_of: Callable) -> DataFrame:
    """(doc_id, size, matches): how many tokens each document shares with any other one.

    ``sets_of`` gives, for a batch of rows, the size of each set and the tokens to look at. A token that recurs within a batch of documents leaves it once, so a token of very many
    documents never gathers their rows in one task.
    """
    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_once(batches):
            sizes, parts = sets_of(batch)
            tokens = np.concatenate([*parts, np.zeros(0, np.uint64)])
            doc = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            unique, first, place, count = np.unique(tokens, return_index=True, return_counts=True,
                                                    return_inverse=True)
            known = np.bincount(doc, weights=count[place] > 1, minlength=len(parts))
            ids = batch["doc_id"].to_numpy()
            sizes = np.array(sizes, np.int64)
            alone = count == 1
            yield pd.DataFrame({"token": unique.view(np.int64),
                                "doc_id": np.where(alone, ids[doc[first]], 0),
                                "size": np.where(alone, sizes[doc[first]], -1), "known": 0})
            # What the batch itself has settled travels under a key of its own.
            has = np.flatnonzero(known)
            yield pd.DataFrame({"token": _own_keys(ids[has]), "doc_id": ids[has],
                                "size": sizes[has], "known": known[has].astype(np.int64)})

    rows = docs.mapInPandas(postings, "token long, doc_id long, size long, known long")
    # Rows of one token: at most one for each batch of documents.
    shared = F.expr("count_if(known = 0) over (partition by token)")
    spread = F.expr("max(size) over (partition by token) = -1 or "
                    "min(size) over (partition by token) = -1")
    return rows.withColumn("shared", (shared > 1) | spread) \
        .where("size >= 0 and (known > 0 or shared)") \
        .groupBy("doc_id", "size").agg(F.sum(F.when(F.col("known") > 0, F.col("known"))
                                             .otherwise(1)).alias("matches"))


def _promising(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Ids of documents that share enough prefix tokens with others to have a similar one."""
    def prefixes(batch):
        sets = [shingle_set(t, words) for t in batch["text"]]
        return [len(s) for s in sets], [s[:prefix_length(len(s), percent)] for s in sets]

    least = F.expr(f"1 + floor(ceil({percent} * size / 100) / 10)")
    return _matches(docs, prefixes).where(F.col("matches") >= least).select("doc_id")


def _own_keys(ids: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (ids.astype(np.uint64) * _ODD[20] ^ _ODD[21]).view(np.int64)


def _hub_pairs(postings: DataFrame, least: Column) -> DataFrame:
    """For each token of many documents in several components, the pairs of the one that comes
    first by ``least`` with the others: enough to link a large group of near copies."""
    place = F.struct(least, F.xxhash64("doc_id"))
    groups = stage_table(postings.groupBy("token").agg(
        F.min_by(F.struct("doc_id", "component"), place).alias("hub"),
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("members"))
        .where(f"low != high and members > {SMALL_GROUP}").select("token", "hub"))
    return postings.join(groups, "token").where("hub.component != component") \
        .groupBy(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"), "size") \
        .agg(F.count("*").alias("common")).where("common > size / 10").select("a", "b")


def _crossing_tokens(sets: DataFrame) -> DataFrame:
    """(doc_id, size, component, token, spread): the tokens that occur in several components, with
    the number of documents that have them. No others are common to documents not yet linked."""
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_once(batches):
            parts = [np.frombuffer(t, np.int64) for t in batch["tokens"]]
            rows = batch[["doc_id", "size", "component"]]
            yield rows.loc[rows.index.repeat([len(p) for p in parts])] \
                .assign(token=np.concatenate([*parts, np.zeros(0, np.int64)]))

    rows = sets.select("doc_id", "size", "component", "tokens") \
        .mapInPandas(tokens, "doc_id long, size long, component long, token long")
    crossing = rows.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("spread")).where("low != high")
    return rows.join(stage_table(crossing.select("token", "spread")), "token")


def _ordered_prefixes(tokens: DataFrame, percent: int) -> DataFrame:
    """The prefixes of all documents, rarest tokens first: (token, doc_id, size, component, place,
    matches).

    Tokens within one component come before all others and take up places, but none is listed. A
    prefix that demands one shared token is as long as what a similar document may lack. Each
    token more that it demands makes it one longer. Documents that meet there cost a row for each
    token and a comparison for each document that shares enough of them; ``matches`` is the demand
    for which the token counts promise the least.
    """
    in_order = Window.partitionBy("doc_id").orderBy("spread", "token")
    least = F.ceil(F.col("size") * percent / 100)   # tokens shared with any similar document
    placed = tokens.withColumn("crossing", F.count("*").over(Window.partitionBy("doc_id"))) \
        .where(F.col("crossing") >= least) \
        .withColumn("place", F.col("size") - F.col("crossing") + F.row_number().over(in_order) - 1) \
        .withColumn("met", F.sum(F.col("spread") - 1).over(in_order)) \
        .withColumn("demand", F.col("place") - (F.col("size") - least) + 1)
    cost = F.col("met") * (1 + COMPARISON_ROWS / F.col("demand"))
    chosen = F.min_by(F.when(F.col("demand") > 0, F.col("demand")), F.when(F.col("demand") > 0, cost))
    return placed.withColumn("matches", chosen.over(Window.partitionBy("doc_id"))) \
        .where("demand <= matches").select("token", "doc_id", "size", "component", "place", "matches")


def _meetings(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different components, once for each shared token from which on
    both documents have enough tokens left to be similar. The first token that two similar
    documents share is always one of these, however many shared tokens they demand.

    In a large group of near copies, the edits of those that are not linked to the original fill so
    many places that its tokens, which all of them have, come too late to count.
    """
    early = prefixes.where(F.col("size") - F.col("place") >= F.ceil(F.col("size") * percent / 100)) \
        .select("token", "doc_id", "size", "component", "place")
    other = early.select("token", *[F.col(c).alias(f"b_{c}") for c in early.columns if c != "token"])
    needed = F.ceil((F.col("size") + F.col("b_size")) * percent / (100 + percent))
    left = F.least(F.col("size") - F.col("place"), F.col("b_size") - F.col("b_place"))
    return early.join(other, "token") \
        .where((F.col("doc_id") < F.col("b_doc_id")) & (F.col("component") != F.col("b_component"))
               & (F.least("size", "b_size") * 100 >= F.greatest("size", "b_size") * percent)
               & (left >= needed)) \
        .select(F.col("doc_id").alias("a"), F.col("b_doc_id").alias("b"))


def _all_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """All pairs in different components that may be similar: those that meet and whose prefixes
    share as many tokens as both documents demand."""
    met = stage_table(_meetings(prefixes, percent).distinct())
    whole = prefixes.groupBy("doc_id").agg(F.collect_list("token").alias("prefix"),
                                           F.first("matches").alias("matches"))
    whole = stage_table(join_ids(whole, met.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
                                 "doc_id", "left_semi"))
    for side in ("a", "b"):
        met = met.join(whole.select(F.col("doc_id").alias(side), F.col("prefix").alias(f"{side}_prefix"),
                                    F.col("matches").alias(f"{side}_matches")), side)
    return met.where(F.size(F.array_intersect("a_prefix", "b_prefix")) >= F.least("a_matches", "b_matches")) \
        .select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with the size of their whole sets' intersection, and whether it links them."""
    @F.pandas_udf("long")
    def intersection(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64),
                                             assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    left = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("a_tokens"),
                       F.col("size").alias("a_size"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("b_tokens"),
                        F.col("size").alias("b_size"))
    found = pairs.join(left, "a").join(right, "b") \
        .select("a", "b", "a_size", "b_size", intersection("a_tokens", "b_tokens").alias("common"))
    union = F.col("a_size") + F.col("b_size") - F.col("common")
    return stage_table(found.withColumn("linked", F.col("common") * 100 >= union * percent))


def similar_pairs(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect all similar documents of ``docs`` (doc_id, text), whose sets
    all differ: two similar documents are linked directly or through others."""
    survivors = stage_table(_promising(docs, words, percent).distinct())
    close = join_ids(docs, survivors, "doc_id", "left_semi")

    def tokens(batches):
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            # Twice the matches of the first pass: floor(size / 5) + 1 of them are needed.
            prefixes = [s[:len(s) - -(-percent * len(s) // 100) + len(s) // 5 + 1] for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": [len(s) for s in sets],
                                "tokens": [s.tobytes() for s in sets],
                                "prefix": [p.view(np.int64) for p in prefixes]})

    sets = stage_table(close.mapInPandas(
        tokens, "doc_id long, size long, tokens binary, prefix array<long>"))

    def whole(batch):
        tokens = [np.frombuffer(t, np.uint64) for t in batch["tokens"]]
        return [len(t) for t in tokens], tokens

    shared = stage_table(_matches(sets.select("doc_id", "tokens"), whole)
                         .where(F.col("matches") * 100 >= F.col("size") * percent).drop("size"))
    postings = join_ids(sets, shared, "doc_id", "inner").select(
        F.explode("prefix").alias("token"), "doc_id", "size", "matches")
    known, links = postings.withColumn("component", F.col("doc_id")), None
    # The original of a group of copies shares most tokens and has fewest of its own.
    for least in (-F.col("matches"), (F.col("size") - F.col("matches")) / F.col("size")):
        found = _compared(stage_table(_hub_pairs(known, least)), sets, percent)
        found = found.where("linked").select("a", "b")
        links = found if links is None else links.unionByName(found)
        parts = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        parts = stage_table(parts.select(F.col("node").alias("doc_id"), "component"))
        known = join_ids(postings, parts, "doc_id", "left") \
            .withColumn("component", F.coalesce("component", "doc_id"))
    apart = join_ids(join_ids(sets, shared, "doc_id", "left_semi"), parts, "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    prefixes = stage_table(_ordered_prefixes(_crossing_tokens(apart), percent))
    rest = _compared(stage_table(_all_pairs(prefixes, percent)), sets, percent)
    return links.unionByName(rest.where("linked").select("a", "b"))


def _with_keys(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, bool]:
    """``docs`` with a ``__key`` for each document, and whether keys differ from ids: where an id
    stands for several texts, each of them has a hash of both as its key."""
    rows = docs.withColumn("__id", F.col(id_col).cast("long"))
    digest = F.xxhash64(text_col)
    shared = stage_table(rows.groupBy("__id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
                         .where("__id is not null and low != high")
                         .select("__id", F.lit(True).alias("__shared")))
    if shared.isEmpty():
        return rows.withColumnRenamed("__id", "__key"), False
    key = F.when(F.col("__shared"), F.xxhash64("__id", text_col)).otherwise(F.col("__id"))
    return join_ids(rows, shared, "__id", "left").withColumn("__key", key) \
        .drop("__id", "__shared"), True


def _groups(keyed: DataFrame, own_keys: bool, words: int, percent: int, id_col: str,
            text_col: str) -> DataFrame:
    """(key, doc_id, n_shingles, component_id, kept) for every document of ``_with_keys``; of
    each component the document with the smallest id is kept."""
    found = _components(keyed.select(F.col("__key").alias("doc_id"), F.col(text_col).alias("text"))
                        .where("doc_id is not null"), words, percent)
    if not own_keys:
        return found.select(F.col("doc_id").alias("key"), "doc_id", "n_shingles", "component_id",
                            (F.col("doc_id") == F.col("component_id")).alias("kept"))
    ids = keyed.select(F.col("__key").alias("key"), F.col(id_col).cast("long").alias("doc_id"))
    named = stage_table(found.withColumnRenamed("doc_id", "key").join(ids.distinct(), "key"))
    first = stage_table(named.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")))
    return named.join(first, "component_id").select(
        "key", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("kept"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: the size of its set and the
    smallest id it reaches over similar documents, its own included.

    Documents with equal sets are compared once. A document without words has an empty set
    and no links. Rows repeated with the same id and text give one row, different texts with
    the same id one each; rows without an id are passed over.
    """
    return _groups(*_with_keys(docs, id_col, text_col), words, percent, id_col, text_col) \
        .select("doc_id", "n_shingles", "component_id")


def _components(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The result of ``near_duplicates`` for ``texts`` (doc_id, text) with an id for each text."""
    sets = stage_table(_sets(texts, words).distinct())
    equal = stage_table(sets.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")))
    copies = stage_table(sets.join(equal.where("members > 1"), "digest").where("doc_id != first")
                         .select("doc_id", "first"))
    once = join_ids(texts, copies.select("doc_id").distinct(), "doc_id", "left_anti")
    links = similar_pairs(once, words, percent).unionByName(
        copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    parts = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    parts = parts.select(F.col("node").alias("doc_id"), "component")
    return sets.join(parts, "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id"))
        .otherwise(F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id; all
    columns as they were. Texts that share an id are told apart; rows without an id stay."""
    keyed, own_keys = _with_keys(docs, id_col, text_col)
    groups = _groups(keyed, own_keys, WORDS, PERCENT, id_col, text_col)
    extra = stage_table(groups.where("not kept").select(F.col("key").alias("__key")).distinct())
    return join_ids(keyed, extra, "__key", "left_anti").drop("__key")
