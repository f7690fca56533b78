"""Language identification with one bit-sliced Bloom filter for all languages.

Each cell of the filter holds bitmasks with one bit per language, so looking an n-gram up
returns every language that has it at once. A text's language is the one whose bit is set
for most of its n-grams, after taking out the hits that chance alone would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 3_000        # labelled documents to learn from, for each language
GRAMS_PER_LANGUAGE = 30_000  # most frequent n-grams that a language keeps in the filter
CELLS = 1 << 20
HASHES = 3
SIZES = (2, 3, 4)
UNKNOWN = "und"
_SLICE = 1 << 20           # characters handled at once, so long texts take constant memory


def letter_grams(text: str) -> Iterator[np.ndarray]:
    """Hashed letter n-grams of a text, in slices. Case is folded and everything between two
    words counts as one space. Slices end between words."""
    end = 0
    while end < len(text):
        start, end = end, min(end + _SLICE, len(text))
        if end < len(text):
            gap = max(text.rfind(c, start + 1, end) for c in " \n")
            end = gap if gap > 0 else end
        part = text[start:end].lower()
        words = "".join([c if c.isalpha() else " " for c in part]) \
            if not text.isascii() else part.translate(_ASCII_SPACES)
        codes = np.frombuffer(f" {' '.join(words.split())} ".encode("utf-32-le"), "<u4")
        codes = codes.astype(np.uint64)
        if len(codes) < 3:
            continue
        for size in SIZES:
            if len(codes) >= size:
                gram = np.full(len(codes) - size + 1, size, np.uint64)
                for k in range(size):
                    gram = gram * np.uint64(0x1F123BB5) + codes[k:len(codes) - size + 1 + k]
                yield _mix(gram)


_ASCII_SPACES = {c: " " for c in range(128) if not chr(c).isalpha()}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@dataclass
class LanguageFilter:
    """The filter: ``cells`` with a bit per language, 64 to a mask, and how often chance sets each
    bit."""
    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray,
              n_cells: int = CELLS) -> LanguageFilter:
        cells = np.zeros((n_cells, -(-len(languages) // 64)), np.uint64)
        for at in cls._places(grams, n_cells):
            np.bitwise_or.at(cells, (at, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        fill = np.array([(cells[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean()
                         for k in range(len(languages))])
        return cls(languages, cells, fill ** HASHES)

    @staticmethod
    def _places(grams: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
        low, high = grams & np.uint64(0xFFFFFFFF), grams >> np.uint64(32)
        for k in range(HASHES):
            yield ((low + np.uint64(k) * high) % np.uint64(n_cells)).astype(np.int64)

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the masks of the languages that may contain it."""
        found = None
        for at in self._places(grams, len(self.cells)):
            found = self.cells[at] if found is None else found & self.cells[at]
        return found

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share of all languages' hits, and the share of n-grams it knows."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in letter_grams(text or ""):
            masks = self.masks(grams)
            total += len(grams)
            hits += [np.count_nonzero(masks[:, k // 64] & (np.uint64(1) << np.uint64(k % 64)))
                     for k in range(len(hits))]
        if not total or not self.languages:
            return UNKNOWN, 0.0, 0.0
        true_hits = np.maximum(hits - total * self.chance, 0) / (1 - self.chance)
        best = int(np.argmax(true_hits))
        return (self.languages[best], float(true_hits[best] / max(true_hits.sum(), 1e-9)),
                float(min(1.0, true_hits[best] / total)))


def train_filter(labelled: DataFrame, lang_col: str = "lang", id_col: str = "doc_id",
                 text_col: str = "text", sample_docs: int = SAMPLE_DOCS,
                 grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Learns from about ``sample_docs`` documents per language, chosen by a hash of their id.

    An n-gram belongs to a language that uses it at least half as often as the language that
    uses it most; each language keeps its ``grams_per_language`` most frequent ones, of equally
    frequent ones those with the smallest hash. There may be any number of languages. Rows
    without language or text are passed over; a table without labels, or without rows, gives a
    filter that calls every text ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"),
                           F.col(text_col).alias("text")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageFilter([], np.zeros((1, 0), np.uint64), np.zeros(0))
    scale = 1 << 20
    chosen = F.lit(False)
    for r in sizes:
        limit = -(-scale * sample_docs // r["count"])
        chosen = chosen | ((F.col("lang") == r["lang"])
                           & (F.pmod(F.xxhash64(F.col("id"), F.lit(7)), F.lit(scale)) < limit))
    position = {lang: k for k, lang in enumerate(languages)}

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = [g for t in texts for g in letter_grams(t)]
                if grams:
                    gram, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pd.DataFrame({"lang": position[lang], "gram": gram.astype(np.int64),
                                        "n": n})

    counts = rows.where(chosen).select("lang", "text").mapInPandas(
        count, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = counts.where("n > 1").withColumn("share", share) \
        .withColumn("most", F.max("share").over(Window.partitionBy("gram"))) \
        .where("share >= 0.5 * most").withColumn("place", F.row_number().over(top)) \
        .where(F.col("place") <= grams_per_language).select("lang", "gram").toPandas()
    return LanguageFilter.build(languages, kept["gram"].to_numpy(np.int64).view(np.uint64),
                                kept["lang"].to_numpy(np.int64))


def identify(model: LanguageFilter, text: Column) -> Column:
    """Column (lang, score, known) for a text column: the predicted language, ``und`` for a
    text that is null or has no letter; its share of all languages' hits; and the share of
    the text's n-grams that the language knows."""
    @F.pandas_udf("lang string, score double, known double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "known"])

    return predict(text)


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text in ``documents``, learned from the part not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_filter(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       identify(model, F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                F.col("found.score").alias("score"), F.col("found.known").alias("known"))


def in_any_language(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that are in no language at all: null texts and those without
    a letter. Labels play no part, as a language that no row is labelled with would look like
    noise to a filter learned from the others."""
    return docs.where(F.col(text_col).rlike(r"\p{L}"))


def with_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``in_any_language``, where a missing language is filled in with the one that a
    filter learned from the labelled rows finds. Languages already given stay. Without labelled
    rows, missing ones stay missing. All other columns, repeated rows and null ids stay as they
    are, and an empty table stays empty."""
    model = train_filter(docs, lang_col, id_col, text_col)
    unlabelled = F.when(F.col(lang_col).isNull(), F.col(text_col))
    found = F.nullif(identify(model, unlabelled)["lang"], F.lit(UNKNOWN))
    return in_any_language(docs, text_col).withColumn(lang_col, F.coalesce(F.col(lang_col), found))
