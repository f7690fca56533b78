"""Byte-pair encoding and decoding of whole texts by dynamic programming over prefixes.

The byte-pair encoding of a word's prefix ends in exactly one token. An automaton over the
vocabulary lists every token that ends at a position; the one that may follow the last
token of the prefix before it is stored, and following these links back from the end of
the word gives the same ids as merging pairs in order, in time linear in the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_FILE = "word_bpe_49k.json"
CACHED_WORDS = 500_000
CACHED_PAIRS = 4_000_000
_LAST = 0x1000  # added to the last symbol of a word: "symbol plus end of word" is one symbol


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it is printable Latin-1, else the next free one from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary of words with end marks, read from a file in the
    format of the tokenizers library: NFC, lower case, white space dropped, byte level."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        steps = spec["pre_tokenizer"]["pretokenizers"]
        if not self.end or steps[0]["type"] != "Split" or spec["decoder"] is not None:
            raise ValueError(f"{path} does not hold a vocabulary of words with end marks")
        # White space is the Unicode property: Python's own class also has four control codes.
        self.words = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        names = model["vocab"] | self.special
        self.tokens = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.tokens[i] = token
        self.texts = [str(i) for i in range(len(self.tokens))]
        self.symbols = dict(enumerate(_byte_symbols()))

        self.automaton = ahocorasick.Automaton()
        for token, i in model["vocab"].items():
            form = self._form(token)
            self.automaton.add_word(form, (i, len(form)))
        self.automaton.make_automaton()
        self._load_merges(model)
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _form(self, token: str) -> str:
        if not token.endswith(self.end) or token == self.end:
            return token
        token = token.removesuffix(self.end)
        return token[:-1] + chr(ord(token[-1]) + _LAST)

    def _load_merges(self, model: dict) -> None:
        """Rank of each merge, and for each token the pieces at its left and right edge, each
        with the rank of the merge that consumed it (none for the whole token)."""
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        never = len(merges) + 1
        self.left_edge = {i: [(i, never)] for i in vocab.values()}
        self.right_edge = {i: [(i, never)] for i in vocab.values()}
        for r, (a, b) in enumerate(merges):
            whole = vocab[a + b]
            a, b = vocab[a], vocab[b]
            self.left_edge[whole] = [(whole, never), (a, r), *self.left_edge[a][1:]]
            self.right_edge[whole] = [(whole, never), (b, r), *self.right_edge[b][1:]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded: no merge
        across the border comes before the merges that consume its two sides. Of merges of
        equal rank the one further left comes first."""
        apart = not any(
            (rank := self.rank.get((a, b))) is not None and rank < used_a and rank <= used_b
            for a, used_a in self.right_edge[left] for b, used_b in self.left_edge[right])
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = apart
        return apart

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given as text."""
        symbols, pairs = self.symbols, self.pairs
        form = "".join([symbols[b] for b in word.encode()])
        form = form[:-1] + chr(ord(form[-1]) + _LAST)
        tokens, sizes = [-1] * len(form), [0] * len(form)
        for end, (token, size) in self.automaton.iter(form):
            if sizes[end]:
                continue
            before = end - size
            if before >= 0:
                left = tokens[before]
                apart = pairs.get((left, token))
                if not (self.may_follow(left, token) if apart is None else apart):
                    continue
            tokens[end], sizes[end] = token, size
        ids, at = [], len(form) - 1
        while at >= 0:
            ids.append(tokens[at])
            at -= sizes[at]
        return tuple(ids[::-1])

    def _encode_plain(self, text: str) -> list[int]:
        """Ids of a text without special tokens. Words recur, so their ids are remembered."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Lower-casing goes character by character: a final sigma is no special case.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        known, ids = self.known, []
        for word in self.words.findall(text):
            found = known.get(word)
            if found is None:
                found = self.encode_word(word)
                if len(known) >= CACHED_WORDS:
                    known.clear()
                if len(word) <= 64:
                    known[word] = found
            ids += found
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens in it become their ids."""
        if self.split_special is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        ids = []
        for part in self.split_special.split(text):
            ids.extend([self.special[part]] if part in self.special else self._encode_plain(part))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, end marks and special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, read once in each Python worker."""
    return WordBpe(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row; a null or empty text has no ids. The vocabulary file must
    be at ``path`` on every machine."""
    def encode(batches):
        bpe = load_bpe(path)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "ids": [bpe.encode(t) for t in batch["text"]]})

    return _texts(docs, id_col, text_col).mapInPandas(encode, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text; returns the number of tokens and the digests of the
    ids and of the decoded text, so corpora can be compared without moving the ids."""
    def digests(batches):
        bpe = load_bpe(path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                listed = " ".join(map(bpe.texts.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return _texts(docs, id_col, text_col).mapInPandas(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every text in ``documents``."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"),
                         vocabulary_path(WORD_FILE))
