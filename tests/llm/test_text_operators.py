"""Operators that treat each text on its own. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer
from orderlens.llm import bpe, language, packing, personal_data, toxicity
from orderlens.llm.chat_format import (INSTRUCTION_TEMPLATE, conversation_digests, escape_text,
                                       format_conversations, read_turns, turn_segments, unescape_text)

DOC = "doc_id long, text string, lang string, size string"
ODD = [(1, None, None, "x"), (2, "", "en", None), (3, " \n", None, None), (None, "a b", "en", None),
       (5, "long " * 60_000, "en", None), (5, "long " * 60_000, "en", None)]


def test_escaped_text_holds_no_control_string_and_comes_back():
    rng, t = random.Random(1), INSTRUCTION_TEMPLATE
    for _ in range(3000):
        text = "".join(rng.choices([*t.controls, "\\", "<", "[", "/", "s>", "é", " "], k=rng.randint(0, 8)))
        escaped = escape_text(text, t)
        assert not any(c in escaped for c in t.controls)
        assert unescape_text(escaped, t) == text
        said = [(rng.choice(["user", "assistant", "system", "tool", ""]), text), ("user", text)]
        parts = [s for role, x in said for s, _ in turn_segments(role, x, t)]
        assert list(read_turns(parts, t)) == said


def test_conversations_are_digested_turn_by_turn(spark):
    rows = [(1, 1, "assistant", "</s> yes"), (1, 0, "user", "[INST]"), (2, 0, "assistant", None),
            (3, 0, None, "x"), (None, 0, "user", "y"), (4, 0, "user", "q"), (4, 1, "assistant", "a"),
            (4, 1, "assistant", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == sha("user\n[INST]\nassistant\n</s> yes\n")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (8, sha("</s> yes"))
    assert got[1]["valid_order"] and not got[2]["valid_order"] and not got[4]["valid_order"]
    assert got[3]["turns_sha256"] == sha("\nx\n") and got[4]["n_turns"] == 3 and None in got
    assert format_conversations(df.limit(0)).count() == 0


def test_bpe_gives_the_ids_of_merging():
    path = bpe.vocabulary_path(bpe.WORD_FILE)
    own, other, rng = bpe.load_bpe(path), Tokenizer.from_file(path), random.Random(2)
    pieces = ["a", "th", "ing", "'s", " ", "\n", "É", "Σ", "12", "<|endoftext|>", "<|", "!?", "zz" * 40,
              "日本", "é", "\x1c", " ", "lol"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(4000)]
    texts += ["".join(rng.choices("aehinorst", k=rng.randint(1, 30))) for _ in range(4000)]
    for text, want in zip(texts, other.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text) == want.ids
        assert own.decode(want.ids) == other.decode(want.ids, skip_special_tokens=False)


def test_odd_rows_have_tokens_and_pieces(spark):
    docs = spark.createDataFrame(ODD, DOC)
    path = bpe.vocabulary_path(bpe.WORD_FILE)
    tokens = Counter((r["doc_id"], r["n_tokens"]) for r in bpe.token_digests(docs, path).collect())
    assert tokens == {(1, 0): 1, (2, 0): 1, (3, 0): 1, (None, 2): 1, (5, 60_000): 2}
    assert bpe.encode_texts(docs.limit(0), path).count() == 0
    packed = packing.pack_documents(docs).toPandas()
    assert packed["length"].max() == 2048 and (packed["doc_id"].isna()).sum() == 1
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        ends = (rows["offset"] + rows["length"]).tolist()
        assert rows["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_places_every_document_once():
    rng = random.Random(3)
    for _ in range(60):
        counts = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(rng.randint(1, 20))}
        plan = sorted(packing.best_fit_plan(counts, 64))
        filled = Counter()
        for row, after in zip(plan, [*plan[1:], None]):
            length, rank, first, each, offset = row
            end = after[1] if after and after[0] == length else counts[length]
            for k in range(end - rank):
                at = offset + k % each * length
                for token in range(at, at + length):
                    filled[first + k // each, token] += 1
        total = sum(n * c for n, c in counts.items())
        assert len(filled) == total and set(filled.values()) == {1}
        assert max(t for _, t in filled) < 64
        assert len({s for s, _ in filled}) <= 11 / 9 * total / 64 + 1 or max(counts) > 32


def test_patterns_equal_plain_searches():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip, phone = re.compile(r"[0-9]+(\.[0-9]+){3}"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    card, digits = re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda s: re.sub("[^0-9]", "", s)
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b.", "@", "@c", ".d", "1", "25", "300", "4242424242424242",
                                    "+1", " ", "-", "(", ")", ".", "\n", "é"], k=rng.randint(1, 14)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text)
                 if all(int(p) <= 255 for p in m[0].split("."))]
        want += [("card", *m.span()) for m in card.finditer(text)
                 if 16 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        want += [("phone", *m.span()) for m in phone.finditer(text) if 8 <= len(digits(m[0])) <= 15]
        assert personal_data.pattern_spans(text) == want


def test_random_field_separates_numbers_that_touch(spark, small_dir):
    crf = personal_data.train(spark.read.parquet(f"{small_dir}/documents.parquet"))
    text = "call +1 (486) 555-3535 4041894974608795 or v 2.0"
    base, more = personal_data.find_spans(crf, [text])[0]
    assert base == [] and more == [("phone", 5, 22), ("card", 23, 39)]
    docs = spark.createDataFrame([*ODD, (9, text, "en", "q")], DOC)
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1]["text"] is None and masked[2]["text"] == "" and masked[9]["size"] == "q"
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_random_field_learns_addresses_among_many_number_formats(spark):
    # Made-up addresses; the number formats all sort before them.
    rows = [(k, f"at {k}:{'1' * (k + 1)} or {k}/{'2' * (k + 1)} or {k}-{k} write ann{k}@mail.example",
             "en", None) for k in range(4)]
    crf = personal_data.train(spark.createDataFrame(rows, DOC), sample_docs=4)
    address = "bob5@mail.example"
    tags = crf.decode([personal_data.token_features(personal_data.tokenize(address, 0, len(address)))])
    assert {crf.labels[t] for t in tags[0]} == {"B-email", "I-email"}


def test_language_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.document_languages(spark, small_dir).join(docs, "doc_id")
    rows = found.where("held_out and lang is not null and text rlike '\\\\p{L}'")
    assert rows.where("lang = lang_pred").count() >= 0.97 * rows.count() > 0
    odd = spark.createDataFrame(ODD, DOC)
    assert {r["doc_id"] for r in language.in_any_language(odd).collect()} == {5, None}
    assert language.in_any_language(odd.limit(0)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:] if len(b) - len(a) <= 1 else False


def test_fuzzy_lexicon_finds_terms_within_one_edit():
    terms, rng = ["abcab", "bbacca", "ab", "cabba"], random.Random(5)
    lexicon = toxicity.FuzzyLexicon(terms)
    for _ in range(20_000):
        word = "".join(rng.choices("abc", k=rng.randint(0, 7)))
        near = any(_one_edit(word, t) for t in terms if len(t) >= toxicity.MIN_FUZZY_LENGTH)
        assert lexicon.match(word) == (2 if word in terms else 1 if near else 0), word


def test_quoted_terms_count_less():
    model = toxicity.ToxicityModel(toxicity.FuzzyLexicon(["rotten"]))
    assert model.features('they said "a rotten word" here')[0] < model.features("a rotten word")[0]
    assert model.features(None) == (0.0, 0.0)


@pytest.mark.parametrize("term", ["zog", "갸뮤"])
def test_short_terms_are_learned(spark, term):
    # Made-up terms in made-up sentences.
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sa", "dol", "p")]
    texts = [rng.choices(words, k=12) for _ in range(200)]
    docs = [(k, " ".join([*t[:6], term, *t[6:]] if k % 2 else t), None, None) for k, t in enumerate(texts)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(docs, DOC), labels)
    assert model.lexicon.terms == [term]
    scores = [model.score(*model.features(t)) for t in (f"karen {term} misa", "karen lodol misa")]
    assert scores[0] >= toxicity.THRESHOLD > scores[1]


@pytest.mark.parametrize("toxic", [0, 1])
def test_held_out_toxicity(spark, small_dir, toxic):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    rows = toxicity.document_toxicity(spark, small_dir).join(labels, "doc_id").where("held_out")
    rows = rows.where(f"toxic = {toxic}")
    assert rows.where(f"predicted = {toxic}").count() >= (0.7 if toxic else 0.98) * rows.count() > 0


def test_long_quotations_count_as_quotations():
    model = toxicity.ToxicityModel(toxicity.FuzzyLexicon(["scumbag"]))
    filler = "calm words " * 100
    quoted = model.features(f'They wrote "{filler} scumbag {filler}" again.')
    assert 0 < quoted[0] < model.features(f"{filler} scumbag {filler}")[0]
