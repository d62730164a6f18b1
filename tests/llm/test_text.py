"""Tokens, languages, toxicity and quality."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from rosterlens.llm import byte_pairs
from rosterlens.llm.languages import identify, language_profiles
from rosterlens.llm.quality import quality
from rosterlens.llm.toxicity import toxicity

ODD = ["", " ", "a\n\n  b", "it's 12345 o'clock", "日本語 😀", "zzzzzzzzzz" * 50, "<|endoftext|>", "\x1c\x85　x", "Straße naïve"]


def test_tokens_equal_the_library_and_decode_to_the_text(documents):
    rows = [*enumerate(ODD * 3), (99, None), (100, "many words " * 20_000)]
    tokens = byte_pairs.read_ranks()
    library = tiktoken.Encoding(
        "own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    got = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(documents(rows))).collect()}
    for i, text in rows:
        assert got[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert got[0].registers == "x"


# Made-up sentences of two made-up languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "su"], "bb": ["schl", "ein", "ung", "ber", "ö"]}


def sentence(rng, language, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages(spark, documents):
    rng = random.Random(1)
    examples = spark.createDataFrame(
        [(sentence(rng, x), x) for x in ("aa", "bb") for _ in range(20)] + [(None, "aa"), ("ka", None)], "text string, lang string"
    )
    rows = [(i, sentence(rng, "ab"[i % 2] * 2)) for i in range(20)] + [(30, None), (31, "12 !"), (32, "")]
    profiles = language_profiles(examples)
    got = {r.doc_id: r for r in identify(documents(rows), profiles).collect()}
    assert all(got[i].lang_pred == "ab"[i % 2] * 2 and 0.5 <= got[i].score <= 1 for i in range(20))
    assert [got[i].lang_pred for i in (30, 31, 32)] == ["und"] * 3
    assert {r.lang_pred for r in identify(documents(rows), profiles.limit(0)).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark, documents):
    rng = random.Random(2)
    # "zorgl" and "vruk" are made-up insults.
    rows = [(i, sentence(rng, "aa", 60) + (f" {rng.choice(['zorgl', 'vruk'])} ka" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity(documents([*rows, (900, None), (901, "")]), labels).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= got[900] == got[901] < 0.3
    assert {r.score < 0.01 for r in toxicity(documents(rows[:3]), labels.limit(0)).collect()} == {True}


def test_quality_learns_texts_and_sites(spark, documents):
    rng = random.Random(3)
    bad = {i for i in range(300) if i % 30 < (24 if i % 2 else 1)}
    rows = [(i, "SPAM!! " * 40 if i in bad else sentence(rng, "aa", 50)) for i in range(300)] + [(400, None), (401, None)]
    table = documents(rows).withColumns(
        {"host": F.when(F.col("doc_id") % 2 == 1, "poor").otherwise("fine"), "path": F.lit(None).cast("string")}
    )
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(0, 300, 2)] + [(1, 0), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality(table, labels).collect()}
    assert all((got[i].quality < 0.5) == (i in bad) for i in range(300))
    assert got[400].quality > got[401].quality
    assert got[400].host_rate > got[401].host_rate
    assert len(quality(table, labels.limit(0)).collect()) == 302 and not quality(table.limit(0), labels).collect()


@pytest.mark.parametrize("operator", [byte_pairs.encode, lambda d: byte_pairs.decode(byte_pairs.encode(d))])
def test_no_rows_give_no_tokens(documents, operator):
    assert not operator(documents([(1, "a")]).limit(0)).collect()
