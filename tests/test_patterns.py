"""The search-pattern dialect: translation, Spark evaluation and index keys."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlens.functions import patterns
from rosterlens.functions.text import term_matcher

ALPHABET = "abAB_%[]^-\\ .é"


@pytest.mark.parametrize(
    "term,value,expected",
    [
        ("ann", "ann", True),
        ("ann", "anna", False),
        ("ANN%", "annex", True),
        ("ann ", "ann", False),
        ("ann", "ann ", False),
        ("a_n", "ayn", True),
        ("[b-c]%", "carl", True),
        ("[b-c]%", "dan", False),
        ("ann[^a]_", "annis", True),
        ("ann[^a]_", "annax", False),
        ("%[%]%", "100% dee", True),
        ("corp\\dee", "corp\\dee", True),
        ("[abc", "a", False),
        ("[]x", "x", False),
        ("%", "", True),
        ("_", "", False),
        ("a%", "a\nb", True),
        ("x" * 120, "x" * 99, True),
    ],
)
def test_reference_semantics(term, value, expected):
    assert patterns.matches(term, value) is expected


def test_term_normalisation():
    assert patterns.normalise_term(None) is None
    assert patterns.normalise_term("") is None
    assert patterns.normalise_term("   ") is None
    assert patterns.normalise_term("  a") == "  a"
    assert len(patterns.normalise_term("y" * 150)) == 99


def test_regex_is_anchored_and_escaped():
    rx = patterns.pattern_regex("a.b%")
    assert rx.startswith("(?s)\\A") and rx.endswith("\\z")
    assert "\\x{2E}" in rx


@settings(max_examples=300, deadline=None)
@given(
    term=st.text(alphabet=ALPHABET, max_size=6),
    value=st.text(alphabet=ALPHABET.replace("%", "").replace("_", ""), max_size=6),
)
def test_index_keys_never_lose_a_match(term, value):
    """A value that matches a term always carries one of the term's keys."""
    if not term or not patterns.matches(term, value):
        return
    family, keys = patterns.index_keys(patterns.fold_term(term))
    v = value.lower()
    if family == "all":
        return
    n = int(family[1])
    if family.startswith("p"):
        carried = {v[:n]} if len(v) >= n else set()
    else:
        carried = {v[i : i + n] for i in range(len(v) - n + 1)}
    assert carried & set(keys), (term, value, family, keys)


def test_spark_matcher_agrees_with_reference(spark):
    terms = ["ann%", "%[%]%", "[b-c]%", "ann[^a]_", "corp\\dee", "_", "%e", "A_N%", "[abc", "%nn%"]
    values = [
        "ann", "Annex", "100% Dee", "carl", "annis", "corp\\dee", "x", "bee", "ANN",
        "", "a", None, "line\nbreak", "İstanbul",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for term in terms:
        m = term_matcher(term)
        got = {r.v for r in df.where(m(F.col("v"))).collect()}
        want = {v for v in values if patterns.matches(term, v)}
        assert got == want, term


def test_like_and_regex_paths_agree(spark):
    """Terms without classes run as LIKE; the same term as a regex agrees."""
    values = ["ann", "a\\b", "a%b", "a_b", "axb", "", "ab "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for term in ["a\\b", "a%b", "a_b", "a%", "%b ", "ab"]:
        folded = patterns.fold_term(term)
        by_like = {r.v for r in df.where(F.lower("v").like(patterns.like_pattern(folded))).collect()}
        by_regex = {
            r.v for r in df.where(F.lower("v").rlike(patterns.pattern_regex(folded))).collect()
        }
        assert by_like == by_regex, term
        assert by_regex == {v for v in values if re.fullmatch(
            patterns._python_regex(folded), v.lower(), re.S)}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=7), max_size=6),
    st.text(alphabet=ALPHABET + "\n", max_size=8),
)
def test_term_set_finds_the_terms_a_value_fits(terms, value):
    found = patterns.TermSet(enumerate(terms)).matching(value.lower())
    assert sorted(found) == [i for i, term in enumerate(terms) if patterns.matches(term, value)]


def test_long_values_are_read_once():
    # Made-up text: the first part stands in it very often, the second never follows.
    value = "ba" + "ab" * 100_000
    assert patterns.TermSet([(1, "%ab%ab%ba%bb%"), (2, "%ba%ab%")]).matching(value) == [2]
