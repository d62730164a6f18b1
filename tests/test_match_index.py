"""The stored match index, and request batches answered from it and from the other extracts."""

from __future__ import annotations

from collections import Counter

import pytest

from rosterlens.functions import patterns
from rosterlens.operators import match_index
from rosterlens.plans import requests as batch
from rosterlens.plans.directory import resolved_profile
from rosterlens.sources import extracts
from tests.conftest import make_directory
from tests.test_requests import request_log


def _keys(text):
    starts = {("prefix", text[:n]) for n in (1, 2, 3) if text[:n]}
    return starts | {("gram", text[i : i + 3]) for i in range(len(text) - 2)}


def test_every_key_of_every_value_once(spark, golden, scratch_dir):
    profile = resolved_profile(golden)
    got = match_index.write_match_index(
        match_index.account_values(golden.users), match_index.profile_values(profile), f"{scratch_dir}/keys"
    ).collect()
    want = set()
    for u in golden.users.collect():
        for field in ("username", "display_name", "email", "first_name", "last_name"):
            value = u[field]
            if value is not None and (field not in ("first_name", "last_name") or value.rstrip(" ")):
                want |= {(field, u.user_id, None, None, *k) for k in _keys(value.lower())}
    for p in profile.collect():
        if p.property_value is not None and p.property_value.rstrip(" "):
            want |= {("profile", p.user_id, p.portal_id, p.definition_id, *k) for k in _keys(p.property_value.lower())}
    assert Counter(map(tuple, got)) == Counter(want)


@pytest.mark.parametrize(
    "term, prefix, grams",
    [
        ("ann%", "ann", ["ann"]), ("a%", "a", []), ("%stone", None, ["one", "sto", "ton"]), ("ab_cde%", "ab", ["cde"]),
        ("%ab%", None, []), ("[ab]cde", None, ["cde"]), ("%", None, []), ("[", None, []),
    ],
)
def test_keys_of_terms(term, prefix, grams):
    assert patterns.stored_keys(term) == (prefix, grams)


def test_answers_from_extracts_are_the_same(spark, golden, request_log, scratch_dir):
    want = Counter(map(tuple, batch.answer_search_requests(golden, request_log).collect()))
    written = extracts.write_search_extracts(golden, resolved_profile(golden), f"{scratch_dir}/search")
    # Only the written tables are read for these.
    written = type(written)(**{**vars(written), "user_profile": None})
    assert Counter(map(tuple, batch.answer_search_requests(written, request_log).collect())) == want


def test_portal_listings_read_only_their_portals(golden, request_log, scratch_dir):
    written = extracts.write_search_extracts(golden, resolved_profile(golden), f"{scratch_dir}/pruned")
    _, signatures = batch.signed_requests(request_log)
    plan = batch.list_portal_rows(written, signatures)._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan.lower()


def test_empty_tables(spark, request_log, scratch_dir):
    empty = make_directory(spark, users=[], user_portals=[], profile=[])
    written = extracts.write_search_extracts(empty, resolved_profile(empty), f"{scratch_dir}/empty")
    assert written.match_index.count() == 0
    assert batch.answer_search_requests(written, request_log).count() == 0


def test_keys_are_written_where_they_are_derived(golden):
    rows = match_index.index_rows(match_index.account_values(golden.users), match_index.profile_values(resolved_profile(golden)))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # The keys come from the last explode; the values are dealt out below it.
    assert "RepartitionByExpression" not in plan[: plan.index("Generate explode")]
    assert "Aggregate" not in plan[: plan.index("Generate explode")]


def test_candidates_come_from_the_rarest_key(spark):
    held = [(1, "com"), (2, "com"), (3, "com"), (2, "xyz")]
    index = spark.createDataFrame(
        [("email", u, None, None, "gram", k) for u, k in held],
        "field string, user_id long, portal_id int, definition_id int, key_kind string, match_key string",
    )
    # No value has all keys of the second term.
    terms = spark.createDataFrame([(1, None, ["com", "xyz"]), (2, "q", ["com"])], "term_id long, prefix string, grams array<string>")
    keys = match_index.rarest_keys(index, terms)
    assert list(map(tuple, keys.collect())) == [(1, 1, "gram", "xyz")]
    assert list(map(tuple, match_index.term_candidates(index, keys).collect())) == [(1, "email", 2, None)]
