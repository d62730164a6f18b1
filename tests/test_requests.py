"""Batch answering of logged requests equals one directory search per request."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rosterlens.functions import patterns
from rosterlens.plans import requests as batch
from rosterlens.plans.directory import get_users
from rosterlens.sources import tables
from tests.conftest import USERS, make_directory

# Made-up request log: odd arguments on purpose (blank term and sort, unknown
# sort, null direction, a bracket class, a page past the end, a negative
# index, a huge page, repeated request ids).
REQUESTS = [
    (1, 1, 0, "ann%", "DisplayName", True, 0, 10, None, None, None),
    (1, 1, 0, "ann%", "DisplayName", True, 0, 10, None, None, None),
    (2, 1, 0, "ann%", "displayname ", False, 0, 2, None, None, None),
    (3, 2, 0, None, "", True, 0, 10, True, None, False),
    (4, 2, 0, "   ", "Modified", False, 1, 2, None, False, None),
    (5, 3, None, "carpe%", "Joined", True, 0, 10, None, None, True),
    (6, 3, -1, "carpe%", None, None, 0, 10, None, None, True),
    (7, 4, None, None, "UserName", False, 0, 10, None, None, True),
    (8, 4, 0, "[b-c]%", "Email", True, 0, 3, None, None, None),
    (9, 5, 0, "%[%]%", "bogus", True, 0, 10, None, None, None),
    (10, 5, 0, "ann%", "Priority", True, 5, 10, None, None, None),
    (11, 6, 0, None, "Joined", True, -1, 10, None, None, None),
    (12, 6, 2, None, "Joined", True, 0, 100000, None, None, None),
    (13, 7, 0, "_", "Email", True, 0, 10, None, True, None),
    (13, 7, 0, "_", "Email", True, 0, 10, None, True, None),
    (14, 7, 0, "ANN", None, True, 0, 0, None, None, None),
    (15, 8, 1, "%", "Joined", True, 0, 10, None, None, False),
]


@pytest.fixture(scope="module")
def request_log(spark):
    rows = [
        (rid, dt.datetime(2024, 1, 1, 0, 0, rid), by, portal, term, sort, asc, idx, size, auth, dele, sup)
        for rid, by, portal, term, sort, asc, idx, size, auth, dele, sup in REQUESTS
    ]
    return spark.createDataFrame(rows, tables.SEARCH_REQUESTS_SCHEMA)


def _brute_force(directory, log):
    expected = Counter()
    totals = {}
    for r in tables.distinct_requests(log).collect():
        args = dict(
            portal_id=r.portal_id, sort=r.sort_column, ascending=r.sort_ascending,
            term=r.search_term, authorised=r.authorised, is_deleted=r.is_deleted,
            superusers=r.superusers,
        )
        page = get_users(directory, page_index=r.page_index, page_size=r.page_size, **args).collect()
        start = (r.page_index or 0) * (r.page_size or 0)
        for i, row in enumerate(page):
            expected[(r.request_id, start + i + 1, *row)] += 1
        everything = get_users(directory, page_index=0, page_size=10**6, **args).collect()
        totals[r.request_id] = everything[0].total_count if everything else 0
    return expected, totals


def test_answers_equal_one_search_per_request(golden, request_log):
    expected, totals = _brute_force(golden, request_log)
    got = Counter(tuple(r) for r in batch.answer_search_requests(golden, request_log).collect())
    assert got == expected
    got_totals = [tuple(r) for r in batch.search_request_totals(golden, request_log).collect()]
    assert sorted(got_totals) == sorted(totals.items())


def test_modified_order_does_not_depend_on_the_time_zone(spark):
    # The first time does not exist in New York, where clocks skip that hour.
    users = [(*u[:9], {3: "2021-03-14T02:30", 4: "2021-03-14T03:10"}.get(u[0], u[9])) for u in USERS]
    directory = make_directory(spark, users=users)
    log = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 1, 0, None, "Modified", True, 0, 10, None, None, None)], tables.SEARCH_REQUESTS_SCHEMA
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        want = [r.user_id for r in get_users(directory, portal_id=0, sort="Modified").collect()]
        got = [r.user_id for r in batch.answer_search_requests(directory, log).orderBy("row_number").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want and want.index(3) < want.index(4)


def test_routing(request_log):
    routed = {r.request_id: r for r in batch.route_search_requests(
        tables.distinct_requests(request_log)).collect()}
    assert routed[3].branch == "list_portal_users" and routed[3].sort_key == "Priority"
    assert routed[4].term is None and routed[4].branch == "list_portal_users"
    assert routed[5].branch == "search_superusers"
    assert routed[7].branch == "list_superusers" and routed[7].sort_key == "UserName"
    assert routed[2].sort_key == "DisplayName"
    assert routed[9].sort_key is None
    assert routed[11].empty_page and routed[14].empty_page and not routed[12].empty_page
    assert len(routed) == 15


def _log(spark, *arguments):
    rows = [(i, dt.datetime(2024, 1, 1), 1, *a) for i, a in enumerate(arguments)]
    return spark.createDataFrame(rows, tables.SEARCH_REQUESTS_SCHEMA)


def test_flags_order_and_page_share_one_result(spark):
    log = _log(
        spark,
        (0, "a%", "Email", True, 0, 10, None, None, None),
        (0, "a%", "Joined", False, 3, 5, True, False, False),
    )
    assert batch.signed_requests(log)[1].count() == 1


def test_pages_across_blocks_of_sorted_rows(spark, golden, monkeypatch):
    monkeypatch.setattr(batch, "BLOCK", 2)
    log = _log(
        spark,
        (0, None, "Email", False, 1, 3, None, None, None),
        (0, None, "Email", False, 0, 4, True, False, False),
    )
    expected, _ = _brute_force(golden, log)
    assert Counter(tuple(r) for r in batch.answer_search_requests(golden, log).collect()) == expected


def test_two_texts_in_order(spark):
    terms = spark.createDataFrame([("%ab%b%",), ("%ab%ab%",), ("%b%ab%",)], "term string")
    described = batch.described_terms(terms)
    assert {r["shape"] for r in described.collect()} == {"then"}
    values = spark.createDataFrame([("ab",), ("abb",), ("abab",), ("bab",), ("xaby",)], "v string")
    found = batch.match_values(values, described, ["g2"]).join(described.select("term", "term_id"), "term_id")
    assert {(r.term, r.v) for r in found.collect()} == {
        ("%ab%b%", "abb"), ("%ab%b%", "abab"), ("%ab%ab%", "abab"), ("%b%ab%", "abab"), ("%b%ab%", "bab"),
    }


def test_terms_in_several_groups_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(batch, "TERMS_TOGETHER", 2)
    monkeypatch.setattr(batch, "VALUE_GROUPS", 3)
    texts = ["ann", "%nn", "a%", "%n%a%", "_nn%", "[a-c]n%", "%"]
    described = batch.described_terms(spark.createDataFrame([(t,) for t in texts], "term string"))
    values = spark.createDataFrame([(1, "ann"), (2, "ann"), (3, "anna"), (4, "")], "id int, v string")
    found = batch.match_values(values, described).join(described.select("term", "term_id"), "term_id")
    assert Counter((r.id, r.term) for r in found.collect()) == Counter(
        (i, t) for i, v in [(1, "ann"), (2, "ann"), (3, "anna"), (4, "")] for t in texts if patterns.matches(t, v)
    )
