"""Reports on the search logs, and the export of member profiles."""

from __future__ import annotations

import datetime as dt

from rosterlens.operators import profiles
from rosterlens.plans import directory, requests, search_log
from rosterlens.sources import extracts, tables

AT = dt.datetime(2024, 1, 1)


def test_empty_searches(spark, golden):
    # Made-up requests: (id, portal, term, page).
    rows = [(1, 0, "ann", 0), (1, 0, "ann", 0), (2, 0, "anne", 7), (3, 0, "zzz", 0), (4, 0, "ann%", 9), (5, 0, None, 0), (6, 1, "an_", 0)]
    log = spark.createDataFrame(
        [(i, AT, 1, p, t, None, None, n, 10, None, None, None) for i, p, t, n in rows], tables.SEARCH_REQUESTS_SCHEMA
    )
    got = search_log.empty_searches(golden, log).collect()
    assert sorted(map(tuple, got)) == [(2, 0, "anne", 2), (3, 0, "zzz", 0), (6, 1, "an_", 0)]


def test_page_walks(spark, golden):
    # Made-up pages of portal 0, which lists six members: (id, session, page, size).
    rows = [
        (11, 1, 0, 4), (12, 1, 1, 4), (13, 1, 1, 4), (14, 1, 2, 4), (14, 1, 2, 4), (15, 1, None, 4),
        (21, 2, 2, 2), (22, 2, -1, 2), (31, 3, 5, 4), (41, 4, 0, None), (51, 4, 0, 100_000),
    ]
    log = spark.createDataFrame(
        [(s, i, AT, 9, 0, None, "Email", True, n, size, None, None, None) for i, s, n, size in rows], tables.PAGE_REQUESTS_SCHEMA
    )
    got = search_log.page_walk_coverage(golden, log).collect()
    assert sorted(map(tuple, got)) == [
        (11, 1, 9, 5, 1, 6, 6), (21, 2, 9, 2, 2, 2, 6), (31, 3, 9, 1, None, 0, 6), (41, 4, 9, 1, None, 0, 6),
        (51, 4, 9, 1, 0, 6, 6),
    ]


def test_member_profiles(golden):
    resolved = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    got = {
        (r.portal_id, r.user_id, r.is_deleted): [(p.definition_id, p.property_name, p.property_values) for p in r.properties]
        for r in extracts.member_profile_rows(golden.users, golden.user_portals, resolved).collect()
    }
    assert len(got) == 9
    assert got[0, 3, False] == [(1, "City", ["Annecy"]), (2, "Team", ["Engineering"]), (3, "Country", ["Germany"]), (4, "Region", ["Washington"])]
    assert got[0, 7, False] == [(5, "Notes", ["annual review"])]
    assert got[1, 3, False] == got[0, 2, False] == []


def test_disclosures(spark, golden):
    # Made-up requests: (id, portal, term, superusers). User 7 is found by deleted notes only, user 1 by a
    # motto that is not marked visible, and users 2 to 6 by names or open properties.
    rows = [(1, 0, "ann%", None), (2, -1, "carpe%", True), (3, 0, "%re%", None), (4, 0, None, None), (5, 1, "ann%", None), (1, 0, "ann%", None)]
    log = spark.createDataFrame(
        [(i, AT, 9, p, t, "Joined", True, 0, 10, None, None, s) for i, p, t, s in rows], tables.SEARCH_REQUESTS_SCHEMA
    )
    got = sorted(map(tuple, search_log.search_log_disclosures(golden, log).collect()))
    assert got == [
        (1, 7, 5, 9, "Notes", False, True), (2, 1, 6, 9, "Motto", None, False), (3, 7, 5, 9, "Notes", False, True),
    ]


def test_disclosures_equal_searches_with_and_without_hidden_properties(spark, golden):
    terms = ["%a%", "_n%", "%e", "[a-c]%", "%"]
    log = spark.createDataFrame(
        [(i, AT, 9, 0, t, "Joined", True, 0, 100, None, None, None) for i, t in enumerate(terms)], tables.SEARCH_REQUESTS_SCHEMA
    )
    want = set()
    for i, t in enumerate(terms):
        found = [
            {r.user_id for r in directory.search_portal_users(golden, t, 0, page_size=100, visible_only=v).collect()}
            for v in (False, True)
        ]
        want |= {(i, u) for u in found[0] - found[1]}
    got = search_log.search_log_disclosures(golden, log).collect()
    assert {(r.request_id, r.user_id) for r in got} == want
    assert not [r for r in got if r.visible and not r.deleted]


def test_reasons_are_looked_up_for_shown_users_alone(spark, golden):
    terms = requests.described_terms(spark.createDataFrame([("%ann%",)], "term string"))
    pairs = terms.selectExpr("term_id", "explode(array(3L, 7L)) AS user_id")
    by_account, by_profile = requests.hits_of_users(golden, pairs, terms)
    assert by_account.count() == 0
    assert sorted((r.user_id, r.definition_id) for r in by_profile.collect()) == [(3, 1), (7, 5)]


def test_totals_need_no_rows_of_users(spark, golden):
    log = spark.createDataFrame(
        [(1, AT, 9, 0, "%a%", "Email", True, 0, 4, None, None, None)], tables.SEARCH_REQUESTS_SCHEMA
    )
    parts = requests.result_parts(golden, requests.signed_requests(log)[1]).collect()
    assert parts and all(r.user_id is None for r in parts)


def test_only_values_of_shown_users_are_resolved(spark, golden):
    terms = requests.described_terms(spark.createDataFrame([("%ann%",)], "term string"))
    pairs = terms.selectExpr("term_id", "7L AS user_id")
    for hits in requests.hits_of_users(golden, pairs, terms):
        assert "LeftSemi" in hits._jdf.queryExecution().optimizedPlan().toString()
