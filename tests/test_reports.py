"""Data-quality reports on the hand-written directory, with planted faults."""

from __future__ import annotations

from tests.conftest import LISTS, USER_PORTALS, USER_PROFILE, USERS, make_directory

from rosterlens.operators import profiles, reports


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_duplicate_reports(spark):
    # A superuser whose name differs from "root" only by case and a trailing
    # blank, and one membership repeated exactly.
    users = USERS + [(9, "ROOT ", "Root Two", None, None, None, True, False, "2020-01-09", None)]
    portals = USER_PORTALS + [(2, 0, False, True)]
    d = make_directory(spark, users=users, user_portals=portals)
    assert _rows(reports.duplicate_superuser_names(d.users), "username_key", "user_count") == [
        ("root", 2)
    ]
    assert _rows(
        reports.duplicate_memberships(d.user_portals),
        "portal_id", "is_deleted", "authorised", "user_id", "row_count",
    ) == [(0, False, True, 2, 2)]


def test_orphans_and_untyped(golden):
    orphans = reports.orphan_profile_values(golden.user_profile, golden.property_definitions)
    assert _rows(orphans, "definition_id", "value_rows", "user_count") == [(88, 1, 1)]
    untyped = reports.untyped_definitions(
        golden.property_definitions, golden.lists, golden.user_profile
    )
    assert _rows(untyped, "definition_id", "data_type_id", "value_rows") == [(7, 99, 1)]


def test_code_collisions_and_geo_keys(spark):
    lists = LISTS + [(32, "team ", "ENG", None)]
    d = make_directory(spark, lists=lists)
    got = reports.lookup_code_collisions(d.lists).collect()
    found = {(r.list_key, r.value_key): (r.entry_count, r.labels) for r in got}
    assert found[("region", "wa")] == (2, ["Washington", "Western Australia"])
    assert found[("team", "eng")] == (2, ["Engineering"])
    geo = reports.unresolved_geo_keys(d.user_profile, d.property_definitions, d.lists)
    assert _rows(geo, "user_id", "definition_id", "property_key", "property_value") == [
        (5, 3, None, "Spain")
    ]


def test_membership_reports(spark):
    # Memberships of an account that does not exist, and a second flag set.
    portals = USER_PORTALS + [(42, 0, False, True), (42, 0, False, True), (3, 0, True, None)]
    profile = USER_PROFILE + [(42, 1, "Nowhere", None, None, 0, None, None)]
    d = make_directory(spark, user_portals=portals, profile=profile)
    assert _rows(
        reports.memberships_without_user(d.user_portals, d.users),
        "user_id", "portal_id", "membership_rows",
    ) == [(42, 0, 2)]
    assert _rows(reports.profile_rows_without_user(d.user_profile, d.users), "user_id", "value_rows") == [(42, 1)]
    assert _rows(
        reports.conflicting_memberships(d.user_portals), "user_id", "portal_id", "flag_sets"
    ) == [(3, 0, 2), (4, 2, 2)]
    unfindable = reports.unfindable_members(d.users, d.user_portals)
    assert _rows(unfindable, "user_id", "portal_id", "membership_deleted", "user_deleted") == [
        (3, 0, True, False), (4, 2, True, False), (5, 0, True, False),
    ]
    counts = reports.portal_member_counts(d.users, d.user_portals)
    zero = {(r.is_deleted, r.authorised): (r.member_rows, r.superuser_rows)
            for r in counts.collect() if r.portal_id == 0}
    assert zero[(False, True)] == (3, 1)


def test_masked_times_and_types(golden):
    masked = reports.masked_update_times(
        golden.user_profile, golden.property_definitions, golden.lists
    )
    assert [r.user_id for r in masked.orderBy("user_id").collect()] == [3, 4, 5]
    types = profiles.portal_property_types(golden.property_definitions, golden.lists)
    by_id = {r.definition_id: (r.type_name, r.control_name) for r in types.collect()}
    assert by_id[2] == ("List", "Dropdown")
    assert by_id[7] == (None, None)


def test_disclosure_and_outsiders(golden):
    profile = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    audit = reports.search_disclosure_audit(profile, golden.property_definitions, "ann%", 0)
    assert _rows(audit, "user_id", "definition_id", "deleted", "visible") == [(7, 5, True, False)]
    outsiders = reports.superuser_search_outsiders(golden.users, profile, "ann%", 0, None)
    assert _rows(outsiders, "user_id", "profile_hits") == [(3, 1), (7, 1)]
