"""Golden pages of the directory search on the hand-written directory."""

from __future__ import annotations

import datetime as dt

import pytest

from rosterlens.operators import matching, profiles
from rosterlens.plans.directory import get_users

# (arguments, expected user ids in order, expected total or None)
CASES = [
    (dict(superusers=True), [2, 1, 8], 3),
    (dict(superusers=True, is_deleted=False, authorised=False), [2, 1], 2),
    (dict(superusers=True, portal_id=0, term="ann%"), [2, 3, 7], 3),
    (dict(superusers=True, portal_id=0, term="carpe%"), [], None),
    (dict(superusers=True, portal_id=-1, term="carpe%"), [1], 1),
    (dict(portal_id=0), [2, 4, 6, 3, 5, 7], 6),
    (dict(portal_id=0, superusers=False), [4, 6, 3, 5, 7], 5),
    (dict(portal_id=None), [], None),
    (dict(portal_id=-1, term="%"), [], None),
    (dict(portal_id=0, authorised=False), [3], 1),
    (dict(portal_id=0, is_deleted=True), [6, 5], 2),
    (dict(portal_id=0, is_deleted=True, term="%"), [6], 1),
    (dict(portal_id=0, term="ann%", ascending=False), [2, 3, 4, 5, 6, 7], 6),
    (dict(portal_id=1, term="ann%"), [], None),
    (dict(portal_id=0, term="ANN"), [2], 1),
    (dict(portal_id=0, term="germ%"), [3], 1),
    (dict(portal_id=0, term="DE"), [], None),
    (dict(portal_id=0, term="wash%"), [3], 1),
    (dict(portal_id=0, term="[b-c]%"), [3, 4, 5, 7], 4),
    (dict(portal_id=0, term="ann[^a]_"), [5, 6], 2),
    (dict(portal_id=0, term="%[%]%"), [7], 1),
    (dict(portal_id=0, term="corp\\dee"), [7], 1),
    (dict(portal_id=0, term="_"), [], None),
    (dict(portal_id=0, term="  "), [2, 4, 6, 3, 5, 7], 6),
    (dict(portal_id=0, sort="Email"), [4, 2, 3, 5, 7, 6], 6),
    (dict(portal_id=0, sort="Modified", ascending=False), [4, 7, 5, 6, 3, 2], 6),
    (dict(portal_id=0, sort="displayname"), [7, 2, 4, 3, 5, 6], 6),
    (dict(portal_id=0, sort="bogus", ascending=False), [2, 3, 4, 5, 6, 7], 6),
    (dict(portal_id=0, sort="Joined", page_index=1, page_size=4), [6, 7], 6),
    (dict(portal_id=0, page_index=2, page_size=4), [], None),
    (dict(portal_id=0, page_index=-1), [], None),
    (dict(portal_id=2), [4, 4], 2),
]


@pytest.mark.parametrize("arguments,expected,total", CASES)
def test_golden_pages(golden, arguments, expected, total):
    rows = get_users(golden, **arguments).collect()
    assert [r.user_id for r in rows] == expected
    totals = {r.total_count for r in rows}
    assert totals == ({total} if expected else set())


def test_page_schema(golden):
    page = get_users(golden, portal_id=0, term="b%")
    assert page.columns == [
        "user_id", "username", "display_name", "email", "created_on",
        "is_deleted", "authorised", "is_superuser", "total_count",
    ]
    assert dict(page.dtypes)["total_count"] == "bigint"


def _day(text):
    return None if text is None else dt.datetime.fromisoformat(text)


EXPECTED_PROFILE = [
    (3, 1, "Annecy", 3, "g5", "2021-07-01"),
    (4, 1, "Bergen", 0, "", "2021-06-01"),
    (5, 1, "Rome", 0, "", "2021-06-01"),
    (3, 2, "Engineering", 0, "", "2021-06-01"),
    (4, 2, "hr", 0, "", "2021-06-01"),
    (5, 2, "", 0, "", "2021-06-01"),
    (3, 3, "Germany", 0, "", None),
    (4, 3, "FR", 0, "", None),
    (5, 3, None, 0, "", None),
    (3, 4, "Washington", 0, "", "2021-06-01"),
    (3, 4, "Washington", 0, "", "2021-06-01"),
    (7, 5, "annual review", 1, "", "2021-06-01"),
    (1, 6, "carpe diem", 3, "", "2021-06-01"),
]


def test_profile_resolution(golden):
    got = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    assert got.columns == profiles.PROFILE_COLUMNS
    rows = sorted(
        (r.user_id, r.definition_id, r.property_value, r.visibility,
         r.extended_visibility, r.last_updated_on)
        for r in got.collect()
    )
    expected = sorted((u, d, v, vis, ext, _day(ts)) for u, d, v, vis, ext, ts in EXPECTED_PROFILE)
    assert rows == expected


def test_data_types(golden):
    rows = profiles.data_types(golden.lists).orderBy("data_type_id").collect()
    assert [(r.data_type_id, r.type_name, r.control_name) for r in rows] == [
        (1, "Text", "TextBox"), (2, "List", "Dropdown"),
        (3, "Country", "CountryPicker"), (4, "Region", "RegionPicker"),
    ]


def test_profile_base(golden):
    got = profiles.profile_base(golden.user_profile, golden.property_definitions, golden.lists)
    rows = {
        (r.user_id, r.definition_id): (r.property_value, r.property_key, r.visibility, r.extended_visibility, r.type_name)
        for r in got.collect()
    }
    assert len(rows) == got.count() == 12
    assert rows[3, 1] == ("Annecy", None, 3, "g5", "Text")
    assert rows[4, 3] == ("11", 11, 0, "", "Country")
    assert rows[7, 5] == ("annual review", None, 1, "", "Text")
    assert rows[1, 6] == ("carpe diem", None, 3, "", "Text")


def test_term_hits_and_matches(golden):
    resolved = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    hits = matching.profile_term_hits(resolved, "ann%", 0)
    assert sorted(map(tuple, hits.collect())) == [(3, 1, "City"), (7, 5, "Notes")]
    found = matching.term_matches(golden.users, resolved, "ann%")
    assert sorted((r.user_id, bool(r.username_hit), bool(r.last_name_hit), r.profile_hits) for r in found.collect()) == [
        (2, True, False, 0), (3, False, False, 1), (4, True, False, 0), (5, False, True, 0), (6, True, False, 0),
        (7, False, False, 1),
    ]
