"""Pages that continue from a row give the whole search once, in order."""

from __future__ import annotations

import datetime as dt

import pytest

from rosterlens.plans.directory import search_portal_users
from rosterlens.plans.keyset import search_portal_users_after
from tests.conftest import USER_PORTALS, make_directory

FIELDS = {"Joined": "user_id", "Email": "email", "DisplayName": "display_name", "Modified": "last_modified_on"}


@pytest.fixture(scope="module")
def directory(spark):
    # User 4 is in portal 0 twice with other flags.
    return make_directory(spark, user_portals=[*USER_PORTALS, (4, 0, True, None)])


@pytest.mark.parametrize("ascending", [True, False, None])
@pytest.mark.parametrize("sort", ["Email", "Modified", "Priority"])
def test_a_walk_gives_every_row_once(directory, sort, ascending):
    args = dict(term="%a%", portal_id=0, sort=sort, ascending=ascending)
    want = [tuple(r) for r in search_portal_users(directory, page_size=100, **args).collect()]
    got, value, user = [], None, None
    for _ in range(10):
        rows = search_portal_users_after(directory, after_value=value, after_user_id=user, page_size=2, **args).collect()
        if not rows:
            break
        assert 2 <= len(rows) <= 3 or len(got) + len(rows) == len(want)
        got += [tuple(r)[:-1] for r in rows]
        value, user = rows[-1][FIELDS.get(sort, "user_id")], rows[-1].user_id
    assert got == want and len(want) > 4


def test_positions_need_no_row(directory):
    def users(**args):
        return [r.user_id for r in search_portal_users_after(directory, "%a%", 0, **args).collect()]

    assert users(sort="DisplayName", after_value="ANNA  ", after_user_id=0)[0] == 4
    assert users(sort="Modified", after_value=dt.datetime(2021, 1, 4), after_user_id=7) == [4, 4]
    assert users(sort="Joined", ascending=False, after_value=6, after_user_id=6)[0] == 5
    assert users(page_size=0) == users(page_size=None) == []
