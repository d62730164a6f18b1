"""Directory listings and searches: the four answers of ``get_users``.

* ``list_superusers``: every superuser, optionally by deleted flag.
* ``search_superusers``: superusers matching in an account field, plus any
  user, superuser or not, with a matching profile value in scope.
* ``list_portal_users``: the memberships of one portal joined to their users;
  both status flags come from the membership.
* ``search_portal_users``: members of one portal matching in an account field
  or a profile value; a set ``is_deleted`` is tested on the user and on the
  membership.

Each returns one ordered page with ``total_count`` on every row.  The
``*_rows`` functions give the unpaged rows, so callers who want many pages
can persist them once.  Options switch on the behaviour the search
apparently intended: ``strict`` superuser search, ``any_portal`` for a null
or -1 portal, ``membership_deleted_only``, ``visible_only`` and
``count_hits`` ranking.

Plans join memberships to users on ``user_id`` only; one portal may hold
most memberships, so nothing is ever shuffled on ``portal_id`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import patterns
from rosterlens.functions.flags import (
    exclude_superusers,
    is_any_portal,
    optional_flag,
    portal_equals,
    where_all,
)
from rosterlens.functions.text import fold, term_matcher
from rosterlens.operators import matching
from rosterlens.operators.ordering import page, sort_order
from rosterlens.operators.profiles import profile as resolve_profile
from rosterlens.sources.tables import Directory

PAGE_COLUMNS = [
    "user_id",
    "username",
    "display_name",
    "email",
    "created_on",
    "is_deleted",
    "authorised",
    "is_superuser",
]
USER_COLUMNS = [
    "user_id",
    "username",
    "display_name",
    "email",
    "created_on",
    "is_superuser",
    "last_modified_on",
]
MEMBER_TIES = ["user_id", "is_deleted", "authorised"]
ANY_PORTAL_TIES = ["user_id", "portal_id", "is_deleted", "authorised"]


def resolved_profile(directory: Directory) -> DataFrame:
    """The materialised profile when the directory carries one, else the view."""
    if directory.profile is not None:
        return directory.profile
    return resolve_profile(
        directory.user_profile, directory.property_definitions, directory.lists
    )


# ---------------------------------------------------------------- superusers


def superuser_rows(directory: Directory, is_deleted: bool | None = None) -> DataFrame:
    users = where_all(
        directory.users.where(F.col("is_superuser")),
        optional_flag("is_deleted", is_deleted),
    )
    return users.select(*USER_COLUMNS, "is_deleted", F.lit(True).alias("authorised"))


def list_superusers(
    directory: Directory,
    is_deleted: bool | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
    page_index: int | None = 0,
    page_size: int | None = 10,
) -> DataFrame:
    """Every superuser as one page; Priority orders by username."""
    rows = superuser_rows(directory, is_deleted)
    order = sort_order(sort, ascending, fold("username"), ["user_id"])
    return page(rows, order, page_index, page_size, PAGE_COLUMNS)


def superuser_search_rows(
    directory: Directory,
    term: str,
    portal_id: int | None = None,
    is_deleted: bool | None = None,
    strict: bool = False,
) -> DataFrame:
    """Unpaged rows of the superuser search (one row per user).

    As coded, a profile match admits any user; ``strict`` admits only
    superusers.  Rows carry ``profile_hit`` for reports on outsiders.
    """
    matcher = term_matcher(term)
    users = where_all(directory.users, optional_flag("is_deleted", is_deleted))
    hits = matching.hit_users(
        matching.profile_matches(resolved_profile(directory), term, portal_id)
    )
    joined = users.join(hits, "user_id", "left")
    profile_hit = F.col("profile_hit").isNotNull()
    account = matching.account_match(matcher)
    if strict:
        keep = F.col("is_superuser") & (account | profile_hit)
    else:
        keep = (F.col("is_superuser") & account) | profile_hit
    return joined.where(keep).select(
        *USER_COLUMNS,
        "is_deleted",
        F.lit(True).alias("authorised"),
        profile_hit.alias("profile_hit"),
    )


def search_superusers(
    directory: Directory,
    term: str,
    portal_id: int | None = None,
    is_deleted: bool | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
    page_index: int | None = 0,
    page_size: int | None = 10,
    strict: bool = False,
) -> DataFrame:
    """Superuser search as one page; Priority ties every row.

    Hidden and deleted properties are searched too, so a match can disclose
    a private value (see ``search_disclosure_audit``).
    """
    rows = superuser_search_rows(directory, term, portal_id, is_deleted, strict)
    order = sort_order(sort, ascending, None, ["user_id"])
    return page(rows, order, page_index, page_size, PAGE_COLUMNS)


# ------------------------------------------------------------ portal members


def _memberships(
    directory: Directory,
    portal_id: int | None,
    authorised: bool | None,
    is_deleted: bool | None,
    any_portal: bool,
) -> DataFrame:
    members = directory.user_portals.select(
        "user_id",
        "portal_id",
        F.col("is_deleted").alias("member_deleted"),
        F.col("authorised").alias("member_authorised"),
    )
    scope = None if any_portal and is_any_portal(portal_id) else portal_equals("portal_id", portal_id)
    return where_all(
        members,
        scope,
        optional_flag("member_authorised", authorised),
        optional_flag("member_deleted", is_deleted),
    )


def _member_output(joined: DataFrame, any_portal: bool, extra: list[str] = ()) -> DataFrame:
    portal = ["portal_id"] if any_portal else []
    return joined.select(
        *USER_COLUMNS,
        F.col("member_deleted").alias("is_deleted"),
        F.col("member_authorised").alias("authorised"),
        *portal,
        *extra,
    )


def membership_rows(
    directory: Directory,
    portal_id: int | None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
    any_portal: bool = False,
) -> DataFrame:
    """Unpaged rows of a portal listing, one per membership row."""
    members = _memberships(directory, portal_id, authorised, is_deleted, any_portal)
    users = where_all(
        directory.users.select(*USER_COLUMNS),
        exclude_superusers("is_superuser", superusers),
    )
    return _member_output(members.join(users, "user_id"), any_portal)


def list_portal_users(
    directory: Directory,
    portal_id: int | None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
    page_index: int | None = 0,
    page_size: int | None = 10,
    any_portal: bool = False,
) -> DataFrame:
    """Members of one portal as one page; Priority orders by username.

    A null portal matches nothing and -1 only memberships stored as -1,
    unless ``any_portal`` makes both mean every portal (the page then also
    shows each membership's ``portal_id``).
    """
    rows = membership_rows(directory, portal_id, authorised, is_deleted, superusers, any_portal)
    ties = ANY_PORTAL_TIES if any_portal else MEMBER_TIES
    order = sort_order(sort, ascending, fold("username"), ties)
    columns = PAGE_COLUMNS + (["portal_id"] if any_portal else [])
    out = page(rows, order, page_index, page_size, columns)
    if any_portal:
        out = out.select(*PAGE_COLUMNS, "total_count", "portal_id")
    return out


def portal_search_rows(
    directory: Directory,
    term: str,
    portal_id: int | None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
    membership_deleted_only: bool = False,
    visible_only: bool = False,
    any_portal: bool = False,
    count_hits: bool = False,
) -> DataFrame:
    """Unpaged rows of a portal search, one per distinct membership state.

    The portal's members are joined to their accounts first, so that a search
    costs what the portal holds; only they meet the profile hits and the
    account test.
    """
    matcher = term_matcher(term)
    users = where_all(
        directory.users,
        None if membership_deleted_only else optional_flag("is_deleted", is_deleted),
        exclude_superusers("is_superuser", superusers),
    )
    members = _memberships(directory, portal_id, authorised, is_deleted, any_portal)
    users = members.join(users, "user_id")
    hits = matching.profile_matches(
        resolved_profile(directory),
        term,
        portal_id,
        directory.property_definitions,
        visible_only,
    )
    if count_hits:
        per_user = matching.hit_definition_counts(hits)
        scored = users.join(per_user, "user_id", "left").withColumn(
            "hit_count",
            matching.account_hit_count(matcher) + F.coalesce("profile_hits", F.lit(0)),
        )
        matched = scored.where(F.col("hit_count") > 0)
    else:
        matched = users.join(matching.hit_users(hits), "user_id", "left").where(
            matching.account_match(matcher) | F.col("profile_hit").isNotNull()
        )
    return _member_output(matched, any_portal, ["hit_count"] if count_hits else []).distinct()


def search_portal_users(
    directory: Directory,
    term: str,
    portal_id: int | None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
    page_index: int | None = 0,
    page_size: int | None = 10,
    membership_deleted_only: bool = False,
    visible_only: bool = False,
    any_portal: bool = False,
    count_hits: bool = False,
) -> DataFrame:
    """Portal search as one page; Priority ties every row unless ``count_hits``.

    With ``count_hits`` the page gains ``hit_count`` (matching account
    fields plus distinct matching definitions) and Priority orders by it.
    """
    rows = portal_search_rows(
        directory,
        term,
        portal_id,
        authorised,
        is_deleted,
        superusers,
        membership_deleted_only,
        visible_only,
        any_portal,
        count_hits,
    )
    ties = ANY_PORTAL_TIES if any_portal else MEMBER_TIES
    priority = F.col("hit_count") if count_hits else None
    order = sort_order(sort, ascending, priority, ties)
    extra = (["portal_id"] if any_portal else []) + (["hit_count"] if count_hits else [])
    out = page(rows, order, page_index, page_size, PAGE_COLUMNS + extra)
    return out.select(*PAGE_COLUMNS, "total_count", *extra)


# --------------------------------------------------------------- entry point


def get_users(
    directory: Directory,
    portal_id: int | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
    page_index: int | None = 0,
    page_size: int | None = 10,
    term: str | None = None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
) -> DataFrame:
    """The directory search: normalise the arguments, answer with one branch.

    A null or blank term selects a listing; a null or blank sort means
    Priority.  ``superusers`` True answers from the superuser branches,
    anything else (None keeps superusers who are members, False drops them)
    from the portal branches.  Rows come in row order.
    """
    term = patterns.normalise_term(term)
    paging = dict(sort=sort, ascending=ascending, page_index=page_index, page_size=page_size)
    if superusers is True:
        if term is None:
            return list_superusers(directory, is_deleted, **paging)
        return search_superusers(directory, term, portal_id, is_deleted, **paging)
    if term is None:
        return list_portal_users(
            directory, portal_id, authorised, is_deleted, superusers, **paging
        )
    return search_portal_users(
        directory, term, portal_id, authorised, is_deleted, superusers, **paging
    )


def branch_name(superusers: bool | None, term: str | None) -> str:
    """Which of the four answers ``get_users`` gives for these arguments."""
    listing = patterns.normalise_term(term) is None
    if superusers is True:
        return "list_superusers" if listing else "search_superusers"
    return "list_portal_users" if listing else "search_portal_users"
