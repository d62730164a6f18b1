"""Portal search pages that continue from a row instead of an offset.

A client that walks a result passes the sort value and user id of the last
row it saw.  The next page is then a filter and a top-k of one page, however
deep the walk has come, where an offset would keep every row before it.
Accounts that join or leave between two fetches shift no later page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterlens.functions.text import fold
from rosterlens.operators.ordering import empty_like, normalise_sort, sort_key, total_count
from rosterlens.plans.directory import MEMBER_TIES, PAGE_COLUMNS, portal_search_rows
from rosterlens.sources.tables import Directory

# A user's rows differ in two flags of three states each (true, false, null).
ROWS_PER_USER = 9


def _position(sort_name: str, value: str | int | dt.datetime | None) -> Column:
    """``value`` as the search's order compares it."""
    if sort_name == "Joined":
        return F.lit(value).cast("long")
    if sort_name == "Modified":
        # Through text, since a literal time would be shifted by the session's time zone.
        return F.lit(None if value is None else str(value)).cast("timestamp_ntz")
    return fold(F.lit(value).cast("string"))


def _after(key: Column, position: Column, at_null: bool, user_id: int, ascending: bool) -> Column:
    """Rows behind (position, user_id); nulls come first ascending and last descending."""
    later_user = F.col("user_id") > F.lit(user_id)
    if at_null:
        tied = key.isNull() & later_user
        return tied | key.isNotNull() if ascending else tied
    tied = (key == position) & later_user
    return (key > position) | tied if ascending else (key < position) | key.isNull() | tied


def search_portal_users_after(
    directory: Directory,
    term: str,
    portal_id: int | None,
    after_value: str | int | dt.datetime | None = None,
    after_user_id: int | None = None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
    page_size: int | None = 10,
) -> DataFrame:
    """The page of ``search_portal_users`` behind a sort value and user id.

    No row need exist at that position.  A null ``after_user_id`` starts at the
    first row, a null ``after_value`` stands among the rows without a sort
    value, and where the sort ties all rows only ``after_user_id`` counts.  The
    rows of one user are never split over two pages, so a page may hold a few
    more than ``page_size``.  ``total_count`` counts the whole search.
    """
    columns = [*PAGE_COLUMNS, "last_modified_on"]
    rows = portal_search_rows(directory, term, portal_id, authorised, is_deleted, superusers)
    if page_size is None or page_size <= 0:
        return empty_like(rows, columns).select(*PAGE_COLUMNS, "total_count", "last_modified_on")
    name = normalise_sort(sort)
    key = None if ascending is None else sort_key(name, None)
    by_user = [F.col("user_id").asc_nulls_first()]
    if key is not None:
        by_user.insert(0, key.asc_nulls_first() if ascending else key.desc_nulls_last())
    rest = rows
    if after_user_id is not None and key is None:
        rest = rows.where(F.col("user_id") > F.lit(after_user_id))
    elif after_user_id is not None:
        rest = rows.where(_after(key, _position(name, after_value), after_value is None, after_user_id, ascending))
    order = [*by_user, *[F.col(t).asc_nulls_first() for t in MEMBER_TIES[1:]]]
    # A top-k of one page and the last user's other rows; users rank by their first row.
    page = rest.orderBy(*order).limit(page_size + ROWS_PER_USER - 1)
    whole_users = page.withColumn("first_row", F.rank().over(Window.orderBy(*by_user))).where(F.col("first_row") <= page_size)
    return whole_users.orderBy(*order).select(*PAGE_COLUMNS, total_count(rows).alias("total_count"), "last_modified_on")
