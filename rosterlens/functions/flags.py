"""Optional three-state filters and scope predicates.

Filters whose argument is ``None`` produce no predicate at all, so Catalyst
never sees them and the remaining ones are pushed to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANY_PORTAL = -1


def optional_flag(c: str | Column, value: bool | None) -> Column | None:
    """``col == value`` when the argument is set; a null flag then fails."""
    if value is None:
        return None
    c = F.col(c) if isinstance(c, str) else c
    return c == F.lit(bool(value))


def exclude_superusers(c: str | Column, superusers: bool | None) -> Column | None:
    """Drop superusers only when the argument is exactly False."""
    if superusers is False:
        c = F.col(c) if isinstance(c, str) else c
        return ~c
    return None


def portal_equals(c: str | Column, portal_id: int | None) -> Column:
    """Plain equality on the membership portal: None matches nothing."""
    c = F.col(c) if isinstance(c, str) else c
    if portal_id is None:
        return F.lit(False)
    return c == F.lit(int(portal_id))


def is_any_portal(portal_id: int | None) -> bool:
    return portal_id is None or portal_id == ANY_PORTAL


def profile_scope(c: str | Column, portal_id: int | None) -> Column | None:
    """Profile rows of one portal, or of every portal (null too) for None/-1."""
    if is_any_portal(portal_id):
        return None
    c = F.col(c) if isinstance(c, str) else c
    return c == F.lit(int(portal_id))


def where_all(df, *conditions):
    """Apply every non-None condition as a filter."""
    for cond in conditions:
        if cond is not None:
            df = df.where(cond)
    return df
