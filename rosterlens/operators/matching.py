"""Pattern matching over account fields and resolved profile values.

A search looks at five account fields (username, display name, email, and a
non-blank first or last name) and at every non-blank resolved profile value
in the portal's scope.  Rather than one scan of ``users`` per field, the
account test is a single OR-ed predicate over one scan; profile matches are
reduced to distinct user ids (partial aggregation before the shuffle) and
left-joined on ``user_id``, which the adaptive planner turns into a broadcast
join whenever the hit set is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.flags import profile_scope, where_all
from rosterlens.functions.text import Matcher, hit, non_blank, term_matcher

ACCOUNT_FIELDS = ("username", "display_name", "email", "first_name", "last_name")
# First and last names only match when they are not blank.
GUARDED_FIELDS = ("first_name", "last_name")


def field_hits(matcher: Matcher) -> dict[str, Column]:
    """One null-free match flag per account field."""
    return {
        field: hit(matcher, field, guard_blank=field in GUARDED_FIELDS)
        for field in ACCOUNT_FIELDS
    }


def account_match(matcher: Matcher) -> Column:
    """True when any of the five account fields matches."""
    flags = list(field_hits(matcher).values())
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def account_hit_count(matcher: Matcher) -> Column:
    """How many of the five account fields match (0 to 5)."""
    total = None
    for flag in field_hits(matcher).values():
        term = flag.cast("long")
        total = term if total is None else total + term
    return total


def profile_matches(
    profile: DataFrame,
    term: str,
    portal_id: int | None,
    definitions: DataFrame | None = None,
    visible_only: bool = False,
) -> DataFrame:
    """Resolved profile rows whose non-blank value fits ``term`` in scope.

    The portal filter is stated before the match so that Catalyst can push
    it through the resolution joins to the definitions.  With
    ``visible_only`` a match also needs a visible, undeleted definition.
    """
    matcher = term_matcher(term)
    rows = where_all(profile, profile_scope("portal_id", portal_id))
    rows = rows.where(non_blank("property_value") & matcher(F.col("property_value")))
    if visible_only:
        if definitions is None:
            raise ValueError("visible_only needs the property definitions")
        shown = definitions.where(
            (F.col("visible") == F.lit(True)) & (F.col("deleted") == F.lit(False))
        ).select("definition_id")
        rows = rows.join(shown, "definition_id", "left_semi")
    return rows


def profile_term_hits(profile: DataFrame, term: str, portal_id: int | None) -> DataFrame:
    """Distinct (user, definition) pairs with a matching value in scope."""
    return (
        profile_matches(profile, term, portal_id)
        .select("user_id", "definition_id", "property_name")
        .dropDuplicates(["user_id", "definition_id"])
    )


def hit_users(profile_hits: DataFrame) -> DataFrame:
    """Distinct user ids of profile hits, flagged for a left join."""
    return profile_hits.select("user_id").distinct().withColumn("profile_hit", F.lit(True))


def hit_definition_counts(profile_hits: DataFrame) -> DataFrame:
    """Per user, the number of distinct definitions with a matching value."""
    return profile_hits.groupBy("user_id").agg(
        F.countDistinct("definition_id").alias("profile_hits")
    )


def term_matches(users: DataFrame, profile: DataFrame, term: str) -> DataFrame:
    """Every user the term matches anywhere, with per-field flags.

    No status, superuser, membership or portal filter applies; profile hits
    count distinct definitions over every portal.
    """
    matcher = term_matcher(term)
    flags = field_hits(matcher)
    counts = hit_definition_counts(profile_matches(profile, term, None))
    hit_columns = [f"{field}_hit" for field in ACCOUNT_FIELDS]
    scored = users.select(
        "user_id", *[flags[f].alias(f"{f}_hit") for f in ACCOUNT_FIELDS]
    ).join(counts, "user_id", "left")
    scored = scored.withColumn(
        "profile_hits", F.coalesce("profile_hits", F.lit(0)).cast("long")
    )
    any_hit = F.col("profile_hits") > 0
    for column in hit_columns:
        any_hit = any_hit | F.col(column)
    return scored.where(any_hit).select("user_id", *hit_columns, "profile_hits")
