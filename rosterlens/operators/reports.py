"""Data-quality reports on the directory tables.

Each report names rows that the searches silently drop, multiply or
disclose.  They are grouped aggregates: Spark aggregates partially inside
each task before shuffling, so a hot key (one portal with most memberships,
one definition with a tenth of the values) costs one partial row per task.
Anti-joins against the fixed-size catalogues are broadcast by the planner;
anti-joins between two large tables shuffle both on ``user_id`` after the
large side has been reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import fold
from rosterlens.operators import matching
from rosterlens.operators.profiles import attach_definitions, data_types, profile_base

GEO_TYPES = ("region", "country")


def orphan_profile_values(user_profile: DataFrame, property_definitions: DataFrame) -> DataFrame:
    """Stored values whose definition does not exist (resolution drops them)."""
    orphans = user_profile.join(
        property_definitions.select("definition_id"), "definition_id", "left_anti"
    )
    return orphans.groupBy("definition_id").agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.countDistinct("user_id").alias("user_count"),
    )


def untyped_definitions(
    property_definitions: DataFrame, lists: DataFrame, user_profile: DataFrame
) -> DataFrame:
    """Definitions whose data type is no DataType entry, with their value count."""
    types = data_types(lists).select("data_type_id")
    untyped = property_definitions.join(types, "data_type_id", "left_anti").select(
        "definition_id", "portal_id", "property_name", "data_type_id"
    )
    counts = (
        user_profile.select("definition_id")
        .join(untyped.select("definition_id"), "definition_id", "left_semi")
        .groupBy("definition_id")
        .agg(F.count(F.lit(1)).alias("value_rows"))
    )
    return untyped.join(counts, "definition_id", "left").select(
        "definition_id",
        "portal_id",
        "property_name",
        "data_type_id",
        F.coalesce("value_rows", F.lit(0)).cast("long").alias("value_rows"),
    )


def lookup_code_collisions(lists: DataFrame) -> DataFrame:
    """(list, code) pairs held by two or more entries, compared folded."""
    return (
        lists.groupBy(fold("list_name").alias("list_key"), fold("value").alias("value_key"))
        .agg(
            F.count(F.lit(1)).alias("entry_count"),
            F.array_sort(F.collect_set("text")).alias("labels"),
        )
        .where(F.col("entry_count") >= 2)
    )


def unresolved_geo_keys(
    user_profile: DataFrame, property_definitions: DataFrame, lists: DataFrame
) -> DataFrame:
    """Region and Country values whose key finds no entry (they resolve to null)."""
    base = profile_base(user_profile, property_definitions, lists)
    geo = base.where(fold("type_name").isin(*GEO_TYPES))
    entries = lists.select(F.col("entry_id").alias("property_key"))
    # A null key never equals an entry id, so the anti-join keeps it.
    return geo.join(entries, "property_key", "left_anti").select(
        "user_id", "definition_id", "property_key", "property_value"
    )


def profile_rows_without_user(user_profile: DataFrame, users: DataFrame) -> DataFrame:
    """Profile values stored for user ids that have no account."""
    per_user = user_profile.groupBy("user_id").agg(F.count(F.lit(1)).alias("value_rows"))
    return per_user.join(users.select("user_id"), "user_id", "left_anti")


def memberships_without_user(user_portals: DataFrame, users: DataFrame) -> DataFrame:
    """Memberships of user ids that have no account, per user and portal."""
    orphans = user_portals.join(users.select("user_id"), "user_id", "left_anti")
    return orphans.groupBy("user_id", "portal_id").agg(
        F.count(F.lit(1)).alias("membership_rows")
    )


def conflicting_memberships(user_portals: DataFrame) -> DataFrame:
    """Users holding one portal's membership with more than one flag set.

    Flags are compared as a pair in which a null is a value of its own.
    """
    pairs = user_portals.select(
        "user_id", "portal_id", F.struct("is_deleted", "authorised").alias("flags")
    )
    return (
        pairs.groupBy("user_id", "portal_id")
        .agg(F.countDistinct("flags").alias("flag_sets"))
        .where(F.col("flag_sets") > 1)
    )


def unfindable_members(users: DataFrame, user_portals: DataFrame) -> DataFrame:
    """Members whose account and membership deleted flags differ."""
    members = user_portals.select(
        "user_id", "portal_id", F.col("is_deleted").alias("membership_deleted")
    )
    accounts = users.select("user_id", F.col("is_deleted").alias("user_deleted"))
    return (
        members.join(accounts, "user_id")
        .where(F.col("membership_deleted") != F.col("user_deleted"))
        .select("user_id", "portal_id", "membership_deleted", "user_deleted")
        .distinct()
    )


def portal_member_counts(users: DataFrame, user_portals: DataFrame) -> DataFrame:
    """Membership rows per portal and flag pair, with the superuser share."""
    accounts = users.select("user_id", "is_superuser")
    return (
        user_portals.join(accounts, "user_id")
        .groupBy("portal_id", "is_deleted", "authorised")
        .agg(
            F.count(F.lit(1)).alias("member_rows"),
            F.sum(F.col("is_superuser").cast("long")).alias("superuser_rows"),
        )
    )


def duplicate_superuser_names(users: DataFrame) -> DataFrame:
    """Superuser usernames that collide once case and trailing blanks go."""
    return (
        users.where(F.col("is_superuser"))
        .groupBy(fold("username").alias("username_key"))
        .agg(F.count(F.lit(1)).alias("user_count"))
        .where(F.col("user_count") >= 2)
    )


def duplicate_memberships(user_portals: DataFrame) -> DataFrame:
    """Membership rows repeated with the same portal, flags and user."""
    return (
        user_portals.groupBy("portal_id", "is_deleted", "authorised", "user_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


def masked_update_times(
    user_profile: DataFrame, property_definitions: DataFrame, lists: DataFrame
) -> DataFrame:
    """Resolved rows whose own update time is masked by a definition without one."""
    joined = attach_definitions(user_profile, property_definitions, lists)
    return joined.where(
        F.col("definition_modified_on").isNull() & F.col("value_updated_on").isNotNull()
    ).select("user_id", "definition_id", "value_updated_on")


def search_disclosure_audit(
    profile: DataFrame, property_definitions: DataFrame, term: str, portal_id: int | None
) -> DataFrame:
    """Profile hits of a term that come from hidden or deleted properties."""
    hits = matching.profile_term_hits(profile, term, portal_id)
    definitions = property_definitions.select("definition_id", "deleted", "visible")
    exposed = (F.col("deleted") == F.lit(True)) | ~F.coalesce(F.col("visible"), F.lit(False))
    return hits.join(definitions, "definition_id").where(exposed).select(
        "user_id", "definition_id", "property_name", "deleted", "visible"
    )


def superuser_search_outsiders(
    users: DataFrame,
    profile: DataFrame,
    term: str,
    portal_id: int | None,
    is_deleted: bool | None,
) -> DataFrame:
    """Ordinary users a superuser search returns through profile matches."""
    ordinary = users.where(~F.col("is_superuser"))
    if is_deleted is not None:
        ordinary = ordinary.where(F.col("is_deleted") == F.lit(bool(is_deleted)))
    counts = matching.hit_definition_counts(matching.profile_matches(profile, term, portal_id))
    return ordinary.join(counts, "user_id").select(
        "user_id", "username", F.col("profile_hits").cast("long").alias("profile_hits")
    )
