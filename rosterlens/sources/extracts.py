"""Search-friendly extracts written as Parquet tables.

Each extract is a narrow, sorted copy that makes one kind of lookup cheap:

* name lookups (first, last, display name) carry a lower-cased ``name_key``
  and are written globally ordered by it, so a case-insensitive prefix search
  reads one range of row groups (Parquet min/max statistics prune the rest);
* ``superuser_extract`` holds only superusers, ordered by folded username;
* ``memberships_by_portal`` is partitioned by portal, so a portal listing
  reads one directory;
* ``profile_value_lookup`` holds non-blank resolved values with a folded key,
  partitioned by portal and ordered by key;
* ``materialise_profile`` writes the resolved profile once for repeated
  searches.

Global order comes from a range-partitioned sort on the full key, never from
one task.  Partitioned writes are range-partitioned on (portal, key), so a
portal holding most rows is spread over many tasks while each task still
writes few portal directories.  Writers refuse to replace an existing
folder: every run writes a new one, and ``materialise_profile`` switches a
catalogue view to the newest version.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import fold, non_blank
from rosterlens.operators.match_index import account_values, profile_values, write_match_index
from rosterlens.sources.tables import Directory

NAME_FIELDS = ("first_name", "last_name", "display_name")


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # The schema is stated, since an empty table has no file to infer it from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def name_lookup_rows(users: DataFrame, field: str) -> DataFrame:
    """Rows of a name lookup: blank first/last names are left out."""
    if field not in NAME_FIELDS:
        raise ValueError(f"no name lookup for {field!r}")
    rows = users if field == "display_name" else users.where(non_blank(field))
    return rows.select(
        field,
        F.lower(F.col(field)).alias("name_key"),
        "is_superuser",
        "is_deleted",
        "user_id",
    )


def write_name_lookup(users: DataFrame, field: str, path: str) -> DataFrame:
    """Write a name lookup ordered by ``name_key`` (nulls first), then user id."""
    rows = name_lookup_rows(users, field)
    ordered = rows.orderBy(F.col("name_key").asc_nulls_first(), F.col("user_id").asc())
    return _write(ordered, path)


SUPERUSER_COLUMNS = [
    "user_id",
    "username",
    "display_name",
    "first_name",
    "last_name",
    "email",
    "last_modified_on",
    "is_deleted",
    "created_on",
]


def write_superuser_extract(users: DataFrame, path: str) -> DataFrame:
    """Write every superuser ordered by folded username, then user id."""
    rows = users.where(F.col("is_superuser")).select(*SUPERUSER_COLUMNS)
    ordered = rows.orderBy(fold("username").asc_nulls_first(), F.col("user_id").asc())
    return _write(ordered, path)


def write_memberships_by_portal(user_portals: DataFrame, path: str) -> DataFrame:
    """Write memberships partitioned by portal, ordered for portal listings.

    Within a portal: undeleted first, then authorised first, then user id,
    nulls last.
    """
    within = [
        F.col("is_deleted").asc_nulls_last(),
        F.col("authorised").desc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
    ]
    rows = user_portals.select("user_id", "portal_id", "is_deleted", "authorised")
    ordered = rows.repartitionByRange(F.col("portal_id").asc_nulls_first(), *within)
    ordered = ordered.sortWithinPartitions(F.col("portal_id").asc_nulls_first(), *within)
    return _write(ordered, path, partition_by="portal_id")


def profile_value_lookup_rows(profile: DataFrame) -> DataFrame:
    """Distinct non-blank resolved values with their lower-cased key."""
    rows = profile.where(non_blank("property_value")).select(
        "portal_id", "property_value", "definition_id", "user_id"
    )
    return rows.distinct().select(
        "portal_id",
        F.lower("property_value").alias("value_key"),
        "property_value",
        "definition_id",
        "user_id",
    )


def write_profile_value_lookup(profile: DataFrame, path: str) -> DataFrame:
    """Write the value lookup partitioned by portal, ordered by key then user."""
    keys = [
        F.col("portal_id").asc_nulls_first(),
        F.col("value_key").asc_nulls_first(),
        F.col("user_id").asc(),
    ]
    rows = profile_value_lookup_rows(profile)
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return _write(ordered, path, partition_by="portal_id")


def write_profile(profile: DataFrame, path: str) -> DataFrame:
    """Write the resolved profile partitioned by portal, ordered by user."""
    keys = [F.col("portal_id").asc_nulls_first(), F.col("user_id").asc()]
    ordered = profile.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return _write(ordered, path, partition_by="portal_id")


def materialise_profile(profile: DataFrame, root: str, view_name: str) -> DataFrame:
    """Write the resolved profile as a new version and point ``view_name`` at it.

    The table is partitioned by portal (null portal in its own partition).
    ``view_name`` is a view in the catalogue: all sessions that share it switch
    to the new version as a whole.  Older versions stay where they are for their
    owner to retire.
    """
    path = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    write_profile(profile, path)
    spark = profile.sparkSession
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(profile.columns)} FROM parquet.`{path}`")
    return spark.table(view_name)


def member_profile_rows(users: DataFrame, user_portals: DataFrame, profile: DataFrame) -> DataFrame:
    """Every distinct membership of an existing user with its readable profile values.

    ``properties`` lists the properties of the membership's portal by definition
    id, each with its distinct non-blank values in code-point order.
    """
    values = (
        profile.where(non_blank("property_value"))
        .groupBy("user_id", "portal_id", "definition_id")
        .agg(
            F.min("property_name").alias("property_name"),
            F.array_sort(F.collect_set("property_value")).alias("property_values"),
        )
        .groupBy("user_id", "portal_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("definition_id", "property_name", "property_values"))).alias("properties")
        )
    )
    none = F.array().cast(values.schema["properties"].dataType)
    members = user_portals.select("portal_id", "user_id", "is_deleted", "authorised").distinct()
    return (
        members.join(users.select("user_id", "username", "display_name", "email"), "user_id")
        .join(values, ["user_id", "portal_id"], "left")
        .select(*members.columns, "username", "display_name", "email", F.coalesce("properties", none).alias("properties"))
    )


def write_member_profiles(users: DataFrame, user_portals: DataFrame, profile: DataFrame, path: str) -> DataFrame:
    """Write ``member_profile_rows`` as one table."""
    return _write(member_profile_rows(users, user_portals, profile), path)


def write_search_extracts(directory: Directory, profile: DataFrame, path: str) -> Directory:
    """Write everything searches need below ``path`` and return a directory that reads it.

    Memberships, superusers, names and resolved profile values come from the
    written tables from then on, and the match index finds their candidates.
    ``users`` gives only the columns no extract has, and is written with the
    display names so that request batches do not join the two again for
    every kind of answer.  Later changes to memberships, names or profile
    values show once the extracts are written anew.
    """
    names = {f: write_name_lookup(directory.users, f, f"{path}/{f}_lookup") for f in NAME_FIELDS}
    superusers = write_superuser_extract(directory.users, f"{path}/superusers").withColumn("is_superuser", F.lit(True))
    members = write_memberships_by_portal(directory.user_portals, f"{path}/memberships")
    resolved = write_profile(profile, f"{path}/profile")
    named = directory.users.drop(*NAME_FIELDS).join(names["display_name"].select("user_id", "display_name"), "user_id")
    return replace(
        directory,
        users=_write(named, f"{path}/accounts"),
        user_portals=members,
        profile=resolved,
        superusers=superusers,
        names=names,
        match_index=write_match_index(account_values(directory.users), profile_values(resolved), f"{path}/match_index"),
    )
