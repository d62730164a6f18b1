"""Declared schemas and typed readers for the directory tables.

Every job reads its inputs through these loaders, so a source that lacks a
column, or stores one in a type that cannot be read as declared, fails the
job before any row is produced.  Flags stored as 0/1 integers are read as
booleans; narrower integers and zoned timestamps are widened.  Nothing is
trimmed, deduplicated or defaulted here, except that the search request log
keeps one row per request id (re-delivered rows are exact copies).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("is_superuser", T.BooleanType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("created_on", T.TimestampNTZType()),
        T.StructField("last_modified_on", T.TimestampNTZType()),
    ]
)

USER_PORTALS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("portal_id", T.IntegerType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("authorised", T.BooleanType()),
    ]
)

USER_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("definition_id", T.IntegerType()),
        T.StructField("property_value", T.StringType()),
        T.StructField("property_text", T.StringType()),
        T.StructField("property_key", T.IntegerType()),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("extended_visibility", T.StringType()),
        T.StructField("last_updated_on", T.TimestampNTZType()),
    ]
)

PROPERTY_DEFINITIONS_SCHEMA = T.StructType(
    [
        T.StructField("definition_id", T.IntegerType()),
        T.StructField("portal_id", T.IntegerType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("data_type_id", T.IntegerType()),
        T.StructField("visible", T.BooleanType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("last_modified_on", T.TimestampNTZType()),
    ]
)

LISTS_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.IntegerType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_by", T.LongType()),
        T.StructField("portal_id", T.IntegerType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("sort_column", T.StringType()),
        T.StructField("sort_ascending", T.BooleanType()),
        T.StructField("page_index", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("authorised", T.BooleanType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("superusers", T.BooleanType()),
    ]
)

PAGE_REQUESTS_SCHEMA = T.StructType([T.StructField("session_id", T.LongType()), *SEARCH_REQUESTS_SCHEMA.fields])

SCHEMAS = {
    "users": USERS_SCHEMA,
    "user_portals": USER_PORTALS_SCHEMA,
    "user_profile": USER_PROFILE_SCHEMA,
    "property_definitions": PROPERTY_DEFINITIONS_SCHEMA,
    "lists": LISTS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "page_requests": PAGE_REQUESTS_SCHEMA,
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it in an unreadable type."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.BooleanType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ByteType, T.ShortType))
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.TimestampType)
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    The check runs on the driver against the source's own schema (Parquet
    footers), so a bad source fails before any task is scheduled.  Only the
    declared columns are selected, which lets the scan prune the rest.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        have = stored[field.name]
        if not _readable_as(have, field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        column = F.col(field.name)
        if have != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table and enforce its declared schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name], name)


def load_users(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "users")


def load_user_portals(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "user_portals")


def load_user_profile(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "user_profile")


def load_property_definitions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "property_definitions")


def load_lists(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "lists")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; re-delivered rows are exact copies.

    Deduplication is a partial-then-final aggregate on ``request_id``, so each
    task only ships the ids it has not already seen in its own input.
    """
    return requests.dropDuplicates(["request_id"])


def load_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return distinct_requests(read_table(spark, path, "search_requests"))


def load_page_requests(spark: SparkSession, path: str) -> DataFrame:
    return distinct_requests(read_table(spark, path, "page_requests"))


@dataclass(frozen=True)
class Directory:
    """The five directory tables, conformed to their declared schemas.

    Written extracts can stand in for what searches would otherwise derive:
    ``profile`` is an already resolved profile (for example a table written by
    ``materialise_profile``), ``superusers`` the superusers alone, ``names``
    the name lookups by field, and ``match_index`` the keys written by
    ``write_match_index``.  The last three serve request batches.
    """

    users: DataFrame
    user_portals: DataFrame
    user_profile: DataFrame
    property_definitions: DataFrame
    lists: DataFrame
    profile: DataFrame | None = None
    superusers: DataFrame | None = None
    names: dict[str, DataFrame] | None = None
    match_index: DataFrame | None = None

    def with_profile(self, profile: DataFrame) -> "Directory":
        return replace(self, profile=profile)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_directory(spark: SparkSession, root: str) -> Directory:
    """Load the five directory tables stored as ``<root>/<name>.parquet``."""
    return Directory(
        users=load_users(spark, table_path(root, "users")),
        user_portals=load_user_portals(spark, table_path(root, "user_portals")),
        user_profile=load_user_profile(spark, table_path(root, "user_profile")),
        property_definitions=load_property_definitions(
            spark, table_path(root, "property_definitions")
        ),
        lists=load_lists(spark, table_path(root, "lists")),
    )
