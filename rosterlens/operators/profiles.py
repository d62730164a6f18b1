"""Profile resolution: stored entity-attribute-value rows to readable values.

``data_types`` is the catalogue of property types, ``profile_base`` attaches
each stored value to its definition and type, and ``profile`` resolves the
value through the lookup lists.  The only large input is ``user_profile``;
definitions and lists are fixed-size catalogues, so every join here is a
hash join against a small build side that the planner broadcasts (the
``autoBroadcastJoinThreshold`` check falls back to a sort-merge join if a
catalogue ever outgrows it).  The value rows are never shuffled, and a skewed
definition costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import fold, fold_equals, non_blank

PROFILE_BASE_COLUMNS = [
    "user_id",
    "portal_id",
    "property_name",
    "property_value",
    "property_text",
    "property_key",
    "visibility",
    "extended_visibility",
    "deleted",
    "data_type_id",
    "type_name",
    "definition_id",
    "last_updated_on",
]

PROFILE_COLUMNS = [
    "user_id",
    "portal_id",
    "property_name",
    "property_value",
    "visibility",
    "extended_visibility",
    "deleted",
    "data_type_id",
    "type_name",
    "last_updated_on",
    "definition_id",
]

# Type names (compared folded) that resolve through the lookup lists.
LIST_TYPE = "list"
GEO_TYPES = ("region", "country")


def data_types(lists: DataFrame) -> DataFrame:
    """Entries of the ``DataType`` list as id, type name and control name."""
    return lists.where(fold_equals("list_name", "DataType")).select(
        F.col("entry_id").alias("data_type_id"),
        F.col("value").alias("type_name"),
        F.col("text").alias("control_name"),
    )


def attach_definitions(
    user_profile: DataFrame, property_definitions: DataFrame, lists: DataFrame
) -> DataFrame:
    """Stored values joined to their definition and data type (inner joins).

    Keeps both raw times: ``value_updated_on`` (the row's) and
    ``definition_modified_on`` (the definition's).
    """
    definitions = property_definitions.select(
        "definition_id",
        "portal_id",
        "property_name",
        "data_type_id",
        "visible",
        "deleted",
        F.col("last_modified_on").alias("definition_modified_on"),
    )
    types = data_types(lists).select("data_type_id", "type_name")
    values = user_profile.withColumnRenamed("last_updated_on", "value_updated_on")
    return values.join(definitions, "definition_id").join(types, "data_type_id")


def _later(a: str, b: str):
    """``a`` when strictly later than ``b``, else ``b`` (null when b is)."""
    return F.when(F.col(a) > F.col(b), F.col(a)).otherwise(F.col(b))


def profile_base(
    user_profile: DataFrame, property_definitions: DataFrame, lists: DataFrame
) -> DataFrame:
    """Each stored value with its definition, type, visibility and time.

    Visibility is 1 for a hidden definition, else the row's code; the
    extended visibility string survives only for a visible definition with
    code 3.  The update time is the value's when strictly later than the
    definition's, else the definition's, so a definition without a time
    masks the value's time.
    """
    joined = attach_definitions(user_profile, property_definitions, lists)
    return joined.select(
        "user_id",
        "portal_id",
        "property_name",
        "property_value",
        "property_text",
        "property_key",
        F.when(F.col("visible") == F.lit(False), F.lit(1))
        .otherwise(F.col("visibility"))
        .alias("visibility"),
        F.when(
            (F.col("visible") == F.lit(True)) & (F.col("visibility") == F.lit(3)),
            F.col("extended_visibility"),
        )
        .otherwise(F.lit(""))
        .alias("extended_visibility"),
        "deleted",
        "data_type_id",
        "type_name",
        "definition_id",
        _later("value_updated_on", "definition_modified_on").alias("last_updated_on"),
    )


def resolve(base: DataFrame, lists: DataFrame) -> DataFrame:
    """Resolve ``profile_base`` rows to readable values.

    Every row is looked up twice: by key (``property_key`` = entry id, any
    list) and by code (list name = property name and code = stored value,
    both folded).  The code lookup runs for every type, so a code held by two
    entries of one list yields two rows.
    """
    by_key = lists.select(
        F.col("entry_id").alias("key_entry_id"),
        F.col("value").alias("key_value"),
        F.col("text").alias("key_text"),
    )
    by_code = lists.select(
        fold("list_name").alias("code_list"),
        fold("value").alias("code_value"),
        F.col("text").alias("code_text"),
    )
    keyed = base.withColumn("name_fold", fold("property_name")).withColumn(
        "value_fold", fold("property_value")
    )
    joined = keyed.join(
        by_key, keyed["property_key"] == by_key["key_entry_id"], "left"
    ).join(
        by_code,
        (F.col("name_fold") == F.col("code_list"))
        & (F.col("value_fold") == F.col("code_value")),
        "left",
    )
    type_fold = fold("type_name")
    value = (
        F.when(type_fold == F.lit(LIST_TYPE), F.coalesce("code_text", "property_value"))
        .when(type_fold.isin(*GEO_TYPES), F.coalesce("key_text", "key_value"))
        .when(non_blank("property_text"), F.col("property_text"))
        .otherwise(F.col("property_value"))
    )
    return joined.select(
        "user_id",
        "portal_id",
        "property_name",
        value.alias("property_value"),
        "visibility",
        "extended_visibility",
        "deleted",
        "data_type_id",
        "type_name",
        "last_updated_on",
        "definition_id",
    )


def profile(
    user_profile: DataFrame, property_definitions: DataFrame, lists: DataFrame
) -> DataFrame:
    """The resolved profile: one row per stored value and code entry."""
    return resolve(profile_base(user_profile, property_definitions, lists), lists)


def portal_property_types(property_definitions: DataFrame, lists: DataFrame) -> DataFrame:
    """Every definition with the type name and control of its data type."""
    types = data_types(lists)
    return property_definitions.join(types, "data_type_id", "left").select(
        "definition_id",
        "portal_id",
        "property_name",
        "data_type_id",
        "type_name",
        "control_name",
        "visible",
        "deleted",
    )
