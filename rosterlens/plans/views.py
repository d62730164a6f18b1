"""Publishing the profile views under a name prefix.

The views are stored as SQL over the paths of the tables.  Every read plans them
anew and lists the files again, so rows appended after the installation
show up without another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.sources import tables

DATA_TYPES = """
FROM {lists}
|> WHERE lower(rtrim(list_name)) = 'datatype'
|> SELECT entry_id AS data_type_id, value AS type_name, text AS control_name
"""

PROFILE_BASE = """
FROM {property_definitions}
|> SELECT definition_id, portal_id, property_name, data_type_id, visible, deleted, last_modified_on AS defined_on
|> JOIN {prefix}data_types USING (data_type_id)
|> JOIN {user_profile} USING (definition_id)
|> SELECT
     user_id, portal_id, property_name, property_value, property_text, property_key,
     if(visible = false, 1, visibility) AS visibility,
     if(visible AND visibility = 3, extended_visibility, '') AS extended_visibility,
     deleted, data_type_id, type_name, definition_id,
     if(last_updated_on > defined_on, last_updated_on, defined_on) AS last_updated_on
"""

PROFILE = """
FROM {prefix}profile_base
|> LEFT JOIN (FROM {lists} |> SELECT entry_id AS property_key, coalesce(text, value) AS place) USING (property_key)
|> LEFT JOIN (FROM {lists} |> SELECT lower(rtrim(list_name)) AS name_key, lower(rtrim(value)) AS code_key, text AS label)
     ON name_key = lower(rtrim(property_name)) AND code_key = lower(rtrim(property_value))
|> EXTEND lower(rtrim(type_name)) AS kind, if(rtrim(property_text) <> '', property_text, property_value) AS written
|> SELECT
     user_id, portal_id, property_name,
     if(kind = 'list', coalesce(label, property_value), if(kind IN ('country', 'region'), place, written)) AS property_value,
     visibility, extended_visibility, deleted, data_type_id, type_name, last_updated_on, definition_id
"""


def _source(spark: SparkSession, root: str, name: str) -> str:
    """A subquery that reads a table with its declared types; the stored ones are checked once."""
    path = tables.table_path(root, name)
    tables.read_table(spark, path, name)
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in tables.SCHEMAS[name].fields)
    return f"(SELECT {columns} FROM parquet.`{path}`)"


def install_profile_views(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Create or replace ``<prefix>data_types``, ``<prefix>profile_base`` and ``<prefix>profile``.

    The tables lie under ``root``.  Returns the rows of the profile view.
    """
    sources = {name: _source(spark, root, name) for name in ("lists", "property_definitions", "user_profile")}
    for name, text in (("data_types", DATA_TYPES), ("profile_base", PROFILE_BASE), ("profile", PROFILE)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{name} AS {text.format(prefix=prefix, **sources)}")
    return spark.table(f"{prefix}profile")
