"""Intermediate tables, written to the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rosterlens.session import checkpoint_root


def by_id(rows: DataFrame) -> DataFrame:
    """Mark the narrow side of a join with whole texts.

    The texts are then dealt by the key and neither sorted nor planned
    differently as the corpus grows.
    """
    return rows.hint("shuffle_hash")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the checkpoint folder and read it.

    This cuts the lineage: executors lost later cost only the reading of their
    part of the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
