"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with
the columns of ``documents``.  Its result is written as Parquet and read again for the next
one.  The last stage adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm import byte_pairs, contamination, near_duplicates, passages, quality
from rosterlens.llm.storage import by_id, saved

GOOD = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good.  Their source is the host, its language sections the paths."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    judged = quality.quality(docs.withColumns({"host": F.col("source"), "path": F.col("lang")}), labels)
    return docs.join(by_id(judged.where(F.col("quality") < GOOD).select("doc_id")), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that stand earlier in the corpus, and documents of which nothing is left."""
    cut = passages.without_repeats(docs)
    changed = F.col("removed_words") > 0
    return cut.where(~changed | (F.trim("text") != "")).select(
        *(F.when(changed, F.length("text")).otherwise(F.col(c)).cast(t).alias(c) if c == "n_chars" else F.col(c)
          for c, t in docs.dtypes)
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(by_id(groups.where(~F.col("kept")).select("doc_id")), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contamination.contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    return docs.join(by_id(found.select("doc_id").distinct()), "doc_id", "left_anti")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
