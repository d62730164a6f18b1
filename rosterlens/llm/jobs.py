"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes a Spark session and the folder that holds the tables
(``<root>/<name>.parquet``) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm import byte_pairs, contamination, languages, passages, quality_rules, top_scores, toxicity
from rosterlens.llm import near_duplicates as near
from rosterlens.llm import quality as sites
from rosterlens.llm import shards as kd

SHARDS = 24
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _held_out() -> Column:
    """A fixed quarter of the documents, kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; a source is a host, and its language sections are its paths."""
    documents = _table(spark, root, "documents").withColumns({"host": F.col("source"), "path": F.col("lang")})
    judged = sites.quality(documents, _table(spark, root, "labels"))
    return judged.withColumn("accepted", F.col("quality") >= 0.5)


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that stand earlier in the corpus."""
    return passages.without_repeats(_table(spark, root, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out quarter."""
    labels = _table(spark, root, "labels").where(~_held_out())
    scored = toxicity.toxicity(_table(spark, root, "documents"), labels)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, by profiles learned outside the held-out quarter."""
    documents = _table(spark, root, "documents")
    found = languages.identify(documents, languages.language_profiles(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = top_scores.quantised(_table(spark, root, "embeddings"))
    found = top_scores.top_scores(vectors, vectors.where("vec_id % 100 = 0"), k=10)
    return found.withColumn("rank", F.col("rank").cast("int"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = kd.shards(_table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    encoded = byte_pairs.encode(_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    decoded = byte_pairs.decode(encoded)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four-word shingles at a similarity of 0.8 or more."""
    return near.near_duplicates(_table(spark, root, "documents"), k=4, percent=80)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their counts of words, symbols and lines, and whether they pass the quality rules."""
    return quality_rules.judged(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
