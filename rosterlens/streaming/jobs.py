"""Structured Streaming jobs over arriving profile rows and search requests.

``stream_resolve_profile`` reads ``user_profile`` as a file stream and joins
each micro-batch to the definitions and lookup lists as they stand
(stream-static broadcast joins), appending resolved rows to a Parquet sink.
Rows are never dropped for their time: there is no watermark, because the
resolution keeps no state and late rows with old update times are ordinary
rows.  The file sink's commit log and the checkpoint make a stop and restart
neither lose nor repeat rows.

``stream_answer_search_requests`` reads the request log as a stream, drops
re-delivered requests with keyed deduplication state (no watermark: a copy
may arrive at any time, so the state keeps every id seen, on disk, in a
RocksDB state store), and answers each micro-batch with the set-based
batch job.  Each batch writes its own ``batch_id=<n>`` folder, so a batch
replayed after a failure rewrites the same folder instead of appending
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.profiles import PROFILE_COLUMNS, profile
from rosterlens.plans.requests import answer_search_requests
from rosterlens.sources.tables import SCHEMAS, Directory, conform


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Every batch of requests searches the whole directory, so it takes many of the log's small files.
REQUEST_FILES = 2048


def read_stream(spark: SparkSession, folder: str, name: str, files_together: int = 64) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet`` with the declared schema.

    The table is a folder of part files or a single file; files and folders whose names
    continue that name (``<name>.parquet.1``) belong to it too.

    The stored schema is checked once against the declaration, on the
    driver, before the stream starts.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet*"
    stored = spark.read.parquet(path)
    conform(stored, SCHEMAS[name], name)
    stream = (
        spark.readStream.schema(stored.schema)
        .option("maxFilesPerTrigger", files_together)
        .parquet(path)
    )
    return conform(stream, SCHEMAS[name], name)


def stream_resolve_profile(
    spark: SparkSession,
    folder: str,
    property_definitions: DataFrame,
    lists: DataFrame,
    sink: str,
    checkpoint: str,
    until_caught_up: bool = True,
):
    """Start the profile resolution stream; returns the StreamingQuery.

    With ``until_caught_up`` the query processes everything available and
    stops (``availableNow``); otherwise it keeps running.
    """
    rows = read_stream(spark, folder, "user_profile")
    resolved = profile(rows, property_definitions, lists).select(*PROFILE_COLUMNS)
    writer = (
        resolved.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def _batch_writer(directory: Directory, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The answers read the batch several times; the source and the deduplication run once.
        batch = batch.persist()
        try:
            answered = answer_search_requests(directory, batch)
            answered.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return write


def stream_answer_search_requests(
    spark: SparkSession,
    folder: str,
    directory: Directory,
    sink: str,
    checkpoint: str,
    until_caught_up: bool = True,
):
    """Start the request answering stream; returns the StreamingQuery."""
    if not spark.conf.get(STATE_STORE, None) or spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)
    requests = read_stream(spark, folder, "search_requests", REQUEST_FILES)
    fresh = requests.dropDuplicates(["request_id"])
    writer = (
        fresh.writeStream.foreachBatch(_batch_writer(directory, sink))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_answers(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """Rows the answering stream has committed, in the result columns."""
    return spark.read.parquet(sink).select(*columns)


def read_resolved(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*[F.col(c) for c in PROFILE_COLUMNS])
