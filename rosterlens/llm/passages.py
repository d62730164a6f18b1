"""Repeated passages, found by winnowing over line hashes.

Crawled text breaks its lines anywhere, so a line here is a run of ``LINE_WORDS``
words, hashed at every word.  Every window of ``PASSAGE_WORDS`` words belongs to the
line with the smallest hash in it, so equal windows belong to equal lines.
The neighbouring windows of one line form a stretch.  Most text has no line in common
with any other and is done with at this point.  Of the rest, whole stretches are
compared first, and single windows only where equal lines stand in different
stretches.  Every stretch and window is compared with its first holder alone, which
finds all repeats without pairing the holders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm import text_arrays as ta
from rosterlens.llm.storage import by_id, saved
from rosterlens.session import ship_package

PASSAGE_WORDS = 50
LINE_WORDS = 20
WINDOW = PASSAGE_WORDS - LINE_WORDS + 1


def _windows(words: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window inside a text: its hash, its first word, the hash of its line and the line's place."""
    lines, at = ta.rolling(words, LINE_WORDS)
    if len(lines) < WINDOW:
        return lines[:0], at[:0], lines[:0], at[:0]
    least, place, done = lines, np.arange(len(lines)), 1
    while done < WINDOW:
        step = min(done, WINDOW - done)
        left = least[:-step] < least[step:]  # of equal lines the last one counts
        least, place = np.where(left, least[:-step], least[step:]), np.where(left, place[:-step], place[step:])
        done += step
    # Three lines cover a window.
    window = lines[: len(least)]
    for i in (LINE_WORDS, WINDOW - 1):
        window = ta.mix(window, PASSAGE_WORDS) + lines[i : i + len(least)]
    row = words.row[at]
    inside = np.flatnonzero(row[: len(least)] == row[WINDOW - 1 :])
    return ta.mix(window[inside], PASSAGE_WORDS), at[inside], least[inside], place[inside]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of every text: line, hash, first word and number of windows."""
    for batch in batches:
        ids = batch.column("doc_id")
        for lo, _, data, offsets in ta.slices(batch.column("text")):
            words = ta.Words(data, offsets)
            window, at, line, place = _windows(words)
            edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1)) if len(place) else np.zeros(1, np.int64)
            first, size = edges[:-1], np.diff(edges)
            # A stretch is shorter than two windows, so its first and last window cover it.
            stretch = ta.mix(ta.mix(window[first]) + window[edges[1:] - 1] + size.astype(np.uint64))
            row = words.row[at[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(line[first].view(np.int64)), pa.array(stretch.view(np.int64)), ids.take(pa.array(lo + row)),
                 pa.array((at[first] - words.first[row]).astype(np.int32)), pa.array(size.astype(np.int32))],
                names=["line", "stretch", "doc_id", "at", "size"],
            )


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the stretches listed with each text."""
    for batch in batches:
        ids, listed = batch.column("doc_id"), batch.column("stretches")
        for lo, hi, data, offsets in ta.slices(batch.column("text")):
            words = ta.Words(data, offsets)
            window, at, _, _ = _windows(words)
            own = listed.slice(lo, hi - lo)
            row, stretches = pc.list_parent_indices(own).to_numpy(), own.flatten()
            size = stretches.field("size").to_numpy()
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row, place = np.repeat(row, size), np.repeat(stretches.field("at").to_numpy(), size) + within
            found = window[np.searchsorted(at, words.first[row] + place)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), ids.take(pa.array(lo + row)), pa.array(place.astype(np.int32))],
                names=["window", "doc_id", "at"],
            )


def _with_first(places: DataFrame, *key: str, least: int = 1) -> DataFrame:
    """Add ``first_id`` and ``first_at``, the first holder of each key, where at least ``least`` places hold it.

    The first holders are saved, as Spark splits the places of a frequent key
    only if no aggregate stands between the shuffle and the join.
    """
    first = (
        places.groupBy(*key)
        .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("holders"))
        .where(F.col("holders") >= least)
        .select(*key, F.col("first.doc_id").alias("first_id"), F.col("first.at").alias("first_at"))
    )
    return places.join(saved(first, "first-holders"), [*key])


def repeated_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: runs of words that stand earlier in the corpus too.

    Earlier means a smaller ``doc_id``, or a smaller place in the same text.
    Runs of one document may overlap.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    marks = saved(texts.mapInArrow(_mark, f"line long, stretch long, doc_id {kind}, at int, size int"), "stretches")
    shared = (
        marks.groupBy("line")
        .agg(F.count("*").alias("holders"), (F.min("stretch") < F.max("stretch")).alias("mixed"))
        .where("holders > 1")
        .drop("holders")
    )
    common = saved(marks.join(saved(shared, "shared-lines"), "line"), "shared-stretches")
    stretches = saved(_with_first(common, "line", "stretch"), "held-stretches")
    # The first holder of a window stands in the first holder of a stretch.
    single = (
        stretches.where("mixed and doc_id = first_id and at = first_at")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("at", "size")).alias("stretches"))
    )
    windows = saved(
        texts.join(by_id(single), "doc_id").mapInArrow(_open_windows, f"window long, doc_id {kind}, at int"), "windows"
    )
    held = stretches.drop("line", "stretch", "mixed").unionByName(
        _with_first(windows, "window", least=2).drop("window").withColumn("size", F.lit(1))
    )
    # Where a passage overlaps its own first copy, that copy stays whole.
    start = F.when(F.col("doc_id") == F.col("first_id"), F.greatest("at", F.col("first_at") + PASSAGE_WORDS)).otherwise(F.col("at"))
    return held.where("doc_id <> first_id or at <> first_at").select(
        "doc_id", start.alias("start"), (F.col("at") + F.col("size") + (PASSAGE_WORDS - 1)).alias("end")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
        found = batch.column("_runs")
        for i in np.flatnonzero(found.is_valid()).tolist():
            data = texts[i].encode()
            words = ta.Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
            gone = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(gone, found[i].values.field("start").to_numpy(), 1)
            np.subtract.at(gone, found[i].values.field("end").to_numpy(), 1)
            gone = np.cumsum(gone)[:-1] > 0
            removed[i] = gone.sum()
            # A word goes with the white space behind it.
            keep, begin = [data[: words.start[0]]], np.append(words.start, len(data))
            edges = np.flatnonzero(np.diff(np.concatenate(([1], gone, [1]))))
            for lo, hi in zip(edges[::2], edges[1::2], strict=True):
                keep.append(data[begin[lo] : begin[hi]])
            texts[i] = b"".join(keep).decode()
        kept = [c for c in batch.schema.names if c not in ("text", "_runs", "removed_words")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(texts, batch.schema.field("text").type), pa.array(removed)],
            names=[*kept, "text", "removed_words"],
        )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages that stand earlier in the corpus.

    Needs ``doc_id`` (unique) and ``text``.  Words are compared without regard
    to the case of A-Z and to white space.  Of a passage repeated inside one
    document the first copy stays; null, empty and short texts stay as they are.
    All columns are kept; ``removed_words`` is added as the last one, in place of
    any such column.  A text may be left empty.
    """
    found = repeated_runs(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_runs"))
    rest = documents.drop("removed_words", "_runs")
    names = [c for c in rest.columns if c != "text"]
    joined = rest.join(by_id(found), "doc_id", "left").select(*names, "text", "_runs")
    schema = rest.select(*names, "text", F.lit(0).cast("long").alias("removed_words")).schema
    return joined.mapInArrow(_cut, schema).select(*rest.columns, "removed_words")
