"""Toxicity by two Kneser-Ney models of letters, one for each class.

Both models count letter four-grams within words.  What a class has seen rarely
falls back on one distribution that the classes share, so that a rare
expression speaks for neither.  A text is scored by its passages: the toxic and
the ordinary log-likelihood of every run of ``PASSAGE`` letters are compared,
divided by its length, and the highest difference counts.  A single insult thus
weighs the same in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm import letters
from rosterlens.llm.storage import by_id, saved
from rosterlens.session import ship_package

PASSAGE = 40
_SIDE = 1 << letters.SYMBOL_BITS
_CONTEXTS = letters.CODES // _SIDE
_STEPS_PER_UNIT = 50


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four-gram counts of a partition by class; the table of codes has a fixed size."""
    counts = np.zeros((2, letters.CODES), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for lo, hi, symbol, row in letters.symbols(batch.column("text")):
            code = letters.grams(symbol)
            for c in (0, 1):
                seen, times = np.unique(code[toxic[lo:hi][row] == c], return_counts=True)
                counts[c, seen] += times
    code = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(code), 50_000):
        part = code[at : at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], names=["code", "ordinary", "toxic"]
        )


def _discount(counts: np.ndarray) -> float:
    """The usual estimate from the numbers of grams seen once and twice."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once else 0.5


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares along the last axis, filled up with ``lower``."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    cut = _discount(counts)
    return np.where(total > 0, (np.maximum(counts - cut, 0) + cut * kinds * lower) / np.maximum(total, 1), lower)


def _ratios(code: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log of toxic over ordinary probability for every four-gram code."""
    seen = np.bincount(code % _CONTEXTS, minlength=_CONTEXTS).reshape(_SIDE, _SIDE, _SIDE)
    pairs = (seen > 0).sum(axis=0)
    single = (pairs > 0).sum(axis=0) + 0.5
    shared = _interpolated(seen, _interpolated(pairs, single / single.sum())).ravel()[code % _CONTEXTS]
    context = code // _SIDE
    logs, rest = [], []
    for own in counts:
        total = np.bincount(context, own, _CONTEXTS)
        kinds = np.bincount(context, own > 0, _CONTEXTS)
        cut = _discount(own)
        left = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1)
        logs.append(np.log(np.maximum(own - cut, 0) / np.maximum(total, 1)[context] + left[context] * shared))
        rest.append(np.log(left))
    # Where neither class has seen a gram the shared part cancels out.
    table = np.repeat((rest[1] - rest[0]).astype(np.float16), _SIDE)
    table[code] = logs[1] - logs[0]
    return table


def _passages(ratios: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The highest mean ratio of any passage of each row; shorter rows count as padded with zeros."""
    sums = np.concatenate(([0.0], np.cumsum(ratios, dtype=np.float64)))
    first = np.searchsorted(row, np.arange(rows + 1))
    end = np.arange(1, len(row) + 1)
    start = np.maximum(end - PASSAGE, first[row])
    out = np.full(rows, -np.inf)
    full = (end - first[row] >= PASSAGE) | (end == first[row + 1])
    np.maximum.at(out, row[full], (sums[end] - sums[start])[full] / PASSAGE)
    return out


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``documents (doc_id, text)`` between 0 and 1.

    ``labels (doc_id, toxic)`` names the rows to learn from, 1 for toxic and 0
    for ordinary; rows with a null are ignored.  A null or empty text is scored like any
    text without evidence.  Other columns are not read.  Without labels of
    both classes every text gets the share of toxic labels, or 0.
    Returns ``doc_id`` and ``score``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = documents.select("doc_id", "text")
    counted = (
        texts.join(by_id(known), "doc_id")
        .select("text", "toxic")
        .mapInArrow(_count, "code long, ordinary long, toxic long")
        .groupBy("code")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toPandas()
    )
    table = spark.sparkContext.broadcast(
        _ratios(counted["code"].to_numpy(np.int64), counted[["ordinary", "toxic"]].to_numpy(np.float64).T)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, symbol, row in letters.symbols(batch.column("text")):
                best = _passages(table.value[letters.grams(symbol)], row, hi - lo)
                spoken = np.bincount(row, symbol > 0, hi - lo) > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(np.where(spoken, best, 0.0))],
                    names=["doc_id", "evidence"],
                )

    scored = saved(texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, evidence double"),
                   "toxic-evidence")
    step = F.round(F.greatest(F.lit(-10), F.least(F.lit(10), "evidence")) * _STEPS_PER_UNIT)
    bins = scored.join(known, "doc_id").groupBy(step.alias("step"), "toxic").count().toPandas()
    slope, offset = _calibrated(bins["step"].to_numpy(float) / _STEPS_PER_UNIT, bins["toxic"].to_numpy(float),
                                bins["count"].to_numpy(float))
    return scored.select("doc_id", (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score"))


def _calibrated(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic regression on counted values."""
    toxic = float((y * weight).sum())
    if not 0 < toxic < weight.sum():
        return 0.0, 40.0 if toxic else -40.0
    design, fit = np.stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fit @ design, -40, 40)))
        slope = design @ (weight * (y - p)) - 1e-2 * fit
        fit = fit + np.linalg.solve((design * (weight * p * (1 - p))) @ design.T + 1e-2 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])
