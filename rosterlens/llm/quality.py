"""Document quality by hierarchical empirical Bayes.

A small classifier turns what a text looks like into evidence for or against
it.  Its site adds a prior: the share of good documents on a path is drawn
towards that of its host, and the host's towards that of the whole corpus.  How
strongly is estimated from the corpus itself, by how much sites differ beyond
chance, so that a site with few documents says little and a large one speaks
for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm import text_arrays as ta
from rosterlens.llm.storage import saved
from rosterlens.session import ship_package

# The classifier is fitted on at most this many labelled rows, drawn by a hash of their ids.
SAMPLE_ROWS = 50_000
FEATURES = ("repeats", "capitals", "marks", "bars", "wordy", "common", "short")
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of shares and lengths for each text; all zero without words."""
    words = ta.Words(data, offsets)
    rows, count = words.rows, np.maximum(words.count, 1)

    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    letters = np.maximum(per_row(_LETTER[data]), 1)
    again = np.zeros(len(words.hash), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    common = np.zeros(rows)
    for i in np.flatnonzero(words.count):
        own = np.sort(words.hash[words.first[i] : words.first[i + 1]])
        edges = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
        common[i] = len(edges) - 1
    return np.stack([
        np.bincount(words.row[again], minlength=rows) / count,
        per_row(_CAPITAL[data]) / letters,
        per_row(~_LETTER[data] & ~ta.SPACE[data]) / letters,
        per_row(data == ord("|")) / count,
        np.log1p(letters / count),
        np.log(np.maximum(common, 1)) / np.log(count + 1),
        1 / np.sqrt(count),
    ], axis=1) * (words.count > 0)[:, None]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in ta.slices(batch.column("text")):
            values = _features(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(lo, hi - lo) for c in ("doc_id", "host", "path")), *map(pa.array, values.T.copy())],
                names=["doc_id", "host", "path", *FEATURES],
            )


def _fitted(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights, offset and log odds of the labels, by damped logistic regression on values and squares."""
    rate = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    prior = float(np.log(rate / (1 - rate)))
    if not len(y) or y.min() == y.max():
        return np.zeros(2 * len(FEATURES)), prior, prior
    x = np.concatenate((x, x**2, np.ones((len(x), 1))), axis=1)
    fit, damping = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(damping), x.T @ (y - p) - damping * fit)
        fit = fit + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9) * 10)
    return fit[:-1], float(fit[-1]), prior


def _strength(groups: DataFrame) -> float:
    """How many documents the prior of ``groups (n, good, prior)`` is worth, by moments.

    The spread of group rates around their priors, less the part that chance
    explains, gives the spread of true rates, and that the strength of a beta
    prior.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    rate = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(rate - F.col("prior"), 2)), F.sum(chance), F.sum(F.col("n") * chance), F.sum("n")
    ).first()
    spread, noise, inner, n = (float(v or 0) for v in row)
    beyond = (spread - noise) / n if n else 0.0
    return float(np.clip(inner / n / beyond - 1, 1, 1e6)) if beyond > 0 else 1e6


def _odds(rate: Column) -> Column:
    held = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), rate))
    return F.log(held / (1 - held))


def quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each document is good.

    ``documents`` needs ``doc_id``, ``text``, ``host`` and ``path`` (a part of the host);
    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad, nulls being
    ignored.  Null hosts and paths count as one site each.  A null or empty text has
    neutral evidence and is judged by its site.  Other columns are not read.
    Returns ``doc_id``, ``evidence`` (log likelihood ratio of the text),
    ``host_rate``, ``path_rate`` and ``quality``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(
        "doc_id", "text", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = saved(
        rows.mapInArrow(_describe, f"doc_id {kind}, host string, path string, " + ", ".join(f"{c} double" for c in FEATURES)),
        "features",
    )
    sample = (
        described.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label")), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(SAMPLE_ROWS)
        .select(*FEATURES, "label")
        .toPandas()
        .to_numpy(float)
    )
    weights, offset, prior = _fitted(sample[:, :-1], sample[:, -1])
    score = F.lit(offset)
    for i, c in enumerate(FEATURES):
        score = score + F.col(c) * weights[i] + F.col(c) * F.col(c) * weights[i + len(FEATURES)]
    held = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), score))
    scored = described.select(
        "doc_id", "host", "path", F.when(F.col("wordy") > 0, held - prior).otherwise(0.0).alias("evidence")
    )
    good = 1 / (1 + F.exp(-(F.col("evidence") + prior)))
    paths = saved(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(good).alias("good")), "paths")
    whole = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", F.lit(whole))
    strength = _strength(hosts)
    hosts = hosts.select("host", ((F.col("good") + strength * whole) / (F.col("n") + strength)).alias("prior"))
    paths = paths.join(hosts, "host")
    strength = _strength(paths)
    sites = paths.select(
        "host", "path", F.col("prior").alias("host_rate"),
        ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias("path_rate"),
    )
    return scored.join(sites, ["host", "path"]).select(
        "doc_id", "evidence", "host_rate", "path_rate",
        (1 / (1 + F.exp(-(F.col("evidence") + _odds(F.col("path_rate")))))).alias("quality"),
    )
