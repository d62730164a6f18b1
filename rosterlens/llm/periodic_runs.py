"""Runs of words that repeat with a period, such as "buy now buy now buy now buy now".

A run is a stretch with smallest period ``q``, at least ``max(6, 4 * q)`` words long, that
no neighbouring word extends.  For each period a grid of places, three periods apart,
meets every run of that period; from each place where the period holds, the longest
common extensions to both sides give the whole run.

Extensions of any two places take constant time.  Only the suffixes at places of a
difference cover are sorted; two places compare a few words until both are in the
cover, and the least common prefix between their ranks, read from a sparse table, adds the rest.

Texts are handled a few megabytes at a time; a longer text is handled alone and whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm import text_arrays as ta
from rosterlens.session import ship_package

LEAST_WORDS = 6
LEAST_PERIODS = 4

# Every difference modulo CYCLE is one between two members of COVER.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])
_SLOT = np.full(CYCLE, -1)
_SLOT[COVER] = np.arange(len(COVER))
# How far to go from places i and j, given i and j modulo CYCLE, until both are in the cover.
_AHEAD = np.array([
    [next(d for d in range(CYCLE) if _SLOT[(i + d) % CYCLE] >= 0 and _SLOT[(j + d) % CYCLE] >= 0) for j in range(CYCLE)]
    for i in range(CYCLE)
])


class CommonPrefixes:
    """Lengths of common prefixes of the suffixes of ``words``, an array of positive numbers."""

    def __init__(self, words: np.ndarray):
        rows = len(words) // CYCLE + 2
        self.words = np.zeros(rows * CYCLE + CYCLE, words.dtype)
        self.words[: len(words)] = words
        starts = (np.arange(rows)[:, None] * CYCLE + COVER).ravel()
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[starts]
        ranks = [_rank(blocks)]
        # Each step doubles the number of blocks that the ranks compare.
        while ranks[-1].max() + 1 < len(starts) and len(COVER) << len(ranks) - 1 < len(starts):
            ranks.append(_rank(np.column_stack((ranks[-1], _later(ranks[-1], len(COVER) << len(ranks) - 1)))))
        order = np.argsort(ranks[-1], kind="stable")
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        left, right = order[:-1], order[1:]
        same = np.zeros(len(left), np.int64)
        for step in range(len(ranks) - 1, -1, -1):
            rank = np.append(ranks[step], [-1, -2])
            a, b = (np.minimum(x + same // CYCLE * len(COVER), len(order) + i) for i, x in enumerate((left, right)))
            same += (rank[a] == rank[b]) * (CYCLE << step)
        same += self._compare(starts[left] + same, starts[right] + same, np.full(len(same), CYCLE))
        self.least = [same]
        while 2 << len(self.least) - 1 <= len(same):
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words are equal from places i and j on, up to ``most``, which is at most CYCLE."""
        same = np.zeros(len(i), np.int64)
        last = len(self.words) - 1
        for step in range(CYCLE):
            same += (same == step) & (step < most) & (
                self.words[np.minimum(i + step, last)] == self.words[np.minimum(j + step, last)]
            )
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The common prefix lengths of the suffixes at places i and j, which differ."""
        ahead = _AHEAD[i % CYCLE, j % CYCLE]
        same = self._compare(i, j, ahead)
        far = np.flatnonzero(same == ahead)
        a, b = (
            self.place[(x[far] + ahead[far]) // CYCLE * len(COVER) + _SLOT[(x[far] + ahead[far]) % CYCLE]] for x in (i, j)
        )
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            same[far[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return same


def _rank(keys: np.ndarray) -> np.ndarray:
    """The dense rank of every row of ``keys``."""
    order = np.lexsort(keys.T[::-1])
    new = np.ones(len(order), np.int64)
    new[0] = 0
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def _later(rank: np.ndarray, step: int) -> np.ndarray:
    """The rank ``step`` places on; -1 past the end."""
    out = np.full(len(rank), -1)
    out[: len(rank) - step] = rank[step:]
    return out


def _on_grid(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid places inside stretches that repeat three times or more, and the periods."""
    places, periods = [], []
    for period in range(1, longest // LEAST_PERIODS + 1):
        at = np.flatnonzero(words[: -period : 3 * period] == words[period :: 3 * period]) * 3 * period
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = np.concatenate(places), np.concatenate(periods)
    last = len(words) - 1

    def holds(k: int) -> np.ndarray:
        here, there = at + k * period, at + (k + 1) * period
        return (here >= 0) & (there <= last) & (words[np.clip(here, 0, last)] == words[np.clip(there, 0, last)])

    before, after = holds(-1), holds(1)
    keep = (before & after) | (before & holds(-2)) | (after & holds(2))
    return at[keep], period[keep]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For every sequence of positive numbers, its runs as rows of start, length and period, in order."""
    runs = [np.zeros((0, 3), np.int64) for _ in texts]
    # Between texts stand numbers that occur once, so that nothing extends across.
    ends = np.cumsum([len(t) + 1 for t in texts])
    joined = np.concatenate([x for i, t in enumerate(texts) for x in ([-1 - i], t)] + [[-1 - len(texts)]]).astype(np.int64)
    at, period = _on_grid(joined, max(map(len, texts), default=0))
    if not len(at):
        return runs
    owner = np.searchsorted(ends, at, "right")
    if len(texts) > 1 and len(np.unique(owner)) < len(texts) // 2:
        held = np.unique(owner).tolist()
        for i, found in zip(held, find_runs([texts[i] for i in held]), strict=True):
            runs[i] = found
        return runs
    joined -= joined.min() - 1
    after = CommonPrefixes(joined)(at, at + period)
    before = CommonPrefixes(joined[::-1])(len(joined) - at, len(joined) - at - period)
    start, length = at - before, before + period + after
    keep = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.column_stack((start, length, period))[keep]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A stretch also has the multiples of its period; the smallest comes first.
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]
    owner = np.searchsorted(ends, found[:, 0], "right")
    found[:, 0] -= np.append(0, ends)[owner] + 1
    for i in np.unique(owner).tolist():
        runs[i] = found[owner == i]
    return runs


def _collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that only continue a run, joined by single spaces."""
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    if len(runs):
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
    return b" ".join(words).decode()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document; columns of these names are replaced.

    ``runs`` lists start, length and period of the runs of ``text`` in words, numbered from 0, by
    start, then period.  ``collapsed`` is the text with only the first period of every run, its
    words joined by single spaces.  A null text counts as empty.  Words are separated by ASCII
    white space and compared exactly.
    """
    ship_package(documents.sparkSession)
    rest = documents.drop("runs", "collapsed")
    run = "array<struct<start: bigint, length: bigint, period: bigint>>"
    schema = rest.limit(0).withColumns({"runs": F.lit(None).cast(run), "collapsed": F.lit(None).cast("string")}).schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, _, _ in ta.slices(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                split = [(text or "").encode().split() for text in part.column("text").to_pylist()]
                number: dict[bytes, int] = defaultdict(count(1).__next__)
                runs = find_runs([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split])
                flat = np.concatenate(runs)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum([len(r) for r in runs])), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"]),
                )
                collapsed = pa.array(map(_collapse, split, runs), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, collapsed], names=schema.names)

    return rest.mapInArrow(find, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents.select("doc_id", "text")).drop("text")
    best = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
