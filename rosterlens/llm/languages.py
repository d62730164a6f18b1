"""Language identification by rank-order profiles of letter n-grams.

A profile is the list of the most frequent letter n-grams (one to three
letters, word boundaries included), most frequent first.  A text is given the
language whose profile is nearest by out-of-place distance: the sum, over the
n-grams of the text's own profile, of how far their ranks lie apart
(Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm import letters
from rosterlens.session import ship_package

PROFILE = 300
UNKNOWN = "und"
_SIDE = 1 << letters.SYMBOL_BITS
_GRAMS = _SIDE + _SIDE**2 + _SIDE**3


def _grams(symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all n-grams, and the place in ``symbol`` where each ends."""
    code, place = letters.grams(symbol), np.arange(len(symbol))
    letter = symbol > 0
    after = np.zeros(len(symbol), bool)
    after[1:] = letter[:-1]
    longer = letter | after
    return (
        np.concatenate((code[letter] % _SIDE, _SIDE + code[longer] % _SIDE**2, _SIDE + _SIDE**2 + code[longer] % _SIDE**3)),
        np.concatenate((place[letter], place[longer], place[longer])),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a partition by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        language = np.array(batch.column("lang").to_pylist(), object)
        for lo, hi, symbol, row in letters.symbols(batch.column("text")):
            gram, place = _grams(symbol)
            own = language[lo:hi]
            for name in set(own):
                counts.setdefault(name, np.zeros(_GRAMS, np.int64))
                counts[name] += np.bincount(gram[(own == name)[row[place]]], minlength=_GRAMS)
    for name, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], names=["lang", "gram", "times"]
        )


def language_profiles(examples: DataFrame, size: int = PROFILE) -> DataFrame:
    """``lang, gram, place``: the profile of each language of ``examples (text, lang)``.

    Rows without a language are ignored.  Ties go to the smaller n-gram number.
    """
    ship_package(examples.sparkSession)
    counts = (
        examples.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(_count, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    return counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size).drop("times")


def identify(documents: DataFrame, profiles: DataFrame, size: int = PROFILE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every whole text of ``documents``.

    The score is 0.5 when the two nearest profiles are equally far and 1 when
    the text agrees with one fully.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text when there are no profiles.
    Equally near languages go to the first by name.
    """
    ship_package(documents.sparkSession)
    rows = profiles.toPandas()
    names = sorted(rows["lang"].unique())
    ranks = np.full((len(names), _GRAMS), size, np.int32)
    ranks[np.searchsorted(names, rows["lang"].to_numpy(str)) if names else [], rows["gram"].to_numpy(np.int64)] = rows["place"]
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.T.copy()
        for batch in batches:
            for lo, hi, symbol, row in letters.symbols(batch.column("text")):
                gram, place = _grams(symbol)
                owner = row[place]
                order = np.argsort(owner, kind="stable")
                gram, first = gram[order].astype(np.int32), np.searchsorted(owner[order], np.arange(hi - lo + 1))
                found, score = [UNKNOWN] * (hi - lo), np.zeros(hi - lo)
                for i in range(hi - lo) if names else ():
                    own = gram[first[i] : first[i + 1]]
                    if not len(own):
                        continue
                    seen, times = np.unique(own, return_counts=True)
                    top = seen[np.argsort(-times, kind="stable")[:size]]
                    far = np.abs(known[top] - np.arange(len(top))[:, None]).sum(axis=0)
                    best = int(far.argmin())
                    other = np.delete(far, best).min() if len(names) > 1 else size * len(top)
                    found[i], score[i] = names[best], other / (other + far[best]) if other else 0.5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(found, pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
