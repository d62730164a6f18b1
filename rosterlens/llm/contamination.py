"""Benchmark items inside documents, by size-partitioned MinHash containment search.

Items are partitioned by the size of their shingle sets.  Of each item the
smallest hashes are kept, as many as the partition needs: when a document holds
the required share of an item, fewer hashes are missing than are kept, so at
least one is found in it.  Every document is looked up once with all its
shingles, however long it is, and each item found is confirmed by exact
containment of its whole set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm import text_arrays as ta
from rosterlens.session import ship_package

# Items are searched in blocks of about this many bytes, which bounds what every task holds.
BLOCK_BYTES = 8 << 20


class _Items:
    """The shingle sets of a block of items, and the index of their smallest hashes."""

    def __init__(self, ids: list, texts: pa.Array, k: int, percent: int):
        self.sets: list[np.ndarray] = []
        for _, _, data, offsets in ta.slices(texts):
            hashes, first = ta.shingle_sets(ta.Words(data, offsets), k)
            self.sets += np.split(hashes, first[1:-1])
        self.ids = ids
        kept, owner = [], []
        for i, own in enumerate(self.sets):
            if len(own):
                partition = (1 << (len(own) - 1).bit_length()) if len(own) > 1 else 1
                need = partition * (100 - percent) // 100 + 1
                kept.append(own[:need])
                owner.append(np.full(len(kept[-1]), i))
        hashes = np.concatenate(kept or [np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.owner = np.concatenate(owner or [np.zeros(0, int)])[order]
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.end = np.append(self.first[1:], len(hashes))


def contaminated(documents: DataFrame, items: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Documents that contain ``percent`` or more of the ``k``-word shingles of an item.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` (an integer) and ``text``;
    other columns are ignored.  An item of fewer than ``k`` words is found only in documents
    that consist of it.  Null and blank texts contain nothing and are found
    nowhere.  Returns ``doc_id``, ``item_id`` and ``containment`` (the share found).
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    texts = documents.select("doc_id", "text")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id long, containment double"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES

    def found_in(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast(
            _Items(rows["item_id"].tolist(), pa.array(rows["text"], pa.string()), k, percent)
        )

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                ids = batch.column("doc_id")
                for lo, _, data, offsets in ta.slices(batch.column("text")):
                    hashes, first = ta.shingle_sets(ta.Words(data, offsets), k)
                    place = np.searchsorted(known.hashes, hashes)
                    place[place == len(known.hashes)] = 0
                    hit = np.flatnonzero(known.hashes[place] == hashes) if len(known.hashes) else []
                    rows = np.searchsorted(first, hit, "right") - 1
                    pairs = {(r, i) for r, p in zip(rows, place[hit] if len(hit) else (), strict=True)
                             for i in known.owner[known.first[p] : known.end[p]].tolist()}
                    out = []
                    for r, i in sorted(pairs):
                        own, item = hashes[first[r] : first[r + 1]], known.sets[i]
                        common = np.count_nonzero(own[np.minimum(np.searchsorted(own, item), len(own) - 1)] == item)
                        if 100 * common >= percent * len(item):
                            out.append((ids[lo + int(r)].as_py(), known.ids[i], common / len(item)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([o[0] for o in out], ids.type), pa.array([o[1] for o in out], pa.int64()),
                         pa.array([o[2] for o in out], pa.float64())],
                        names=["doc_id", "item_id", "containment"],
                    )

        return texts.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(found_in, range(blocks)))
