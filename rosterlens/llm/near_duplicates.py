"""Near-duplicate documents by HyperMinHash signatures and exact verification.

The distinct shingles of a document fall into 128 buckets by hash.  Each
bucket keeps its smallest hash in two bytes: the count of leading zeros and
the ten bits that follow.  Empty buckets borrow from others in a fixed random
order.  Bands of four registers are join keys: a pair at similarity 0.8 shares
none of the 32 bands with a probability below 1e-7.  For candidates the
similarity is estimated from the registers, corrected for chance collisions,
and what may reach the threshold is confirmed on the full shingle sets.

Large groups are never expanded into all their pairs.  Documents with equal
sets are one class from the start.  Within a bucket of equal bands, members are
first compared with the smallest one only.  Buckets whose members are then still
in different components are compared in full: small ones as pairs, large ones
in blocks of bounded size that give at most one link for two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm import text_arrays as ta
from rosterlens.llm.components import components
from rosterlens.llm.storage import by_id, saved
from rosterlens.session import ship_package

REGISTERS = 128
BAND_ROWS = 4
MANTISSA_BITS = 10
# Expected share of unequal registers that agree by chance, times 2^mantissa bits, for sets of equal size
# (Yu and Weber, HyperMinHash).
CHANCE = 0.1699
DEVIATIONS = 6.0
SMALL_BUCKET = 8
BLOCK_ROWS = 500
BLOCK_COLUMNS = 4096
_EMPTY = np.iinfo(np.uint64).max


def _registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of compressed registers for each shingle set."""
    rows = len(first) - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    spread = ta.mix(hashes, 3)
    low = np.full(rows * REGISTERS, _EMPTY, np.uint64)
    np.minimum.at(low, row * REGISTERS + (spread % np.uint64(REGISTERS)).astype(np.int64), spread >> np.uint64(8))
    low = low.reshape(rows, REGISTERS)
    filled = low != _EMPTY
    # A 56-bit value v is m * 2^e with 0.5 <= m < 1, so it has 56 - e leading zeros.
    m, e = np.frexp(np.where(filled, low, 0).astype(np.float64))
    mantissa = ((m * 2 - 1) * (1 << MANTISSA_BITS)).clip(0).astype(np.int64)
    packed = np.where(filled, ((56 - e.astype(np.int64)).clip(0) << MANTISSA_BITS) + mantissa, 0).astype(np.uint16)
    r, b = np.nonzero(~filled & (np.diff(first) > 0)[:, None])
    attempt = 0
    while len(r):
        attempt += 1
        if attempt <= REGISTERS:
            source = (ta.mix(b.astype(np.uint64), 1000 + attempt) % np.uint64(REGISTERS)).astype(np.int64)
        else:
            source = (b + attempt) % REGISTERS
        found = filled[r, source]
        packed[r[found], b[found]] = packed[r[found], source[found]]
        r, b = r[~found], b[~found]
    return packed


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for lo, hi, data, offsets in ta.slices(batch.column("text")):
                hashes, first = ta.shingle_sets(ta.Words(data, offsets), k)
                sums = []
                for seed in (11, 12):
                    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(hashes, seed), dtype=np.uint64)))
                    sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
                packed = _registers(hashes, first)
                raw = pa.py_buffer(packed.tobytes())
                registers = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(2 * REGISTERS), hi - lo, [None, raw]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(lo, hi - lo), pa.array(np.diff(first)), *sums, registers],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )

    return run


def _may_link(threshold: float):
    """Keep pairs whose estimated similarity may reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            chance = CHANCE / (1 << MANTISSA_BITS) * 4 * n * m / (n + m) ** 2
            estimate = ((a == b).mean(axis=1) - chance) / (1 - chance)
            spread = np.sqrt(threshold * (1 - threshold) / np.minimum(np.minimum(n, m), REGISTERS))
            keep = estimate >= threshold - DEVIATIONS * spread
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _shingles(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in ta.slices(column):
        hashes, first = ta.shingle_sets(ta.Words(data, offsets), k)
        yield from np.split(hashes, first[1:-1])


def _linked(k: int, percent: int):
    """Keep pairs of texts whose shingle sets reach the threshold exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(*(_shingles(batch.column(c), k) for c in ("text_a", "text_b")), strict=True):
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common > 0 and 100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles overlap by ``percent``.

    ``documents`` needs ``doc_id`` (a unique integer) and ``text``; other
    columns are ignored.  Words are runs of anything but ASCII white space, with
    A-Z lower-cased.  A text of fewer than ``k`` words has its word sequence as
    its one shingle.  A null, empty or blank text has no shingles and is linked
    with nothing.

    Returns one row for each document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id among all documents reachable over links,
    itself included) and ``kept`` (whether that is the document itself).
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = saved(
        texts.mapInArrow(
            _signatures(k), "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
        ),
        "signatures",
    )
    classes = saved(
        signatures.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")),
        "classes",
    )
    links = _links(classes, texts, k, percent)
    named = components(links)
    # Documents without shingles get a key of their own, so that they do not meet in one partition.
    found = classes.join(named, classes.id == named.node, "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id")
    )
    own = F.col("n_shingles") == 0
    return (
        signatures.withColumn("set_a", F.when(own, F.col("doc_id")).otherwise(F.col("set_a")))
        .withColumn("set_b", F.when(own, F.lit(None)).otherwise(F.col("set_b")))
        .join(found, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _links(classes: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Enough confirmed links ``(a, b)`` between classes to give all components."""
    width = 2 * BAND_ROWS
    bands = classes.select(
        "id",
        F.explode(F.array(*[
            F.xxhash64(F.lit(i), F.expr(f"substring(registers, {i * width + 1}, {width})"))
            for i in range(REGISTERS // BAND_ROWS)
        ])).alias("bucket"),
    )
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("least")).where("size > 1")
    members = saved(bands.join(shared, "bucket"), "members")
    candidates = saved(texts.join(by_id(members.select(F.col("id").alias("doc_id")).distinct()), "doc_id", "left_semi"),
                       "candidate-texts")
    described = classes.select("id", "n", "registers")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = pairs
        for side in ("a", "b"):
            sides = sides.join(described.select(
                F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}")
            ), side)
        likely = sides.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").mapInArrow(
            _may_link(percent / 100), "a long, b long"
        )
        for side in ("a", "b"):
            likely = likely.join(
                candidates.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side
            )
        return likely.mapInArrow(_linked(k, percent), "a long, b long")

    tested = saved(members.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct(),
                   "pairs")
    links = saved(confirmed(tested), "links")

    # A bucket whose members are all in one component has nothing more to tell.  The first member has met all
    # others, so two members are settled.  Names that are not final yet only cost some comparisons.
    named = components(links, steps=1).groupBy("node").agg(F.min("component").alias("component"))
    placed = members.where("size > 2").join(named, members.id == named.node, "left").select(
        "bucket", "size", "id", F.coalesce("component", "id").alias("component")
    )
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("bucket")
    )
    left = saved(placed.join(mixed, "bucket"), "open-members")
    small = left.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("id").alias("b"), F.col("component").alias("of"))
    pairs = (
        small.withColumnRenamed("id", "a")
        .join(other, "bucket")
        .where("a < b and component <> of")
        .select("a", "b")
        .distinct()
        .join(tested, ["a", "b"], "left_anti")
    )
    large = _block_links(left.where(F.col("size") > SMALL_BUCKET), candidates, k, percent)
    return links.union(saved(confirmed(pairs), "links")).union(saved(large, "links"))


def _block_links(members: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between the components met in large buckets, compared block by block.

    Members are dealt into blocks by hash, and every two blocks of a bucket meet
    in a group of their own, so no group grows with its bucket.
    """
    blocks = F.ceil(F.col("size") / F.lit(BLOCK_ROWS)).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(5)), blocks).cast("int")
    return (
        members.select(
            "bucket", "id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
        )
        .join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
        .groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .applyInArrow(_block_compare(k, percent), "a long, b long")
    )


def _block_compare(k: int, percent: int):
    """One confirmed link for every two components of a block that have any."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        _, part = np.unique(table.column("component").to_numpy(), return_inverse=True)
        sets = [s for chunk in table.column("text").chunks for s in _shingles(chunk, k)]
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Members of the largest component need no comparison with each other.
        rest = np.flatnonzero(part != np.bincount(part).argmax())
        common = np.zeros((len(rest), len(sets)), np.float32)
        shared = seen > 1
        column = (np.cumsum(shared) - 1)[shingle]
        row, column = row[shared[shingle]], column[shared[shingle]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(shared.sum()), BLOCK_COLUMNS):
            lo, hi = np.searchsorted(column, (start, start + BLOCK_COLUMNS))
            has = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
            has[row[lo:hi], column[lo:hi] - start] = 1
            common += has[rest] @ has.T
        union = sizes[rest][:, None] + sizes[None, :] - common
        x, y = np.nonzero((100 * common >= percent * union) & (part[rest][:, None] != part[None, :]))
        x = rest[x]
        _, one = np.unique(np.minimum(part[x], part[y]) * len(sets) + np.maximum(part[x], part[y]), return_index=True)
        return pa.table({"a": ids[x[one]], "b": ids[y[one]]})

    return run
