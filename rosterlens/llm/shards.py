"""Sharding by k-d tree: weighted medians along the widest metadata dimension.

Every node of the tree is cut where the bytes on its two sides are in the
proportion of the shards they will hold, until each leaf holds the target.  All
nodes of a level are cut together: a histogram with a fixed number of bins is
summed over the cluster, and the bin that holds the median is looked at more
closely until what is left in it is negligible.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.storage import saved

DIMENSIONS = ("size", "lines", "wide")
# Bytes, line breaks, and the share of bytes beyond one for each character.
VALUE_BITS = 30
KEY_BITS = VALUE_BITS + 32
BIN_BITS = 11
# What a cut may leave on the wrong side, as a share of a leaf.
TOLERANCE = 0.002
# Groups of fewer equal texts are never split.
SPLIT_ROWS = 16
SLOT_ROWS = 20_000


@dataclass
class _Node:
    first: int
    shards: int
    dimension: str = ""
    low: int = 0
    bits: int = KEY_BITS
    goal: float = 0.0
    below: float = 0.0
    done: bool = False
    # Rows of a group that is too large for one side are dealt by their ids.
    part: float = 0.0


def _metadata(documents: DataFrame) -> DataFrame:
    """Sizes and keys of each document; all but ``doc_id`` depend on the text alone.

    A key is the value of a dimension followed by the checksum of the text, so
    that equal texts share every key and distinct ones hardly any.
    """
    text = F.coalesce("text", F.lit(""))
    size, crc = F.octet_length(text).cast("long"), F.crc32(text.cast("binary"))
    values = {
        "size": size,
        "lines": F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))),
        "wide": F.when(size > 0, F.floor((size - F.length(text)) * (1 << 20) / size)).otherwise(0),
    }
    most = (1 << VALUE_BITS) - 1
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (size + 8).alias("size"),
        crc.alias("text_crc32"),
        *(F.shiftleft(F.least(v.cast("long"), F.lit(most)), 32).bitwiseOR(crc).alias(f"key_{c}") for c, v in values.items()),
    )


def _choose(node: Column, nodes: list[_Node], value) -> Column:
    """``value(n)`` for the row's own node."""
    return reduce(lambda c, n: c.when(node == n.first, value(n)), nodes[1:], F.when(node == nodes[0].first, value(nodes[0])))


def _cut(rows: DataFrame, nodes: list[_Node], leaf: float) -> None:
    """Find the dimension and the cut of every node."""
    node = F.col("node")
    ranges = [f(F.shiftright(f"key_{c}", 32)).alias(f"{n}_{c}") for c in DIMENSIONS for n, f in (("low", F.min), ("high", F.max))]
    found = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ranges).collect()}
    whole = {c: 1 + max(r[f"high_{c}"] for r in found.values()) - min(r[f"low_{c}"] for r in found.values()) for c in DIMENSIONS}
    for n in nodes:
        if n.first not in found:
            n.done, n.dimension = True, DIMENSIONS[0]
            continue
        r = found[n.first]
        n.dimension = max(DIMENSIONS, key=lambda c: (r[f"high_{c}"] - r[f"low_{c}"]) / whole[c])
        n.goal = r["bytes"] * (n.shards // 2) / n.shards
        n.low = r[f"low_{n.dimension}"] << 32
        n.bits = ((r[f"high_{n.dimension}"] + 1 << 32) - n.low - 1).bit_length()
    while open_nodes := [n for n in nodes if not n.done]:
        key = _choose(node, open_nodes, lambda n: F.col(f"key_{n.dimension}") - F.lit(n.low))
        shift = {n.first: max(0, n.bits - BIN_BITS) for n in open_nodes}
        inside = _choose(node, open_nodes, lambda n: F.shiftright(F.col("key"), shift[n.first]))
        bins = (
            rows.where(node.isin([n.first for n in open_nodes]))
            .withColumn("key", key)
            .withColumn("bin", inside)
            .where(F.col("bin").between(0, (1 << BIN_BITS) - 1))
            .groupBy("node", "bin")
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
            .collect()
        )
        for n in open_nodes:
            own = sorted((r["bin"], r["bytes"], r["rows"]) for r in bins if r["node"] == n.first)
            for place, held, count in own:
                if n.below + held >= n.goal:
                    break
                n.below += held
            n.low += place << shift[n.first]
            n.bits = shift[n.first]
            if held <= TOLERANCE * leaf or not n.bits and count < SPLIT_ROWS:
                n.done = True
                n.low += (n.goal - n.below > held / 2) << n.bits
            elif not n.bits:
                n.done, n.part = True, (n.goal - n.below) / held


def shards(documents: DataFrame, count: int) -> DataFrame:
    """Put whole documents into ``count`` shards of nearly equal bytes.

    ``documents`` needs ``doc_id`` (a unique integer) and ``text``.  The size of a row is the UTF-8
    length of its text, none for null, plus 8 for the id.  Equal texts stay
    together unless a boundary has to run through a group that is too large for
    one side.  Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0)
    and ``slot`` (the place within the shard, from 0 without gaps).
    """
    rows = saved(_metadata(documents), "shard-metadata")
    total = rows.agg(F.sum("size"), F.count("*")).first()
    leaf, slots = (total[0] or 0) / count, -(-total[1] // (count * SLOT_ROWS)) or 1
    placed, nodes = rows.withColumn("node", F.lit(0)), [_Node(0, count)]
    while total[1] and (split := [n for n in nodes if n.shards > 1]):
        _cut(placed, split, leaf)
        share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        right = _choose(F.col("node"), split, lambda n: (
            (F.col(f"key_{n.dimension}") > n.low) | ((F.col(f"key_{n.dimension}") == n.low) & (share >= n.part))
        ).cast("int") * (n.shards // 2))
        placed = saved(placed.withColumn("node", F.col("node") + F.coalesce(right, F.lit(0))), "shard-nodes")
        nodes = [m for n in nodes for m in (
            (_Node(n.first, n.shards // 2), _Node(n.first + n.shards // 2, n.shards - n.shards // 2)) if n.shards > 1 else (n,)
        )]
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(slots)))
    earlier = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("node", "part").count().select(
        "node", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("node", "part").orderBy("doc_id")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["node", "part"])
        .select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("start") + F.col("place")).alias("slot"))
    )
