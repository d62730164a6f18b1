"""Exact top-k inner products over a bit-sliced index.

Vectors of whole numbers are dealt into blocks.  A block keeps, for each
component, the highest bits of all its rows as bitmaps (slices).  A query adds
the slices of all components, weighted by the bits of its own components, with
carry-save adders on bitmaps; the sum is again a set of slices.  Walking down
from the most significant one finds the k-th highest sum.  The low bits that
the slices leave out move a score by a known amount at most, and the rows
within that amount of the boundary are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.storage import saved
from rosterlens.session import ship_package

BLOCK_ROWS = 4096
QUERY_ROWS = 256
SLICES = 8
INDEX = "width int, block int, rows int, shift int, ids binary, vectors binary, slices binary"


def _build(table: pa.Table) -> pa.Table:
    ids = table.column("vec_id").to_numpy()
    width, rows = table.column("width")[0].as_py(), len(ids)
    vectors = np.concatenate([c.flatten().to_numpy() for c in table.column("vector").chunks]).reshape(rows, width)
    above = (vectors - vectors.min(axis=0)).astype(np.uint64)
    shift = max(0, int(above.max()).bit_length() - SLICES)
    high = above >> np.uint64(shift)
    packed = np.zeros((SLICES, width, -(-rows // 64) * 8), np.uint8)
    for i in range(SLICES):
        bits = np.packbits(((high >> np.uint64(i)) & np.uint64(1)).astype(bool).T, axis=1, bitorder="little")
        packed[i, :, : bits.shape[1]] = bits
    first = {c: table.column(c)[0].as_py() for c in ("width", "block")}
    data = {"rows": rows, "shift": shift, "ids": ids.tobytes(), "vectors": vectors.tobytes(), "slices": packed.tobytes()}
    types = {"width": pa.int32(), "block": pa.int32(), "rows": pa.int32(), "shift": pa.int32()}
    return pa.table({c: pa.array([v], types.get(c, pa.binary())) for c, v in (first | data).items()})


def _added(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """The slices of the weighted sum, lowest first.

    For a negative weight, the complement of a component grows as the product
    does; it differs from it by a constant, which no order depends on.
    """
    slices = slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[None, :, None]
    size = np.abs(query)
    inputs: dict[int, list[np.ndarray]] = {}
    for a in range(int(size.max()).bit_length()):
        used = np.flatnonzero((size >> a) & 1)
        for b in range(len(slices)):
            inputs.setdefault(a + b, []).append(slices[b, used])
    total = []
    while inputs:
        weight = len(total)
        rows = np.concatenate(inputs.pop(weight, [slices[0, :0]]))
        while len(rows) > 1:
            third = max(1, len(rows) // 3)
            x, y = rows[:third], rows[third : 2 * third]
            z = rows[2 * third : 3 * third] if len(rows) > 2 else np.zeros_like(x)
            half = x ^ y
            inputs.setdefault(weight + 1, []).append((x & y) | (z & half))
            rows = np.concatenate((half ^ z, rows[3 * third :]))
        total.append(rows[0] if len(rows) else np.zeros(slices.shape[2], np.uint64))
    return total


def _candidates(total: list[np.ndarray], valid: np.ndarray, k: int, slack: int) -> np.ndarray:
    """Bitmap of the rows whose sum is at most ``slack`` below the k-th highest."""
    tied, above, least = valid, 0, 0
    for i in reversed(range(len(total))):
        ones = tied & total[i]
        count = int(np.bitwise_count(ones).sum())
        if above + count >= k:
            tied, least = ones, least | 1 << i
        else:
            above, tied = above + count, tied & ~total[i]
    least -= slack
    if least <= 0:
        return valid
    over, tied = np.zeros_like(valid), valid
    for i in reversed(range(len(total))):
        if least >> i & 1:
            tied = tied & total[i]
        else:
            over, tied = over | (tied & total[i]), tied & ~total[i]
    return over | tied


def _search(k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if index.num_rows and queries.num_rows:
            rows, width, shift = (index.column(c)[0].as_py() for c in ("rows", "width", "shift"))
            ids = np.frombuffer(index.column("ids")[0].as_py(), np.int64)
            vectors = np.frombuffer(index.column("vectors")[0].as_py(), np.int64).reshape(rows, width)
            slices = np.frombuffer(index.column("slices")[0].as_py(), np.uint64).reshape(SLICES, width, -1)
            valid = np.zeros(slices.shape[2] * 64, bool)
            valid[:rows] = True
            valid = np.packbits(valid, bitorder="little").view(np.uint64)
            wanted = np.concatenate([c.flatten().to_numpy() for c in queries.column("vector").chunks])
            for own, query in zip(queries.column("vec_id").to_pylist(), wanted.reshape(-1, width), strict=True):
                near = valid
                if rows > k + 1 and query.any():
                    slack = ((1 << shift) - 1) * int(np.abs(query).sum()) >> shift
                    near = _candidates(_added(slices, query), valid, k + 1, slack)
                near = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
                near = near[ids[near] != own]
                score = vectors[near] @ query
                best = np.lexsort((ids[near], -score))[:k]
                found["query_id"].append(np.full(len(best), own))
                found["vec_id"].append(ids[near][best])
                found["score"].append(score[best])
        return pa.table({c: pa.array(np.concatenate([np.zeros(0, np.int64), *v]), pa.int64()) for c, v in found.items()})

    return run


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query over all vectors.

    Both tables need ``vec_id`` (a unique integer) and ``vector`` (an array of
    longs, small enough for products to fit a long).  A query is not compared
    with the vector of its own id, nor with vectors of another length.  Rows
    whose vector is null, empty or holds a null take no part.  Equal scores go to the
    smaller id first.  Returns ``query_id, rank, vec_id, score``.
    """
    ship_package(vectors.sparkSession)
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null)")

    def dealt(df: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        df = df.where(usable).select("vec_id", "vector", F.size("vector").alias("width"))
        count = max(1, -(-df.count() // rows))
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")), count

    rows, blocks = dealt(vectors, BLOCK_ROWS, "block")
    asked, parts = dealt(queries, QUERY_ROWS, "part")
    index = saved(rows.groupBy("width", "block").applyInArrow(_build, INDEX), "bit-slices")
    keys = ["width", "block", "part"]
    found = (
        index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .groupBy(*keys)
        .cogroup(asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*keys))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def quantised(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    An embedding that is null or holds a null, NaN or infinite component gives
    a null vector.
    """
    whole = "forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) < double('infinity'))"
    return embeddings.selectExpr(
        "cast(vec_id as long) as vec_id",
        f"case when {whole} then transform(embedding, x -> cast(floor({scale} * double(x)) as long)) end as vector",
    )
