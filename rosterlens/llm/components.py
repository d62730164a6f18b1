"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import saved


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step on edges ``(u, v)`` with u > v.

    Every node points its neighbours at the smallest node it knows.  Only the
    minimum of a neighbourhood is gathered, never the neighbourhood itself, so
    a node with a great many links costs no task more than others.
    """
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("m"))
    large = (
        both.join(least, "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where("u > v")
    )
    down = large.groupBy("u").agg(F.min("v").alias("m"))
    return (
        large.join(down, "u")
        .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        .select("e.u", "e.v")
        .where("u > v")
        .distinct()
    )


def components(links: DataFrame, steps: int | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    A component is named by its smallest node.  The steps repeat until the
    edges are stars around those nodes, which a sum over all edges shows.  After
    ``steps`` steps, if given, a component may still have several names, and a
    node may be listed with more than one.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while steps is None or steps > 0:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, steps = state, steps and steps - 1
        edges = saved(_stars(edges), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
