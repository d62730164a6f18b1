"""Run-time sort keys, pages with a total count, and global row numbers.

A page is ``orderBy(...).offset(o).limit(n)``, which Spark plans as a top-k
(``TakeOrderedAndProject``): every task keeps its best ``o + n`` rows and
only those are merged.  The total is a scalar subquery whose partial counts
are all that is shuffled.  Deep pages would make every task keep ``o + n``
rows, so beyond ``TOP_K_ROWS`` a page is cut from globally numbered rows
instead (``number_rows``), which range-partitions on the full sort key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterlens.functions.text import fold
from rosterlens.session import checkpoint_root

SORT_NAMES = ("Joined", "Email", "DisplayName", "UserName", "Priority", "Modified")
_BY_FOLDED = {name.lower(): name for name in SORT_NAMES}

# Largest offset + size served by a top-k; deeper pages use row numbers.
TOP_K_ROWS = 10_000


def normalise_sort(sort: str | None) -> str | None:
    """Canonical sort name; null or blank means Priority, unknown gives None."""
    if sort is None or sort.rstrip(" ") == "":
        return "Priority"
    return _BY_FOLDED.get(sort.rstrip(" ").lower())


def sort_key(name: str | None, priority: Column | None) -> Column | None:
    """The column a canonical sort name orders by (None adds no term)."""
    if name == "Joined":
        return F.col("user_id")
    if name == "Email":
        return fold("email")
    if name == "DisplayName":
        return fold("display_name")
    if name == "UserName":
        return fold("username")
    if name == "Modified":
        return F.col("last_modified_on")
    if name == "Priority":
        return priority
    return None


def sort_order(
    sort: str | None,
    ascending: bool | None,
    priority: Column | None,
    ties: list[str],
) -> list[Column]:
    """One optional sort term, then the tie-breaking columns ascending.

    Ascending puts nulls first and descending nulls last; an unknown sort
    name or a null direction adds no term.  Ties sort nulls first and false
    before true.
    """
    order: list[Column] = []
    key = sort_key(normalise_sort(sort), priority)
    if key is not None and ascending is not None:
        order.append(key.asc_nulls_first() if ascending else key.desc_nulls_last())
    order.extend(F.col(t).asc_nulls_first() for t in ties)
    return order


@dataclass(frozen=True)
class PageBounds:
    offset: int
    size: int

    @property
    def first(self) -> int:
        return self.offset + 1

    @property
    def last(self) -> int:
        return self.offset + self.size


def page_bounds(page_index: int | None, page_size: int | None) -> PageBounds | None:
    """Rows index*size+1 through (index+1)*size; None for an invalid page."""
    if page_index is None or page_size is None:
        return None
    if page_index < 0 or page_size <= 0:
        return None
    return PageBounds(page_index * page_size, page_size)


def total_count(rows: DataFrame) -> Column:
    """Number of rows as a scalar subquery (partial counts, then one merge)."""
    return rows.agg(F.count(F.lit(1)).alias("total_count")).scalar()


def empty_like(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*columns, F.lit(None).cast("bigint").alias("total_count")).limit(0)


def page(
    rows: DataFrame,
    order: list[Column],
    page_index: int | None,
    page_size: int | None,
    columns: list[str],
    top_k_rows: int = TOP_K_ROWS,
) -> DataFrame:
    """One ordered page of ``rows`` with ``total_count`` on every row.

    A page past the end, or invalid paging, has no rows and so no total.
    """
    bounds = page_bounds(page_index, page_size)
    if bounds is None:
        return empty_like(rows, columns)
    if bounds.last <= top_k_rows:
        total = total_count(rows)
        ordered = rows.orderBy(*order)
        sliced = ordered.offset(bounds.offset) if bounds.offset else ordered
        return sliced.limit(bounds.size).select(*columns, total.alias("total_count"))
    numbered = number_rows(rows, order)
    return numbered_page(numbered, F.lit(bounds.offset), bounds.size, columns)


def numbered_page(numbered: DataFrame, offset: Column, size: int, columns: list[str]) -> DataFrame:
    """``size`` rows after position ``offset``, with the total of the same numbered rows."""
    return (
        numbered.where((F.col("row_number") > offset) & (F.col("row_number") <= offset + F.lit(size)))
        .orderBy("row_number")
        .select(*columns, total_count(numbered).alias("total_count"))
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Freeze ``df`` in the session's checkpoint directory (reliable storage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the checkpoint directory and read it.

    Unlike a checkpoint, a table tells later plans its size, so that small ones are
    broadcast and large ones are not.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/rosterlens/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(rows: DataFrame, order: list[Column], groups: list[str], partitions: int | None = None) -> DataFrame:
    """Rows dealt into ranges of (groups, order) and sorted, with their partition and a rising ``_pos``."""
    if partitions is None:
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    return ranged.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())


def number_rows(
    rows: DataFrame,
    order: list[Column],
    groups: list[str] | None = None,
    partitions: int | None = None,
    name: str = "row_number",
) -> DataFrame:
    """Number rows 1..n in ``order`` (within each group) without one big task.

    Rows are range-partitioned on (groups, order) and sorted inside each
    partition, so a group may span many partitions and no task holds more
    than one range.  Each row records its partition and position; that state
    is checkpointed, because range bounds are sampled and both the counting
    pass and the numbering pass must see the same partitions.  Per
    (partition, group) counts are then turned into running offsets over a
    table with one row per partition and group, and joined back.
    """
    groups = list(groups or [])
    tagged = checkpointed(in_order(rows, order, groups, partitions))
    counts = tagged.groupBy("_part", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_keys = [f"_group{i}" for i in range(len(groups))]
    offsets = counts.select(
        F.col("_part").alias("_opart"),
        *[F.col(g).alias(k) for g, k in zip(groups, group_keys)],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    if not groups:
        # One row per partition: a size fixed by the partition count.
        offsets = F.broadcast(offsets)
    # Group values may be null, so they are matched null-safely.
    condition = F.col("_part") == F.col("_opart")
    for g, k in zip(groups, group_keys):
        condition = condition & F.col(g).eqNullSafe(F.col(k))
    numbered = tagged.join(offsets, condition)
    return numbered.withColumn(
        name, F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    ).drop("_part", "_opart", "_pos", "_first", "_before", *group_keys)
