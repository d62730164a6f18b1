"""Whole-listing jobs: totals, global numbering, deep pages and full exports.

``number_portal_listing`` numbers every row of a portal listing in its full
order with the distributed numbering of ``operators.ordering`` (range
partitions plus running offsets), so the largest portal is spread over all
tasks.  ``export_all_pages`` writes every page of the listing, as a client
walking page after page would see them, in one partitioned write of that
numbered copy: the listing is computed once and the total is the same on
every page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import fold
from rosterlens.operators.ordering import number_rows, numbered_page, sort_order, total_count
from rosterlens.plans.directory import (
    MEMBER_TIES,
    PAGE_COLUMNS,
    membership_rows,
    portal_search_rows,
)
from rosterlens.sources.tables import Directory


def _count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("total_count"))


def portal_member_total(
    directory: Directory,
    portal_id: int | None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
) -> DataFrame:
    """One row: how many rows the portal listing numbers (0 when none)."""
    return _count(membership_rows(directory, portal_id, authorised, is_deleted, superusers))


def search_total(
    directory: Directory,
    term: str,
    portal_id: int | None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
) -> DataFrame:
    """One row: how many rows the portal search numbers (0 when none)."""
    rows = portal_search_rows(directory, term, portal_id, authorised, is_deleted, superusers)
    return _count(rows)


def listing_order(sort: str | None, ascending: bool | None):
    return sort_order(sort, ascending, fold("username"), MEMBER_TIES)


def number_portal_listing(
    directory: Directory,
    portal_id: int | None,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
) -> DataFrame:
    """Every row of a portal listing with its position 1..n in the full order."""
    rows = membership_rows(directory, portal_id, authorised, is_deleted, superusers)
    numbered = number_rows(rows, listing_order(sort, ascending))
    return numbered.select("row_number", *PAGE_COLUMNS)


def deep_page_listing(directory: Directory, portal_id: int = 0, page_size: int = 10) -> DataFrame:
    """The page in the middle of a portal's display-name listing.

    The page index is floor(n / 20) for n listed rows, so with ten rows a page
    it sits half way down the order.  The listing is computed and numbered once;
    the page and the total are both read from the numbered rows.
    """
    numbered = number_rows(membership_rows(directory, portal_id), listing_order("DisplayName", True))
    index = F.floor(total_count(numbered) / F.lit(20))
    return numbered_page(numbered, index * F.lit(page_size), page_size, PAGE_COLUMNS)


def export_all_pages(
    directory: Directory,
    portal_id: int | None,
    path: str,
    authorised: bool | None = None,
    is_deleted: bool | None = None,
    superusers: bool | None = None,
    sort: str | None = None,
    ascending: bool | None = True,
    page_size: int = 1000,
) -> DataFrame:
    """Write every page of a listing under ``path``.

    The walk "page 0, 1, 2 ... until a page is empty" is one distributed
    write: rows are numbered once, each row's page is
    ``(row_number - 1) / page_size``, and the rows are written in order with their
    page as a column, so the number of files follows the size of the data.  The first empty page is the one after the last written, so
    no row is lost or repeated and every page carries the same total.
    Returns the rows of all pages read back from ``path``.
    """
    if page_size <= 0:
        raise ValueError("page_size must be positive")
    rows = membership_rows(directory, portal_id, authorised, is_deleted, superusers)
    numbered = number_rows(rows, listing_order(sort, ascending))
    total = numbered.agg(F.count(F.lit(1)).alias("total_count")).scalar()
    columns = ["row_number", *PAGE_COLUMNS]
    pages = numbered.select(
        ((F.col("row_number") - 1) / page_size).cast("int").alias("page_index"),
        *columns,
        total.alias("total_count"),
    )
    ordered = pages.repartitionByRange("row_number").sortWithinPartitions("row_number")
    ordered.write.mode("errorifexists").parquet(path)
    written = rows.sparkSession.read.parquet(path)
    return written.select("page_index", *columns, "total_count")
