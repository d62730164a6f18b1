"""Global numbering, deep pages, exports and the search options."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterlens.operators import ordering
from rosterlens.operators.ordering import number_rows, page
from rosterlens.plans import directory as dirs
from rosterlens.plans import listings


def test_number_rows_matches_a_plain_window(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 7).alias("g"),
        (F.col("id") * 7919 % 1000).alias("k"),
        F.col("id"),
    )
    order = [F.col("k").asc(), F.col("id").asc()]
    for parts in (1, 3, 16):
        got = number_rows(df.repartition(parts), order, groups=["g"], partitions=parts)
        want = df.withColumn(
            "row_number", F.row_number().over(Window.partitionBy("g").orderBy(*order))
        )
        assert sorted(map(tuple, got.select("g", "id", "row_number").collect())) == sorted(
            map(tuple, want.select("g", "id", "row_number").collect())
        )


def test_number_rows_with_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), (1, 2), (1, 5)], "g int, k int")
    got = number_rows(df, [F.col("k").asc()], groups=["g"], partitions=4)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 1, 1), (None, 3, 2), (1, 2, 1), (1, 5, 2)], key=str
    )


def test_deep_pages_agree_with_top_k(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 13).alias("k"))
    order = [F.col("k").desc_nulls_last(), F.col("id").asc()]
    for index in (0, 3, 49, 50):
        fast = page(df, order, index, 10, ["id", "k"]).collect()
        deep = page(df, order, index, 10, ["id", "k"], top_k_rows=0).collect()
        assert [tuple(r) for r in fast] == [tuple(r) for r in deep]
        assert all(r.total_count == 500 for r in fast)


def test_pages_beyond_the_integer_range_are_numbered(spark, monkeypatch):
    asked = []

    def spy(rows, order):
        asked.append(order)
        # Positions as a very long listing would have them.
        return number_rows(rows, order).withColumn("row_number", F.col("row_number") + F.lit(2**31 * 10))

    monkeypatch.setattr(ordering, "number_rows", spy)
    got = page(spark.range(5), [F.col("id").asc()], 2**31, 3, ["id"]).collect()
    assert len(asked) == 1 and got == []
    got = page(spark.range(5), [F.col("id").asc()], 2**31, 10, ["id"]).collect()
    assert [tuple(r) for r in got] == [(i, 5) for i in range(5)]


def test_deep_page_listing(golden):
    rows = listings.deep_page_listing(golden).collect()
    assert [r.user_id for r in rows] == [7, 2, 4, 3, 5, 6]
    assert {r.total_count for r in rows} == {6}


def test_search_in_any_portal(golden):
    rows = dirs.search_portal_users(golden, "ann%", None, sort="Joined", any_portal=True).collect()
    assert [(r.user_id, r.portal_id, r.is_deleted) for r in rows] == [
        (2, 0, False), (3, 0, False), (3, 1, False), (4, 0, False), (4, 2, False), (4, 2, True),
        (5, 0, True), (6, 0, True), (7, 0, False),
    ]


def test_numbered_listing_cuts_into_pages(golden):
    numbered = listings.number_portal_listing(golden, 0, sort="Email").orderBy("row_number")
    ids = [r.user_id for r in numbered.collect()]
    assert ids == [4, 2, 3, 5, 7, 6]
    for index in range(3):
        page_ids = [r.user_id for r in dirs.list_portal_users(
            golden, 0, sort="Email", page_index=index, page_size=2).collect()]
        assert page_ids == ids[index * 2 : index * 2 + 2]


def test_export_all_pages(golden, scratch_dir):
    path = os.path.join(scratch_dir, "export")
    out = listings.export_all_pages(golden, 0, path, sort="Joined", page_size=4)
    rows = sorted((r.page_index, r.row_number, r.user_id, r.total_count) for r in out.collect())
    assert rows == [
        (0, 1, 2, 6), (0, 2, 3, 6), (0, 3, 4, 6), (0, 4, 5, 6), (1, 5, 6, 6), (1, 6, 7, 6)
    ]


def test_totals(golden):
    assert listings.portal_member_total(golden, 0).first().total_count == 6
    assert listings.portal_member_total(golden, None).first().total_count == 0
    assert listings.search_total(golden, "ann%", 0).first().total_count == 6
    assert listings.search_total(golden, "zzz", 0).first().total_count == 0


def test_options_change_answers(golden):
    strict = dirs.search_superusers(golden, "ann%", 0, strict=True).collect()
    assert [r.user_id for r in strict] == [2]
    anyp = dirs.list_portal_users(golden, None, sort="Joined", any_portal=True).collect()
    assert [(r.user_id, r.portal_id) for r in anyp] == [
        (2, 0), (3, 0), (3, 1), (4, 0), (4, 2), (4, 2), (5, 0), (6, 0), (7, 0)
    ]
    found = dirs.search_portal_users(golden, "%", 0, is_deleted=True, membership_deleted_only=True)
    assert [r.user_id for r in found.collect()] == [5, 6]
    hidden = dirs.search_portal_users(golden, "annual%", 0, visible_only=True).collect()
    assert hidden == []
    ranked = dirs.search_portal_users(
        golden, "ann%", 0, sort="Priority", ascending=False, count_hits=True
    ).collect()
    assert ranked[0].user_id == 2 and ranked[0].hit_count == 4
    assert all(r.hit_count >= 1 for r in ranked)
