"""Schema enforcement, extracts and streaming jobs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import profiles
from rosterlens.plans import views
from rosterlens.plans.directory import get_users
from rosterlens.plans.requests import answer_search_requests
from rosterlens.sources import extracts, tables
from rosterlens.streaming import jobs as streams


def test_flags_stored_as_integers_are_booleans(spark, scratch_dir):
    path = os.path.join(scratch_dir, "portals_int_flags")
    spark.createDataFrame(
        [(1, 0, 0, 1), (2, 0, 1, None)], "user_id int, portal_id int, is_deleted int, authorised int"
    ).write.parquet(path)
    df = tables.load_user_portals(spark, path)
    assert df.dtypes == [("user_id", "bigint"), ("portal_id", "int"),
                         ("is_deleted", "boolean"), ("authorised", "boolean")]
    assert sorted(map(tuple, df.collect())) == [(1, 0, False, True), (2, 0, True, None)]


def test_missing_or_mistyped_columns_fail(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "lists_missing")
    spark.createDataFrame([(1, "DataType", "Text")], "entry_id int, list_name string, value string").write.parquet(missing)
    with pytest.raises(tables.SchemaMismatch):
        tables.load_lists(spark, missing)
    mistyped = os.path.join(scratch_dir, "lists_mistyped")
    spark.createDataFrame(
        [("1", "DataType", "Text", "Box")], "entry_id string, list_name string, value string, text string"
    ).write.parquet(mistyped)
    with pytest.raises(tables.SchemaMismatch):
        tables.load_lists(spark, mistyped)


def test_name_lookups_and_extracts(spark, golden, scratch_dir):
    first = extracts.write_name_lookup(golden.users, "first_name", os.path.join(scratch_dir, "first"))
    assert [r.user_id for r in first.collect()] == [2, 4, 3, 5, 7, 8]
    display = extracts.write_name_lookup(golden.users, "display_name", os.path.join(scratch_dir, "display"))
    assert display.count() == 8
    supers = extracts.write_superuser_extract(golden.users, os.path.join(scratch_dir, "supers"))
    assert [r.user_id for r in supers.collect()] == [2, 1, 8]
    members = extracts.write_memberships_by_portal(golden.user_portals, os.path.join(scratch_dir, "members"))
    assert sorted(members.select("user_id", "portal_id", "is_deleted", "authorised").collect()) == sorted(
        golden.user_portals.collect()
    )
    # Undeleted first, then authorised first, then by user, as stored.
    for portal, order in ((0, [2, 4, 7, 3, 5, 6]), (1, [3]), (2, [4, 4])):
        stored = spark.read.parquet(os.path.join(scratch_dir, "members", f"portal_id={portal}"))
        assert [r.user_id for r in stored.coalesce(1).collect()] == order


def test_profile_value_lookup_and_materialised_profile(spark, golden, scratch_dir):
    profile = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    lookup = extracts.write_profile_value_lookup(profile, os.path.join(scratch_dir, "values"))
    keys = {(r.user_id, r.definition_id, r.value_key) for r in lookup.collect()}
    assert (3, 4, "washington") in keys and (5, 2, "") not in keys
    assert lookup.count() == 10
    table = extracts.materialise_profile(profile, os.path.join(scratch_dir, "materialised"), "test_profile_table")
    assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, profile.collect()), key=str)
    again = extracts.materialise_profile(profile, os.path.join(scratch_dir, "materialised"), "test_profile_table")
    assert spark.table("test_profile_table").count() == again.count() == profile.count()
    other = spark.newSession()
    assert other.table("test_profile_table").count() == profile.count()
    extracts.materialise_profile(profile.limit(3), os.path.join(scratch_dir, "materialised"), "test_profile_table")
    assert other.table("test_profile_table").count() == 3


def test_searches_read_the_extracts(golden, scratch_dir):
    profile = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    table = extracts.materialise_profile(profile, os.path.join(scratch_dir, "searched"), "test_searched_profile")
    members = extracts.write_memberships_by_portal(golden.user_portals, os.path.join(scratch_dir, "listed"))
    from_extracts = dataclasses.replace(golden, user_portals=members).with_profile(table)
    for arguments in (dict(term="ann%"), dict(term=None, sort="Email"), dict(term="wash%", is_deleted=False)):
        want = get_users(golden, portal_id=0, **arguments).collect()
        assert want and get_users(from_extracts, portal_id=0, **arguments).collect() == want


def test_installed_views_follow_their_tables(spark, golden, scratch_dir):
    root = os.path.join(scratch_dir, "viewed")
    for name in ("lists", "property_definitions", "user_profile"):
        getattr(golden, name).write.parquet(f"{root}/{name}.parquet")
    installed = views.install_profile_views(spark, root, "t_")
    want = {
        "t_data_types": profiles.data_types(golden.lists),
        "t_profile_base": profiles.profile_base(golden.user_profile, golden.property_definitions, golden.lists),
        "t_profile": profiles.profile(golden.user_profile, golden.property_definitions, golden.lists),
    }
    for name, rows in want.items():
        assert spark.table(name).dtypes == rows.dtypes
        assert sorted(map(tuple, spark.table(name).collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert installed.count() == 13
    golden.user_profile.write.mode("append").parquet(f"{root}/user_profile.parquet")
    assert spark.table("t_profile").count() == 26


def test_profile_stream_reads_a_folder_of_part_files(spark, golden, scratch_dir):
    source = os.path.join(scratch_dir, "stream_folder")
    sink, ckpt = os.path.join(source, "sink"), os.path.join(source, "checkpoint")
    for _ in range(2):
        golden.user_profile.repartition(3).write.mode("append").parquet(f"{source}/user_profile.parquet")
        streams.stream_resolve_profile(
            spark, source, golden.property_definitions, golden.lists, sink, ckpt
        ).awaitTermination()
    want = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    got = streams.read_resolved(spark, sink)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*map(tuple, want.collect())] * 2, key=str)


def test_request_stream_answers_each_request_once(spark, golden, scratch_dir):
    source = os.path.join(scratch_dir, "request_stream")
    at = dt.datetime(2024, 1, 1)
    # Made-up requests; the first is delivered again after a restart.
    log = [(i, at, 1, 0, term, "Joined", True, 0, 3, None, None, None) for i, term in ((1, "ann%"), (2, None), (3, "b%"))]
    for part in (log[:2], [log[0], log[2]]):
        spark.createDataFrame(part, tables.SEARCH_REQUESTS_SCHEMA).write.mode("append").parquet(
            f"{source}/search_requests.parquet"
        )
        streams.stream_answer_search_requests(
            spark, source, golden, f"{source}/sink", f"{source}/checkpoint"
        ).awaitTermination()
    want = answer_search_requests(golden, spark.createDataFrame(log, tables.SEARCH_REQUESTS_SCHEMA))
    got = streams.read_answers(spark, f"{source}/sink", want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert want.count() > 3


def test_profile_stream_resumes_without_loss_or_repeats(spark, golden, scratch_dir):
    source = os.path.join(scratch_dir, "stream_source")
    os.makedirs(source)
    rows = golden.user_profile.orderBy("user_id", "definition_id").collect()
    first, second = rows[:7], rows[7:]
    schema = tables.USER_PROFILE_SCHEMA
    staging = os.path.join(scratch_dir, "stream_staging")
    for i, part in enumerate((first, second)):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{staging}/{i}")
    for name in os.listdir(f"{staging}/0"):
        if name.endswith(".parquet"):
            shutil.copy(f"{staging}/0/{name}", f"{source}/user_profile.parquet.0")
    sink, ckpt = os.path.join(scratch_dir, "stream_sink"), os.path.join(scratch_dir, "stream_ckpt")
    q = streams.stream_resolve_profile(spark, source, golden.property_definitions, golden.lists, sink, ckpt)
    q.awaitTermination()
    for name in os.listdir(f"{staging}/1"):
        if name.endswith(".parquet"):
            shutil.copy(f"{staging}/1/{name}", f"{source}/user_profile.parquet.1")
    q = streams.stream_resolve_profile(spark, source, golden.property_definitions, golden.lists, sink, ckpt)
    q.awaitTermination()
    got = streams.read_resolved(spark, sink)
    want = profiles.profile(golden.user_profile, golden.property_definitions, golden.lists)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.where(F.col("user_id") == 3).count() == 5
