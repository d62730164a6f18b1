"""Ready-to-run jobs agree with their reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from rosterlens import jobs
from rosterlens.sql_reference import reference_queries

TABLES = ["users", "user_portals", "user_profile", "property_definitions", "lists", "search_requests"]

CHECKED = [
    "orphan_profile_values", "untyped_definitions", "lookup_code_collisions",
    "conflicting_memberships", "portal_member_counts", "duplicate_memberships", "list_superusers",
    "list_portal_users", "list_any_portal_users", "number_portal_listing", "deep_page_listing",
    "route_search_requests", "display_name_lookup",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_job_equals_reference_sql(spark, duck, tables_dir, name):
    sql = reference_queries()[name]
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, tables_dir).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall())
    assert got == want
    assert sum(want.values()) > 0 or name in ("search_superusers_strict",)
