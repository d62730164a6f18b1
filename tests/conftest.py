"""Shared Spark session and the small hand-written directory used by tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rosterlens.sources import tables
from rosterlens.sources.tables import Directory


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rosterlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rosterlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="rosterlens-out-")


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


# A tiny directory, made up for the tests, covering the awkward cases: superusers, a deleted user,
# blank names, a backslash and a percent sign in names, a repeated lookup
# code, a definition without a portal and one with an unknown type.
USERS = [
    (1, "root", "Site Host", "host@x.example", None, None, True, False, "2020-01-08", "2021-01-03"),
    (2, "ann_admin", "Ann Admin", "ann@x.example", "Ann", "Admin", True, False, "2020-01-07", None),
    (3, "bob", "Bob Stone", "bob@x.example", "Bob", "Stone", False, False, "2020-01-06", "2021-01-01"),
    (4, "Anna", "anna lee", None, "Anna", "Lee", False, False, "2020-01-05", "2021-01-05"),
    (5, "carl", "Carl Annis", "carl@x.example", "Carl", "Annis", False, False, "2020-01-04", "2021-01-02"),
    (6, "annex", "Gone User", "gone@x.example", "", " ", False, True, "2020-01-03", "2021-01-02"),
    (7, "corp\\dee", "100% Dee", "dee@x.example", "Dee", None, False, False, "2020-01-02", "2021-01-04"),
    (8, "zed", "Zed Old", "zed@x.example", "Zed", "Old", True, True, "2020-01-01", "2021-01-06"),
]
USER_PORTALS = [
    (2, 0, False, True), (3, 0, False, False), (3, 1, False, True), (4, 0, False, True),
    (5, 0, True, True), (6, 0, True, True), (7, 0, False, True),
    (4, 2, False, True), (4, 2, True, True),
]
LISTS = [
    (1, "DataType", "Text", "TextBox"), (2, "DataType", "List", "Dropdown"),
    (3, "DataType", "Country", "CountryPicker"), (4, "DataType", "Region", "RegionPicker"),
    (10, "Country", "DE", "Germany"), (11, "Country", "FR", None),
    (20, "Region", "WA", "Washington"), (21, "Region", "WA", "Western Australia"),
    (30, "Team", "eng", "Engineering"), (31, "Team", "ops", ""),
]
PROPERTY_DEFINITIONS = [
    (1, 0, "City", 1, True, False, "2021-06-01"),
    (2, 0, "Team", 2, True, False, "2021-06-01"),
    (3, 0, "Country", 3, True, False, None),
    (4, 0, "Region", 4, True, False, "2021-06-01"),
    (5, 0, "Notes", 1, False, True, "2021-06-01"),
    (6, None, "Motto", 1, None, False, "2021-06-01"),
    (7, 0, "Legacy", 99, True, False, "2021-06-01"),
]
USER_PROFILE = [
    (3, 1, "Annecy", None, None, 3, "g5", "2021-07-01"),
    (4, 1, "Oslo", "Bergen", None, 0, "g5", "2021-05-01"),
    (5, 1, "Rome", " ", None, 0, None, None),
    (3, 2, "ENG ", None, None, 0, None, "2021-05-01"),
    (4, 2, "hr", "ignored", None, 0, None, "2021-05-01"),
    (5, 2, "ops", None, None, 0, None, "2021-05-01"),
    (3, 3, "10", None, 10, 0, None, "2021-07-01"),
    (4, 3, "11", None, 11, 0, None, "2021-07-01"),
    (5, 3, "Spain", None, None, 0, None, "2021-07-01"),
    (3, 4, "WA", None, 20, 0, None, "2021-05-01"),
    (7, 5, "annual review", None, None, 3, "g5", "2021-05-01"),
    (1, 6, "carpe diem", None, None, 3, "g1", "2021-05-01"),
    (3, 7, "no type", None, None, 0, None, "2021-05-01"),
    (3, 88, "no definition", None, None, 0, None, "2021-05-01"),
]


def _frame(spark, rows, schema, ts_columns):
    names = [f.name for f in schema.fields]
    idx = [names.index(c) for c in ts_columns]
    fixed = []
    for row in rows:
        row = list(row)
        for i in idx:
            row[i] = _ts(row[i])
        fixed.append(tuple(row))
    return spark.createDataFrame(fixed, schema)


def make_directory(spark, users=USERS, user_portals=USER_PORTALS, lists=LISTS,
                   definitions=PROPERTY_DEFINITIONS, profile=USER_PROFILE) -> Directory:
    return Directory(
        users=_frame(spark, users, tables.USERS_SCHEMA, ["created_on", "last_modified_on"]),
        user_portals=_frame(spark, user_portals, tables.USER_PORTALS_SCHEMA, []),
        user_profile=_frame(spark, profile, tables.USER_PROFILE_SCHEMA, ["last_updated_on"]),
        property_definitions=_frame(
            spark, definitions, tables.PROPERTY_DEFINITIONS_SCHEMA, ["last_modified_on"]
        ),
        lists=_frame(spark, lists, tables.LISTS_SCHEMA, []),
    )


@pytest.fixture(scope="session")
def golden(spark):
    return make_directory(spark)
