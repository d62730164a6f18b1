"""Terms found among sorted values, and searches answered in blocks of users."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.functions import patterns, term_lookup
from rosterlens.functions.term_lookup import TermLookup
from rosterlens.plans import requests as batch
from rosterlens.plans import user_blocks
from rosterlens.sources import tables
from rosterlens.streaming import jobs as streams


@settings(max_examples=300, deadline=None)
@given(
    terms=st.sets(st.text("ab%_[]^-é\\.\n", min_size=1, max_size=7), min_size=1, max_size=8),
    texts=st.sets(st.text("abé%\\.\n𝒳", max_size=7), max_size=12),
)
def test_lookup_equals_one_test_per_term_and_value(terms, texts):
    values = sorted(texts)
    found = TermLookup(terms).find(pa.array(values, pa.string()))
    got = {(t, values[i]) for t, places in found.items() for i in places.tolist()}
    assert got == {(t, v) for t in terms for v in values if patterns.matches(t, v)}
    assert sum(map(len, found.values())) == len(got)


def _log(spark, pages):
    rows = [(i, dt.datetime(2024, 1, 1), 1, 0, t, "Email", asc, n, size, None, None, None) for i, (t, asc, n, size) in enumerate(pages)]
    return spark.createDataFrame(rows, tables.SEARCH_REQUESTS_SCHEMA)


def test_only_rows_within_reach_of_a_page_leave_their_block(spark, golden):
    # Portal 0 lists six members; both pages end at the second row.
    asked, results = batch.signed_requests(_log(spark, [(None, True, 0, 2), ("%", True, 1, 1)]))
    parts = batch.result_parts(golden, results, asked)
    assert parts.where("user_id IS NOT NULL").groupBy("result_id").count().select("count").collect() == [(2,), (2,)]
    assert [r["sum(n)"] for r in parts.groupBy("result_id").sum("n").collect()] == [6, 6]


def test_several_blocks_give_the_same_answers(spark, golden, monkeypatch):
    log = _log(spark, [(None, True, 0, 2), ("%a%", False, 1, 2), ("%", True, 0, 9), ("a%", False, 0, 1)])
    want = sorted(map(tuple, batch.answer_search_requests(golden, log).collect()))
    monkeypatch.setattr(user_blocks, "MOST_USERS", 3)
    monkeypatch.setattr(user_blocks, "RESULTS_TOGETHER", 2)
    assert sorted(map(tuple, batch.answer_search_requests(golden, log).collect())) == want and len(want) == 11


def test_a_log_of_many_files_is_answered_in_one_batch(spark, golden, scratch_dir):
    # Made-up requests, one file each.
    _log(spark, [("a%", True, 0, 1)] * 70).repartition(70, "request_id").write.option("maxRecordsPerFile", 1).parquet(
        f"{scratch_dir}/log/search_requests.parquet"
    )
    streams.stream_answer_search_requests(
        spark, f"{scratch_dir}/log", golden, f"{scratch_dir}/answers", f"{scratch_dir}/answers-state"
    ).awaitTermination()
    assert [f for f in os.listdir(f"{scratch_dir}/answers") if f.startswith("batch_id=")] == ["batch_id=0"]
    assert spark.read.parquet(f"{scratch_dir}/answers").count() == 70


def test_literal_terms_need_no_regex(monkeypatch):
    def refuse(*_):
        raise AssertionError("a regex was used")

    monkeypatch.setattr(term_lookup.pc, "match_substring_regex", refuse)
    values = pa.array(["ann", "anna", "banana", "nab"])
    found = TermLookup(["ann", "an%", "%na", "%ban%", "%na%na%", "%b%a%"]).find(values)
    assert {t: sorted(places.tolist()) for t, places in found.items()} == {
        "ann": [0], "an%": [0, 1], "%na": [1, 2], "%ban%": [2], "%na%na%": [2], "%b%a%": [2],
    }


def test_every_block_has_a_task_of_its_own(spark, golden, monkeypatch):
    monkeypatch.setattr(user_blocks, "MOST_USERS", 1)
    parts = batch.result_parts(golden, batch.signed_requests(_log(spark, [("%", True, 0, 9)]))[1])
    assert parts.rdd.getNumPartitions() == golden.users.count() + 1
