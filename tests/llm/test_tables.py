"""Top-k search, shards and archive records."""

from __future__ import annotations

import json
import random
import time
from collections import defaultdict

from rosterlens.llm.shards import shards
from rosterlens.llm.top_scores import quantised, top_scores
from rosterlens.llm.warc import derivatives, digest, page_title


def test_top_scores_equal_all_products(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(12)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 520)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [0.5])]
    vectors = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).cache()
    whole = {r.vec_id: r.vector for r in vectors.collect() if r.vector and len(r.vector) == 12}
    assert len(whole) == 520
    got = defaultdict(list)
    for r in top_scores(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    for q in range(0, 520, 100):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        assert got[q] == scored[:10]
    assert len(got) == 6


def test_shards_have_nearly_equal_bytes(documents):
    rng = random.Random(2)
    rows = [(i, "ä\n" * rng.randrange(40)) for i in range(3000)]
    rows += [(i, "one large group of copies") for i in range(3000, 4500)] + [(5000, None), (5001, "")]
    placed = shards(documents(rows), 6).toPandas()
    held = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(held) == 6
    assert held.max() - held.min() < 0.03 * held.mean()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert int(placed[placed.doc_id == 5000]["size"].iloc[0]) == 8
    assert not shards(documents(rows).limit(0), 6).collect()


def test_archive_records_refer_to_their_response(spark):
    # A made-up page with markup inside a script and an attribute.
    page = '<title>A &amp; B</title><script>"<p>no</p>"</script><p title="1 > 0">One <b>two</b><br>three <a href="/x?a&amp;b">x</a>'
    rows = [(1, "<urn:1>", "http://a/", "2024", "HTTP/1.1 200 OK", page, None), (2, None, None, None, None, None, "sha1:GIVEN")]
    table = spark.createDataFrame(
        rows, "id int, record_id string, target_uri string, record_date string, http_headers string, payload string, payload_digest string"
    )
    got = {(r.id, r.record_type): r for r in derivatives(table, "id").collect()}
    text, about = got[1, "conversion"], got[1, "metadata"]
    assert text.content == "One two\nthree x" and text.block_digest == digest(text.content.encode())
    assert text.refers_to == about.refers_to == "<urn:1>" and text.concurrent_to == about.record_id
    assert json.loads(about.content)["title"] == "A & B" and json.loads(about.content)["links"] == ["/x?a&b"]
    assert about.source_headers == "HTTP/1.1 200 OK" and about.source_digest == digest(page.encode())
    assert got[2, "conversion"].content == "" and got[2, "metadata"].source_digest == "sha1:GIVEN"
    assert not derivatives(table.limit(0), "id").collect()


def test_unclosed_titles_take_no_time():
    start = time.perf_counter()
    assert page_title("<title>" * 150_000) is None and page_title("<title " * 150_000) is None
    assert page_title("<p><TITLE x='1'>A\n &lt; B</title></title>") == "A < B"
    assert time.perf_counter() - start < 2
