"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import random

from rosterlens.llm.contamination import contaminated
from rosterlens.llm.near_duplicates import near_duplicates
from rosterlens.llm.passages import without_repeats

WORDS = [f"word{i}" for i in range(400)]


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def varied(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def test_groups_equal_all_pairs(documents):
    rng = random.Random(4)
    base = rng.choices(WORDS, k=90)
    rows = [(i, varied(rng, base, rng.randrange(6))) for i in range(60)]
    rows += [(100 + i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 60)))) for i in range(30)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one  TWO"), (205, rows[0][1]), (206, "long " * 20_000)]
    sets = {i: shingles(t, 4) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] & sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    got = {r.doc_id: r for r in near_duplicates(documents(rows), k=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == {i: top(i) for i in sets}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_passages_go_from_later_documents(documents):
    rng = random.Random(5)
    passage = rng.choices(WORDS, k=55)
    own = [rng.choices(WORDS, k=30) for _ in range(3)]
    rows = [
        (1, " ".join(own[0] + passage + ["end"])),
        (2, " ".join(own[1]) + " " + "\n".join(passage).upper() + "\n" + " ".join(own[2])),
        (3, " ".join(passage)),
        (4, " ".join(passage[:40])),
        (5, None),
        (6, ""),
    ]
    got = {r.doc_id: r for r in without_repeats(documents(rows)).collect()}
    assert [got[i].removed_words for i in range(1, 7)] == [0, 55, 55, 0, 0, 0]
    assert got[2].text == " ".join(own[1] + own[2]) and got[3].text == ""
    assert [got[i].text for i in (1, 4, 5, 6)] == [rows[0][1], rows[3][1], None, ""]
    assert got[1].registers == "x"


def test_passages_are_found_behind_partial_holders(documents):
    rng = random.Random(7)
    rows, want = [], {}
    for i in range(0, 120, 4):
        passage = rng.choices(WORDS, k=60)
        parts = [passage[:40], passage[20:], passage, passage]
        for j, part in enumerate(parts):
            rows.append((i + j, " ".join(rng.choices(WORDS, k=30) + part + rng.choices(WORDS, k=30))))
            want[i + j] = 60 if j == 3 else 0
    got = {r.doc_id: r.removed_words for r in without_repeats(documents(rows)).collect()}
    assert got == want


def test_every_copy_but_the_first_goes(documents):
    rng = random.Random(8)
    passage, other = rng.choices(WORDS, k=55), rng.choices(WORDS, k=70)
    own = [rng.choices(WORDS, k=30) for _ in range(6)]
    rows = [
        (1, " ".join(own[0] + passage + own[1])),
        (2, " ".join(own[2] + passage + own[3] + passage + own[4])),
        (3, " ".join(other + own[5] + other)),
        (4, "again " * 500),
        (5, " ".join(f"beat{i % 7}" for i in range(300))),
    ]
    got = {r.doc_id: r for r in without_repeats(documents(rows)).collect()}
    assert [got[i].removed_words for i in range(1, 6)] == [0, 110, 70, 450, 250]
    assert got[2].text.split() == own[2] + own[3] + own[4]
    assert got[3].text.split() == other + own[5]


def test_leaks_equal_exact_containment(spark, documents):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(6, 40)))) for i in range(20)] + [(50, None), (51, "so short")]
    rows = [(i, " ".join(rng.choices(WORDS, k=300)) + " " + varied(rng, items[i % 20][1].split(), i % 3)) for i in range(60)]
    rows += [(90, None), (91, "So short"), (92, "")]
    table = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(documents(rows), table).collect()}
    want = {
        (i, j) for i, text in rows for j, item in items
        if (own := shingles(item, 5)) and 100 * len(own & shingles(text, 5)) >= 80 * len(own)
    }
    assert got == want and (91, 51) in got and len(got) > 15


def test_empty_tables(spark, documents):
    none = documents([(1, "a")]).limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert not near_duplicates(none).collect()
    assert not without_repeats(none).collect()
    assert not contaminated(documents([(1, "a b c")]), items).collect()
