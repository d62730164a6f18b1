"""Periodic runs and quality rules against plain Python."""

from __future__ import annotations

import random
import re

from rosterlens.llm.periodic_runs import periodic_runs, run_report
from rosterlens.llm.quality_rules import Rule, judged

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "one", "x " * 9000, "a b " * 3, "a b " * 4, "\x1c  \x85 \U0001f600 " * 60, "Ab ab " * 30]


def all_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(6, 4 * period) and not any((start, length, q) in found for q in range(1, period)):
                found.add((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    """Words and phrases, some of them repeated many times, on several lines."""
    words = []
    for _ in range(rng.randrange(30)):
        phrase = rng.choices("abcde", k=rng.randrange(1, 12))
        words += phrase * rng.choice([1, 1, 1, 2, 5]) + ["#" * rng.randrange(3)] + rng.choices(["\n", "the"], k=3)
    return " ".join(words)


def texts():
    rng = random.Random(11)
    return list(enumerate(ODD + [made_up_text(rng) for _ in range(250)] * 2))


def test_runs_equal_plain_search(documents):
    rows = texts()
    got = {r.doc_id: r for r in periodic_runs(documents(rows)).collect()}
    assert len(got) == len(rows) and got[0].registers == "x"
    for i, text in rows:
        words = WORD.findall(text or "")
        want = [(0, 9000, 1)] if i == 4 else all_runs(words)
        assert [tuple(r) for r in got[i].runs] == want
        again = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)


def test_run_report_names_the_longest_run(documents):
    rows = [(1, "go " * 7 + "a b " * 9), (2, "no run"), (3, None)]
    one, two, three = run_report(documents(rows)).orderBy("doc_id").collect()
    assert one[1:6] == (2, 7, 18, 2, 9000)
    assert two[1:6] == three[1:6] == (0, None, None, None, None)
    assert two.runs_sha256 == three.runs_sha256 == three.collapsed_sha256
    assert not run_report(documents(rows).limit(0)).collect()


def test_counts_equal_plain_counts(documents):
    rows = texts()
    got = {r.doc_id: r for r in judged(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_lines) == (len(words), sum(map(len, words)), len(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_rules_reject_what_breaks_them(documents):
    rng = random.Random(12)
    plain = [f"word{k}" if k % 4 else "the" for k in rng.sample(range(900), 120)]
    rows = [
        (1, " ".join(plain)),
        (2, " ".join(w + "$" for w in plain)),
        (3, " ".join(w for w in plain if w != "the")),
        (4, " ".join(w * 9 for w in plain)),
        (5, " ".join(plain[:49])),
    ]
    assert [r.kept for r in judged(documents(rows)).orderBy("doc_id").collect()] == [True, False, False, False, False]
    assert [r.kept for r in judged(documents(rows), rules=(Rule("n_symbols", "n_words", least=1),)).orderBy("doc_id").collect()][1]
