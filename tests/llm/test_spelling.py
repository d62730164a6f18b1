"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rosterlens.llm.spelling_variants import spelling_variants

WORD = re.compile("[A-Za-zÀ-ÿ]+")


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(w.translate(lower) for t in texts for w in WORD.findall(t or ""))
    n = {w: c for w, c in found.items() if len(w) >= 5 and c >= 3}
    links = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in links.items() if x}
    form = {w: f for w, f in best.items() if n[f] >= 2 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (n[w], form.get(w), root, len(links[w]), n[form[w]] if w in form else None)
    return out


@pytest.mark.parametrize("most_words", [20_000, 6])
def test_variants_equal_all_pairs(documents, most_words):
    rng = random.Random(13)
    words = ["".join(rng.choices("abcéÀx", k=rng.randrange(4, 8))) for _ in range(250)]
    # Made-up misspellings, some of them of each other.
    chain = ["letters"] * 60 + ["lettrs"] * 20 + ["lettrz"] * 9 + ["Lettrzz"] * 4 + ["abcde"] * 3 + ["abcdé", "abcdÉ"] * 3
    words = [w for w in words for _ in range(rng.randrange(1, 12))] + chain
    rng.shuffle(words)
    texts = [None, "", "12 ×", "longword" * 3000 + " " + "longword" * 3000 + "," + "longword" * 3000 + "-" + "lettrs"]
    texts += [rng.choice([" ", "1", "\n"]).join(words[i : i + 40]) for i in range(0, len(words), 40)] + ["Letters", "x"]
    want = brute_force(texts)
    got = {r.word: r[1:] for r in spelling_variants(documents(list(enumerate(texts))), most_words).collect()}
    got = {w: (n, form, root, near_, form_n) for w, (n, form, root, near_, form_n) in got.items()}
    assert got == want
    assert got["lettrzz"][2] == "letters" and len(got) > 150


def test_no_words(documents):
    assert not spelling_variants(documents([(1, None), (2, "a b c")])).collect()
    assert not spelling_variants(documents([(1, "a")]).limit(0)).collect()
