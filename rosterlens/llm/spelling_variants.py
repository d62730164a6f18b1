"""Spelling variants: words that one edit apart from a much more frequent word.

Two words are near when one inserted, deleted or replaced code point turns one into
the other.  Such an edit gives a word at most one letter too many and one too few.  So
the words are arranged in a trie by how often they hold each group of letters, and
a search for the near words of another goes depth first down the trie, with a budget of one
surplus and one missing letter.  What it reaches is compared letter by letter.

Spark deals out the upper part of the trie: a node holds the words with equal counts of a few
large letter groups, and each word visits the nodes that its budget allows.  Nodes with
too many words are split by smaller groups.  Below, each task searches its nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm import text_arrays as ta
from rosterlens.llm.storage import saved
from rosterlens.session import ship_package

LETTERS = 32
# The order of letters in which neighbours form a group; it spreads the frequent ones.
ORDER = [int(f"{i:05b}"[::-1], 2) for i in range(LETTERS)]
GROUPS = (4, 8, 16, 32)
# Nodes of the upper part with more words than this are split.
MOST_WORDS = 20_000
# Nodes below with no more words than this are not split further.
LEAF_WORDS = 48
# Pairs that are compared at once.
BLOCK = 1 << 16
# Texts whose words are counted together, in bytes.
SLICE_BYTES = 16 << 20

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# In UTF-8, the letters from U+00C0 to U+00FF are this byte and one more.
ACCENTED = 0xC3


def latin_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The runs of Latin letters in texts that lie one after another: first byte, end, and the word in lower case.

    Only A-Z are made lower case.
    """
    accented = data == ACCENTED
    inside = ASCII_LETTER[data] | accented
    inside[1:] |= accented[:-1]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False))) + 1
    ends = np.append(0, np.cumsum(end - start))
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]])])
    return start, end, words


def word_counts(documents: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The words of all texts and how often they occur (``word``, ``n``).

    Words are runs of Latin letters, in which A-Z count as a-z.  A null text has none.
    """
    ship_package(documents.sparkSession)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in ta.slices(batch.column("text"), SLICE_BYTES):
                _, _, words = latin_words(data, offsets)
                counted = words.filter(pc.greater_equal(pc.utf8_length(words), least_letters)).value_counts()
                yield pa.RecordBatch.from_arrays(
                    [counted.field("values").cast(pa.string()), counted.field("counts")], names=["word", "n"]
                )

    counted = documents.select("text").mapInArrow(tally, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words together, and where each word starts."""
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.append(0, ends)


def _letter_counts(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often every word holds each of 32 letters; accented ones share those of others."""
    n = len(at) - 1
    row = np.repeat(np.arange(n), np.diff(at))
    return np.bincount(row * LETTERS + (points % LETTERS), minlength=n * LETTERS).reshape(n, LETTERS)[:, ORDER]


def _nodes(words: list[str], groups: int, visits: bool) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the upper trie, as hashes, in which words stand or, with ``visits``, look for near ones.

    Returns the index of the word for every node.  A node's hash is a weighted sum of its counts, so that one
    letter more or less adds or takes the weight of its group.  Of two words in different nodes only one visits the
    other: the shorter one or, of equally long words, the one whose own letter stands in a later group.
    """
    counts = _letter_counts(*_code_points(words)).reshape(len(words), groups, LETTERS // groups).sum(axis=2)
    weight = ta.mix(np.arange(groups, dtype=np.uint64), groups)
    own = (counts.astype(np.uint64) * weight).sum(axis=1, dtype=np.uint64)
    if not visits:
        return np.arange(len(words)), own.view(np.int64)
    # The last place stands for no missing letter.
    more, less = np.triu_indices(groups + 1, 1)
    weight = np.append(weight, np.uint64(0))
    has = np.column_stack((counts > 0, np.ones(len(words), bool)))[:, less]
    row, move = np.nonzero(has)
    return row, (own[row] + (weight[more] - weight[less])[move]).view(np.int64)


def _placed(words: DataFrame, groups: int, visits: bool) -> DataFrame:
    """``words`` (``word``, ``n``) with the ``node`` of each, or those that it visits."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                row, node = _nodes(part.column("word").to_pylist(), groups, visits)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(node)], names=["word", "n", "node"])

    return words.select("word", "n").mapInArrow(place, "word string, n long, node long")


class _Words:
    """Words of one node with their letters."""

    def __init__(self, words: list[str]):
        self.points, self.at = _code_points(words)
        self.counts = _letter_counts(self.points, self.at)
        # A bit for each letter that occurs, and one for each that occurs again.
        bits = np.uint64(1) << np.arange(2 * LETTERS, dtype=np.uint64)
        self.held = np.column_stack((self.counts > 0, self.counts > 1)) @ bits
        self.size = np.diff(self.at)
        self.head, self.tail = self.points[self.at[:-1]], self.points[self.at[1:] - 1]

    def letter(self, word: np.ndarray, i: np.ndarray) -> np.ndarray:
        return self.points[np.minimum(self.at[word] + i, len(self.points) - 1)]


def _one_edit(a: _Words, i: np.ndarray, b: _Words, j: np.ndarray) -> np.ndarray:
    """Whether words ``i`` of ``a`` and ``j`` of ``b`` are near; their lengths differ by one at most."""
    size, other = a.size[i], b.size[j]
    shorter = np.minimum(size, other)
    front, back = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
    going = np.arange(len(i))
    while len(going):
        same = (front[going] < shorter[going]) & (a.letter(i[going], front[going]) == b.letter(j[going], front[going]))
        going = going[same]
        front[going] += 1
    going = np.arange(len(i))
    while len(going):
        x, y = size[going] - 1 - back[going], other[going] - 1 - back[going]
        same = (back[going] < shorter[going] - front[going]) & (a.letter(i[going], x) == b.letter(j[going], y))
        going = going[same]
        back[going] += 1
    return front + back == np.maximum(size, other) - 1


def near_pairs(homes: list[str], visitors: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all near pairs between two lists of words, which have two letters or more."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if not homes or not visitors:
        return found[0]
    here, there = _Words(homes), _Words(visitors)
    # Letters whose counts differ most stand highest in the trie.
    levels = np.argsort(-here.counts.var(axis=0), kind="stable")
    ours, theirs = here.counts[:, levels], there.counts[:, levels]
    budget = np.ones(len(visitors), np.int64)
    waiting = [(0, np.arange(len(homes)), np.arange(len(visitors)), budget, budget)]
    while waiting:
        level, home, visitor, surplus, missing = waiting.pop()
        if len(home) > LEAF_WORDS and level < LETTERS:
            count = ours[home, level]
            for value in np.unique(count).tolist():
                more = value - theirs[visitor, level]
                open_ = (more <= surplus) & (-more <= missing)
                if open_.any():
                    more = more[open_]
                    waiting.append((
                        level + 1, home[count == value], visitor[open_],
                        surplus[open_] - np.maximum(more, 0), missing[open_] - np.maximum(-more, 0),
                    ))
            continue
        step = max(1, BLOCK // len(home))
        for lo in range(0, len(visitor), step):
            part = visitor[lo : lo + step]
            a, b = here.held[home, None], there.held[None, part]
            i, j = np.nonzero((np.bitwise_count(a & ~b) <= 1) & (np.bitwise_count(b & ~a) <= 1))
            i, j = home[i], part[j]
            close = (here.head[i] == there.head[j]) | (here.tail[i] == there.tail[j])
            close &= np.abs(here.size[i] - there.size[j]) <= 1
            i, j = i[close], j[close]
            near = _one_edit(here, i, there, j)
            found.append((i[near], j[near]))
    i, j = (np.concatenate(x) for x in zip(*found, strict=True))
    return i, j


def _search(homes: pa.Table, visitors: pa.Table) -> pa.Table:
    """For the words of a node and its visitors: how many near ones they find here, and the most frequent of them."""
    if not homes.num_rows:
        return pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]).empty_table()
    own, other = homes.column("word").to_pylist(), visitors.column("word").to_pylist()
    i, j = near_pairs(own, own)
    k, v = near_pairs(own, other)
    v = v + len(own)
    word, near = np.concatenate((j, v, k)), np.concatenate((i, k, v))
    both = pa.concat_tables([homes.select(["word", "n"]), visitors.select(["word", "n"])]).combine_chunks()
    n = both.column("n").to_numpy()
    place = np.empty(len(n), np.int64)
    place[pc.sort_indices(both.column("word")).to_numpy()] = np.arange(len(n))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    who, first, size = np.unique(word, return_index=True, return_counts=True)
    form = both.take(pa.array(near[first]))
    return pa.table({
        "word": both.column("word").take(pa.array(who)), "n_near": pa.array(size),
        "form": form.column("word"), "form_n": form.column("n"),
    })


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) that has near ones: ``n_near``, and the most frequent as ``form``, ``form_n``.

    Of equally frequent words the first in code-point order counts.
    """
    ship_package(words.sparkSession)
    parts, rest = [], words
    for groups in GROUPS:
        homes = _placed(rest, groups, visits=False)
        if groups < LETTERS:
            homes = saved(homes, "letter-counts")
            full = homes.groupBy("node").count().where(F.col("count") > most_words).select("node")
            rest = saved(homes.join(full, "node", "left_semi"), "full-nodes")
            homes = homes.join(full, "node", "left_anti")
        visitors = _placed(words, groups, visits=True)
        parts.append(
            homes.groupBy("node").cogroup(visitors.groupBy("node"))
            .applyInArrow(_search, "word string, n_near long, form string, form_n long")
        )
        if groups < LETTERS and rest.isEmpty():
            break
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with ``root``, where the forms lead in the end.

    Every form is at least twice as frequent as its word, so there are no circles, and each
    round doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """The words of all texts, each with the form and the root that it is a variant of.

    A word's ``form`` is its most frequent near word, if that is at least twice as frequent; ``root`` is
    where the forms of forms lead, or the word itself.  ``n_near`` counts near words, and ``form_n`` is the
    count of the form.  Repeated documents count each time; other columns than ``text`` are ignored.
    """
    words = saved(word_counts(documents), "words")
    joined = words.join(near_words(words, most_words), "word", "left")
    clear = F.col("form_n") >= 2 * F.col("n")
    found = saved(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n"
    )
