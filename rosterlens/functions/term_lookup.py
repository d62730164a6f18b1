"""Finding the values that fit many search terms among a sorted set of values.

A term's literal start or end names one stretch of the sorted values.  Its other
literal texts are looked up by their rarest pair of bytes, so a term costs as much as
the values that hold that pair, however many values there are.  Only what these leave
open is tested by a regex.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlens.functions import patterns

# So few values are quicker to test than to narrow down further.
FEW = 500


def _stretch(texts: list[str], start: str) -> tuple[int, int]:
    """The range of the sorted ``texts`` that begin with ``start``."""
    low = bisect_left(texts, start)
    return low, bisect_right(texts, start, low, key=lambda t: t[: len(start)])


class _Term:
    def __init__(self, term: str):
        folded = patterns.fold_term(term)
        tokens = patterns._tokens(folded)
        self.never = tokens is None
        runs = patterns._literal_runs(tokens or [])
        self.shape = patterns.shape(folded)[0]
        self.start = self.end = ""
        if runs and runs[0][0] == 0:
            self.start = runs.pop(0)[1]
        elif runs and runs[-1][0] + len(runs[-1][1]) == len(tokens):
            self.end = runs.pop()[1]
        self.held = [text.encode() for _, text in runs]
        self.decided = self.shape in ("exact", "prefix", "suffix", "any", "contains", "then")
        self.regex = patterns.pattern_regex(folded)


class _Holders:
    """Which of some values hold a text, found by the places of its rarest pair of bytes."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, ends, data = values.buffers()
        ends = np.frombuffer(ends, np.int64)[values.offset : values.offset + len(values) + 1]
        self.bytes = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        self.value = np.repeat(np.arange(len(values), dtype=np.int32), np.diff(ends))
        pairs = self.bytes[:-1].astype(np.uint16) << 8 | self.bytes[1:]
        self.places = np.argsort(pairs, kind="stable").astype(np.int32 if len(pairs) < 2**31 else np.int64)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(pairs, minlength=1 << 16))])
        self.short: dict[bytes, tuple[np.ndarray, ...]] = {}
        self.last = np.full(len(values), -1, np.int64)

    def find(self, text: bytes) -> tuple[np.ndarray, ...]:
        """The values that hold ``text``, rising, and the first and last place of it in each."""
        if text in self.short:
            return self.short[text]
        if len(text) == 1:
            found = np.flatnonzero(self.bytes == text[0])
        else:
            pairs = [text[i] << 8 | text[i + 1] for i in range(len(text) - 1)]
            rarest = min(range(len(pairs)), key=lambda i: self.starts[pairs[i] + 1] - self.starts[pairs[i]])
            found = self.places[self.starts[pairs[rarest]] : self.starts[pairs[rarest] + 1]] - rarest
            found = found[(found >= 0) & (found + len(text) <= len(self.bytes))]
            for i, byte in enumerate(text):
                if i not in (rarest, rarest + 1):
                    found = found[self.bytes[found + i] == byte]
            # Values stand without a gap, and a text must not span two of them.
            found = found[self.value[found] == self.value[found + len(text) - 1]]
        held = self.value[found]
        new = np.diff(held, prepend=-1) > 0
        out = held[new], found[new], found[np.append(new[1:], True)] if len(found) else found
        if len(text) <= 2:
            # Many terms share these.
            self.short[text] = out
        return out

    def both(self, one: bytes, other: bytes) -> np.ndarray:
        """The values that hold ``other`` somewhere after ``one``."""
        held, first, _ = self.find(one)
        others, _, last = self.find(other)
        self.last[others] = last
        fits = held[self.last[held] >= first + len(one)]
        self.last[others] = -1
        return fits


class TermLookup:
    def __init__(self, terms):
        self.terms = {t: _Term(t) for t in terms}

    def find(self, values: pa.Array) -> dict[str, np.ndarray]:
        """For each term that fits any, the positions of those ``values``: distinct, lower-cased and sorted."""
        return dict(self.search(values))

    def search(self, values: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
        """What ``find`` returns, one term after the other."""
        if not len(values):
            return
        texts = values.to_pylist()
        holders = backwards = None
        for term, t in self.terms.items():
            if t.never:
                continue
            rank = None
            if t.end:
                if backwards is None:
                    turned = pc.utf8_reverse(values)
                    order = pc.sort_indices(turned)
                    at = order.to_numpy().astype(np.int64)
                    backwards = at, np.argsort(at), turned.take(order).to_pylist()
                at, rank, turned_texts = backwards
                low, high = _stretch(turned_texts, t.end[::-1])
            elif t.shape == "exact":
                low = bisect_left(texts, t.start)
                high = bisect_right(texts, t.start, low)
            else:
                low, high = _stretch(texts, t.start)
            if t.held and (high - low > FEW or t.decided):
                holders = holders or _Holders(values)
                if t.shape == "then":
                    places = holders.both(*t.held)
                else:
                    places = min((holders.find(text)[0] for text in t.held), key=len)
                    among = places if rank is None else rank[places]
                    places = places[(among >= low) & (among < high)]
            else:
                places = np.arange(low, high) if rank is None else at[low:high]
            if len(places) and not t.decided:
                places = places[pc.match_substring_regex(values.take(pa.array(places)), t.regex).to_numpy(zero_copy_only=False)]
            if len(places):
                yield term, places
