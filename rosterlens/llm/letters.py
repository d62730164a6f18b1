"""Letter n-grams of whole Arrow text columns, as numpy arrays.

Letters are folded to lower case and then to 63 symbols: a to z, and 37 classes
for all other letters.  Whatever is not a letter is a word boundary, symbol 0,
and runs of boundaries count as one.  Four symbols fit 24 bits, which bounds
every table of n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlens.llm import text_arrays as ta

SYMBOL_BITS = 6
ORDER = 4
CODES = 1 << SYMBOL_BITS * ORDER


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The symbol of every code point."""
    out = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        if not 0xD800 <= i < 0xE000 and (c := chr(i)).isalpha():
            low = ord(c.lower()[0])
            out[i] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return out


def symbols(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, the row after the last, symbols and the row of each.

    Every row ends with a boundary, and the whole run starts with one.
    """
    column = pc.fill_null(column, "")
    for lo, hi, _, _ in ta.slices(column):
        part = column.slice(lo, hi - lo)
        text = " " + " ".join(part.to_pylist()) + " "
        symbol = _classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        sizes = pc.utf8_length(part).to_numpy().astype(np.int64) + 1
        sizes[0] += 1
        row = np.repeat(np.arange(hi - lo), sizes)
        keep = symbol > 0
        keep[1:] |= keep[:-1]
        keep[0] = True
        yield lo, hi, symbol[keep], row[keep]


def grams(symbol: np.ndarray) -> np.ndarray:
    """For every symbol, its code with up to three symbols of its word before it."""
    code = symbol.astype(np.int32)
    inside = np.ones(len(symbol), bool)
    for i in range(1, ORDER):
        before = np.zeros(len(symbol), np.int32)
        before[i:] = symbol[:-i]
        before *= inside
        code |= before << SYMBOL_BITS * i
        inside = before > 0
    return code
