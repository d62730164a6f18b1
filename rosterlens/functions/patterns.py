"""The directory's search-pattern dialect, translated for Spark.

A search term is a whole-value pattern: ``%`` matches any run of characters,
``_`` exactly one, ``[abc]`` or ``[a-c]`` one listed character and ``[^...]``
one unlisted character.  Everything else is literal, backslash included;
nothing is appended, so ``ann`` matches only the value ``ann``.  Terms are cut
to 99 characters and compared lower-cased with the value, and trailing spaces
count.  An unclosed or empty class matches nothing.

Spark's ``LIKE`` has no bracket classes, so a term without ``[`` runs as
``like`` (which Catalyst simplifies to prefix, suffix, contains or equality
tests), and a term with a class becomes one anchored Java regex for
``rlike``.  These helpers are plain Python on the term only; the values are
always tested by Spark expressions.

``index_keys`` names the short literal pieces a matching value must contain.
The batch request job joins on them so that each term is tested against the
values that can match it, never against every value.
"""

from __future__ import annotations

import re
from operator import add

MAX_TERM_LENGTH = 99
# Prefix and n-gram keys are at most this many characters long.
KEY_LENGTH = 3
# A leading bracket class with at most this many characters becomes one
# prefix key per character.
MAX_CLASS_KEYS = 64


def cut_term(term: str | None) -> str | None:
    """The term as the search sees it: at most 99 characters."""
    return None if term is None else term[:MAX_TERM_LENGTH]


def is_blank(text: str | None) -> bool:
    """Null, or empty once trailing spaces are removed."""
    return text is None or text.rstrip(" ") == ""


def normalise_term(term: str | None) -> str | None:
    """Cut to 99 characters; a blank term means "no term" (a listing)."""
    cut = cut_term(term)
    return None if is_blank(cut) else cut


def _literal(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    return "\\x{%X}" % ord(ch)


def _class_regex(body: str) -> str | None:
    negated = body.startswith("^")
    if negated:
        body = body[1:]
    if body == "":
        return None
    items = []
    i = 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            lo, hi = body[i], body[i + 2]
            if lo <= hi:
                items.append(_literal(lo) + "-" + _literal(hi))
            i += 3
        else:
            items.append(_literal(body[i]))
            i += 1
    if not items:
        return "." if negated else None
    return "[" + ("^" if negated else "") + "".join(items) + "]"


def _tokens(pattern: str):
    """Split a pattern into ('%',), ('_',), ('class', regex) and ('lit', ch).

    Returns None when the pattern can match nothing.
    """
    out = []
    i = 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "%":
            while i < n and pattern[i] == "%":
                i += 1
            out.append(("%", None))
            continue
        if ch == "_":
            out.append(("_", None))
            i += 1
            continue
        if ch == "[":
            close = pattern.find("]", i + 1)
            if close < 0:
                return None
            cls = _class_regex(pattern[i + 1 : close])
            if cls is None:
                return None
            out.append(("class", (cls, pattern[i + 1 : close])))
            i = close + 1
            continue
        out.append(("lit", ch))
        i += 1
    return out


NEVER = "(?!)"


def pattern_regex(folded_term: str) -> str:
    """Anchored Java regex for an already lower-cased, cut term."""
    tokens = _tokens(folded_term)
    if tokens is None:
        return NEVER
    parts = []
    for kind, value in tokens:
        if kind == "%":
            parts.append(".*")
        elif kind == "_":
            parts.append(".")
        elif kind == "class":
            parts.append(value[0])
        else:
            parts.append(_literal(value))
    return "(?s)\\A" + "".join(parts) + "\\z"


def like_pattern(folded_term: str) -> str | None:
    """Spark ``LIKE`` pattern for a term without classes, else None."""
    if "[" in folded_term:
        return None
    return folded_term.replace("\\", "\\\\")


def fold_term(term: str) -> str:
    """Cut and lower-case a term exactly as values are lower-cased."""
    return cut_term(term).lower()


def _class_chars(body: str) -> list[str] | None:
    """The characters a non-negated class lists, when there are few."""
    if body.startswith("^"):
        return None
    chars: list[str] = []
    i = 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            lo, hi = ord(body[i]), ord(body[i + 2])
            if hi - lo + 1 > MAX_CLASS_KEYS:
                return None
            chars.extend(chr(c) for c in range(lo, hi + 1))
            i += 3
        else:
            chars.append(body[i])
            i += 1
    unique = sorted(set(chars))
    return unique if 0 < len(unique) <= MAX_CLASS_KEYS else None


def _literal_runs(tokens) -> list[tuple[int, str]]:
    """Each stretch of adjoining literal characters with the token it starts at."""
    runs: list[tuple[int, str]] = []
    current: list[str] = []
    start = 0
    for pos, (kind, value) in enumerate(tokens):
        if kind == "lit":
            if not current:
                start = pos
            current.append(value)
        else:
            if current:
                runs.append((start, "".join(current)))
            current = []
    if current:
        runs.append((start, "".join(current)))
    return runs


def stored_keys(folded_term: str) -> tuple[str | None, list[str]]:
    """What every matching value has in the match index.

    The term's literal start, up to three characters (None without one), and
    each run of three adjoining literal characters.
    """
    runs = _literal_runs(_tokens(folded_term) or [])
    start = runs[0][1][:KEY_LENGTH] if runs and runs[0][0] == 0 else None
    grams = {text[i : i + KEY_LENGTH] for _, text in runs for i in range(len(text) - KEY_LENGTH + 1)}
    return start, sorted(grams)


def pieces(folded_term: str) -> list[str]:
    """The two longest literal runs (or empty texts), which every matching value contains.

    Two runs stay in the order of the term.
    """
    runs = [text for _, text in _literal_runs(_tokens(folded_term) or [])]
    if len(runs) > 2:
        runs.sort(key=len, reverse=True)
    return [*runs, "", ""][:2]


# Key families, from most to least selective.  "p<n>" keys are the first n
# characters of a value, "g<n>" keys any n consecutive characters, and "all"
# is one key every value carries (for terms with no literal anchor).
FAMILIES = ("p3", "g3", "p2", "g2", "p1", "g1", "all")


def index_keys(folded_term: str) -> tuple[str, list[str]]:
    """A key family and the keys of which a matching value has at least one.

    A term that can match nothing returns ("none", []).
    """
    tokens = _tokens(folded_term)
    if tokens is None:
        return "none", []
    runs = _literal_runs(tokens)
    prefix = runs[0][1] if runs and runs[0][0] == 0 else ""
    longest = max((r[1] for r in runs), key=len, default="")

    if len(prefix) >= 3:
        return "p3", [prefix[:3]]
    if len(longest) >= 3:
        return "g3", [longest[:3]]
    if len(prefix) == 2:
        return "p2", [prefix]
    if len(longest) == 2:
        return "g2", [longest]
    if tokens and tokens[0][0] == "class":
        chars = _class_chars(tokens[0][1][1])
        if chars is not None:
            return "p1", chars
    if len(prefix) == 1:
        return "p1", [prefix]
    if len(longest) == 1:
        return "g1", [longest]
    return "all", [""]


def shape(folded_term: str) -> tuple[str, str | None]:
    """A simple form of the term, when it has one, and its literal.

    ``exact``, ``prefix``, ``suffix``, ``contains``, ``any`` and ``then`` (one
    text somewhere after another, both in ``pieces``) are tested with string
    functions; everything else (``_``, classes, other literal runs) is ``regex``.
    """
    tokens = _tokens(folded_term)
    if tokens is None:
        return "regex", None
    kinds = "".join("%" if k == "%" else ("l" if k == "lit" else "?") for k, _ in tokens)
    literal = "".join(v for k, v in tokens if k == "lit")
    if "?" in kinds:
        return "regex", None
    if kinds == "":
        return "exact", ""
    if "%" not in kinds:
        return "exact", literal
    if set(kinds) == {"%"}:
        return "any", None
    core = kinds.strip("%")
    starts, ends = kinds.startswith("%"), kinds.endswith("%")
    if "%" in core:
        return ("then" if starts and ends and core.count("%") == 1 else "regex"), None
    if starts and ends:
        return "contains", literal
    return ("suffix" if starts else "prefix"), literal


def describe(term: str | None) -> dict:
    """Everything the batch job needs about one raw term (for a helper UDF)."""
    norm = normalise_term(term)
    if norm is None:
        return {"regex": None, "family": None, "keys": None, "shape": None, "literal": None, "prefix": None, "grams": None, "pieces": None}
    folded = norm.lower()
    family, keys = index_keys(folded)
    form, literal = shape(folded)
    prefix, grams = stored_keys(folded)
    return {
        "regex": pattern_regex(folded),
        "family": family,
        "keys": keys,
        "shape": form,
        "literal": literal,
        "prefix": prefix,
        "grams": grams,
        "pieces": pieces(folded),
    }


def matches(term: str, value: str | None) -> bool:
    """Pure-Python reference of the dialect, used by tests only."""
    if value is None:
        return False
    folded = fold_term(term)
    return re.fullmatch(_python_regex(folded), value.lower(), re.S) is not None


def _python_piece(kind: str, value) -> str:
    """Python regex of one token other than ``%``."""
    if kind == "_":
        return "."
    if kind == "lit":
        return re.escape(value)
    body = value[1]
    negated = body.startswith("^")
    inner = body[1:] if negated else body
    items = []
    i = 0
    while i < len(inner):
        if i + 2 < len(inner) and inner[i + 1] == "-":
            lo, hi = inner[i], inner[i + 2]
            if lo <= hi:
                items.append(re.escape(lo) + "-" + re.escape(hi))
            i += 3
        else:
            items.append(re.escape(inner[i]))
            i += 1
    if not items:
        return "." if negated else r"(?!)"
    return "[" + ("^" if negated else "") + "".join(items) + "]"


def _python_regex(folded_term: str) -> str:
    tokens = _tokens(folded_term)
    if tokens is None:
        return r"(?!)"
    return "".join(".*" if kind == "%" else _python_piece(kind, value) for kind, value in tokens)


def whole_value_test(folded_term: str) -> re.Pattern:
    """A regex for ``fullmatch`` that takes each text between two ``%`` at its first place.

    A later place never helps, so long values are read once instead of once for
    every place.
    """
    first, *others = [[]]
    for kind, value in _tokens(folded_term) or [("class", ("", ""))]:
        if kind == "%":
            others.append([])
        else:
            (others[-1] if others else first).append(_python_piece(kind, value))
    *middle, last = ["".join(o) for o in others] or [None]
    regex = "".join(first) + "".join(f"(?>.*?{m})" for m in middle)
    return re.compile(regex if last is None else f"{regex}.*{last}", re.S)


# Stands before the first and after the last character of a value.
EDGE = "\0"


def outer_pairs(folded_term: str) -> tuple[str, str] | None:
    """The first and last two adjoining characters that every matching value has, edges included."""
    tokens = [("lit", EDGE), *(_tokens(folded_term) or []), ("lit", EDGE)]
    pairs = [text[i : i + 2] for _, text in _literal_runs(tokens) for i in range(len(text) - 1)]
    return (pairs[0], pairs[-1]) if pairs else None


class TermSet:
    """Many terms, found in a value by the pairs of characters it holds."""

    def __init__(self, terms):
        self.by_pairs: dict[str, dict[str, list]] = {}
        self.others = []
        for term_id, term in terms:
            folded = fold_term(term)
            pairs = outer_pairs(folded)
            held = self.others if pairs is None else self.by_pairs.setdefault(pairs[0], {}).setdefault(pairs[1], [])
            held.append((term_id, whole_value_test(folded).fullmatch))

    def matching(self, value: str) -> list[int]:
        """The ids of the terms that the lower-cased ``value`` fits."""
        text = EDGE + value + EDGE
        pairs = set(map(add, text, text[1:]))
        found = [term_id for term_id, fits in self.others if fits(value)]
        for first in pairs & self.by_pairs.keys():
            lasts = self.by_pairs[first]
            for last in pairs & lasts.keys():
                found += [term_id for term_id, fits in lasts[last] if fits(value)]
        return found
