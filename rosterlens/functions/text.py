"""String comparison and pattern-match expressions.

The directory compares strings case-insensitively and ignores trailing
spaces; it orders them by the code points of that folded form.  Patterns see
the lower-cased value with its trailing spaces.  All of these are built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions import patterns


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key: lower-cased with trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def non_blank(c: str | Column) -> Column:
    """True when not null and not empty once trailing spaces are removed."""
    return F.rtrim(col(c)) != F.lit("")


def fold_equals(c: str | Column, literal: str) -> Column:
    """Case-insensitive equality to a literal, trailing spaces ignored."""
    return fold(c) == F.lit(literal.rstrip(" ").lower())


Matcher = Callable[[Column], Column]


def term_matcher(term: str) -> Matcher:
    """A function from a string column to "the whole value fits ``term``".

    The result is null for a null value, so combine it with ``|`` and let
    filters drop nulls, or wrap it in ``F.coalesce(..., F.lit(False))``.
    """
    folded = patterns.fold_term(term)
    like = patterns.like_pattern(folded)
    if like is not None:
        return lambda c: F.lower(c).like(like)
    regex = patterns.pattern_regex(folded)
    if regex == patterns.NEVER:
        return lambda c: F.when(c.isNotNull(), F.lit(False))
    return lambda c: F.lower(c).rlike(regex)


def hit(matcher: Matcher, c: str | Column, guard_blank: bool = False) -> Column:
    """Null-free match flag; ``guard_blank`` also requires a non-blank value."""
    test = matcher(col(c))
    if guard_blank:
        test = non_blank(c) & test
    return F.coalesce(test, F.lit(False))
