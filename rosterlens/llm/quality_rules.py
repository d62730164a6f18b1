"""Rules of thumb on the form of a text, as one projection of built-in functions.

``measures`` turns a text into counts, ``RULES`` bounds their ratios, and
``judged`` compiles such a table into Spark expressions.  Nothing here runs
Python on the executors, shuffles, or compares texts with each other.

A word is a run of characters other than the six ASCII white-space ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOL = "[#*$%&|<>]"
# Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in that is for it with as was on be at by this have from or "
    "le la les de des et un une est en que qui dans pour pas sur au avec "
    "der die das und ist ein eine nicht von zu mit den dem auf für im "
    "el los las y del se por con una para su al lo como"
).split()

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A text passes when 100 * ``part`` / ``whole`` lies within the bounds, given in percent."""

    part: str
    whole: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        part, whole = 100 * F.col(self.part), F.col(self.whole)
        tests = [part >= self.least * whole] if self.least is not None else []
        tests += [part <= self.most * whole] if self.most is not None else []
        return reduce(Column.__and__, tests, F.lit(True))


RULES = (
    Rule("word_chars", "n_words", least=200, most=1500),
    Rule("n_symbols", "n_words", most=10),
    Rule("n_stop_words", "n_words", least=3),
    Rule("n_dup_lines", "n_lines", most=50),
)


def _windows(hashes: Column) -> Column:
    """A 64-bit hash for every three words in a row, from the hashes of the words."""
    two = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    three = F.zip_with(two, F.slice(hashes, 3, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.slice(three, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))


def _repeated_words(ordered: Column) -> Column:
    """How many words lie in a window that the sorted (hash, place) pairs hold twice."""

    def again(window: Column, i: Column) -> Column:
        return (window["hash"] == F.get(ordered, i - 1)["hash"]) | (window["hash"] == F.get(ordered, i + 1)["hash"])

    covered = F.transform(F.filter(ordered, again), lambda x: F.sequence(x["at"], x["at"] + 2))
    return F.size(F.array_distinct(F.flatten(covered)))


def measures(documents: DataFrame, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """``documents`` with the counts that rules refer to; earlier columns of these names are replaced.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_stop_words``, ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (in a
    three-word window that the text holds twice or more).  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    inner = F.trim(text, F.lit(WHITE))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(WHITE)) != "")
    words = F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    places = F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    return (
        documents.withColumns({"_words": words, "_lines": lines})
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", _windows(F.col("_hashes")))
        # Most texts repeat no window and need no sorting.
        .withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(places)))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(stop_words))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_repeated_words(F.col("_ordered")), F.lit(0)).cast("long"),
        })
        .drop("_words", "_lines", "_hashes", "_windows", "_ordered")
    )


def judged(documents: DataFrame, rules: tuple[Rule, ...] = RULES, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``; no text gives a null verdict.

    ``base_failed`` marks texts of fewer than 50 words, and those in which more than half
    of the words stand in repeated three-word windows.  Other texts are kept when they
    meet all ``rules``.
    """
    few = F.col("n_words") < LEAST_WORDS
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    good = reduce(Column.__and__, (rule.holds() for rule in rules), F.lit(True))
    return measures(documents, stop_words).withColumn("base_failed", few | repeated).withColumn(
        "kept", ~F.col("base_failed") & good
    )
