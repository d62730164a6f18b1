"""An inverted index from short keys to the account fields and profile values that hold them.

A term's literal characters must all stand in a value it matches.  The index
lists every value under its first one to three characters and under each run
of three characters in it, so a term's candidates are all found under any one of
its keys.  The keys are written once and serve any number of request batches;
``term_candidates`` reads the list of each term's rarest key.

Only the values are dealt out, by user; their keys are derived where they are
written, so the many times larger index is never shuffled or sorted.  A key
that most values hold (``com`` in addresses) spans all files, and user ids
stand in runs that take little space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import non_blank
from rosterlens.operators.matching import ACCOUNT_FIELDS, GUARDED_FIELDS

PROFILE = "profile"
INDEX_COLUMNS = ["field", "user_id", "portal_id", "definition_id", "key_kind", "match_key"]


# Characters taken apart at a time.
STRETCH = 64


def grams(value: Column, n: int) -> Column:
    """The distinct runs of ``n`` characters in ``value``."""
    # A substring is found by counting from the start, so long texts are first cut into overlapping stretches.
    starts = F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1)), F.lit(STRETCH))
    stretches = F.transform(starts, lambda s: F.substring(value, s, F.lit(STRETCH + n - 1)))
    runs = F.transform(
        stretches,
        lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i: F.substring(text, i, F.lit(n))
        ),
    )
    return F.array_distinct(F.filter(F.flatten(runs), lambda g: F.length(g) == n))


def account_values(users: DataFrame) -> DataFrame:
    """One row per matchable account field: (field, user_id, is_superuser, v), ``v`` lower-cased."""
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            (F.when(non_blank(name), F.lower(name)) if name in GUARDED_FIELDS else F.lower(name)).alias("v"),
        )
        for name in ACCOUNT_FIELDS
        if name in users.columns
    ]
    return (
        users.select("user_id", "is_superuser", F.explode(F.array(*fields)).alias("f"))
        .select("f.field", "user_id", "is_superuser", "f.v")
        .where(F.col("v").isNotNull())
    )


def profile_values(profile: DataFrame) -> DataFrame:
    """Non-blank resolved values: (user_id, portal_id, definition_id, v), ``v`` lower-cased."""
    return profile.where(non_blank("property_value")).select(
        "user_id", "portal_id", "definition_id", F.lower("property_value").alias("v")
    )


def _keys(v: Column) -> Column:
    """Every (key_kind, match_key) of one value."""
    starts = F.array_distinct(F.array(*[F.substring(v, 1, n) for n in (1, 2, 3)]))
    return F.concat(
        F.transform(starts, lambda k: F.struct(F.lit("prefix").alias("key_kind"), k.alias("match_key"))),
        F.transform(grams(v, 3), lambda k: F.struct(F.lit("gram").alias("key_kind"), k.alias("match_key"))),
    )


def index_rows(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every key of every value, once for each user and field or property."""
    values = accounts.select(
        "field", "user_id", F.lit(None).cast("int").alias("portal_id"), F.lit(None).cast("int").alias("definition_id"), "v"
    ).unionByName(profiles.withColumn("field", F.lit(PROFILE)))
    # A fixed number of parts: sized by the values alone, they would be far too few for the keys.
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = (
        values.where(F.col("v") != "")
        .repartition(parts, "user_id")
        .groupBy("user_id", "field", "definition_id")
        .agg(F.min("portal_id").alias("portal_id"), F.collect_set("v").alias("texts"))
        .sortWithinPartitions("user_id", "field", "definition_id")
    )
    one = _keys(F.element_at("texts", 1))
    # Few users hold several values of one property; only their keys can repeat.
    keys = F.when(F.size("texts") == 1, one).otherwise(F.array_distinct(F.flatten(F.transform("texts", _keys))))
    return held.withColumn("k", F.explode(keys)).select(*INDEX_COLUMNS[:4], "k.key_kind", "k.match_key")


def write_match_index(accounts: DataFrame, profiles: DataFrame, path: str) -> DataFrame:
    """Write the index as a new table at ``path`` and read it back."""
    rows = index_rows(accounts, profiles)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rarest_keys(index: DataFrame, terms: DataFrame) -> DataFrame:
    """(term_id, held, key_kind, match_key) of each term's key that the fewest values have; none if one has no value.

    ``terms`` has a literal start ``prefix`` (up to three characters, or null)
    and its ``grams`` (three adjoining literal characters each) per term.
    """
    prefix = F.filter(F.array(F.struct(F.lit("prefix").alias("key_kind"), F.col("prefix").alias("match_key"))), lambda k: k.match_key.isNotNull())
    runs = F.transform("grams", lambda g: F.struct(F.lit("gram").alias("key_kind"), g.alias("match_key")))
    key = ["key_kind", "match_key"]
    wanted = terms.select("term_id", F.explode(F.concat(prefix, runs)).alias("k")).select("term_id", "k.*")
    counts = index.join(wanted.select(*key).distinct(), key).groupBy(*key).agg(F.count(F.lit(1)).alias("held"))
    least = F.min(F.struct(F.coalesce("held", F.lit(0)).alias("held"), *key)).alias("k")
    return wanted.join(counts, key, "left").groupBy("term_id").agg(least).select("term_id", "k.*").where("held > 0")


def term_candidates(index: DataFrame, keys: DataFrame) -> DataFrame:
    """(term_id, field, user_id, definition_id) of the values that have the key of a term in ``keys``.

    Every value that fits the term is among them; the others are still to be sorted out.
    """
    found = index.join(keys, ["key_kind", "match_key"])
    return found.select("term_id", "field", "user_id", "definition_id")
