"""Answering the logged search requests as one set-based job.

Looping over requests would run one Spark job each and pass the request log
through the driver.  Instead every request is normalised with column
expressions, and the work is shared between requests as far as it goes:

1. **Blocks of users.**  All that a search looks at belongs to one user, so users
   are dealt into blocks with their memberships and values, and each block answers
   every result on its own (``user_blocks``).  Only counts and the rows that a
   requested page can reach leave it.  A directory with a stored ``match_index``
   takes the matches of longer terms from that instead.
2. **Results without flags or order.**  Branch, portal and term decide a result
   (``RESULT``).  Each of its rows has one *kind*: its deleted, authorised and
   superuser flags as one bit.  Requests with other flags accept other kinds of
   the same rows, so counts by kind give every request's total.
3. **One sort per order.**  A result is sorted once for each sort name and
   direction asked for, whatever the flags.  Its sorted rows are counted in
   blocks by kind; running counts of the kinds a request accepts tell which
   blocks hold its page, however deep, and only their rows are numbered.
   Direction is a per-row value, so ascending and descending keys sit in
   separate columns of one static order.
4. **Pages**: a row's number and a page size give the page it stands on, so
   rows meet the requests in an equi-join.
"""

from __future__ import annotations

from dataclasses import replace
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rosterlens.functions import patterns
from rosterlens.functions.text import fold, non_blank
from rosterlens.operators.match_index import PROFILE, account_values, profile_values, rarest_keys, term_candidates
from rosterlens.operators.ordering import in_order, stored
from rosterlens.plans import user_blocks
from rosterlens.plans.directory import PAGE_COLUMNS, resolved_profile
from rosterlens.plans.user_blocks import answer_in_blocks, fact
from rosterlens.session import ship_package
from rosterlens.sources.tables import Directory, distinct_requests

SORT_CANON = ["Joined", "Email", "DisplayName", "UserName", "Priority", "Modified"]

LIST_SUPER = "list_superusers"
SEARCH_SUPER = "search_superusers"
LIST_PORTAL = "list_portal_users"
SEARCH_PORTAL = "search_portal_users"

# What decides the rows of a result, before flags and order.
RESULT = ["branch", "portal_id", "term"]
# A result in one order.
ORDERED = ["result_id", "sort_key", "ascending"]
# An ordered result as requests with the same flags see it.
VIEW = [*ORDERED, "accepts"]


# ------------------------------------------------------------- normalising


def normalised_term(c: Column) -> Column:
    """Cut to 99 characters; null when null or blank."""
    cut = F.substring(c, 1, patterns.MAX_TERM_LENGTH)
    return F.when(non_blank(cut), cut)


def canonical_sort(c: Column) -> Column:
    """Canonical sort name; Priority for null or blank; null when unknown."""
    folded = F.lower(F.rtrim(c))
    out = F.when(c.isNull() | (F.rtrim(c) == F.lit("")), F.lit("Priority"))
    for name in SORT_CANON:
        out = out.when(folded == F.lit(name.lower()), F.lit(name))
    return out


def branch_of(superusers: Column, term: Column) -> Column:
    return (
        F.when((superusers == F.lit(True)) & term.isNull(), F.lit(LIST_SUPER))
        .when(superusers == F.lit(True), F.lit(SEARCH_SUPER))
        .when(term.isNull(), F.lit(LIST_PORTAL))
        .otherwise(F.lit(SEARCH_PORTAL))
    )


def empty_page(page_index: Column, page_size: Column) -> Column:
    return (
        page_index.isNull()
        | (page_index < F.lit(0))
        | page_size.isNull()
        | (page_size <= F.lit(0))
    )


def route_search_requests(requests: DataFrame) -> DataFrame:
    """Per request: the answering branch, normalised term and sort, page validity."""
    term = normalised_term(F.col("search_term"))
    return requests.select(
        "request_id",
        branch_of(F.col("superusers"), term).alias("branch"),
        term.alias("term"),
        canonical_sort(F.col("sort_column")).alias("sort_key"),
        empty_page(F.col("page_index"), F.col("page_size")).alias("empty_page"),
    )


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Requests with the arguments that decide their result, its order and the rows they accept.

    Arguments a branch ignores are set to null, and a sort that adds no term
    (unknown name, null direction, Priority in a search) becomes empty, so
    that requests with the same answer share their work.
    """
    term = normalised_term(F.col("search_term"))
    branch = branch_of(F.col("superusers"), term)
    sort = canonical_sort(F.col("sort_column"))
    is_search = branch.isin(SEARCH_SUPER, SEARCH_PORTAL)
    no_term = sort.isNull() | F.col("sort_ascending").isNull() | (
        is_search & (sort == F.lit("Priority"))
    )
    on_portal = branch.isin(LIST_PORTAL, SEARCH_PORTAL)
    # For a superuser search, -1 is every portal, as null is.
    scope = F.when(on_portal | ((branch == SEARCH_SUPER) & (F.col("portal_id") != -1)), F.col("portal_id"))
    return requests.select(
        "request_id",
        branch.alias("branch"),
        scope.alias("portal_id"),
        F.when(is_search, term).alias("term"),
        # Priority orders listings by username.
        F.when(no_term, F.lit("")).when(sort == "Priority", F.lit("UserName")).otherwise(sort).alias("sort_key"),
        (no_term | F.col("sort_ascending")).alias("ascending"),
        accepted_kinds(
            F.col("is_deleted"),
            F.when(on_portal, F.col("authorised")),
            F.when(on_portal, F.col("superusers")),
        ).alias("accepts"),
        F.col("page_index").cast("long").alias("page_index"),
        F.col("page_size").cast("long").alias("page_size"),
        empty_page(F.col("page_index"), F.col("page_size")).alias("empty_page"),
    )


def distinct_results(normalised: DataFrame) -> DataFrame:
    """The distinct results with a stable id, frozen as a table."""
    distinct = normalised.select(*RESULT).distinct()
    return stored(distinct.withColumn("result_id", F.monotonically_increasing_id()))


def _attach_result(normalised: DataFrame, results: DataFrame) -> DataFrame:
    """Each request with the id of its result (null-safe on every column)."""
    renamed = results.select("result_id", *[F.col(c).alias(f"result_{c}") for c in RESULT])
    condition = F.lit(True)
    for c in RESULT:
        condition = condition & F.col(c).eqNullSafe(F.col(f"result_{c}"))
    return normalised.join(renamed, condition).drop(*[f"result_{c}" for c in RESULT])


# ------------------------------------------------------------ kinds of rows


def _flag_code(c: Column) -> Column:
    """0/1 for a flag, 2 for null."""
    return F.coalesce(c.cast("int"), F.lit(2))


def row_kind(deleted: Column, authorised: Column, superuser: Column) -> Column:
    """The three flags of a row as one of 27 bits."""
    code = _flag_code(deleted) * 9 + _flag_code(authorised) * 3 + _flag_code(superuser)
    return F.call_function("shiftleft", F.lit(1).cast("long"), code)


def accepted_kinds(deleted: Column, authorised: Column, superusers: Column) -> Column:
    """The bits of all kinds that a request's flags accept.

    An unset flag accepts every row, nulls too.  Superusers are dropped only
    when the argument is exactly false.
    """
    bits = F.lit(0).cast("long")
    for code in range(27):
        fits = (
            (deleted.isNull() | (deleted.cast("int") == code // 9))
            & (authorised.isNull() | (authorised.cast("int") == code // 3 % 3))
            & (superusers.isNull() | superusers | F.lit(code % 3 == 0))
        )
        bits = bits + F.when(fits, F.lit(1 << code)).otherwise(F.lit(0))
    return bits


def _accepted() -> Column:
    return F.col("accepts").bitwiseAND(F.col("kind")) != 0


# --------------------------------------------------------- term matching


TERM_DESCRIPTION = T.StructType(
    [
        T.StructField("regex", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("shape", T.StringType()),
        T.StructField("literal", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("grams", T.ArrayType(T.StringType())),
        T.StructField("pieces", T.ArrayType(T.StringType())),
    ]
)


@F.pandas_udf(TERM_DESCRIPTION)
def describe_terms(terms: pd.Series) -> pd.DataFrame:
    """Regex and index keys of each distinct term (a small helper)."""
    rows = [patterns.describe(t) for t in terms]
    return pd.DataFrame(rows, columns=TERM_DESCRIPTION.names)


def described_terms(terms: DataFrame) -> DataFrame:
    """Every distinct term that can match anything, with its test and its keys, as a table."""
    ship_package(terms.sparkSession)
    described = terms.select("term", describe_terms(F.col("term")).alias("d")).select("term", "d.*")
    return stored(described.where(F.col("family") != F.lit("none")).withColumn("term_id", F.monotonically_increasing_id()))


# Simple term shapes use string functions (no per-row regex compilation);
# CASE evaluates only the branch a row needs.  A regex is compiled for each row, so
# only values that hold the term's start and longest pieces come to that.
FITS_SQL = (
    """CASE shape
         WHEN 'exact' THEN v = literal
         WHEN 'prefix' THEN startswith(v, literal)
         WHEN 'suffix' THEN endswith(v, literal)
         WHEN 'contains' THEN contains(v, literal)
         WHEN 'any' THEN true
         WHEN 'then' THEN contains(v, pieces[0])
              AND locate(pieces[1], v, locate(pieces[0], v) + length(pieces[0])) > 0
         ELSE startswith(v, coalesce(prefix, '')) AND contains(v, pieces[0]) AND contains(v, pieces[1])
              AND v RLIKE regex
       END"""
)


TEST = ["regex", "shape", "literal", "prefix", "pieces"]


# Values are dealt into this many groups, and terms into groups of at most so many.
VALUE_GROUPS = 512
TERMS_TOGETHER = 20_000


@lru_cache(maxsize=2)
def _term_set(terms: tuple[tuple[int, str], ...]) -> patterns.TermSet:
    """Kept between the groups that a Python worker is given."""
    return patterns.TermSet(terms)


def _matching(values: pa.Table, terms: pa.Table) -> pa.Table:
    """The values that fit any of the terms, with the ids of those."""
    known = _term_set(tuple(sorted(zip(terms["term_id"].to_pylist(), terms["term"].to_pylist()))))
    texts = pa.chunked_array(values["v"].chunks, pa.string()).combine_chunks().dictionary_encode()
    found = pa.array([known.matching(v) for v in texts.dictionary.to_pylist()], pa.list_(pa.int64())).take(texts.indices)
    fits = pc.greater(pc.list_value_length(found), 0)
    return values.drop_columns(["values_part", "terms_part"]).append_column("term_ids", found).filter(fits)


def match_values(values: DataFrame, terms: DataFrame, families: list[str] | None = None) -> DataFrame:
    """Each row of ``values`` with each term its lower-cased ``v`` fits, or only terms with keys of ``families``.

    Every group of values meets every group of terms.  A term is tested only
    on values that hold its outer pairs of characters.
    """
    if families is not None:
        terms = terms.where(F.col("family").isin(families))
    parts = -(-terms.count() // TERMS_TOGETHER)
    if not parts:
        return values.limit(0).withColumn("term_id", F.lit(None).cast("long"))
    dealt = values.withColumns(
        {
            "values_part": F.pmod(F.xxhash64(*values.columns), F.lit(VALUE_GROUPS)).cast("int"),
            "terms_part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))),
        }
    )
    every = terms.select(
        "term_id",
        "term",
        F.explode(F.sequence(F.lit(0), F.lit(VALUE_GROUPS - 1))).alias("values_part"),
        F.pmod(F.xxhash64("term_id"), F.lit(parts)).cast("int").alias("terms_part"),
    )
    schema = T.StructType([*values.schema.fields, T.StructField("term_ids", T.ArrayType(T.LongType()))])
    key = ["values_part", "terms_part"]
    # Testing costs far more than reading, so all tasks get a share whatever the size of the values.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt, every = (df.repartition(tasks, *key).groupBy(*key) for df in (dealt, every))
    found = dealt.cogroup(every).applyInArrow(_matching, schema)
    return found.withColumn("term_id", F.explode("term_ids")).drop("term_ids")


def directory_accounts(directory: Directory) -> DataFrame:
    """The matchable account fields: names from their lookups, where those are written."""
    if directory.names is None:
        return account_values(directory.users)
    values = account_values(directory.users.drop(*directory.names))
    for field, lookup in directory.names.items():
        named = lookup.where(F.col("name_key").isNotNull())
        values = values.unionByName(
            named.select(F.lit(field).alias("field"), "user_id", "is_superuser", F.col("name_key").alias("v"))
        )
    return values


ACCOUNT_HIT = ["term_id", "user_id", "is_superuser"]
PROFILE_HIT = ["term_id", "user_id", "portal_id", "definition_id"]


def indexed_hits(
    index: DataFrame, accounts: DataFrame, profiles: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Account and profile hits of ``terms``, found by their rarest keys in the stored index."""
    found = stored(term_candidates(index, stored(rarest_keys(index, terms)))).join(terms.select("term_id", *TEST), "term_id")
    fits = F.expr(FITS_SQL)
    in_accounts = found.where(F.col("field") != PROFILE).drop("definition_id")
    in_profiles = found.where(F.col("field") == PROFILE).drop("field")
    return (
        in_accounts.join(accounts, ["field", "user_id"]).where(fits).select(*ACCOUNT_HIT),
        in_profiles.join(profiles, ["user_id", "definition_id"]).where(fits).select(*PROFILE_HIT),
    )


def hits_of_users(directory: Directory, pairs: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Account and profile hits of each (term_id, user_id) of ``pairs``."""
    # Only these users' values are resolved; a table tells whether their ids can be broadcast.
    wanted = stored(pairs.select("user_id").distinct())
    directory = replace(
        directory,
        users=directory.users.join(wanted, "user_id", "left_semi"),
        user_profile=directory.user_profile.join(wanted, "user_id", "left_semi"),
    )
    tests = pairs.join(terms.select("term_id", *TEST), "term_id")
    fits = F.expr(FITS_SQL)
    return (
        tests.join(directory_accounts(directory), "user_id").where(fits).select(*ACCOUNT_HIT),
        tests.join(profile_values(resolved_profile(directory)), "user_id").where(fits).select(*PROFILE_HIT),
    )


# ------------------------------------------------------------ result rows


OUT_USER = ["user_id", "username", "display_name", "email", "created_on", "is_superuser", "last_modified_on"]
RESULT_ROW = ["result_id", "user_id", "is_deleted", "authorised", "kind"]


def _users(users: DataFrame) -> DataFrame:
    return users.select("user_id", "is_superuser", F.col("is_deleted").alias("user_deleted"))


def _memberships(directory: Directory) -> DataFrame:
    return directory.user_portals.select("user_id", F.col("portal_id").alias("member_portal"), "is_deleted", "authorised")


def _superuser_rows(rows: DataFrame) -> DataFrame:
    """Accounts as rows of a superuser result, where they count as authorised."""
    return rows.select(
        "result_id",
        "user_id",
        F.col("user_deleted").alias("is_deleted"),
        F.lit(True).alias("authorised"),
        row_kind(F.col("user_deleted"), F.lit(True), F.col("is_superuser")).alias("kind"),
    )


def list_superuser_rows(directory: Directory, results: DataFrame) -> DataFrame:
    wanted = results.where(F.col("branch") == LIST_SUPER).select("result_id")
    superusers = directory.users.where(F.col("is_superuser")) if directory.superusers is None else directory.superusers
    return _superuser_rows(_users(superusers).crossJoin(F.broadcast(wanted)))


def list_portal_rows(directory: Directory, results: DataFrame) -> DataFrame:
    wanted = results.where(F.col("branch") == LIST_PORTAL).select("result_id", F.col("portal_id").alias("member_portal"))
    members = _memberships(directory).join(wanted, "member_portal").join(_users(directory.users), "user_id")
    kind = row_kind(F.col("is_deleted"), F.col("authorised"), F.col("is_superuser"))
    return members.withColumn("kind", kind).select(*RESULT_ROW)


def listing_rows(directory: Directory, results: DataFrame) -> DataFrame:
    """All rows of every result without a term."""
    return list_superuser_rows(directory, results).unionByName(list_portal_rows(directory, results))


def account_facts(users: DataFrame) -> DataFrame:
    """Each user's flags and sort keys."""
    keys = {"Email": fold("email"), "DisplayName": fold("display_name"), "UserName": fold("username")}
    return fact(
        users,
        user_blocks.USER,
        is_deleted=F.col("is_deleted"),
        is_superuser=F.col("is_superuser"),
        # The zone-less time itself: a conversion would depend on the session's time zone.
        Modified=F.col("last_modified_on"),
        **keys,
    )


def search_facts(directory: Directory, results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts, memberships and matchable values, and the results with the ids of terms whose matches are known.

    A stored match index answers the terms that have a run of three characters; its
    other keys are so common that reading the values takes less.
    """
    flags = {"is_deleted": F.col("is_deleted"), "authorised": F.col("authorised")}
    members = fact(_memberships(directory), user_blocks.MEMBER, portal_id=F.col("member_portal"), **flags)
    by_account, by_profile = directory_accounts(directory), profile_values(resolved_profile(directory))

    def of_values(accounts, profiles, **found):
        profiles = fact(profiles, user_blocks.PROFILE, portal_id=F.col("portal_id"), **found)
        return fact(accounts, user_blocks.ACCOUNT, **found).union(profiles)

    values = of_values(by_account, by_profile, v=F.col("v"))
    if directory.match_index is None:
        results = results.withColumn("term_id", F.lit(None).cast("long"))
    else:
        described = described_terms(results.where(F.col("term").isNotNull()).select("term").distinct())
        indexed = described.where(F.size("grams") > 0)
        results = results.join(indexed.select("term", "term_id"), "term", "left")
        hits = indexed_hits(directory.match_index, by_account, by_profile, indexed)
        values = values.union(of_values(*hits, term_id=F.col("term_id")))
    return account_facts(directory.users).union(members).union(values), results


def result_parts(directory: Directory, results: DataFrame, asked: DataFrame | None = None, listings: bool = True) -> DataFrame:
    """Every result's rows by kind, and those that the pages of ``asked`` can reach (see ``answer_in_blocks``).

    Without ``listings``, all ``results`` must have a term.
    """
    facts, results = search_facts(directory, results)
    if listings:
        listed = {c: F.col(c) for c in ("result_id", "is_deleted", "authorised")}
        facts = facts.union(fact(listing_rows(directory, results), user_blocks.LISTED, **listed))
    wanted = results.select("result_id", (F.col("branch") == SEARCH_SUPER).alias("of_superusers"), "portal_id", "term", "term_id")
    if asked is None:
        no_page = {"sort_key": "string", "ascending": "boolean", "accepts": "long", "reach": "long"}
        wanted = wanted.withColumns({c: F.lit(None).cast(t) for c, t in no_page.items()})
    else:
        through = F.max((F.col("page_index") + 1) * F.col("page_size")).alias("reach")
        wanted = wanted.join(asked.where(~F.col("empty_page")).groupBy(*VIEW).agg(through), "result_id", "left")
    return answer_in_blocks(facts, wanted, directory.users.count())


def view_totals(parts: DataFrame, views: DataFrame) -> DataFrame:
    """How many rows of its result each (result_id, accepts) of ``views`` takes; none where that is 0."""
    kinds = parts.where(F.col("n").isNotNull()).groupBy("result_id", "kind").agg(F.sum("n").alias("n"))
    asked = views.select("result_id", "accepts").distinct()
    return asked.join(kinds, "result_id").where(_accepted()).groupBy("result_id", "accepts").agg(F.sum("n").alias("total_count"))


# ---------------------------------------------------------------- ordering


# Sorted rows are counted in blocks of this many.
BLOCK = 256


def _order_columns(rows: DataFrame) -> DataFrame:
    """Per-row sort keys for a per-result sort name and direction.

    Ascending and descending values sit in separate columns, so one static
    order serves every result; ``null_rank`` puts null keys first when
    ascending and last when descending.
    """
    sort = F.col("sort_key")
    string_key = (
        F.when(sort == "Email", fold("email"))
        .when(sort == "DisplayName", fold("display_name"))
        .when(sort == "UserName", fold("username"))
    )
    number_key = F.when(sort == "Joined", F.col("user_id"))
    # The zone-less time itself: a conversion would depend on the session's time zone.
    time_key = F.when(sort == "Modified", F.col("last_modified_on"))
    asc = F.col("ascending")
    no_key = string_key.isNull() & number_key.isNull() & time_key.isNull()
    return rows.select(
        *RESULT_ROW,
        *ORDERED[1:],
        F.when(asc == no_key, 0).otherwise(1).alias("null_rank"),
        F.when(asc, number_key).alias("num_asc"),
        F.when(~asc, number_key).alias("num_desc"),
        F.when(asc, time_key).alias("time_asc"),
        F.when(~asc, time_key).alias("time_desc"),
        F.when(asc, string_key).alias("str_asc"),
        F.when(~asc, string_key).alias("str_desc"),
    )


def row_order() -> list[Column]:
    """The static order shared by every result (see ``_order_columns``)."""
    return [
        F.col("null_rank").asc(),
        F.col("num_asc").asc_nulls_first(),
        F.col("num_desc").desc_nulls_last(),
        F.col("time_asc").asc_nulls_first(),
        F.col("time_desc").desc_nulls_last(),
        F.col("str_asc").asc_nulls_first(),
        F.col("str_desc").desc_nulls_last(),
        F.col("user_id").asc_nulls_first(),
        F.col("is_deleted").asc_nulls_first(),
        F.col("authorised").asc_nulls_first(),
    ]


def numbered_pages(directory: Directory, rows: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows on each of ``pages`` (VIEW, page_size, page_index) with their numbers in the view.

    ``rows`` may lack rows of an ordered result that follow all its pages.
    """
    users = directory.users.select("user_id", "username", "display_name", "email", "last_modified_on")
    orders = pages.select(*ORDERED).distinct()
    keyed = _order_columns(rows.join(orders, ORDERED).join(users, "user_id"))
    placed = stored(
        in_order(keyed, row_order(), ORDERED)
        .select(*RESULT_ROW, *ORDERED[1:], "_pos")
        .withColumn("block", F.expr(f"_pos div {BLOCK}"))
    )
    counts = placed.groupBy(*ORDERED, "block", "kind").agg(F.count(F.lit(1)).alias("n"))
    blocks = pages.select(*VIEW).distinct().join(counts, ORDERED).where(_accepted()).groupBy(*VIEW, "block").agg(F.sum("n").alias("n"))
    through = F.sum("n").over(Window.partitionBy(*VIEW).orderBy("block"))
    first = F.col("page_index") * F.col("page_size")
    needed = (
        blocks.withColumn("through", through)
        .withColumn("before", F.col("through") - F.col("n"))
        .join(pages, VIEW)
        .where((F.col("before") < first + F.col("page_size")) & (F.col("through") > first))
        .select(*VIEW, "block", "before")
        .distinct()
    )
    place = F.row_number().over(Window.partitionBy(*VIEW, "block").orderBy("_pos"))
    numbered = placed.join(needed, [*ORDERED, "block"]).where(_accepted()).withColumn("row_number", F.col("before") + place)
    sizes = pages.select(*VIEW, "page_size").distinct()
    return (
        numbered.join(sizes, VIEW)
        .withColumn("page_index", F.expr("(row_number - 1) div page_size"))
        .select(*VIEW, "page_size", "page_index", "row_number", "user_id", "is_deleted", "authorised")
    )


def signed_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct requests, each with its result's id, and the results."""
    return with_results(normalise_requests(distinct_requests(requests)))


def with_results(normalised: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalised requests, each with its result's id, and the results."""
    results = distinct_results(normalised)
    return _attach_result(normalised, results), results


def page_keys(directory: Directory, asked: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of every request's page, with the total but without their users' columns.

    ``parts`` are the counts and reachable rows of the results that ``asked`` refers to.
    """
    parts = stored(parts)
    # Pages past the end need no order.
    wanted = stored(
        asked.where(~F.col("empty_page"))
        .join(view_totals(parts, asked), ["result_id", "accepts"])
        .where(F.col("page_index") * F.col("page_size") < F.col("total_count"))
        .select("request_id", *VIEW, "page_size", "page_index", "total_count")
    )
    pages = wanted.select(*VIEW, "page_size", "page_index").distinct()
    rows = parts.where(F.col("user_id").isNotNull())
    return numbered_pages(directory, rows, pages).join(wanted, [*VIEW, "page_size", "page_index"])


def answer_search_requests(directory: Directory, requests: DataFrame) -> DataFrame:
    """Every request's page: request_id, row_number, the nine page columns."""
    asked, results = signed_requests(requests)
    rows = page_keys(directory, asked, result_parts(directory, results, asked))
    return rows.join(directory.users.select(*OUT_USER), "user_id").select(
        "request_id",
        "row_number",
        *PAGE_COLUMNS,
        F.col("total_count").cast("long").alias("total_count"),
    )


def request_totals(directory: Directory, asked: DataFrame, results: DataFrame, listings: bool = True) -> DataFrame:
    """``asked`` with the total size of each request's result."""
    totals = view_totals(result_parts(directory, results, listings=listings), asked)
    total = F.coalesce("total_count", F.lit(0)).cast("long")
    return asked.join(totals, ["result_id", "accepts"], "left").withColumn("total_count", total)


def search_request_totals(directory: Directory, requests: DataFrame) -> DataFrame:
    """Every request's total result size, whatever page it asked for."""
    return request_totals(directory, *signed_requests(requests)).select("request_id", "total_count")
