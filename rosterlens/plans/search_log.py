"""What the logs of directory searches tell about the searches themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterlens.operators.ordering import checkpointed, stored
from rosterlens.plans.requests import (
    SEARCH_SUPER,
    described_terms,
    hits_of_users,
    normalise_requests,
    normalised_term,
    page_keys,
    request_totals,
    result_parts,
    search_request_totals,
    signed_requests,
    with_results,
)
from rosterlens.sources.tables import Directory, distinct_requests

WALK = [
    "session_id", "requested_by", "portal_id", "search_term", "sort_column", "sort_ascending", "page_size",
    "authorised", "is_deleted", "superusers",
]


def empty_searches(directory: Directory, requests: DataFrame) -> DataFrame:
    """Requests with a term that find nobody, and what they would find with % appended.

    A ``left_total`` above 0 means that only the missing wildcard hid those
    results.
    """
    asked = distinct_requests(requests).where(normalised_term(F.col("search_term")).isNotNull())
    # A term that ends in % finds the same with another one.
    longer = F.when(F.col("search_term").endswith("%"), F.col("search_term")).otherwise(F.concat("search_term", F.lit("%")))
    both = normalise_requests(asked).withColumn("longer", F.lit(False)).union(
        normalise_requests(asked.withColumn("search_term", longer)).withColumn("longer", F.lit(True))
    )
    total = {flag: F.max(F.when(F.col("longer") == flag, F.col("total_count"))) for flag in (False, True)}
    found = request_totals(directory, *with_results(both), listings=False).groupBy("request_id").agg(
        total[False].alias("total_count"), total[True].alias("left_total")
    )
    empty = found.where("total_count = 0").select("request_id", "left_total")
    return asked.select("request_id", "portal_id", "search_term").join(empty, "request_id")


def page_walk_coverage(directory: Directory, page_requests: DataFrame) -> DataFrame:
    """How deep each client session went into a result, and how many of its rows it saw.

    A walk is all requests of a session for pages of one result.  A page that
    was fetched again counts once, and pages past the end only as requests.
    """
    requests = distinct_requests(page_requests)
    pages = requests.groupBy(*WALK, "page_index").agg(F.min("request_id").alias("first"), F.count("*").alias("n"))
    # As many indexes as the session asked for, each once.
    walks = checkpointed(
        pages.groupBy(*WALK).agg(
            F.min("first").alias("walk_id"), F.sum("n").alias("requests"), F.collect_list("page_index").alias("indexes")
        )
    )
    totals = search_request_totals(
        directory, walks.withColumns({"request_id": F.col("walk_id"), "page_index": F.lit(0)})
    ).withColumnRenamed("request_id", "walk_id")
    size = F.col("page_size").cast("long")
    seen = F.when(size > 0, F.filter("indexes", lambda i: (i >= 0) & (i * size < F.col("total_count"))))
    return (
        walks.join(totals, "walk_id")
        .withColumn("seen", F.coalesce(seen, F.array().cast("array<int>")))
        .select(
            "walk_id",
            "session_id",
            "requested_by",
            "requests",
            F.array_max("seen").alias("deepest_page"),
            F.aggregate(
                "seen", F.lit(0).cast("long"), lambda n, i: n + F.least(size, F.col("total_count") - i * size)
            ).alias("rows_seen"),
            "total_count",
        )
    )


def search_log_disclosures(directory: Directory, requests: DataFrame) -> DataFrame:
    """Users whom a request's page showed only because a hidden or deleted property matched.

    One row per request, user and matching property.  Users whom the same
    search also finds by an account field, or by a property that is visible
    and not deleted, are left out with all their properties.
    """
    asked = distinct_requests(requests).where(normalised_term(F.col("search_term")).isNotNull())
    with_result, results = signed_requests(asked)
    parts = result_parts(directory, results, with_result, listings=False)
    terms = described_terms(results.select("term").distinct())
    searched = results.join(terms.select("term", "term_id"), "term")
    shown = stored(
        page_keys(directory, with_result, parts)
        .select("request_id", "result_id", "user_id")
        .distinct()
        .join(searched.select("result_id", "branch", "term_id", F.col("portal_id").alias("scope")), "result_id")
    )
    # Why users were shown is looked up for them alone.
    account_hits, profile_hits = hits_of_users(directory, shown.select("term_id", "user_id").distinct(), terms)
    # The superuser search looks at the account fields of superusers only.
    by_account = account_hits.select(
        F.col("term_id").alias("hit_term"), F.col("user_id").alias("hit_user"), F.col("is_superuser").alias("hit_superuser")
    )
    counts = (F.col("term_id") == F.col("hit_term")) & (F.col("user_id") == F.col("hit_user")) & (
        (F.col("branch") != SEARCH_SUPER) | F.col("hit_superuser")
    )
    only_profile = shown.join(by_account, counts, "left_anti")
    definitions = directory.property_definitions.select("definition_id", "property_name", "visible", "deleted")
    is_open = F.coalesce(F.col("visible") & ~F.col("deleted"), F.lit(False))
    found = (
        only_profile.join(profile_hits, ["term_id", "user_id"])
        .where(F.col("scope").isNull() | (F.col("scope") == -1) | (F.col("scope") == F.col("portal_id")))
        .select("request_id", "user_id", "definition_id")
        .distinct()
        .join(definitions, "definition_id")
        .withColumn("any_open", F.max(is_open).over(Window.partitionBy("request_id", "user_id")))
    )
    return found.where(~F.col("any_open")).join(asked.select("request_id", "requested_by"), "request_id").select(
        "request_id", "user_id", "definition_id", "requested_by", "property_name", "visible", "deleted"
    )
