"""Ready-to-run directory jobs over a folder of Parquet tables.

Each function takes a Spark session and the folder holding the tables
(``<root>/<name>.parquet``) and returns a DataFrame.  Searches and listings
run with the arguments named in the constants below: portal 0 (the largest
tenant), a prefix term, and the first page of ten rows.  Jobs that write
(extracts, materialised profile, exports, streams) write a new folder under
the session's checkpoint directory, the shared location the cluster names in
``spark.checkpoint.dir``, and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import match_index, matching, profiles, reports
from rosterlens.plans import directory as dirs
from rosterlens.plans import keyset, listings, requests, search_log, views
from rosterlens.session import checkpoint_root, configure
from rosterlens.sources import extracts, tables
from rosterlens.streaming import jobs as streams

# Arguments of the flagship search: the first ten undeleted, authorised,
# ordinary members of portal 0 with any name, email or profile value
# starting with "b", by display name.
FLAGSHIP = dict(
    portal_id=0,
    term="b%",
    sort="DisplayName",
    ascending=True,
    page_index=0,
    page_size=10,
    authorised=True,
    is_deleted=False,
    superusers=False,
)
SEARCH_TERM = "a%"
PORTAL = 0
AUDIT_TERM = "%a%"
PROFILE_VIEW_PREFIX = "directory_"


def _directory(spark: SparkSession, root: str) -> tables.Directory:
    configure(spark)
    return tables.load_directory(spark, root)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_search_requests(spark, tables.table_path(root, "search_requests"))


def _profile(d: tables.Directory) -> DataFrame:
    return dirs.resolved_profile(d)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a writing job, under the checkpoint dir."""
    return f"{checkpoint_root(spark).rstrip('/')}/rosterlens/{name}-{uuid.uuid4().hex}"


# ------------------------------------------------------------------ loaders


def load_users(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_users(spark, tables.table_path(root, "users"))


def load_user_portals(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_user_portals(spark, tables.table_path(root, "user_portals"))


def load_user_profile(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_user_profile(spark, tables.table_path(root, "user_profile"))


def load_property_definitions(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_property_definitions(
        spark, tables.table_path(root, "property_definitions")
    )


def load_lists(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_lists(spark, tables.table_path(root, "lists"))


def load_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root)


# ------------------------------------------------------------------ profile


def data_types(spark: SparkSession, root: str) -> DataFrame:
    return profiles.data_types(_directory(spark, root).lists)


def profile_base(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return profiles.profile_base(d.user_profile, d.property_definitions, d.lists)


def profile(spark: SparkSession, root: str) -> DataFrame:
    return _profile(_directory(spark, root))


def portal_property_types(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return profiles.portal_property_types(d.property_definitions, d.lists)


def install_profile_views(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return views.install_profile_views(spark, root, PROFILE_VIEW_PREFIX)


def profile_term_hits(spark: SparkSession, root: str) -> DataFrame:
    return matching.profile_term_hits(_profile(_directory(spark, root)), SEARCH_TERM, PORTAL)


def term_matches(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return matching.term_matches(d.users, _profile(d), SEARCH_TERM)


# ------------------------------------------------------------------ reports


def orphan_profile_values(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.orphan_profile_values(d.user_profile, d.property_definitions)


def untyped_definitions(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.untyped_definitions(d.property_definitions, d.lists, d.user_profile)


def lookup_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_code_collisions(_directory(spark, root).lists)


def unresolved_geo_keys(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.unresolved_geo_keys(d.user_profile, d.property_definitions, d.lists)


def profile_rows_without_user(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.profile_rows_without_user(d.user_profile, d.users)


def memberships_without_user(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.memberships_without_user(d.user_portals, d.users)


def conflicting_memberships(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicting_memberships(_directory(spark, root).user_portals)


def unfindable_members(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.unfindable_members(d.users, d.user_portals)


def portal_member_counts(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.portal_member_counts(d.users, d.user_portals)


def duplicate_superuser_names(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_superuser_names(_directory(spark, root).users)


def duplicate_memberships(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_memberships(_directory(spark, root).user_portals)


def masked_update_times(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.masked_update_times(d.user_profile, d.property_definitions, d.lists)


def search_disclosure_audit(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.search_disclosure_audit(_profile(d), d.property_definitions, AUDIT_TERM, PORTAL)


def superuser_search_outsiders(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return reports.superuser_search_outsiders(d.users, _profile(d), SEARCH_TERM, PORTAL, None)


# ------------------------------------------------------- listings, searches


def list_superusers(spark: SparkSession, root: str) -> DataFrame:
    return dirs.list_superusers(_directory(spark, root), sort="UserName")


def search_superusers(spark: SparkSession, root: str) -> DataFrame:
    return dirs.search_superusers(_directory(spark, root), SEARCH_TERM, PORTAL, sort="Joined")


def search_superusers_strict(spark: SparkSession, root: str) -> DataFrame:
    return dirs.search_superusers(
        _directory(spark, root), SEARCH_TERM, PORTAL, sort="Joined", strict=True
    )


def list_portal_users(spark: SparkSession, root: str) -> DataFrame:
    return dirs.list_portal_users(
        _directory(spark, root), PORTAL, authorised=True, is_deleted=False,
        superusers=False, sort="DisplayName",
    )


def list_any_portal_users(spark: SparkSession, root: str) -> DataFrame:
    return dirs.list_portal_users(
        _directory(spark, root), -1, sort="Email", any_portal=True
    )


def search_portal_users(spark: SparkSession, root: str) -> DataFrame:
    args = {k: v for k, v in FLAGSHIP.items() if k not in ("portal_id", "term")}
    return dirs.search_portal_users(
        _directory(spark, root), FLAGSHIP["term"], FLAGSHIP["portal_id"], **args
    )


def portal_search_page_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The flagship search from display name "m" on."""
    args = {k: v for k, v in FLAGSHIP.items() if k not in ("portal_id", "term", "page_index")}
    return keyset.search_portal_users_after(
        _directory(spark, root), FLAGSHIP["term"], FLAGSHIP["portal_id"], after_value="m", after_user_id=0, **args
    )


def search_any_portal_users(spark: SparkSession, root: str) -> DataFrame:
    return dirs.search_portal_users(
        _directory(spark, root), SEARCH_TERM, None, sort="UserName", any_portal=True
    )


def search_portal_users_membership_deleted(spark: SparkSession, root: str) -> DataFrame:
    return dirs.search_portal_users(
        _directory(spark, root), SEARCH_TERM, PORTAL, is_deleted=False,
        sort="Joined", membership_deleted_only=True,
    )


def search_visible_profile_only(spark: SparkSession, root: str) -> DataFrame:
    return dirs.search_portal_users(
        _directory(spark, root), SEARCH_TERM, PORTAL, sort="Joined", visible_only=True
    )


def search_by_hit_count(spark: SparkSession, root: str) -> DataFrame:
    return dirs.search_portal_users(
        _directory(spark, root), AUDIT_TERM, PORTAL, sort="Priority", ascending=False,
        count_hits=True,
    )


def get_users(spark: SparkSession, root: str) -> DataFrame:
    return dirs.get_users(
        _directory(spark, root), portal_id=PORTAL, sort="Email", ascending=False,
        page_index=1, page_size=5, term="loa%", is_deleted=False,
    )


def portal_member_total(spark: SparkSession, root: str) -> DataFrame:
    return listings.portal_member_total(
        _directory(spark, root), PORTAL, authorised=True, is_deleted=False
    )


def search_total(spark: SparkSession, root: str) -> DataFrame:
    return listings.search_total(
        _directory(spark, root), FLAGSHIP["term"], PORTAL, authorised=True, is_deleted=False
    )


def number_portal_listing(spark: SparkSession, root: str) -> DataFrame:
    return listings.number_portal_listing(_directory(spark, root), PORTAL, sort="DisplayName")


def deep_page_listing(spark: SparkSession, root: str) -> DataFrame:
    return listings.deep_page_listing(_directory(spark, root), PORTAL)


def export_all_pages(spark: SparkSession, root: str) -> DataFrame:
    return listings.export_all_pages(
        _directory(spark, root), PORTAL, output_folder(spark, "export_all_pages"),
        sort="DisplayName",
    )


# ------------------------------------------------------------ request log


def route_search_requests(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return requests.route_search_requests(_requests(spark, root))


def answer_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.answer_search_requests(_directory(spark, root), _requests(spark, root))


def search_request_totals(spark: SparkSession, root: str) -> DataFrame:
    return requests.search_request_totals(_directory(spark, root), _requests(spark, root))


def empty_searches(spark: SparkSession, root: str) -> DataFrame:
    return search_log.empty_searches(_directory(spark, root), _requests(spark, root))


def search_log_disclosures(spark: SparkSession, root: str) -> DataFrame:
    return search_log.search_log_disclosures(_directory(spark, root), _requests(spark, root))


def answer_requests_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the search extracts, answer the request log from them and write the answers."""
    d = _directory(spark, root)
    out = output_folder(spark, "answer_requests_from_extracts")
    written = extracts.write_search_extracts(d, _profile(d), f"{out}/extracts")
    answers = requests.answer_search_requests(written, _requests(spark, root))
    answers.write.parquet(f"{out}/answers")
    return spark.read.schema(answers.schema).parquet(f"{out}/answers")


def page_walk_coverage(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.load_page_requests(spark, tables.table_path(root, "page_requests"))
    return search_log.page_walk_coverage(_directory(spark, root), pages)


# --------------------------------------------------------- writing jobs


def first_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    users = _directory(spark, root).users
    return extracts.write_name_lookup(users, "first_name", output_folder(spark, "first_name_lookup"))


def last_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    users = _directory(spark, root).users
    return extracts.write_name_lookup(users, "last_name", output_folder(spark, "last_name_lookup"))


def display_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    users = _directory(spark, root).users
    return extracts.write_name_lookup(
        users, "display_name", output_folder(spark, "display_name_lookup")
    )


def superuser_extract(spark: SparkSession, root: str) -> DataFrame:
    users = _directory(spark, root).users
    return extracts.write_superuser_extract(users, output_folder(spark, "superuser_extract"))


def memberships_by_portal(spark: SparkSession, root: str) -> DataFrame:
    members = _directory(spark, root).user_portals
    written = extracts.write_memberships_by_portal(
        members, output_folder(spark, "memberships_by_portal")
    )
    return written.select("user_id", "portal_id", "is_deleted", "authorised")


def profile_value_lookup(spark: SparkSession, root: str) -> DataFrame:
    written = extracts.write_profile_value_lookup(
        _profile(_directory(spark, root)), output_folder(spark, "profile_value_lookup")
    )
    return written.select("portal_id", "value_key", "property_value", "definition_id", "user_id")


def term_match_index(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return match_index.write_match_index(
        match_index.account_values(d.users), match_index.profile_values(_profile(d)), output_folder(spark, "term_match_index")
    )


def member_profile_export(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    return extracts.write_member_profiles(
        d.users, d.user_portals, _profile(d), output_folder(spark, "member_profile_export")
    )


def materialise_profile(spark: SparkSession, root: str) -> DataFrame:
    return extracts.materialise_profile(
        _profile(_directory(spark, root)),
        output_folder(spark, "materialised_profile"),
        "directory_profile_table",
    )


def stream_resolve_profile(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    out = output_folder(spark, "stream_resolve_profile")
    query = streams.stream_resolve_profile(
        spark, root, d.property_definitions, d.lists, f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_resolved(spark, f"{out}/table")


def stream_answer_search_requests(spark: SparkSession, root: str) -> DataFrame:
    d = _directory(spark, root)
    out = output_folder(spark, "stream_answer_search_requests")
    query = streams.stream_answer_search_requests(
        spark, root, d, f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_answers(spark, f"{out}/table", ANSWER_COLUMNS)


ANSWER_COLUMNS = ["request_id", "row_number", *dirs.PAGE_COLUMNS, "total_count"]
