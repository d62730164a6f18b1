"""Answering many searches at once over blocks of users.

Whatever a search looks at belongs to one user: the account, its memberships and
its values.  So users are dealt into blocks with all of that, and each block
answers every search on its own.  It returns how many rows of each kind a result
has there, and of the rows themselves only those that a requested page can
reach: a page that ends at row n needs no more than the first n rows of any
block.  Matches of values never leave their block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.term_lookup import TermLookup
from rosterlens.session import ship_package

# What a row of the facts tells about its user.
USER, MEMBER, ACCOUNT, PROFILE, LISTED = range(5)
FACT = {
    "user_id": "long", "what": "int", "portal_id": "int", "is_deleted": "boolean", "authorised": "boolean",
    "is_superuser": "boolean", "v": "string", "term_id": "long", "result_id": "long",
    "Email": "string", "DisplayName": "string", "UserName": "string", "Modified": "timestamp_ntz",
}
FOUND = (
    "result_id long, kind long, n long, sort_key string, ascending boolean, user_id long, is_deleted boolean, authorised boolean"
)
# Users of a block: at most about so many, and no fewer than this only to keep all tasks busy.
# Every block looks for every term and returns the first rows of every page, so few blocks do less in all.
MOST_USERS = 80_000
LEAST_USERS = 10_000
RESULTS_TOGETHER = 100_000

# Scopes of a match besides portals.
ANYWHERE, NO_PORTAL = -(2**40), -(2**41)


def fact(rows: DataFrame, what: int, **columns) -> DataFrame:
    """``rows`` as facts of one sort; columns not given are null."""
    given = {"user_id": F.col("user_id"), "what": F.lit(what), **columns}
    return rows.select(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FACT.items()])


@lru_cache(maxsize=2)
def _lookup(terms: tuple[str, ...]) -> TermLookup:
    """Kept between the blocks that a Python worker is given."""
    return TermLookup(terms)


def _flags(column) -> np.ndarray:
    """0/1 for a flag, 2 for null."""
    return pc.fill_null(column.cast(pa.int8()), 2).to_numpy().astype(np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Block:
    """The facts of some users, as arrays; users are numbered by rising id."""

    def __init__(self, facts: pa.Table):
        what = facts["what"].to_numpy()
        self.accounts = facts.filter(pa.array(what == USER)).sort_by("user_id").combine_chunks()
        self.ids = self.accounts["user_id"].to_numpy()
        self.deleted, self.superuser = _flags(self.accounts["is_deleted"]), _flags(self.accounts["is_superuser"])
        self.ranks: dict[tuple[str, bool], np.ndarray] = {}
        if len(self.ids):
            # Memberships and values of unknown accounts take no part.
            owner = np.searchsorted(self.ids, facts["user_id"].to_numpy()).clip(max=len(self.ids) - 1)
            known = (self.ids[owner] == facts["user_id"].to_numpy()) & (what != USER)
            facts, owner, what = facts.filter(pa.array(known)), owner[known], what[known]
            self._members(facts.filter(pa.array(what == MEMBER)), owner[what == MEMBER])
            self._listed(facts.filter(pa.array(what == LISTED)), owner[what == LISTED])
            valued = (what == ACCOUNT) | (what == PROFILE)
            self._values(facts.filter(pa.array(valued)), owner[valued], what[valued])

    def _members(self, rows: pa.Table, owner: np.ndarray) -> None:
        portal = pc.fill_null(rows["portal_id"].cast(pa.int64()), NO_PORTAL).to_numpy()
        # Repeated memberships count once in a search.
        table = np.unique(np.stack([portal, owner, _flags(rows["is_deleted"]), _flags(rows["authorised"])]), axis=1)
        portals, starts = np.unique(table[0], return_index=True)
        self.members = dict(zip(portals.tolist(), np.split(table[1:], starts[1:], axis=1)))

    def _listed(self, rows: pa.Table, owner: np.ndarray) -> None:
        result = rows["result_id"].to_numpy()
        order = np.argsort(result, kind="stable")
        table = np.stack([owner, _flags(rows["is_deleted"]), _flags(rows["authorised"])])[:, order]
        results, starts = np.unique(result[order], return_index=True)
        self.listed = dict(zip(results.tolist(), np.split(table, starts[1:], axis=1)))

    def _values(self, rows: pa.Table, owner: np.ndarray, what: np.ndarray) -> None:
        scope = pc.fill_null(rows["portal_id"].cast(pa.int64()), NO_PORTAL).to_numpy()
        self.owner, self.scope = owner, np.where(what == ACCOUNT, ANYWHERE, scope)
        self.term_ids = pc.fill_null(rows["term_id"], -1).to_numpy()
        self.texts = rows["v"].combine_chunks()

    def matches(self, terms: dict[str, int | None]) -> Iterator[tuple[str, np.ndarray]]:
        """The values that fit each term, one term after the other: found already, for terms with an id, or found here."""
        known = np.argsort(self.term_ids, kind="stable")
        ids = self.term_ids[known]
        for term, term_id in terms.items():
            if term_id is not None:
                yield term, known[np.searchsorted(ids, term_id) : np.searchsorted(ids, term_id, "right")]
        open_terms = tuple(sorted(t for t, term_id in terms.items() if term_id is None))
        if open_terms:
            distinct = pc.drop_null(pc.unique(self.texts))
            distinct = distinct.take(pc.sort_indices(distinct))
            code = pc.fill_null(pc.index_in(self.texts, value_set=distinct), -1).to_numpy()
            order = np.argsort(code, kind="stable")
            starts = np.searchsorted(code[order], np.arange(len(distinct) + 1))
            for term, places in _lookup(open_terms).search(distinct):
                yield term, order[_ranges(starts[places], starts[places + 1] - starts[places])]

    def rank(self, sort_key: str, ascending: bool) -> np.ndarray:
        """Each user's place in an order; nulls are first when ascending, last when descending, and ties go by id."""
        if (sort_key, ascending) not in self.ranks:
            rank = np.arange(len(self.ids))
            if sort_key == "Joined" and not ascending:
                rank = rank[::-1]
            elif sort_key not in ("", "Joined"):
                keys = [(sort_key, "ascending" if ascending else "descending"), ("user_id", "ascending")]
                order = pc.sort_indices(self.accounts, sort_keys=keys, null_placement="at_start" if ascending else "at_end")
                rank = np.empty(len(self.ids), np.int64)
                rank[order.to_numpy()] = np.arange(len(self.ids))
            self.ranks[sort_key, ascending] = rank
        return self.ranks[sort_key, ascending]

    def listed_rows(self, result: dict) -> tuple[np.ndarray, ...] | None:
        """Owner, deleted and authorised flags of a listing's rows, and the deleted flag that requests test."""
        if result["result_id"] not in self.listed:
            return None
        return *self.listed[result["result_id"]], self.listed[result["result_id"]][1]

    def found_rows(self, results: list[dict], matches: np.ndarray) -> Iterator[tuple[np.ndarray, ...] | None]:
        """The same for each result of one term, whose ``matches`` are given."""
        owner, scope = self.owner[matches], self.scope[matches]
        anywhere = scope == ANYWHERE
        by_account, owner, scope = np.unique(owner[anywhere]), owner[~anywhere], scope[~anywhere]
        for result in results:
            portal = result["portal_id"]
            if result["of_superusers"]:
                # Account fields count for superusers only, profile values for everyone.
                by_value = owner if portal is None else owner[scope == portal]
                users = np.union1d(by_account[self.superuser[by_account] == 1], by_value)
                yield users, self.deleted[users], np.ones_like(users), self.deleted[users]
            elif portal not in self.members:
                yield None
            else:
                members = self.members[portal]
                by_value = owner if portal == -1 else owner[scope == portal]
                if 20 * (len(by_account) + len(by_value)) < len(members[0]):
                    # Memberships are sorted by user.
                    users = np.union1d(by_account, by_value)
                    first = np.searchsorted(members[0], users)
                    rows = _ranges(first, np.searchsorted(members[0], users, "right") - first)
                else:
                    fits = np.zeros(len(self.ids), bool)
                    fits[by_account] = fits[by_value] = True
                    rows = np.flatnonzero(fits[members[0]])
                users, deleted, authorised = members[:, rows]
                # An account and its membership that disagree on "deleted" fit neither value of that flag.
                yield users, deleted, authorised, np.where(deleted == self.deleted[users], deleted, 2)


def _within_reach(rank: np.ndarray, kind: np.ndarray, views: list[tuple[int, int]]) -> np.ndarray:
    """The rows among the first ``reach`` that any view accepts."""
    keep = np.zeros(len(rank), bool)
    for accepts, reach in views:
        fits = (accepts >> kind) & 1 == 1
        places = rank[fits]
        if len(places) > reach:
            # Rows of one user are tied, and stay together.
            fits &= rank <= np.partition(places, reach - 1)[reach - 1]
        keep |= fits
    return keep


def _rows(block: _Block, results: Iterable[dict]) -> Iterator[tuple[int, tuple[np.ndarray, ...] | None]]:
    """The rows of every result among the users of one block, by result id."""
    searches = defaultdict(list)
    for result in results:
        if result["term"] is None:
            yield result["result_id"], block.listed_rows(result)
        else:
            searches[result["term"]].append(result)
    for term, matches in block.matches({term: same[0]["term_id"] for term, same in searches.items()}):
        yield from zip([r["result_id"] for r in searches[term]], block.found_rows(searches[term], matches))


def _answers(facts: pa.Table, asked: pa.Table) -> pa.Table:
    """Counts and reachable rows of every result among the users of one block."""
    block = _Block(facts)
    results, orders = {}, defaultdict(lambda: defaultdict(list))
    for r in asked.to_pylist() if len(block.ids) else ():
        results[r["result_id"]] = r
        if r["reach"] is not None:
            orders[r["result_id"]][r["sort_key"], r["ascending"]].append((r["accepts"], r["reach"]))
    counts, pages = [], []
    for result_id, rows in _rows(block, results.values()) if results else ():
        if rows is None or not len(rows[0]):
            continue
        owner, deleted, authorised, tested = rows
        kind = tested * 9 + authorised * 3 + block.superuser[owner]
        sizes = np.bincount(kind)
        counts += [(result_id, 1 << k, int(sizes[k])) for k in np.flatnonzero(sizes).tolist()]
        for (sort_key, ascending), views in orders[result_id].items():
            keep = np.flatnonzero(_within_reach(block.rank(sort_key, ascending)[owner], kind, views))
            if len(keep):
                pages.append((result_id, sort_key, ascending, len(keep), owner[keep], deleted[keep], authorised[keep], kind[keep]))
    schema = pa.schema(
        [("result_id", pa.int64()), ("kind", pa.int64()), ("n", pa.int64()), ("sort_key", pa.string()), ("ascending", pa.bool_()),
         ("user_id", pa.int64()), ("is_deleted", pa.bool_()), ("authorised", pa.bool_())]
    )
    ids, kinds, ns = zip(*counts) if counts else ((), (), ())
    out = [pa.table([ids, kinds, ns, *[pa.nulls(len(ids), f.type) for f in list(schema)[3:]]], schema=schema)]
    if pages:
        ids, keys, directions, ns, *parts = zip(*pages)
        owner, deleted, authorised, kind = map(np.concatenate, parts)
        which = pa.array(np.repeat(np.arange(len(ns)), ns))
        flags = [pa.array(f == 1, mask=f == 2) for f in (deleted, authorised)]
        columns = [
            pa.array(ids, pa.int64()).take(which), pa.array(np.left_shift(1, kind)), pa.nulls(len(which), pa.int64()),
            pa.array(keys, pa.string()).take(which), pa.array(directions, pa.bool_()).take(which), pa.array(block.ids[owner]), *flags,
        ]
        out.append(pa.table(columns, schema=schema))
    return pa.concat_tables(out)


def answer_in_blocks(facts: DataFrame, asked: DataFrame, users: int) -> DataFrame:
    """Every result's rows by kind (``n``), and the rows that its pages can reach (``user_id``).

    ``asked`` has each result (result_id, of_superusers, portal_id, term, and
    term_id if the facts hold its matches) once for each of its views
    (sort_key, ascending, accepts) with the last row asked for as ``reach``,
    or once without any.
    """
    spark = facts.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = 1 + max(users // MOST_USERS, min(tasks - 1, users // LEAST_USERS))
    parts = max(1, -(-asked.count() // RESULTS_TOGETHER))
    block = F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("result_id"), F.lit(parts)).cast("int")
    dealt = facts.withColumn("group", F.explode(F.sequence(block * parts, block * parts + parts - 1)))
    every = asked.withColumn("group", F.explode(F.sequence(part, F.lit(blocks * parts - 1), F.lit(parts))))
    # One task for each group: hashed, some tasks would get several large ones and others none.
    dealt, every = (df.repartitionById(blocks * parts, "group").groupBy("group") for df in (dealt, every))
    return dealt.cogroup(every).applyInArrow(_answers, FOUND)
