"""Byte-level BPE encoding and decoding by merge replay over a corpus.

The pieces of many documents are encoded together.  An inverted index leads
from each possible merge to the places where its token pair stands; merges are
applied in rank order to all their places at once, and only the neighbours of
a merged pair enter the index anew.  Each distinct piece is encoded once for a
slice of the corpus and remembered, within a bound, for the slices that follow.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rosterlens.llm import text_arrays as ta
from rosterlens.session import ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"
# The public split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII characters alone, which the standard library splits faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
# How many pieces an encoder remembers before it sets those aside that are not met again.
REMEMBERED = 400_000
# Bits that hold a token id.
SHIFT = 24


def read_ranks(path: str | None = None) -> list[bytes]:
    """The tokens of a rank file in rank order.

    ``path`` is the file or its folder, by default the one that TOKENIZER_DIR
    names.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
    return [ranks[i] for i in range(len(ranks))]


class MergeReplay:
    """Encodes pieces of text; a piece is never merged with its neighbours."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.single = [ranks[bytes([b])] for b in range(256)]
        # The token that a pair makes, by both of its tokens.
        self.merges = {
            ranks[token[:i]] << SHIFT | ranks[token[i:]]: rank
            for rank, token in enumerate(tokens) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        # The ids of each piece, as 32-bit numbers.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall

    def replay(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode pieces together, merge by merge."""
        single, merge = self.single, self.merges.get
        joined = b"".join(pieces)
        token = [single[b] for b in joined]
        starts = [0, *accumulate(map(len, pieces))]
        following = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        for lo, hi in zip(starts[:-1], starts[1:], strict=True):
            if hi > lo:
                before[lo] = following[hi - 1] = -1
        places: defaultdict[int, list[int]] = defaultdict(list)
        for i, (left, right) in enumerate(pairwise(token)):
            if (rank := merge(left << SHIFT | right, -1)) >= 0 and following[i] >= 0:
                places[rank].append(i)
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            held = -1
            for i in sorted(places.pop(rank)):
                j = following[i]
                if j < 0 or token[i] < 0 or merge(token[i] << SHIFT | token[j], -1) != rank:
                    continue
                if i < held:  # an earlier merge of this piece comes first
                    if rank not in places:
                        heapq.heappush(waiting, rank)
                    places[rank].append(i)
                    continue
                token[i], token[j] = rank, -1
                after = following[i] = following[j]
                left = before[i]
                if after >= 0:
                    before[after] = i
                    if (new := merge(rank << SHIFT | token[after], -1)) >= 0:
                        if new not in places:
                            heapq.heappush(waiting, new)
                        places[new].append(i)
                        if new < rank:
                            held = starts[bisect_right(starts, i)]
                if left >= 0 and (new := merge(token[left] << SHIFT | rank, -1)) >= 0:
                    if new not in places:
                        heapq.heappush(waiting, new)
                    places[new].append(left)
                    if new < rank:
                        held = starts[bisect_right(starts, i)]
        return [[t for t in token[lo:hi] if t >= 0] for lo, hi in zip(starts[:-1], starts[1:], strict=True)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """All token ids of the texts, and how many each text has."""
        pieces = [self.split_ascii(text) if text.isascii() else self.split(text) for text in texts]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.older, self.known = self.known, {}
            new = set().union(*pieces)
        self.known.update((piece, self.older[piece]) for piece in new.intersection(self.older))
        new = list(new.difference(self.older))
        for piece, ids in zip(new, self.replay([piece.encode() for piece in new]), strict=True):
            self.known[piece] = array("i", ids).tobytes()
        encoded = [b"".join(map(self.known.__getitem__, text)) for text in pieces]
        return np.frombuffer(b"".join(encoded), np.int32), [len(ids) // 4 for ids in encoded]


class _Worker:
    """What this Python worker keeps for its later tasks: the last encoder it used."""

    name = ""
    replay: MergeReplay


def _encoder(name: str, tokens: Broadcast) -> MergeReplay:
    if _Worker.name != name:
        _Worker.replay = MergeReplay(tokens.value)
        _Worker.name = name
    return _Worker.replay


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != name]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], names=[*kept, name])


def encode(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``token_ids``, the ids of each whole ``text``, as a last column.

    A null text counts as empty and has no ids.  Special tokens are plain text.
    A column of that name that exists already is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ranks = read_ranks(vocabulary)
    name = hashlib.sha256(b" ".join(map(base64.b64encode, ranks))).hexdigest()
    tokens = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _encoder(name, tokens)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for lo, hi, _, _ in ta.slices(texts):
                ids, counts = replay.encode(texts.slice(lo, hi - lo).to_pylist())
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield _with_column(batch.slice(lo, hi - lo), "token_ids", lists)

    rest = documents.drop("token_ids")
    schema = rest.limit(0).selectExpr("*", "cast(null as array<int>) as token_ids").schema
    return rest.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null ids give none."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            lists = batch.column("token_ids")
            # The tokens of all rows one after another; a row ends where its last token does.
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
            _, offsets, data = tokens.take(lists.flatten()).buffers()
            at = np.frombuffer(offsets, np.int64)[ends]
            out = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at), data])
            yield _with_column(batch, "decoded", out.cast(pa.binary()))

    rest = encoded.drop("decoded")
    schema = rest.limit(0).selectExpr("*", "cast(null as binary) as decoded").schema
    return rest.mapInArrow(run, schema)
