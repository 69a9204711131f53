"""Byte-level BPE encoding and decoding from a file of merge ranks.

Pairs of neighbouring pieces wait in a queue of merge ranks: one bucket per rank
holds the positions of its pairs, and a two-level bitmap tells which buckets have
any.  The lowest set bit gives the next merge.  Pieces form a linked list, so a
merge touches only its neighbours, and entries that a merge has made stale are
skipped when they come up.  A pre-token of n bytes takes about n log n steps,
where scanning for the best pair after every merge would take n squared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.pretokens import SPLIT_PATTERN, Remembered, split_pre_tokens

_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    rank_of = ranks.get
    after = list(range(1, n + 1))  # where the piece that starts here ends
    before = list(range(-1, n))  # where the piece to the left starts
    # The rank under which the pair that starts here waits, -1 for none.
    waiting = [rank_of(piece[i : i + 2], -1) for i in range(n)]
    waiting[-1] = -1
    buckets: dict[int, list[int]] = {}
    for start, rank in enumerate(waiting):
        if rank >= 0:
            buckets.setdefault(rank, []).append(start)
    leaves: dict[int, int] = {}
    top = 0
    for rank in buckets:
        leaf = rank >> _LEAF_BITS
        leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & _LEAF_MASK)
        top |= 1 << leaf
    while top:
        leaf = (top & -top).bit_length() - 1
        bits = leaves[leaf]
        rank = leaf << _LEAF_BITS | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        start = heappop(bucket)
        if not bucket:
            bits &= bits - 1
            leaves[leaf] = bits
            if not bits:
                top &= top - 1
        if waiting[start] != rank:
            continue  # stale: a merge has changed this pair
        middle = after[start]
        end = after[middle]
        waiting[start] = waiting[middle] = -1
        after[start] = end
        if end < n:
            before[end] = start
        left = before[start]
        for first, last in ((left, end), (start, after[end] if end < n else 0)):
            if first < 0 or not last:
                continue
            rank = waiting[first] = rank_of(piece[first:last], -1)
            if rank >= 0:
                if buckets.get(rank):
                    heappush(buckets[rank], first)
                else:
                    buckets[rank] = [first]
                    leaf = rank >> _LEAF_BITS
                    leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & _LEAF_MASK)
                    top |= 1 << leaf
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class RankFile:
    """Encoder and decoder of one rank file (base64 token and rank on each line)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._match_ids = Remembered(lambda match: merge_bytes(match.encode(), self.ranks))
        self._ids = Remembered(self._pre_token_ids)

    def _pre_token_ids(self, pre_token: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._match_ids.__getitem__, self._matches(pre_token))))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._ids.__getitem__, split_pre_tokens(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> RankFile:
    return RankFile(path)


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``ids``, the token ids of the whole text.

    A NULL text has no ids.  No string is treated as a special token.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_ranks(rank_path)
        for batch in batches:
            ids = pa.array([coder.encode(t.as_py() or "") for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: id and ``decoded``, the bytes its ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_ranks(rank_path)
        for batch in batches:
            texts = pa.array([coder.decode(ids.as_py() or []) for ids in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["id", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, f"id {kind}, decoded binary").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    Columns: id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the decoded bytes).  One pass, so that ids never leave
    the task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_ranks(rank_path)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = rows.mapInArrow(digest, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return made.withColumnRenamed("id", id_col)
