"""Near-duplicate documents by SimHash and a binary trie joined with itself.

A fingerprint has 64 bits.  Two that differ in at most two bits agree wholly in one
of three blocks of the bits.  So each distinct fingerprint is turned three ways,
with another block first each time, and only fingerprints with an equal first block
go to the same task.  There they form a binary trie.  Pairs of its nodes are walked
down together, adding up the bits in which they differ, and a pair is dropped as
soon as it exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.storage import stored

SEED = 42
_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles; 0 without words.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle has counts as one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, SEED)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    ends = (after[shingle - 1 :] - 1).tolist()
    starts = [0, *after[: len(words) - shingle].tolist()]
    hashes = np.fromiter((xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends, strict=True)), ">u8", len(ends))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(octets[i : i + _CHUNK], axis=1).sum(axis=0) for i in range(0, len(octets), _CHUNK))
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        make, f"id {kind}, fingerprint bigint"
    )


def trie_pairs(values: np.ndarray, distance: int, first_bit: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of ``values`` that differ in at most ``distance`` bits.

    ``values`` are distinct, ascending unsigned 64-bit numbers.  Only pairs that agree
    in the ``first_bit`` highest bits are looked for.  A trie node is a range of the
    values; all node pairs of one level are handled together.
    """
    heads = values >> np.uint64(64 - first_bit) if first_bit else np.zeros(len(values), np.uint64)
    edges = np.flatnonzero(np.diff(heads)) + 1
    low = np.concatenate([[0], edges]).astype(np.int64)
    high = np.append(edges, len(values)).astype(np.int64)
    nodes = np.stack([low, high, low, high, np.zeros_like(low)])[:, high - low > 1]
    found: list[np.ndarray] = []
    for bit in range(first_bit, 64):
        if not nodes.shape[1]:
            break
        ones = np.concatenate([[0], np.cumsum(values >> np.uint64(63 - bit) & np.uint64(1)).astype(np.int64)])
        a, b, c, d, errors = nodes
        same = a == c
        m, k = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        across = ~same  # the mirrored half of a node paired with itself
        children = np.concatenate(
            [
                np.stack([a, m, c, k, errors]),
                np.stack([m, b, k, d, errors]),
                np.stack([a, m, k, d, errors + 1]),
                np.stack([m, b, c, k, errors + 1])[:, across],
            ],
            axis=1,
        )
        a, b, c, d, errors = children
        alive = (a < b) & (c < d) & (errors <= distance) & ((a != c) | (b - a > 1))
        children = children[:, alive]
        leaves = (children[1] - children[0] == 1) & (children[3] - children[2] == 1)
        left, right = children[0, leaves], children[2, leaves]
        near = np.bitwise_count(values[left] ^ values[right]) <= distance
        found.append(np.stack([left[near], right[near]]))
        nodes = children[:, ~leaves]
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def similar_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in 1 to ``distance`` bits.

    ``prints`` has one column, ``fingerprint``.  NULLs take no part.
    """
    turns = distance + 1
    widths = [64 // turns + (i < 64 % turns) for i in range(turns)]
    starts = [sum(widths[:i]) for i in range(turns)]
    block = min(widths)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        turn, turned = map(np.concatenate, zip(*parts, strict=True))
        turned = turned.view(np.uint64)
        for i, start in enumerate(starts):
            values = np.sort(turned[turn == i])
            left, right = trie_pairs(values, distance, block)
            if start:
                values = values >> np.uint64(start) | values << np.uint64(64 - start)
            a, b = values.view(np.int64)[left], values.view(np.int64)[right]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def turned(start: int) -> Column:
        bits = F.col("fingerprint")
        return F.shiftleft(bits, start).bitwiseOR(F.shiftrightunsigned(bits, 64 - start)) if start else bits

    turns_of = F.array(*(F.struct(F.lit(i).alias("turn"), turned(s).alias("turned")) for i, s in enumerate(starts)))
    spread = (
        prints.where("fingerprint IS NOT NULL").distinct().select(F.inline(turns_of)).repartition(
            "turn", F.shiftrightunsigned("turned", 64 - block)
        )
    )
    return spread.mapInArrow(join, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id among all that a document can reach by links,
    itself included.  Texts that are NULL or without words share fingerprint 0 and so
    one component.  NULL ids are kept but never name a component.  Copies are
    collapsed to one fingerprint before any pairs are looked for.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(similar_fingerprints(firsts.select("fingerprint"), distance))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = stored(rooted)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
