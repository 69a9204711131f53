"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are refined in rounds.  Vectors lie in blocks, and each block holds a tree
per part whose nodes know the box around their points, their number and their sum.  A
second tree lies over the codebook entries.  Both are walked down together: the least and
greatest distance between two boxes rule out entries for all points of a node at once, and
a node left with one entry is added to it as a whole.  Only the points of leaves that stay
undecided are compared one by one.  All arithmetic is in whole numbers, so the result
depends neither on the order of the rows nor on the partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.storage import stored

#: Vectors in a block at most, and points in a leaf of its trees.
BLOCK = 4096
LEAF = 16
#: Components from here on (after scaling) could overflow a distance.
TOO_LARGE = 1 << 24


@dataclass
class PartTrees:
    """One tree per part over the vectors of a block.

    ``points`` (part, slot, component) lie in the order of the leaves, ``row`` says which
    vector each is, or -1 for a slot that only fills up the last leaves.  ``low``,
    ``high``, ``total`` and ``count`` hold the nodes of every level, the root first.
    """

    points: np.ndarray
    row: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]
    count: list[np.ndarray]


def plant(vectors: np.ndarray, parts: int) -> PartTrees:
    """Trees over whole-number vectors: nodes are halved across their widest side."""
    n, width = len(vectors), vectors.shape[1] // parts
    depth = max(0, int(np.ceil(np.log2(max(1, n) / LEAF))))
    slots = LEAF << depth
    row = np.tile(np.concatenate([np.arange(n), np.full(slots - n, -1)]), (parts, 1))
    points = vectors[row[0]].reshape(slots, parts, width).transpose(1, 0, 2)  # -1 repeats the last vector
    trees = PartTrees(points, row, [], [], [], [])
    for level in range(depth + 1):
        nodes = (parts, 1 << level, slots >> level)
        points, row = points.reshape(*nodes, width), row.reshape(nodes)
        real = row >= 0
        low, high = points.min(axis=2), points.max(axis=2)
        trees.low.append(low)
        trees.high.append(high)
        trees.total.append(np.einsum("pnsw,pns->pnw", points, real.astype(np.int64)))
        trees.count.append(real.sum(axis=2))
        if level < depth:
            widest = (high - low).argmax(axis=2)[..., None, None]
            order = np.take_along_axis(points, widest, axis=3)[..., 0].argsort(axis=2, kind="stable")
            points, row = np.take_along_axis(points, order[..., None], axis=2), np.take_along_axis(row, order, axis=2)
    trees.points, trees.row = points.reshape(parts, slots, width), row.reshape(parts, slots)
    return trees


def entry_tree(entries: np.ndarray) -> list[list[np.ndarray]]:
    """Nodes over the entries of one codebook, by level; the last level has one entry each."""
    levels = [[np.arange(len(entries))]]
    while any(len(node) > 1 for node in levels[-1]):
        halves = []
        for node in levels[-1]:
            if len(node) < 2:
                halves.append([node, node[:0]])
                continue
            side = np.ptp(entries[node], axis=0).argmax()
            node = node[entries[node, side].argsort(kind="stable")]
            halves.append([node[: len(node) // 2], node[len(node) // 2 :]])
        levels.append([half for pair in halves for half in pair])
    return levels


def _boxes(entries: np.ndarray, level: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Corners of each node's box; empty nodes get any, as they are never visited."""
    filled = [entries[node if len(node) else [0]] for node in level]
    return np.array([x.min(axis=0) for x in filled]), np.array([x.max(axis=0) for x in filled])


def walk(
    trees: PartTrees, part: int, entries: np.ndarray
) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Nearest entries of a part's points, for whole nodes where one entry is left.

    Returns (level, nodes, entry of each) and, for the leaves that stay undecided, the
    leaves and which entries may be nearest there.
    """
    levels = entry_tree(entries)
    decided = []
    node, group, below = np.zeros(1, np.int64), np.zeros(1, np.int64), 0
    last = len(trees.low) - 1
    level = 0
    while True:
        low, high = _boxes(entries, levels[below])
        a, b = trees.low[level][part][node], trees.high[level][part][node]
        c, d = low[group], high[group]
        least = (np.maximum(0, np.maximum(c - b, a - d)) ** 2).sum(axis=1)
        most = (np.maximum(np.abs(d - a), np.abs(b - c)) ** 2).sum(axis=1)
        reach = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(reach, node, most)
        near = least <= reach[node]  # equally near ones stay, the smaller index decides later
        node, group = node[near], group[near]
        if below == len(levels) - 1:
            alone = np.bincount(node, minlength=1 << level)[node] == 1
            only = np.array([n[0] if len(n) else -1 for n in levels[below]])
            decided.append((level, node[alone], only[group[alone]]))
            node, group = node[~alone], group[~alone]
            if level == last or not len(node):
                leaves, at = np.unique(node, return_inverse=True)
                open_entries = np.zeros((len(leaves), len(entries)), bool)
                open_entries[at, only[group]] = True
                return decided, leaves, open_entries
        if below < len(levels) - 1:
            below += 1
            filled = np.array([len(n) > 0 for n in levels[below]])
            node, group = np.repeat(node, 2), np.stack([2 * group, 2 * group + 1], axis=1).ravel()
            node, group = node[filled[group]], group[filled[group]]
        if level < last:
            level += 1
            node, group = np.stack([2 * node, 2 * node + 1], axis=1).ravel(), np.repeat(group, 2)


def _nearest_in_leaves(points: np.ndarray, entries: np.ndarray, open_entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of each point (leaf, slot, component), smallest index first."""
    distance = ((points[:, :, None, :] - entries) ** 2).sum(axis=3)
    distance[~np.broadcast_to(open_entries[:, None, :], distance.shape)] = np.iinfo(np.int64).max
    entry = distance.argmin(axis=2)
    return entry, np.take_along_axis(distance, entry[..., None], axis=2)[..., 0]


def sums_by_entry(trees: PartTrees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry of each part's codebook."""
    parts, size, width = codebooks.shape
    totals, counts = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
    for part, entries in enumerate(codebooks):
        decided, leaves, open_entries = walk(trees, part, entries)
        for level, nodes, entry in decided:
            np.add.at(totals[part], entry, trees.total[level][part][nodes])
            np.add.at(counts[part], entry, trees.count[level][part][nodes])
        if len(leaves):
            points = trees.points[part].reshape(-1, LEAF, width)[leaves]
            real = trees.row[part].reshape(-1, LEAF)[leaves] >= 0
            entry = _nearest_in_leaves(points, entries, open_entries)[0][real]
            np.add.at(totals[part], entry, points[real])
            np.add.at(counts[part], entry, 1)
    return totals, counts


def codes_of(trees: PartTrees, codebooks: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's entry per part, and its squared distances summed over the parts."""
    parts, _, width = codebooks.shape
    codes, errors = np.zeros((n, parts), np.int64), np.zeros(n, np.int64)
    for part, entries in enumerate(codebooks):
        slots = np.zeros(trees.row.shape[1], np.int64)
        decided, leaves, open_entries = walk(trees, part, entries)
        for level, nodes, entry in decided:
            slots.reshape(1 << level, -1)[nodes] = entry[:, None]
        if len(leaves):
            points = trees.points[part].reshape(-1, LEAF, width)[leaves]
            slots.reshape(-1, LEAF)[leaves] = _nearest_in_leaves(points, entries, open_entries)[0]
        real = trees.row[part] >= 0
        row = trees.row[part][real]
        codes[row, part] = slots[real]
        errors[row] += ((trees.points[part][real] - entries[slots[real]]) ** 2).sum(axis=1)
    return codes, errors


_KINDS = {"points": np.int32, "row": np.int32, "low": np.int32, "high": np.int32, "total": np.int64, "count": np.int32}


def _packed(trees: PartTrees) -> list[bytes]:
    fields = ((getattr(trees, name), kind) for name, kind in _KINDS.items())
    return [b"".join(x.astype(kind).tobytes() for x in (v if isinstance(v, list) else [v])) for v, kind in fields]


def _unpacked(block: dict, parts: int) -> PartTrees:
    flat = {name: np.frombuffer(block[name], kind).astype(np.int64) for name, kind in _KINDS.items()}
    row = flat["row"].reshape(parts, -1)
    points = flat["points"].reshape(*row.shape, -1)
    depth = (row.shape[1] // LEAF).bit_length()

    def by_level(name: str, *shape: int) -> list[np.ndarray]:
        sizes = [parts * (shape[0] if shape else 1) << level for level in range(depth)]
        return [x.reshape(parts, -1, *shape) for x in np.split(flat[name], np.cumsum(sizes)[:-1])]

    width = points.shape[2]
    return PartTrees(points, row, by_level("low", width), by_level("high", width), by_level("total", width), by_level("count"))


def _filled(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, with zeros after the end of shorter ones."""
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they refer to.

    A component ``x`` counts as ``floor(scale * x)``.  The codebooks start from the vectors
    with the ``entries`` smallest ids (or all, if fewer) and are refined ``rounds`` times.

    Columns: id, label, ``codes`` (an entry index per part) and ``error`` (squared distance
    to the entries, in scaled units).  Left out are vectors that are NULL or hold a NULL or
    non-finite component, or one so large that distances would not fit into 64 bits
    (``TOO_LARGE``).  Repeated ids and rows are all kept; a NULL id comes last.  Vectors
    that are shorter than the longest, or whose length is no multiple of ``parts``, count as
    if they went on with zeros.  Without vectors there are no rows and no entries.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    fits = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("vec")).where("vec IS NOT NULL").where(fits)
    usable = usable.withColumn("vec", F.transform("vec", lambda x: F.floor(x)))
    kinds = {c: usable.schema[c].dataType.simpleString() for c in ("id", "label")}
    longest = usable.agg(F.max(F.size("vec"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = usable.orderBy(F.asc_nulls_last("id"), "vec").limit(entries).select("vec").collect()
    codebooks = np.array([r.vec + [0] * (parts * width - len(r.vec)) for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    at_once = BLOCK

    def plant_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                some = batch.slice(start, at_once)
                trees = _packed(plant(_filled(some.column(2), parts * width), parts))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.column(i)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([x], pa.binary()) for x in trees)], ["id", "label", *_KINDS])

    trees = ", ".join(f"{name} binary" for name in _KINDS)
    blocks = stored(usable.mapInArrow(plant_blocks, f"id array<{kinds['id']}>, label array<{kinds['label']}>, {trees}"))

    def gathering(codebooks: np.ndarray):
        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
            for batch in batches:
                for i in range(len(batch)):
                    totals, counts = sums_by_entry(_unpacked(batch.slice(i, 1).to_pylist()[0], parts), codebooks)
                    sums += np.concatenate([totals, counts[..., None]], axis=2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "part_sum"])

        return gather

    for _ in range(rounds if len(first) else 0):
        gathered = blocks.select(*_KINDS).mapInArrow(gathering(codebooks), "place bigint, part_sum bigint")
        sums = np.zeros((*codebooks.shape[:2], width + 1), object)
        for r in gathered.groupBy("place").agg(F.sum(F.col("part_sum").cast("decimal(38)")).alias("s")).collect():
            sums.flat[r.place] = int(r.s)  # a row per component of the codebooks
        used = sums[..., width] > 0
        codebooks = codebooks.copy()
        codebooks[used] = sums[used][:, :width] // sums[used][:, width:]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                ids, labels = row.column(0).flatten(), row.column(1).flatten()
                codes, errors = codes_of(_unpacked(row.select(list(_KINDS)).to_pylist()[0], parts), codebooks, len(ids))
                lists = pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([ids, labels, lists, pa.array(errors)], ["id", "label", "codes", "error"])

    coded = blocks.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, codes array<int>, error bigint")
    return coded.toDF(id_col, label_col, "codes", "error"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
