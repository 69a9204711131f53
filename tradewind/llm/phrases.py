"""Phrases whose words stand together more often than by chance.

The texts become a relation of occurrences: per document, the places of its words in
order.  Phrases grow by one word at a time: each stored relation keeps only occurrences
of frequent phrases, is merge-joined with itself at the next place of the same piece of
text, and is counted by phrase.  Documents never leave their task; only counts are
shuffled, and phrases that are rare for certain are ruled out by short hashes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.storage import release, stored

#: What ends a piece of text (phrases don't cross it), and what separates words.
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
UNDETERMINED = "und"

#: Size of the table of bits that stands for the frequent phrases, whatever their number.
#: Two phrases may share a bit, which lets some rare ones through to the exact count.
BITS = 1 << 26

#: Bits of a phrase's hash by which it is counted roughly, how many of them a task
#: gathers before it passes their counts on, and about how many land in one group.
HASH_BITS = 40
HASHES_AT_ONCE = 1 << 20
HASHES_IN_GROUP = 1 << 22

#: Documents that are handed to Python at once, and bytes of text that it then gathers.
#: Spark's usual 10,000 documents would take much memory on both sides.
DOCUMENTS_AT_ONCE = 256
AT_ONCE = 1 << 20

#: The phrases stand one a line, in the order of their places.
_RELATION = "lang string, places array<int>, phrases string"
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)], _KIND[list(PIECE_ENDS)] = 1, 2


def words_of(text: bytes) -> tuple[np.ndarray, bytes]:
    """The places of a text's words, and the words one a line, A-Z in lower case.

    Places count on by one within a piece and leave a gap between two pieces.
    """
    text = text.lower()  # of bytes, this changes A-Z only
    kind = _KIND[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero((kind == 0) & np.concatenate([[True], kind[:-1] > 0])[: len(kind)])
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    places = np.arange(len(starts), dtype=np.int32)
    places[1:] += np.cumsum(np.diff(piece) > 0, dtype=np.int32)
    return places, b"\n".join(text.translate(_ONE_BLANK).split())


#: Makes a blank of every byte that separates words or pieces, and of no other.
_ONE_BLANK = bytes(32 if kind else byte for byte, kind in enumerate(_KIND))


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hand ``DOCUMENTS_AT_ONCE`` rows to Python at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, DOCUMENTS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def _gathered(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``AT_ONCE`` bytes of the column ``text``."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += batch[text].nbytes
        if size >= AT_ONCE:
            yield from pa.Table.from_batches(some).combine_chunks().to_batches()
            some, size = [], 0
    if some:
        yield from pa.Table.from_batches(some).combine_chunks().to_batches()


def word_occurrences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per document with any word: ``lang``, ``places`` and the word at each (``phrases``)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, "text"):
            places, words = zip(*(words_of(text.as_buffer().to_pybytes()) for text in batch["text"]), strict=True)
            filled = np.flatnonzero([*map(len, places)])
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, places)], dtype=np.int32), np.concatenate(places))
            rows = pa.RecordBatch.from_arrays([batch["lang"], lists, pa.array(words).cast(pa.string())], ["lang", "places", "phrases"])
            yield rows.take(pa.array(filled))

    lang, text = F.coalesce(lang_col, F.lit(UNDETERMINED)), F.coalesce(text_col, F.lit(""))
    return docs.select(lang.alias("lang"), text.cast("binary").alias("text")).mapInArrow(split, _RELATION)


def count_phrases(occurrences: DataFrame, among: np.ndarray) -> DataFrame:
    """How often each phrase whose bit is set in ``among`` occurs per language: ``lang``, ``phrase``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, "phrases"):
            lines = pc.split_pattern(batch["phrases"], "\n")
            phrases, row = lines.flatten(), pc.list_parent_indices(lines)
            kept = pa.array(np.flatnonzero(_has_bit(among, _hashes(phrases))))
            each = pa.table({"lang": batch["lang"].take(row.take(kept)), "phrase": phrases.take(kept)})
            yield from each.group_by(["lang", "phrase"]).aggregate([([], "count_all")]).to_batches()

    counts = occurrences.select("lang", "phrases").mapInArrow(count, "lang string, phrase string, count_all bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("count_all").alias("n"))


def _hashes(phrases: pa.Array) -> np.ndarray:
    return pd.util.hash_array(phrases.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(64 - HASH_BITS)


def _has_bit(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(8 * len(table))
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits in which every hash of ``hashes`` (column ``hash``) has its bit set."""
    bits = hashes.select((F.col("hash") % BITS).alias("bit"))
    lots = bits.groupBy(F.expr("bitmap_bucket_number(bit + 1)").alias("lot")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit + 1))").alias("bits")
    )
    table = np.zeros(BITS // 8, np.uint8)
    for row in lots.collect():  # as large as the table at most
        table[(row.lot - 1) * len(row.bits) :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def phrase_bits(frequent: DataFrame) -> np.ndarray:
    """A table of bits in which every phrase of ``frequent`` has its bit set."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(batch.column(0)).astype(np.int64))], ["hash"])

    return bit_table(frequent.select("phrase").mapInArrow(place, "hash bigint"))


def _planes(numbers: np.ndarray, size: int) -> bytes:
    """Whole numbers of ``size`` bytes, all their first bytes first: zeros side by side compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _from_planes(data: bytes, size: int) -> np.ndarray:
    numbers = np.zeros((len(data) // size, 8), np.uint8)
    numbers[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return numbers.view("<u8").ravel()


def maybe_frequent(occurrences: DataFrame, min_count: int) -> np.ndarray:
    """A table of bits in which every phrase with ``min_count`` occurrences has its bit set.

    Most phrases are rare, and their texts would make up nearly all of a shuffle.  So short
    hashes are counted first, as the distances between neighbours in sorted order.  Phrases
    that share a hash or a bit let some rare ones through, never a frequent one out.
    """
    total = occurrences.agg(F.sum(F.size("places"))).first()[0] or 0
    groups = 1 + total // HASHES_IN_GROUP
    width = np.uint64(-(-(1 << HASH_BITS) // groups))

    def parts(gathered: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *gathered]), return_counts=True)
        ends = np.flatnonzero(np.diff(hashes // width)) + 1
        some = [(h, c) for h, c in zip(np.split(hashes, ends), np.split(counts, ends), strict=True) if len(h)]
        group = pa.array([int(h[0] // width) for h, _ in some], pa.int64())
        steps = pa.array([_planes(np.diff(h, prepend=np.uint64(0)), 5) for h, _ in some], pa.binary())
        times = pa.array([_planes(np.minimum(c, min_count), 4) for _, c in some], pa.binary())
        return pa.RecordBatch.from_arrays([group, steps, times], ["part", "steps", "times"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = []
        for batch in _gathered(batches, "phrases"):
            some.append(_hashes(pc.split_pattern(batch["phrases"], "\n").flatten()))
            if sum(map(len, some)) >= HASHES_AT_ONCE:
                yield parts(some)
                some = []
        yield parts(some)

    def add_up(part: pa.Table) -> pa.Table:
        hashes = np.concatenate([_from_planes(steps.as_py(), 5).cumsum(dtype=np.uint64) for steps in part["steps"]])
        counts = np.concatenate([_from_planes(times.as_py(), 4).astype(np.int64) for times in part["times"]])
        hashes, place = np.unique(hashes, return_inverse=True)
        often = np.bincount(place, counts) >= min_count
        return pa.table({"hash": hashes[often].astype(np.int64)})

    rough = occurrences.select("phrases").mapInArrow(gather, "part bigint, steps binary, times binary")
    return bit_table(rough.groupBy("part").applyInArrow(add_up, "hash bigint"))


def longer_occurrences(occurrences: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Occurrences of phrases one word longer, both of whose shorter parts are frequent.

    Keeps the occurrences whose phrase has its bit set in ``frequent`` and joins each with
    the one at the next place.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, "phrases"):
            row = np.repeat(np.arange(len(batch)), batch["places"].value_lengths().to_numpy())
            place = batch["places"].flatten().to_numpy()
            known = pc.split_pattern(batch["phrases"], "\n").flatten().dictionary_encode()
            phrases, phrase = known.dictionary, known.indices.to_numpy()
            kept = np.flatnonzero(_has_bit(frequent, _hashes(phrases))[phrase])
            row, place, phrase = row[kept], place[kept], phrase[kept]
            first = np.flatnonzero((np.diff(place) == 1) & (np.diff(row) == 0))
            words = pc.split_pattern(phrases, " ", max_splits=1, reverse=True)
            last_words = words.flatten().take(pa.array(words.offsets.to_numpy()[1:] - 1))
            longer = pc.binary_join_element_wise(phrases.take(pa.array(phrase[first])), last_words.take(pa.array(phrase[first + 1])), " ")
            filled, sizes = np.unique(row[first], return_counts=True)
            ends = np.cumsum([0, *sizes], dtype=np.int32)
            lines = pc.binary_join(pa.ListArray.from_arrays(ends, longer), "\n")
            lists = pa.ListArray.from_arrays(ends, place[first])
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(filled)), lists, lines], ["lang", "places", "phrases"])

    return occurrences.mapInArrow(extend, _RELATION)


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words with at least ``min_count`` occurrences in
    their language (``lang``, ``phrase``, ``words``, ``n``), and the number of words per
    language (``lang``, ``n``)."""
    levels = []
    with _small_batches(docs.sparkSession):
        occurrences = stored(word_occurrences(docs, text_col, lang_col), "zstd")
        totals = stored(occurrences.groupBy("lang").agg(F.sum(F.size("places")).alias("n")))
        while True:
            counts = count_phrases(occurrences, maybe_frequent(occurrences, min_count))
            levels.append(stored(counts.where(F.col("n") >= min_count)))
            if len(levels) == max_words:
                break
            shorter = occurrences
            occurrences = stored(longer_occurrences(shorter, phrase_bits(levels[-1])), "zstd")
            release(shorter)
        release(occurrences)
    found = levels[0].withColumn("words", F.lit(1))
    for words, level in enumerate(levels[1:], 2):
        found = found.unionByName(level.withColumn("words", F.lit(words)))
    return found, totals


def _part(first: str, count: str):
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {count}), ' ')")


def collocations(
    docs: DataFrame,
    top: int,
    max_words: int = 4,
    min_count: int = 30,
    contained_percent: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` best phrases of each language, by how firmly their words hold together.

    A phrase of 2 to ``max_words`` words that occurs ``a`` times is cut in two at each
    word in turn; with ``l`` and ``r`` occurrences of its parts, the cut scores
    ``floor(2000000 * a / (l + r))``.  The lowest-scoring cut counts, the earliest among
    equals.  Phrases that mostly occur inside a longer one (``contained_percent`` of the
    time or more) are left out.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in
    the language) and ``score``.  A NULL language counts as ``und``, a NULL text as empty.
    Every row counts, also repeated ones.  Other columns are not read.
    """
    found, totals = frequent_phrases(docs, max_words, min_count, text_col, lang_col)
    phrases = found.where("words > 1")
    parts = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))

    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", _part("1", "cut")).withColumn("right", _part("cut + 1", "words - cut"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("part_n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(n AS decimal(20)) div (cast(l AS decimal(20)) + r)"))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("n").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    )

    inner = phrases.where("words > 2").select("lang", "n", "phrase", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
    inner = inner.select("lang", "n", "phrase", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("start"))
    around = inner.groupBy("lang", _part("start", "size").alias("phrase")).agg(F.max("n").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * cast(longer AS decimal(20)) < {contained_percent} * cast(a AS decimal(20))"
    )

    # The best of each share first, so that no task sorts all phrases of a language.
    order = [F.desc("weakest.score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = Window.partitionBy("lang").orderBy(*order)
    ahead = free.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )
