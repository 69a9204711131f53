"""Packing documents into fixed windows of tokens, in order.

Documents are laid end to end and cut into sequences of at most ``window`` tokens.
Dynamic programming over the document and sentence ends finds the cuts with the
least padding plus penalties for cutting inside a document.  Between two such ends
there may be any number of windows; all but the last are full and cut mid-sentence.
Full windows lead from an end only to places a multiple of the window away, so one
best end for every remainder is enough, and a monotone queue yields the best of them.

A sequence whose length is a power of two needs no padding; every other one is
padded to the window.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.pretokens import Remembered, load_tokenizer, split_pre_tokens

#: Penalties, in tokens of padding, for a cut at a sentence end and within a sentence.
SENTENCE_CUT = 2
INNER_CUT = 6
#: Tokens that are planned at once.  The last, unfinished window moves on to the next block.
BLOCK = 1 << 20
_ID = np.dtype("<u4")

PIECE_SCHEMA = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class _Encoder:
    """Ids as little-endian unsigned 32-bit bytes, and which ids end a sentence."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        self._bytes = Remembered(self._bytes_of)
        library = self._tokenizer.library
        tokens = (library.id_to_token(i) or "" for i in range(library.get_vocab_size()))
        self.ends_sentence = np.array([t.endswith((".", "!", "?", "Ċ")) for t in tokens])

    def _bytes_of(self, pre_token: str) -> bytes:
        ids = self._tokenizer.ids(pre_token)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        parts = []
        for i, segment in enumerate(self._tokenizer.segments(text)):
            if i % 2:
                parts.append(np.array([self._tokenizer.special[segment]], _ID).tobytes())
            else:
                parts.extend(map(self._bytes.__getitem__, split_pre_tokens(segment)))
        return b"".join(parts)


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def plan_cuts(ends: np.ndarray, penalties: np.ndarray, window: int, last: bool) -> list[int]:
    """Positions where sequences end, for tokens 0 to ``ends[-1]``.

    ``ends`` ascend from 0, however far apart.  ``penalties`` says what a cut at each
    costs, at most ``INNER_CUT``.  If ``last`` is false, the cuts may stop up to a
    window short of the final position, where that is cheapest.
    """
    # A value is window * cost - INNER_CUT * position.  Full windows with cuts between them
    # leave it as it is, so there is one for each remainder of positions by the window.
    never = 1 << 62
    values, sources = [never] * window, [0] * window
    values[0] = 0
    # Padding falls by a fixed amount with every token of a sequence.  So of the starts in
    # reach the best is at the front of a queue whose ranks rise: a start behind another
    # with a lower rank stays worse for good.  One that the next end leaves out of reach
    # comes back a window later.  Ranks are values plus ``slope`` times the position.
    slope = window + INNER_CUT
    queue = deque([(0, 0, 0)])  # rank, position, which end
    # Sequences of these lengths need no padding, which the queue doesn't know.
    unpadded = [(1 << n, INNER_CUT << n) for n in range(window.bit_length()) if 1 << n <= window]
    at, prices, came = ends.tolist(), (window * penalties).tolist(), [0] * len(ends)

    def push(rank: int, position: int, end: int) -> None:
        while queue and queue[-1][0] >= rank:
            queue.pop()
        queue.append((rank, position, end))

    for j in range(1, len(at)):
        position = at[j]
        rest = position % window
        while queue[0][1] < position - window:
            rank, start, end = queue.popleft()
            push(rank + slope * window, start + window, end)
        best, source = queue[0][0] + window * window - slope * position, queue[0][2]
        for length, gain in unpadded:
            value = values[rest - length] - gain
            if value < best:
                best, source = value, sources[rest - length]
        came[j] = source
        values[rest], sources[rest] = best + prices[j], j
        push(values[rest] + slope * position, position, j)
    j, stop = len(ends) - 1, at[-1]
    if not last:
        places = np.arange(stop, stop - window, -1)
        stop = int(places[(np.array(values)[places % window] + INNER_CUT * places).argmin()])
        j = sources[stop % window]
    cuts = list(range(stop, at[j], -window))
    while j:
        i = came[j]
        cuts.append(at[j])
        cuts.extend(reversed(range(at[i] + window, at[j], window)))
        j = i
    return cuts[::-1]


class _Packer:
    """Packs one partition's documents as they come, holding one block of tokens."""

    def __init__(self, path: str, window: int, separator: int) -> None:
        self._encoder, self._window = _encoder(path), window
        self._separator = np.array([separator], _ID).tobytes()
        self._docs: list[tuple[object, int, int, bytes]] = []  # id, ids before, ids in all, ids here
        self._held = 0
        self._sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33

    def add(self, doc_id: object, text: str) -> Iterator[tuple]:
        ids = self._encoder.encode(text) + self._separator
        self._docs.append((doc_id, 0, len(ids) // 4, ids))
        self._held += len(ids) // 4
        if self._held >= BLOCK:
            yield from self.close(last=False)

    def _ends(self, ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sentence = np.flatnonzero(self._encoder.ends_sentence[ids]) + 1
        ends = np.union1d(np.append(doc_ends, 0), sentence)
        penalties = np.full(len(ends), SENTENCE_CUT)
        penalties[np.searchsorted(ends, doc_ends)] = 0
        return ends, penalties

    def close(self, last: bool = True) -> Iterator[tuple]:
        """Pieces of the sequences that are now complete."""
        if not self._docs:
            return
        data = b"".join(d[3] for d in self._docs)
        doc_ends = np.cumsum([len(d[3]) // 4 for d in self._docs])
        cuts = plan_cuts(*self._ends(np.frombuffer(data, _ID), doc_ends), self._window, last)
        done, view = cuts[-1] if cuts else 0, memoryview(data)
        doc, doc_start, start = 0, 0, 0
        for cut in cuts:
            opened = start
            while start < cut:
                doc_id, before, tokens, _ = self._docs[doc]
                end = min(cut, int(doc_ends[doc]))
                crc = zlib.crc32(view[4 * start : 4 * end])
                yield doc_id, before + start - doc_start, end - start, crc, tokens, self._sequence, start - opened
                start = end
                if end == doc_ends[doc]:
                    doc, doc_start = doc + 1, end
            self._sequence += 1
        left = self._docs[doc:]
        if left and done > doc_start:
            doc_id, before, tokens, ids = left[0]
            left[0] = (doc_id, before + done - doc_start, tokens, ids[4 * (done - doc_start) :])
        self._docs, self._held = left, len(data) // 4 - done


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    Columns: the document's id; ``start`` and ``length`` of the piece in the
    document's ids; ``ids_crc32`` of its ids; ``doc_tokens``, the document's length
    with the separator that ends it; ``sequence_id`` and ``offset``, its place.

    Every partition is packed on its own, so no text is shuffled.  A NULL text counts
    as empty and still gives its separator.  Repeated rows are packed again each
    time.  Very long texts run over several sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tokenizer_path, window, separator)
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        kind = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])]
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            kind = batch.column(0).type
            pieces: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                pieces.extend(packer.add(doc_id, text.as_py() or ""))
            if pieces:
                yield rows(pieces)
        if pieces := list(packer.close()):
            yield rows(pieces)

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(pack, f"id {kind}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)
