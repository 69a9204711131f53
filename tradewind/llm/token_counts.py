"""Token counts per document, without making token ids.

Each distinct pre-token's pieces are counted once per worker.  A document is
reduced to its pre-token frequencies, joined to those counts in memory and summed.
Nothing is shuffled: a distributed join would move most of the corpus, because
nearly every document has hundreds of distinct pre-tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.pretokens import Remembered, load_tokenizer, split_pre_tokens


@lru_cache(maxsize=2)
def _piece_counts(tokenizer_path: str) -> Remembered:
    tokenizer = load_tokenizer(tokenizer_path)
    return Remembered(lambda pre_token: len(tokenizer.ids(pre_token)))


def count_tokens_of(text: str, tokenizer_path: str) -> int:
    """Tokens of one text; a special token's string counts as one token."""
    pieces = _piece_counts(tokenizer_path)
    segments = load_tokenizer(tokenizer_path).segments(text)
    total = len(segments) // 2
    for segment in segments[::2]:
        frequencies = Counter(split_pre_tokens(segment))
        total += sum(pieces[p] * n for p, n in frequencies.items())
    return total


def token_counts(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``n_tokens``, ``over_limit``.

    A NULL text counts as empty: 0 bytes, 0 tokens.  Repeated rows and NULL ids are
    kept as they are.  Other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_tokens_of(t.as_py(), tokenizer_path) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    ).mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")
    )
