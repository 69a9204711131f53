"""Keeping or leaving out whole rows by their text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_texts(docs: DataFrame, wanted: Callable[[str | None], bool], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is ``wanted``, unchanged and with all columns.

    Each row is judged by its own text where it lies: nothing is shuffled, and ids play no
    part.  A NULL text is passed on as None.
    """
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([wanted(text.as_py()) for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
