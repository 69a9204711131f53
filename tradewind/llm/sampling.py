"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 64
_LOWEST = -(1 << 63)


def sample_per_class(labelled: DataFrame, class_col: str, key_col: str, most: int) -> DataFrame:
    """About ``most`` rows in all, evenly from each class as far as it has them.

    Chosen by a hash of ``key_col``, so the same rows come every time.  Classes must be
    few: their counts go through the driver.
    """
    counts = labelled.groupBy(class_col).count().collect()
    # A lot is a whole hash, so that even the largest class has a share above 0.
    shares = [(r[class_col], max(1, int(_HASHES * min(1.0, most / len(counts) / r["count"])))) for r in counts]
    if not shares:
        return labelled
    chosen = F.lit(False)
    lot = F.xxhash64(key_col).bitwiseXOR(F.lit(_LOWEST))
    for value, share in shares:
        chosen = chosen | (F.col(class_col).eqNullSafe(F.lit(value)) & (lot <= _LOWEST + share - 1))
    return labelled.where(chosen)
