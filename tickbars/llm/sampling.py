"""Bounded samples to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 40


def draw(docs: DataFrame, by: str, sizes: dict | int) -> DataFrame:
    """About ``sizes`` rows for each value of ``by``, drawn by a hash of doc_id.

    ``sizes`` is a number of rows, or one for each value; of fewer rows all are drawn. ``by``
    must have few values; rows without one are left out. The same rows are drawn each time.
    """
    counts = dict(docs.where(F.col(by).isNotNull()).groupBy(by).count().collect())
    place, chosen = F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)), F.lit(False)
    for value, count in counts.items():
        wanted = sizes.get(value, 0) if isinstance(sizes, dict) else sizes
        chosen = chosen | ((F.col(by) == value) & (place < int(min(1, wanted / count) * STEPS)))
    return docs.where(chosen)
