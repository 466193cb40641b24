"""Skew-safe row selection: keep one row per key, and multisets of rows.

A key, or a group of identical rows, may hold a large share of all rows. These
helpers therefore aggregate with map-side partial aggregation, so a hot key is
collapsed inside each task before anything is shuffled, and never sort a whole
group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one distinct value expanded by one task; larger groups of copies are
# split into chunks of this many rows and spread over tasks first.
EXPAND_CHUNK = 100_000


def keep_first(df: DataFrame, keys: Sequence[str], prefer: Sequence[tuple[str, bool]]) -> DataFrame:
    """One row per ``keys``: the lowest in the order ``prefer`` of (column, nulls_last).

    Columns not named in ``prefer`` follow, so the order covers the whole row.
    Nulls in a key match each other. Output columns keep the input order.
    """
    keys = list(keys)
    named = [c for c, _ in prefer]
    others = [c for c in df.columns if c not in keys and c not in named]
    fields = []
    for i, (c, nulls_last) in enumerate(prefer):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    fields += [F.col(c).alias(f"_o{j}") for j, c in enumerate(others)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    source = {c: F.col(f"_best._v{i}") for i, (c, _) in enumerate(prefer)}
    source.update({c: F.col(f"_best._o{j}") for j, c in enumerate(others)})
    return best.select(*[F.col(c) if c in keys else source[c].alias(c) for c in df.columns])


def count_copies(df: DataFrame, name: str = "_copies") -> DataFrame:
    """Distinct rows of ``df`` with the number of times each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, copies: str = "_copies", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Inverse of ``count_copies``: each row repeated ``copies`` times, column dropped.

    Each row is first cut into chunks of at most ``chunk`` copies, and the
    chunks are spread over tasks by a hash of the row and chunk number, so a
    huge group expands in many tasks. The shuffle carries the collapsed rows
    (one per chunk), and ``df`` is read once.
    """
    cols = [c for c in df.columns if c != copies]
    n = F.col(copies)
    last_chunk = F.floor((n - 1) / chunk).cast("int")
    chunks = df.filter(n > 0).select(*cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), last_chunk)).alias("_c"))
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_c") * chunk).cast("int")
    return (
        chunks.repartition(F.xxhash64(*cols, "_c"))
        .select(*cols, F.explode(F.sequence(F.lit(1), size)).alias("_i"))
        .select(*cols)
    )
