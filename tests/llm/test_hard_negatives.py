"""Hard negatives against brute force over all rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tickbars.llm import hard_negatives
from tickbars.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, positives string"


def expected(rows, anchor, k=5):
    usable = {(i, n, tuple(math.floor(256 * x) for x in v)) for i, n, v, _ in rows
              if None not in (i, n, v) and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: max(-(2**63 - 1), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))
    found = set()
    for i, label, v in usable:
        if not anchor(i):
            continue
        ranked = sorted((-score(v, w), j, n) for j, n, w in usable if j != i)
        for p, positive, _ in [r for r in ranked if r[2] == label][:k]:
            negatives = [(s, j) for s, j, n in ranked if n != label and -80 * p <= -100 * s <= -100 * p][:k]
            found |= {(i, positive, rank + 1, j, -p, -s) for rank, (s, j) in enumerate(negatives)}
    return found


def invented(n, seed, dims=6):
    """Rows around a few directions, so that many are close."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    return [(i, draw.randrange(3), [x + draw.gauss(0, 0.3) for x in draw.choice(centres)], "x") for i in range(n)]


def as_stored(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df, [tuple(r) for r in df.collect()]


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 12)
    df, rows = as_stored(spark, invented(600, 1))
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    same = [0.5, 0.25, 1.0, -1.0, 0.0, 2.0]
    odd = [(1000, 1, None, ""), (1001, None, same, ""), (None, 1, same, ""), (1002, 1, [1.0, None], ""), (1003, 1, [float("nan")], ""),
           (1004, 2, [float("inf"), 1.0], ""), (1005, 1, [], ""), (1006, 1, [1.0, 2.0], ""), (1007, 2, [0.0] * 6, ""), (1008, 1, [3e30] * 6, ""), (1009, 2, [3e30] * 6, "")]
    copies = [(2000 + i, i % 2, same, "") for i in range(60)]
    rows = invented(80, 2) + odd + copies
    df, stored = as_stored(spark, rows + rows[:9] + copies[:5])
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(stored, lambda i: i % 5 == 0)


def test_no_anchors(spark):
    df, _ = as_stored(spark, invented(10, 3))
    assert mine_hard_negatives(df, F.lit(False)).count() == 0
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
