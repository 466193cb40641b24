"""Passages that documents share, word for word or with small changes, by chaining shared seeds.

Seeds are runs of words, chosen so that any two texts with a long enough common run choose one
of the same there. Each document is compared with the first document that has the same seed,
never with all others: a passage in n documents gives n - 1 rows. Matching seeds of two documents
are chained in order, gaps cost, and the chains are aligned word by word.

The first document with a seed may hold only a part of the passage that later ones share. So
runs of the full length around repeated seeds are compared as well, wherever no passage was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import batch_of, map_batches, stored
from tickbars.llm.spans import BASE, byte_chunks, find_words, lower_ascii, mixed, not_blank, shingle_hashes, span_hashes

#: Words of a seed. One of every 2**SPACING neighbouring seeds is chosen: a common run of
#: SEED + 2**SPACING - 1 = 23 words always has one.
SEED, SPACING = 8, 4
#: Cost of each word between two seeds of a chain, against the worth of a seed; words that may differ in a row.
GAP, WORTH, STRAY = 0.1, 5.0, 5
SEEDS, WORDS = "seed long, doc_id long, place int", "doc_id long, words binary"
CHAINS = "doc_id long, other_id long, low int, high int, other_low int, other_high int, places array<int>, other_places array<int>"
RUNS = "run long, doc_id long, place int, open boolean"
PASSAGES = "doc_id long, other_id long, start int, end int, other_start int, other_end int, same_words int"


def chosen(hashes: np.ndarray) -> np.ndarray:
    """Places whose hash is the smallest of some 2**SPACING neighbours."""
    least = hashes
    for i in range(SPACING):
        least = np.minimum(least[: len(least) - (1 << i)], least[1 << i :]) if len(least) > 1 << i else least[:0]
    if not len(least):
        return np.zeros(0, np.int64)
    edge = np.zeros((1 << SPACING) - 1, hashes.dtype)
    most = np.concatenate((edge, least, edge))
    for i in range(SPACING):
        most = np.maximum(most[: len(most) - (1 << i)], most[1 << i :])
    return np.flatnonzero(most == hashes)


def _numbered(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell a seed's first, second, ... time in a text apart, so that monotonous texts match in order."""
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    starts = np.flatnonzero(new)
    times = np.empty(len(order), np.uint64)
    times[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return mixed(hashes + times * np.uint64(BASE))


def _seeds(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, _, units, offsets in byte_chunks(batch["text"]):
                words = find_words(lower_ascii()[units], offsets, not_blank())
                hashes, first = shingle_hashes(words.hashes(), words.first, SEED)
                at = chosen(hashes)
                owner = np.searchsorted(first, at, "right") - 1
                yield batch_of(SEEDS, (_numbered(hashes[at], owner).view(np.int64), doc_ids[row + owner].astype(np.int64), (at - first[owner]).astype(np.int32)))

    return map_batches(docs, find, SEEDS)


def _words(docs: DataFrame) -> DataFrame:
    """A 32-bit hash of every word, to align with."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, units, offsets in byte_chunks(batch["text"]):
                words = find_words(lower_ascii()[units], offsets, not_blank())
                hashes, first = words.hashes().astype("<u4"), words.first
                yield batch_of(WORDS, (batch["doc_id"].slice(row, end - row), [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]))

    return map_batches(docs, find, WORDS)


class PrefixMaximum:
    """Fenwick tree: the best (score, number) among places up to a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def add(self, place: int, entry: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if entry > self.best[place]:
                self.best[place] = entry
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(places: np.ndarray, others: np.ndarray) -> list[list[int]]:
    """Seeds that follow each other in both texts, best chains first; each seed is in one chain at most.

    A chain is worth WORTH for each seed less GAP for each word that lies between two seeds in
    either text. It begins anew where going on from an earlier seed would cost more than it gains.
    """
    order = np.lexsort((-others, places))
    ranks = np.unique(others, return_inverse=True)[1]
    tree = PrefixMaximum(int(ranks.max()) + 1)
    score, before = [0.0] * len(places), [-1] * len(places)
    p, o, r = places.tolist(), others.tolist(), ranks.tolist()
    low = GAP * (p[order[0]] + min(o))
    for i in order.tolist():
        cost = GAP * (p[i] + o[i]) - low
        best, j = tree.up_to(r[i])  # strictly before in the other text
        gain = best - cost - 1 if j >= 0 else 0.0
        score[i], before[i] = (WORTH + gain, j) if gain > 0 else (WORTH, -1)
        tree.add(r[i], (score[i] + cost + 1, i))
    used, found = [False] * len(places), []
    for i in sorted(range(len(places)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _chained(matches: DataFrame) -> DataFrame:
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, other_id, places, others in zip(*(batch[c].to_pylist() for c in ("doc_id", "other_id", "places", "other_places"))):
                a, b = np.array(places), np.array(others)
                for found in chains(a, b):
                    x, y = a[found], b[found]
                    rows.append((doc_id, other_id, x[0], x[-1] + SEED, y[0], y[-1] + SEED, x - x[0], y - y[0]))
            yield batch_of(CHAINS, list(zip(*rows)) or [[]] * 8)

    return map_batches(matches, chain, CHAINS)


def _full_runs(rows: DataFrame, least_words: int) -> DataFrame:
    """Each run of ``least_words`` words with a repeated seed in it; it is open unless a found passage of its document holds it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, words, places, starts, ends in zip(*(batch[c].to_pylist() for c in ("doc_id", "words", "places", "starts", "ends"))):
                units = np.frombuffer(words, "<u4")
                at = np.arange(max(len(units) - least_words + 1, 0))
                seeds = np.sort(places)
                at = at[np.searchsorted(seeds, at + max(least_words - SEED, 0), "right") > np.searchsorted(seeds, at)]
                is_open = np.ones(len(at), bool)
                for start, end in zip(starts or (), ends or ()):
                    is_open[np.searchsorted(at, start) : np.searchsorted(at, end - least_words, "right")] = False
                hashes = span_hashes(units, at, at + least_words).view(np.int64)
                yield batch_of(RUNS, (hashes, np.full(len(at), doc_id, np.int64), at.astype(np.int32), is_open))

    return map_batches(rows, find, RUNS)


def _joined_runs(matches: DataFrame) -> DataFrame:
    """Equal runs that follow each other word by word in both documents, as one chain with a single seed."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, other_id, places, others in zip(*(batch[c].to_pylist() for c in ("doc_id", "other_id", "places", "other_places"))):
                a, b = np.array(places), np.array(others)
                order = np.lexsort((a, a - b))
                a, b = a[order], b[order]
                begins = np.flatnonzero(np.concatenate(([True], (np.diff(a) != 1) | (np.diff(b) != 1))))
                for i, end in zip(begins, np.append(begins[1:], len(a))):
                    n = a[end - 1] - a[i] + SEED
                    rows.append((doc_id, other_id, a[i], a[i] + n, b[i], b[i] + n, [0], [0]))
            yield batch_of(CHAINS, list(zip(*rows)) or [[]] * 8)

    return map_batches(matches, join, CHAINS)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Equal words from the start on."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _extend(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start in a, start in b, words) that agree from the start on.

    After a difference it goes on where up to STRAY words are changed, added or missing and
    then STRAY words agree again.
    """
    i = j = 0
    runs = []
    while True:
        n = _common(a[i:], b[j:])
        runs.append((i, j, n))
        i, j = i + n, j + n
        for x, y in SHIFTS:
            if i + x + STRAY <= len(a) and j + y + STRAY <= len(b) and (a[i + x : i + x + STRAY] == b[j + y : j + y + STRAY]).all():
                i, j = i + x, j + y
                break
        else:
            return runs


#: Words to leave out in either text after a difference, fewest first.
SHIFTS = sorted(((x, y) for x in range(STRAY + 1) for y in range(STRAY + 1) if x + y), key=lambda s: (max(s), sum(s)))


def align(a: np.ndarray, b: np.ndarray, at: tuple[int, int], places: list[int], others: list[int]) -> list[tuple[int, int, int]]:
    """Runs (start in a, start in b, words) that agree around and along a chain that begins at ``at``."""
    x, y = at
    runs = [(x - i - n, y - j - n, n) for i, j, n in reversed(_extend(a[:x][::-1], b[:y][::-1]))]
    for dx, dy in zip(places[1:], others[1:]):
        u, v = a[x : at[0] + dx], b[y : at[1] + dy]
        n = _common(u, v)
        m = _common(u[n:][::-1], v[n:][::-1])
        runs += [(x, y, n), (x + len(u) - m, y + len(v) - m, m)]
        x, y = at[0] + dx, at[1] + dy
    runs += [(x + i, y + j, n) for i, j, n in _extend(a[x:], b[y:])]
    return [r for r in runs if r[2]]


def alike(runs: list[tuple[int, int, int]], likeness: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Stretches (start, end, other start, other end, equal words) in which ``likeness`` of the words agree.

    A run of equal words is always inside one stretch: equal words add to a score, words that
    part two runs take from it, and a stretch ends at its highest score once that is used up.
    """
    cost, k = likeness / (1 - likeness), 0
    while k < len(runs):
        i, j, n = runs[k]
        score, best, end, same = n, n, k, n
        total = n
        for m in range(k + 1, len(runs)):
            before, now = runs[m - 1], runs[m]
            gap = max(now[0] - before[0], now[1] - before[1]) - before[2]
            if score <= cost * gap:
                break
            score, total = score - cost * gap + now[2], total + now[2]
            if score >= best:
                best, end, same = score, m, total
        last = runs[end]
        yield i, last[0] + last[2], j, last[1] + last[2], same
        k = end + 1


def _aligned(rows: DataFrame, margin: int, least_words: int, likeness: float) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "other_id", "low", "other_low", "places", "other_places", "words", "other_words")
        for batch in batches:
            found = []
            for doc_id, other_id, low, other_low, places, others, words, other_words in zip(*(batch[c].to_pylist() for c in names)):
                at = min(low, margin), min(other_low, margin)
                x, y = low - at[0], other_low - at[1]
                runs = align(np.frombuffer(words, "<u4"), np.frombuffer(other_words, "<u4"), at, places, others)
                for start, end, other_start, other_end, same in alike(runs, likeness):
                    if end - start >= least_words:
                        found.append((doc_id, other_id, start + x, end + x, other_start + y, other_end + y, same))
            yield batch_of(PASSAGES, list(zip(*found)) or [[]] * 7)

    return map_batches(rows, check, PASSAGES)


def shared_passages(docs: DataFrame, least_words: int = 50, likeness: float = 0.8, margin: int = 200) -> DataFrame:
    """Passages of ``least_words`` words or more that a document has in common with an earlier one.

    Words are parted by white space, A-Z count as a-z. ``likeness`` is the share of words that must
    agree in an alignment. One row per document, earlier document and passage, as ranges of words;
    the earlier document is the one with the smallest doc_id that has the same seeds or, where that
    one holds too little of the passage, the same ``least_words`` words. So every document that
    repeats a passage word for word is named, and so is one that it repeats. Passages within one
    document do not count. Null texts, null ids and texts shorter than a passage have none; a
    repeated row gives nothing new. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    seeds = stored(_seeds(docs), "seeds")
    heads = stored(seeds.groupBy("seed").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")).where("last > other_id").drop("last"))
    repeated = stored(seeds.join(heads, "seed"))
    first = stored(repeated.where("doc_id = other_id").groupBy("seed").agg(F.min("place").alias("other_place")))
    matches = repeated.where("doc_id > other_id").join(first, "seed").groupBy("doc_id", "other_id").agg(
        F.collect_set(F.struct("place", "other_place")).alias("matches"))
    found = stored(_chained(matches.select("doc_id", "other_id", F.col("matches.place").alias("places"), F.col("matches.other_place").alias("other_places"))))
    named = found.select("doc_id").union(found.select("other_id")).distinct()
    words = stored(_words(docs.join(named, "doc_id", "left_semi")).dropDuplicates(["doc_id"]))

    def cut(low: str, high: str):
        start = F.greatest(F.col(low) - margin, F.lit(0))
        return F.substring("words", start * 4 + 1, (F.col(high) + margin - start) * 4)

    def compared(found: DataFrame) -> DataFrame:
        rows = found.join(words, "doc_id").withColumn("own", cut("low", "high")).drop("words")
        rows = rows.join(words.withColumnRenamed("doc_id", "other_id"), "other_id").withColumn("other_words", cut("other_low", "other_high"))
        return _aligned(rows.drop("words").withColumnRenamed("own", "words"), margin, least_words, likeness).distinct()

    near = stored(compared(found))
    held = near.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    places = repeated.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    runs = stored(_full_runs(words.join(places, "doc_id").join(held, "doc_id", "left"), least_words))
    heads = runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("head"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last"))
    heads = heads.where("last > head.doc_id").select("run", F.col("head.doc_id").alias("other_id"), F.col("head.place").alias("other_place"))
    missed = runs.where("open").join(heads, "run").where("doc_id > other_id").groupBy("doc_id", "other_id").agg(
        F.collect_list("place").alias("places"), F.collect_list("other_place").alias("other_places"))
    return near.union(compared(stored(_joined_runs(missed))))
