"""Pack token sequences into training sequences of a fixed size, checked against lower bounds.

Each partition packs its pieces by best-fit decreasing. Dual-feasible functions bound from
below how many sequences its pieces need; a partition that meets its bound is certified and
left alone. The others release the pieces of their sequences with gaps, which are dealt anew
among fewer partitions and packed again, as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import batch_of, map_batches, stored
from tickbars.llm.tokens import encoder

#: Pieces that one task packs at once, and how often pieces may be dealt anew.
PARTITION_PIECES, ROUNDS = 200_000, 4
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, gap long, certified boolean"


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Fewest bins that counts[s] items of each size s (0 to capacity) can need.

    Takes the best of two families of dual-feasible functions: one drops items below a
    threshold and rounds items above capacity minus the threshold up to a whole bin, the
    other rounds sizes to multiples of 1 / (k + 1) of a bin.
    """
    sizes = np.arange(capacity + 1)
    volume = counts * sizes
    many, much = np.concatenate(([0], np.cumsum(counts))), np.concatenate(([0], np.cumsum(volume)))
    t = np.arange(capacity // 2 + 1)
    best = int(max(-(-(much[capacity + 1 - t] - much[t] + (many[-1] - many[capacity + 1 - t]) * capacity) // capacity)))
    for k in range(1, 101):
        scaled = sizes * (k + 1)
        # A size that is an exact multiple keeps its value, others are rounded down to k-ths.
        value = np.where(scaled % capacity == 0, sizes * k * (k + 1), scaled // capacity * capacity * (k + 1))
        best = max(best, int(-(-int((counts * value).sum()) // (capacity * k * (k + 1)))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset in it) of each length and the gap of each bin, longest first into the fullest bin that fits."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps, made = 0, 0  # bit g of open_gaps: some bin has a gap of g
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = open_gaps >> length
        if fits:
            gap = length + (fits & -fits).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if left := gap - length:
            by_gap[left].append(chosen)
            open_gaps |= 1 << left
    gaps = np.zeros(made, np.int64)
    for gap, members in enumerate(by_gap):
        gaps[members] = gap
    return bins, offsets, gaps


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_words: bool = True) -> DataFrame:
    """Each document's ids, closed by ``end_id``, as pieces: only documents beyond ``capacity`` are cut.

    A null text is empty: its piece holds the end id alone. Other columns are ignored. Each Python
    worker keeps the ids of words for its later tasks, which saves time and holds about 200 MB;
    without ``keep_words`` they are freed with each task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        try:
            for batch in batches:
                rows: list[tuple] = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = np.frombuffer(tokens.encode(text.as_py()), tokens.dtype).astype("<u4")
                    ids = np.append(ids, np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                yield batch_of(PIECES, list(zip(*rows)) or [[]] * 5)
        finally:
            if not keep_words:
                tokens.forget()

    return map_batches(docs.select("doc_id", "text"), cut, PIECES)


def _pack_round(pieces: DataFrame, capacity: int, parts: int, number: int) -> DataFrame:
    """Deal pieces to partitions by a hash that changes with each round; pack each partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        lengths = table["length"].to_numpy()
        bins, offsets, gaps = best_fit(lengths, capacity)
        certified = len(gaps) == lower_bound(np.bincount(lengths, minlength=capacity + 1), capacity)
        first = (number << 56) + (TaskContext.get().partitionId() << 32)
        table = table.append_column("sequence_id", pa.array(bins + first))
        table = table.append_column("offset", pa.array(offsets)).append_column("gap", pa.array(gaps[bins]))
        yield from table.append_column("certified", pa.array(np.full(len(bins), certified))).to_batches(100_000)

    names = [x.split()[0] for x in PIECES.split(", ")]
    dealt = pieces.select(*names).repartition(parts, F.xxhash64("doc_id", "piece", F.lit(number)))
    return stored(map_batches(dealt, pack, PACKED))


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """Place every piece (1 to ``capacity`` long) in a sequence: adds sequence_id and the gapless offset there.

    Repeated rows are packed as pieces of their own; no rows give no rows.
    """
    pieces = stored(pieces)
    parts = lambda n: max(1, -(-n // partition_pieces))
    bins = lambda df: df.filter("offset = 0").count()
    packed = _pack_round(pieces, capacity, parts(pieces.count()), 0)
    done = []
    for number in range(1, rounds + 1):
        loose = packed.filter("gap > 0 AND NOT certified")
        n = loose.count()
        if not n:
            break
        again = _pack_round(loose, capacity, parts(n), number)
        if bins(again) >= bins(loose):
            break
        done.append(packed.filter("gap = 0 OR certified"))
        packed = again
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("gap", "certified")
