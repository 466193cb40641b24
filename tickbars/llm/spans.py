"""Words of a batch of texts as numpy spans and 64-bit hashes, without a Python object per word.

A batch's texts lie in one array of units (UTF-8 bytes or code points). Words are runs of
units that a lookup table marks as word units; a run never crosses from one text into the
next. Equal words have equal hashes in every batch and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Base of the polynomial hash (any odd number has an inverse modulo 2**64).
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Units handled at once: keeps the working arrays of a task at a few tens of MB.
CHUNK = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    held = _powers.get(base)
    if held is None or len(held) <= n:
        size = max(n + 1, CHUNK + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if size <= 4 * CHUNK:
            _powers[base] = held
    return held[: n + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of units[start:end] for each span."""
    n = len(units)
    sums = np.zeros(n + 1, np.uint64)
    terms = units.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power(BASE, n)[:n]
    np.cumsum(terms, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(INVERSE, n)[starts])


@dataclass
class Words:
    """Words of some texts: text i holds words first[i] to first[i + 1]."""

    units: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.units, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(units: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Runs of word units; text i is units[offsets[i]:offsets[i + 1]]."""
    n = len(units)
    mask = np.zeros(n + 1, bool)
    mask[:n] = is_word[units]
    begins = mask.copy()
    begins[1:] &= ~mask[:-1]
    cuts = offsets[:-1]
    begins[cuts] = mask[cuts]
    starts = np.flatnonzero(begins)
    stops = np.zeros(n + 1, bool)
    stops[1:] = mask[:-1] & ~mask[1:]
    cuts = offsets[1:]
    cuts = cuts[cuts > 0]
    stops[cuts] = mask[cuts - 1]
    ends = np.flatnonzero(stops)
    return Words(units, offsets, starts, ends, np.searchsorted(starts, offsets))


def byte_chunks(texts: pa.Array, chunk: int = CHUNK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about ``chunk`` bytes; null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    units = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1)
        yield row, end, units[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def code_points(text_bytes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts as code points with offsets in code points."""
    points = np.frombuffer(text_bytes.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    leads = np.zeros(len(text_bytes) + 1, np.int64)
    np.cumsum((text_bytes & 0xC0) != 0x80, out=leads[1:])
    return points, leads[offsets]


def lower_ascii() -> np.ndarray:
    """Table that lower-cases A-Z and leaves other bytes."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def not_blank() -> np.ndarray:
    """Byte table of words parted by white space (0x20 and 0x09-0x0D)."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def alphanumeric() -> np.ndarray:
    """Byte table of words of digits, lower-case letters and anything beyond ASCII."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


def shingle_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within each text, and where each text's runs begin.

    A text of fewer words, but not none, gives one run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    owner = np.repeat(np.arange(len(counts)), runs)
    at = first[:-1][owner] + np.arange(begin[-1]) - begin[:-1][owner]
    left = np.minimum(first[1:][owner] - at, n)
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    out = left.astype(np.uint64)
    short = left < n
    for i in range(n):
        out *= np.uint64(BASE)
        part = padded[at + i]
        if short.any():
            part[short & (left <= i)] = 0
        out += part
    return mixed(out), begin
