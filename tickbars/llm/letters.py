"""Words of letters in many texts, their character n-grams, and per-word results kept across batches."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tickbars.llm.spans import BASE, Words, byte_chunks, code_points, find_words, mixed


@functools.cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case form of each code point, and whether it is a letter."""
    lower = np.fromiter((ord(x) if len(x := chr(i).lower()) == 1 else i for i in range(0x110000)), np.uint32, 0x110000)
    return lower, np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, lower-case words of letters) for runs of texts; null is an empty text."""
    lower, letter = _alphabet()
    for row, end, units, offsets in byte_chunks(texts):
        points, at = code_points(units, offsets)
        points = lower[points]
        yield row, end, find_words(points, np.minimum(at, len(points)), letter)


def spelled(words: Words, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(units, place in the word, word number) of the picked words, each between two boundary marks (0)."""
    starts, sizes = words.starts[picks], words.ends[picks] - words.starts[picks] + 2
    number = np.repeat(np.arange(len(picks)), sizes)
    place = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inner = (place > 0) & (place < sizes[number] - 1)
    units = np.zeros(len(number), np.uint64)
    units[inner] = words.units[(starts[number] + place - 1)[inner]]
    return units, place, number


def gram_hashes(units: np.ndarray, longest: int) -> list[np.ndarray]:
    """For n = 1 to ``longest``: a number for the n units that end at each place (mix before use as a bucket)."""
    one = units + np.uint64(1)
    found = [one]
    for _ in range(longest - 1):
        before = np.concatenate((np.zeros(1, np.uint64), found[-1][:-1]))
        found.append(before * np.uint64(BASE) + one)
    return [mixed(x) for x in found]


class WordResults:
    """Rows of numbers per distinct word, computed once and kept for the next batches."""

    def __init__(self, compute: Callable[[Words, np.ndarray], np.ndarray], held: int = 1_000_000):
        self.compute, self.held = compute, held
        self.keys, self.rows = np.zeros(0, np.uint64), None

    def __call__(self, words: Words) -> np.ndarray:
        """The row of every word."""
        keys, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = self.compute(words, first[~known])
        rows = np.empty((len(keys), new.shape[1]), new.dtype)
        rows[~known] = new
        if known.any():
            rows[known] = self.rows[at[known]]
        if self.rows is None or len(self.keys) > self.held:
            self.keys, self.rows = keys, rows
        else:
            self.keys, self.rows = np.insert(self.keys, at[~known], keys[~known]), np.insert(self.rows, at[~known], new, axis=0)
        return rows[number]
