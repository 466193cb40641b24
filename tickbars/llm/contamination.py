"""Find and remove passages of benchmark items in documents, by a generalised suffix automaton.

The automaton holds every run of words of every item. A document's words stream through it;
at each word it knows the longest run of words ending there that some item contains.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import batch_of, map_batches
from tickbars.llm.spans import Words, alphanumeric, byte_chunks, find_words, lower_ascii

#: Text of items that one automaton holds (about 100 MB in a task); more items take further passes.
BLOCK_BYTES = 1 << 20
FOUND = "n_words long, hit_words array<int>, items array<string>"


class Automaton:
    """Runs of words of some items. State 0 is the empty run.

    ``window`` is how many neighbouring item words count as an occurrence; an item of fewer
    words counts as a whole.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        words = np.concatenate([w for _, w in items]) if items else np.zeros(0, np.uint64)
        self.vocabulary = np.unique(words)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set[int]] = {}
        self.whole: dict[int, list[tuple[int, int]]] = {}
        self.shortest = window
        for i, (_, hashes) in enumerate(items):
            state = 0
            for word in np.searchsorted(self.vocabulary, hashes).tolist():
                state = self._extend(state, word)
                ends.setdefault(state, set()).add(i)
            if 0 < len(hashes) < window:
                self.whole.setdefault(state, []).append((len(hashes), i))
                self.shortest = min(self.shortest, len(hashes))
        self._close(ends)

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the run of state ``last``; returns the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            longer = self.next[last][word]
            self.link[state] = longer if self.length[longer] == self.length[last] + 1 else self._split(last, word, longer)
        return state

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, state: int) -> int:
        """Give the shorter runs of ``state`` a state of their own."""
        short = self._state(self.length[last] + 1, dict(self.next[state]))
        self.link[short], self.link[state] = self.link[state], short
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _close(self, ends: dict[int, set[int]]) -> None:
        """For each state: which items hold its window, and the nearest shorter run that is a whole item."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.windows = list(range(len(self.next)))  # the state of the last ``window`` words
        self.shorter = [-1] * len(self.next)
        for state in order:
            up = self.link[state]
            if self.length[up] >= self.window:
                self.windows[state] = self.windows[up]
            self.shorter[state] = up if up in self.whole else self.shorter[up]
        self.holders: dict[int, set[int]] = {}
        for state, found in ends.items():
            if self.length[state] >= self.window:
                self.holders.setdefault(self.windows[state], set()).update(found)

    def search(self, words: list[int], at: int, hits: list[list[int]], found: set[int]) -> None:
        """Stream vocabulary numbers that start at word ``at``; adds hit word ranges and item numbers."""
        state = length = 0
        for i, word in enumerate(words, at + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            hit = 0
            if length >= self.window:
                hit = length
                found |= self.holders[self.windows[state]]
            if self.whole:
                up = state
                while up > 0:
                    for size, item in self.whole.get(up, ()):
                        if size <= length:
                            hit = max(hit, size)
                            found.add(item)
                    up = self.shorter[up]
            if hit:
                hits.append([i - hit, i])


def merged(ranges: list[list[int]]) -> list[list[int]]:
    """Overlapping or touching ranges made one, in ascending order."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def normalised_words(units: np.ndarray, offsets: np.ndarray) -> Words:
    return find_words(lower_ascii()[units], offsets, alphanumeric())


@functools.lru_cache(1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> Automaton:
    texts = pa.array([text for _, text in items], pa.large_string())
    split = [h for _, _, units, offsets in byte_chunks(texts) for w in [normalised_words(units, offsets)] for h in np.split(w.hashes(), w.first[1:-1])]
    return Automaton(list(zip((name for name, _ in items), split)), window)


def _search(automaton: Automaton, texts: pa.Array, hits: list[list[list[int]]], found: list[set[str]], counts: list[int]) -> None:
    """Add what each text holds of the automaton's items."""
    for row, _, units, offsets in byte_chunks(texts):
        words = normalised_words(units, offsets)
        for i, n in enumerate(np.diff(words.first).tolist()):
            counts[row + i] = n
        if not len(automaton.vocabulary):
            continue
        hashes = words.hashes()
        numbers = np.minimum(np.searchsorted(automaton.vocabulary, hashes), len(automaton.vocabulary) - 1)
        known = (automaton.vocabulary[numbers] == hashes).astype(np.uint8)
        runs = find_words(known, words.first, np.array([False, True]))  # runs of words that items use
        long = np.flatnonzero(runs.ends - runs.starts >= automaton.shortest)
        owners = np.searchsorted(words.first, runs.starts[long], "right") - 1
        for owner, start, end in zip(owners.tolist(), runs.starts[long].tolist(), runs.ends[long].tolist()):
            items: set[int] = set()
            automaton.search(numbers[start:end].tolist(), start - int(words.first[owner]), hits[row + owner], items)
            found[row + owner].update(automaton.names[i] for i in items)


def _blocks(items: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items, a bounded amount of text at a time."""
    block, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").sort("item_id", "text").toLocalIterator():
        block.append((name, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def _beside_text(columns: list[str]) -> Column:
    """The columns but for the text as one, so that a task is sent each text once."""
    return F.struct(F.lit(True).alias("_row"), *[F.col(f"`{c}`") for c in columns if c != "text"])


def _with_text(columns: list[str]) -> list[Column]:
    """The columns again, from ``doc`` and the text beside it."""
    return [F.col("text" if c == "text" else f"doc.`{c}`").alias(c) for c in columns]


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Add to each document which of its words lie in occurrences of item passages.

    Words are lower-cased runs of letters and digits. An occurrence is ``window`` neighbouring
    words of an item, or all of a shorter item's. Adds n_words, hit_words (start and end of each
    hit range of words, flattened) and items (ids of the items found, as text, sorted). All
    columns of ``docs`` stay; equal names lose against the added ones. A null or empty text has
    no words; a null item text matches nothing and an item without id is found but not named.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "hit_words", "items")]
    out = docs.select(_beside_text(kept).alias("doc"), "text", F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    schema = out.schema
    for block in list(_blocks(items)) or [()]:

        def search(batches: Iterator[pa.RecordBatch], block: tuple = block) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(block, window)
            for batch in batches:
                hits = [[x[i : i + 2] for i in range(0, len(x), 2)] for x in batch["hit_words"].to_pylist()]
                found, counts = [set(x) for x in batch["items"].to_pylist()], [0] * batch.num_rows
                _search(automaton, batch["text"], hits, found, counts)
                done = batch_of(FOUND, (counts, [sum(merged(x), []) for x in hits], [sorted(x - {None}) for x in found]))
                yield pa.RecordBatch.from_arrays([batch["doc"], batch["text"], *done.columns], names=["doc", "text", *done.schema.names])

        out = map_batches(out, search, schema)
    return out.select(*_with_text(kept), "n_words", "hit_words", "items")


def n_hit():
    """Number of hit words, from hit_words."""
    return F.aggregate("hit_words", F.struct(F.lit(1).alias("sign"), F.lit(0).cast("long").alias("n")),
                       lambda a, x: F.struct((-a["sign"]).alias("sign"), (a["n"] - a["sign"] * x).alias("n")), lambda a: a["n"])


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut item passages out of the texts; a document that consists of them by more than ``max_coverage`` goes.

    Documents without such passages stay as they are. Returns the columns of ``docs``.
    """
    hit, columns = n_hit(), docs.columns
    found = find_items(docs.select(_beside_text(columns).alias("row"), "text"), items, window)
    kept = found.where(hit <= F.col("n_words") * max_coverage)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for i, hits in enumerate(batch["hit_words"].to_pylist()):
                if hits:
                    data = texts[i].encode()
                    words = normalised_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                    stops = [0, *(int((words.ends if k % 2 else words.starts)[x - k % 2]) for k, x in enumerate(hits)), len(data)]
                    texts[i] = b"".join(data[a:b] for a, b in zip(stops[::2], stops[1::2])).decode()
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string())], names=["doc", "text"])

    rows = kept.select(F.col("row").alias("doc"), "text", "hit_words")
    done = map_batches(rows, cut, rows.drop("hit_words").schema)
    return done.select(*_with_text(columns))
