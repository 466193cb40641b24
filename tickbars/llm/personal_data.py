"""Personal data in texts: patterns, and a character tagger that finds what patterns miss.

All kinds found here contain a digit or an @, so the tagger reads the surroundings of those, in
overlapping windows; of each window only the middle counts, so every place is judged with
context on both sides. What it adds must still pass the check of its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.llm.batches import batch_of, map_batches
from tickbars.llm.sampling import draw
from tickbars.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP, CARD, PHONE = r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"
#: Characters of a window, and how far around a digit or @ the tagger looks.
WINDOW, AROUND = 64, 24
#: Symbols of the tagger: hidden, letter, capital, digit, white space, any other character, then each of these.
MARKS = "@.+-()_/:,;'\"=#*!?%&<>[]"
#: Bound of the documents learned from.
SAMPLE_DOCS, SAMPLE_WINDOWS = 500, 2500
FOUND = "starts array<int>, ends array<int>, kinds array<int>, base array<int>"
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str, checked: bool = True) -> list[Span]:
    """(start, kind, end) by pattern, leftmost and without overlaps within a kind, sorted.

    Matches that fail the check of their kind are dropped; for teaching, card numbers stay
    whatever their check digit, which no tagger can see.
    """
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = re.compile(DOMAIN).match(text, at) if start < at else None
        if m:
            found.append((start, 0, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    if re.search("[0-9]", text):
        for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            for m in re.finditer(pattern, text):
                like_card = not checked and kind == 2 and 12 <= len(m.group()) <= 23
                if valid(KINDS[kind], m.group()) or like_card:
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def symbol_table() -> np.ndarray:
    table = np.full(0x250, 5)
    for i in range(len(table)):
        c = chr(i)
        table[i] = 3 if c in "0123456789" else 4 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 6 + MARKS.index(c) if c in MARKS else 5
    return table


def windows(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, first character) of overlapping windows over everything near a digit or @."""
    near = [m.start() for m in re.finditer("[0-9@]", text)]
    if not near:
        return np.zeros((0, WINDOW), np.int64), np.zeros(0, np.int64)
    half = WINDOW // 2
    places = np.array(near)
    cells = np.unique(np.concatenate([(places + d) // half for d in (-AROUND, 0, AROUND)]))  # each cell is the middle of a window
    cells = cells[(cells >= 0) & (cells * half < len(text))]
    begin = cells * half - half // 2
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.concatenate((np.full(half, 32), points, np.full(WINDOW, 32)))
    shown = padded[begin[:, None] + half + np.arange(WINDOW)]
    return np.where(shown < len(table), table[np.minimum(shown, len(table) - 1)], 1), begin


def tags_of(spans: list[Span], begin: np.ndarray) -> np.ndarray:
    """Tag of each place of each window: 0 outside, 2k + 1 at the start of kind k, 2k + 2 inside."""
    tags = np.zeros((len(begin), WINDOW), np.int64)
    for start, kind, end in reversed(spans):
        for row in np.flatnonzero((begin < end) & (begin + WINDOW > start)):
            tags[row, max(start - begin[row], 0) : end - begin[row]] = 2 * kind + 2
            if start >= begin[row]:
                tags[row, start - begin[row]] = 2 * kind + 1
    return tags


def learn_tagger(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, steps: int = 100) -> Tagger:
    """Train on the pattern spans of a bounded sample of whole texts with digits or @, drawn by a hash of doc_id."""
    known = docs.where("text RLIKE '[0-9@]' AND length(text) <= 20000").select("doc_id", "text", F.lit(1).alias("all"))
    rows = sorted(draw(known, "all", sample_docs).select("text").collect())
    table, symbols, tags = symbol_table(), [], []
    for (text,) in rows:
        shown, begin = windows(text, table)
        symbols.append(shown[:40])
        tags.append(tags_of(pattern_spans(text, checked=False), begin)[:40])
    tagger = Tagger(6 + len(MARKS), 1 + 2 * len(KINDS))
    if rows:
        tagger.train(np.concatenate(symbols)[:SAMPLE_WINDOWS], np.concatenate(tags)[:SAMPLE_WINDOWS], steps)
    return tagger


def _plausible(kind: str, text: str) -> bool:
    """Whether something the tagger found can be of its kind at all."""
    if len(text) < 7 or kind == "email" and "@" not in text or kind == "ip" and not re.fullmatch(IP, text):
        return False
    return valid(kind, text)


def tagged_spans(texts: list[str], tagger: Tagger, table: np.ndarray) -> list[list[Span]]:
    """Spans that the tagger finds in each text, from the middles of its windows put side by side."""
    parts = [windows(text, table) for text in texts]
    decoded = tagger.decode(np.concatenate([p[0] for p in parts])) if parts else []
    quarter, at, out = WINDOW // 4, 0, []
    for text, (_, begin) in zip(texts, parts):
        spans: list[list[int]] = []
        for row, first in zip(decoded[at : at + len(begin)], begin.tolist()):
            for i in np.flatnonzero(row[quarter:-quarter]).tolist():
                place, tag = first + quarter + i, int(row[quarter + i])
                kind = (tag - 1) // 2
                if spans and spans[-1][1:] == [kind, place] and tag % 2 == 0:
                    spans[-1][2] = place + 1
                elif place < len(text):
                    spans.append([place, kind, place + 1])
        at += len(begin)
        out.append([(a, k, b) for a, k, b in spans if _plausible(KINDS[k], text[a:b])])
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add starts, ends, kinds (numbers of KINDS) and base (1: by pattern) of all spans, sorted by start and kind.

    Places count code points, ends are exclusive. Spans of the tagger that overlap a pattern's
    are left out. Null and empty texts have none. All columns of ``docs`` stay; equal names lose
    against the added ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    added = [x.split()[0] for x in FOUND.split(", ")]
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("doc"), F.col("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = symbol_table()
        for batch in batches:
            texts = [x or "" for x in batch["text"].to_pylist()]
            rows = [[(a, k, b, 1) for a, k, b in pattern_spans(t)] for t in texts]
            digits = [i for i, t in enumerate(texts) if re.search("[0-9@]", t)]
            for first in range(0, len(digits), 200):
                part = digits[first : first + 200]
                for i, spans in zip(part, tagged_spans([texts[i] for i in part], shared.value, table)):
                    more = [(a, k, b, 0) for a, k, b in spans if all(b <= x or y <= a for x, _, y, _ in rows[i])]
                    rows[i] = sorted(rows[i] + more)
            done = batch_of(FOUND, [[[s[j] for s in spans] for spans in rows] for j in (0, 2, 1, 3)])
            yield pa.RecordBatch.from_arrays([batch["doc"], *done.columns], names=["doc", *added])

    schema = StructType([packed.schema["doc"], *StructType.fromDDL(FOUND)])
    return map_batches(packed, find, schema).select("doc.*", *added)


def spans_text(only_base: bool = False):
    """Spans as kind:start:end, joined by commas."""
    spans = F.arrays_zip("starts", "ends", "kinds", "base")
    names = F.array(*[F.lit(k) for k in KINDS])
    shown = F.filter(spans, lambda s: s["base"] == 1) if only_base else spans
    return F.array_join(F.transform(shown, lambda s: F.concat_ws(":", F.element_at(names, s["kinds"] + 1), s["starts"], s["ends"])), ",")


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace every span by its kind in angle brackets. Returns the columns of ``docs``; other texts stay as they are."""
    columns = docs.columns
    found = find_personal_data(docs.select(F.struct(*columns).alias("row"), "text"), tagger)
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    spans = F.arrays_zip("starts", "ends", "kinds")
    # Text up to each span that begins after the last masked place, then its kind; then the rest.
    step = lambda a, s: F.when(s["starts"] >= a["at"], F.struct(
        F.concat(a["out"], F.substring("text", a["at"] + 1, s["starts"] - a["at"]), F.element_at(names, s["kinds"] + 1)).alias("out"), s["ends"].alias("at"))
    ).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["ends"]).alias("at")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.length("text"))))
    text = F.when(F.size("starts") > 0, masked).otherwise(F.col("text"))
    return found.select(*[(text if c == "text" else F.col(f"row.{c}")).alias(c) for c in columns])
