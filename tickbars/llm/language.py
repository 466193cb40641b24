"""Language of texts by interpolated Kneser-Ney character models, one per language.

A model predicts each letter of a word from the letters before it. Its probabilities lie in
sorted arrays of n-gram hashes. A text gets the language whose model needs the fewest bits per
letter; a text that even this model finds far stranger than unseen texts of its language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.llm.batches import batch_of, map_batches
from tickbars.llm.letters import WordResults, gram_hashes, letter_words, spelled
from tickbars.llm.sampling import draw
from tickbars.llm.spans import Words

ORDER, DISCOUNT = 5, 0.75
#: Bound of the texts learned from: documents per language, and characters of them.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 600_000
#: A text of fewer letters is never rejected. Others are beyond STRANGER times the bits that 99 of 100
#: unseen texts stay under; short texts vary more and get FEW_LETTERS / 2 letters' worth of room on top.
FEW_LETTERS, STRANGER = 30, 1.5
PREDICTED = "lang_pred string, score double, bits_per_letter double, rejected boolean"
ADDED = [x.split()[0] for x in PREDICTED.split(", ")]


@dataclass
class Model:
    """For each n: sorted hashes of n-grams with log2 of their probability, of contexts with log2 of the weight left."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def learn(units: np.ndarray, place: np.ndarray, weight: np.ndarray) -> Model:
        """From spelled words and how often each occurs."""
        hashes = gram_hashes(units, ORDER)
        model = Model([], [])
        for n in range(1, ORDER + 1):
            inside = np.flatnonzero(place >= max(n - 1, 1))
            keys, first, number = np.unique(hashes[n - 1][inside], return_index=True, return_inverse=True)
            at = inside[first]
            if n == ORDER:
                count = np.bincount(number, weight[inside])
            else:
                # Distinct letters before the n-gram; one at the start of a word has none and keeps its count.
                longer = place[inside] >= n
                _, one = np.unique(np.where(longer, hashes[n][inside], 0), return_index=True)
                one = one[longer[one]]
                count = np.bincount(number[one], minlength=len(keys)).astype(float)
                count += np.bincount(number[~longer], weight[inside][~longer], len(keys))
            context = hashes[n - 2][at - 1] if n > 1 else np.zeros(len(at), np.uint64)
            names, which = np.unique(context, return_inverse=True)
            total, kinds = np.bincount(which, count), np.bincount(which)
            left = DISCOUNT * kinds / total
            lower = 2.0 ** model.log_chance(hashes, at, n - 1) if n > 1 else np.full(len(at), 1e-4)
            chance = np.maximum(count - DISCOUNT, 0) / total[which] + left[which] * lower
            model.grams.append((keys, np.log2(chance)))
            model.contexts.append((names, np.log2(np.minimum(left, 1))))
        return model

    def log_chance(self, hashes: list[np.ndarray], at: np.ndarray, longest: int, place: np.ndarray | None = None) -> np.ndarray:
        """log2 of the chance of the unit at each place in ``at`` after up to ``longest`` - 1 units before it."""
        result = np.full(len(at), np.log2(1e-4))
        for n in range(1, longest + 1):
            context, weight = self.contexts[n - 1]
            rows = np.arange(len(at)) if place is None else np.flatnonzero(place[at] >= n - 1)
            if n == 1:
                result += weight[0]
            else:
                before = hashes[n - 2][at[rows] - 1]
                i = np.minimum(np.searchsorted(context, before), len(context) - 1)
                known = context[i] == before
                result[rows[known]] += weight[i[known]]
                rows = rows[known]  # an n-gram is only known after a known context
            keys, chance = self.grams[n - 1]
            own = hashes[n - 1][at[rows]]
            i = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            known = keys[i] == own
            result[rows[known]] = chance[i[known]]
        return result


@dataclass
class Languages:
    names: list[str]
    models: list[Model]
    limits: np.ndarray

    def word_bits(self, words: Words, picks: np.ndarray) -> np.ndarray:
        """Bits that each model needs for each picked word and its end."""
        units, place, number = spelled(words, picks)
        hashes, at = gram_hashes(units, ORDER), np.flatnonzero(place > 0)
        return np.stack([np.bincount(number[at], -m.log_chance(hashes, at, ORDER, place), len(picks)) for m in self.models], 1)

    def text_bits(self, words: Words, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bits per letter for each text and model, letters of each text)."""
        sums = np.concatenate((np.zeros((1, bits.shape[1])), np.cumsum(bits, 0)))
        letters = np.concatenate(([0], np.cumsum(words.ends - words.starts + 1)))
        count = letters[words.first[1:]] - letters[words.first[:-1]]
        return (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(count, 1)[:, None], count


def _learned(name: str, texts: pd.Series) -> Languages | None:
    parts = [spelled(w, np.arange(len(w.starts))) for _, _, w in letter_words(pa.array(texts, pa.string())) if len(w.starts)]
    if not parts:
        return None
    units, place = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    return Languages([name], [Model.learn(units, place, np.ones(len(units)))], np.full(1, np.inf))


def _limit(name: str, texts: pd.Series) -> float:
    """Bits per letter from which on a text is strange, told from one half of the texts by a model of the other half."""
    half, unseen = _learned(name, texts.iloc[::2]), []
    for _, _, words in letter_words(pa.array(texts.iloc[1::2], pa.string())) if half else ():
        bits, letters = half.text_bits(words, half.word_bits(words, np.arange(len(words.starts))))
        unseen.append(bits[letters >= FEW_LETTERS, 0])
    unseen = np.concatenate(unseen) if unseen else np.zeros(0)
    return STRANGER * float(np.quantile(unseen, 0.99)) if len(unseen) else np.inf


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Languages:
    """Learn a model for each value of ``lang`` from a bounded sample of whole texts, drawn by a hash of doc_id.

    Rows without text or language are left out. A language with too few texts to tell its limit rejects none.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(F.length("text") <= sample_chars // 10)
    names, models, limits = [], [], []
    rows = draw(known, "lang", sample_docs).select("lang", F.xxhash64("doc_id").alias("place"), "text").toPandas()
    rows = rows.sort_values(["lang", "place", "text"])  # by the hash, so that the bound of characters favours no script
    for name, texts in sorted(rows.groupby("lang")["text"]):
        texts = texts[texts.str.len().cumsum() <= sample_chars]
        if learned := _learned(name, texts):
            names.append(name)
            models += learned.models
            limits.append(_limit(name, texts))
    return Languages(names, models, np.array(limits))


def predict_language(docs: DataFrame, languages: Languages) -> DataFrame:
    """Add lang_pred, score (0 to 1), bits_per_letter and rejected to ``docs``.

    A null text, or one without letters, is ``und`` with score 0 and rejected. Any other text gets
    one of the learned languages, also when it is rejected. Ties go to the first name. All columns
    of ``docs`` stay; equal names lose against the added ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # its size is bounded by the sample
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in ADDED]).alias("doc"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        results = WordResults(learned.word_bits)
        names = np.array([*learned.names, "und"], object)
        for batch in batches:
            found: list[tuple] = []
            for _, _, words in letter_words(pa.compute.struct_field(batch["doc"], "text")) if learned.names else ():
                bits, letters = learned.text_bits(words, results(words))
                best = bits.argmin(1)
                least = bits.min(1)
                score = 1 / np.exp2(np.minimum(least[:, None] - bits, 0) * np.sqrt(letters)[:, None]).sum(1)
                strange = (letters >= FEW_LETTERS) & (least > learned.limits[best] * (1 + FEW_LETTERS / 2 / np.maximum(letters, 1)))
                none = letters == 0
                found.append((names[np.where(none, -1, best)], np.where(none, 0, score), least, none | strange))
            if not found:
                n = batch.num_rows
                found = [(names[np.full(n, -1)], np.zeros(n), np.zeros(n), np.ones(n, bool))]
            done = batch_of(PREDICTED, [np.concatenate(x) for x in zip(*found)])
            yield pa.RecordBatch.from_arrays([batch["doc"], *done.columns], names=["doc", *ADDED])

    schema = StructType([packed.schema["doc"], *StructType.fromDDL(PREDICTED)])
    return map_batches(packed, predict, schema).select("doc.*", *ADDED)

