"""Toxicity of texts: subword vectors, averaged over passages, under a linear softmax.

A word's vector is the sum of the vectors of its character n-grams, so a misspelt or unseen
form shares most of them. Vectors and classifier are trained together. A text is as toxic as
its most toxic passage, in training as in scoring, so long texts do not dilute a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.llm.batches import batch_of, map_batches
from tickbars.llm.letters import WordResults, gram_hashes, letter_words, spelled
from tickbars.llm.sampling import draw
from tickbars.llm.spans import Words

BUCKETS, SIZE, SHORTEST, LONGEST = 1 << 16, 8, 3, 6
#: Words per passage.
PASSAGE = 25
#: Bound of the texts learned from: documents of label 0 and 1, and characters of one.
SAMPLE_DOCS, SAMPLE_CHARS = (4000, 2000), 20_000
SCORED = "score double, predicted int"


def word_buckets(words: Words, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word number) of every character n-gram of the picked words; a short word is one n-gram."""
    units, place, number = spelled(words, picks)
    sizes = np.bincount(number, minlength=len(picks))
    found, owner = [], []
    for n, hashes in enumerate(gram_hashes(units, LONGEST), 1):
        if n == SHORTEST:
            at = np.flatnonzero(place >= n - 1)
        elif n > SHORTEST:
            at = np.flatnonzero((place >= n - 1) & (sizes[number] > SHORTEST))
        else:
            continue
        found.append((hashes[at] % np.uint64(BUCKETS)).astype(np.int64))
        owner.append(number[at])
    return np.concatenate(found), np.concatenate(owner)


def passage_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word of each passage, text of each passage); a text without words has none."""
    counts = np.diff(first)
    passages = -(-counts // PASSAGE)
    text = np.repeat(np.arange(len(counts)), passages)
    place = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
    return first[text] + place * PASSAGE, text


@dataclass
class Classifier:
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def word_scores(self, words: Words, picks: np.ndarray) -> np.ndarray:
        """What each picked word adds to the log odds of its passage, before averaging."""
        bucket, number = word_buckets(words, picks)
        odds = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        n = np.bincount(number, minlength=len(picks))
        return (np.bincount(number, odds[bucket], len(picks)) / np.maximum(n, 1))[:, None]

    def passage_odds(self, words: Words, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log odds, text) of each passage."""
        starts, text = passage_starts(words.first)
        if not len(starts):
            return np.zeros(0), text
        sums = np.add.reduceat(scores, starts)
        size = np.diff(np.append(starts, len(scores)))
        return sums / size + self.bias[1] - self.bias[0], text

    def text_odds(self, words: Words, scores: np.ndarray) -> np.ndarray:
        """Log odds of each text's most toxic passage; a text without words has those of an average word."""
        odds, text = self.passage_odds(words, scores)
        result = np.full(len(words.first) - 1, -np.inf)
        np.maximum.at(result, text, odds)
        return np.where(np.isneginf(result), min(self.bias[1] - self.bias[0], -1.0), result)


def train(texts: list[str], labels: np.ndarray, epochs: int = 15, rate: float = 20.0, seed: int = 7) -> Classifier:
    """Fit vectors and weights by stochastic gradients."""
    random = np.random.default_rng(seed)
    model = Classifier(random.normal(0, 0.01, (BUCKETS, SIZE)), random.normal(0, 1, (SIZE, 2)), np.zeros(2))
    # The rarer label counts for more, up to half of what would balance both.
    weight = np.sqrt(len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1))
    batches = []
    order = random.permutation(len(texts))
    for part in np.array_split(order, max(1, len(texts) // 100)):
        for row, end, words in letter_words(pa.array([texts[i] for i in part], pa.string())):
            if len(words.starts):
                _, pick, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
                bucket, owner = word_buckets(words, pick)
                begin = np.searchsorted(np.sort(owner), np.arange(len(pick) + 1))
                bucket = bucket[np.argsort(owner, kind="stable")].astype(np.int32)
                batches.append((words, labels[part[row:end]], number, bucket, begin))
    for epoch in range(epochs):
        for k in random.permutation(len(batches)):
            words, label, number, bucket, begin = batches[k]
            sizes = np.diff(begin)
            vectors = np.add.reduceat(model.vectors[bucket], begin[:-1]) / sizes[:, None]
            odds, text = model.passage_odds(words, (vectors @ (model.weights[:, 1] - model.weights[:, 0]))[number])
            starts, _ = passage_starts(words.first)
            ends = np.append(starts[1:], len(number))
            # Each text learns from its most toxic passage, as the model sees it now.
            worst = np.lexsort((odds, text))
            worst = worst[np.append(text[worst][1:] != text[worst][:-1], True)]
            length = ends[worst] - starts[worst]
            owner = np.repeat(np.arange(len(worst)), length)
            word = number[np.repeat(starts[worst] - np.cumsum(length) + length, length) + np.arange(length.sum())]
            mean = np.stack([np.bincount(owner, vectors[word, d] / length[owner], len(worst)) for d in range(SIZE)], 1)
            logits = mean @ model.weights + model.bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(worst)), label[text[worst]]] -= 1
            error = chance * weight[label[text[worst]]][:, None]
            back = (error @ model.weights.T)[owner] / length[owner][:, None]
            by_word = np.stack([np.bincount(word, back[:, d], len(sizes)) for d in range(SIZE)], 1) / sizes[:, None]
            used = np.flatnonzero(np.bincount(word, minlength=len(sizes)))
            grams = np.concatenate([np.arange(begin[w], begin[w + 1]) for w in used])
            touched, slot = np.unique(bucket[grams], return_inverse=True)
            each = by_word[np.repeat(used, sizes[used])]
            steps = np.stack([np.bincount(slot, each[:, d], len(touched)) for d in range(SIZE)], 1)
            slope = mean.T @ error
            model.vectors[touched] -= rate * steps
            model.weights -= rate * 1e-5 * slope
            model.bias -= rate * 1e-4 * error.sum(0)
    return model


def learn_toxicity(docs: DataFrame, label: str = "toxic", sample_docs: tuple[int, int] = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Classifier:
    """Fit on a bounded sample of whole labelled texts, drawn for each label by a hash of doc_id.

    Rows without text or with a label other than 0 and 1 are left out. Without both labels the
    result calls nothing toxic.
    """
    known = docs.where(f"text IS NOT NULL AND {label} IN (0, 1)").select("doc_id", "text", F.col(label).cast("int").alias("label"))
    rows = draw(known.where(F.length("text") <= sample_chars), "label", dict(enumerate(sample_docs))).select("text", "label").collect()
    if len({r.label for r in rows}) < 2:
        return Classifier(np.zeros((BUCKETS, SIZE)), np.zeros((SIZE, 2)), np.array([1.0, -1.0]))
    rows.sort()
    return train([r.text for r in rows], np.array([r.label for r in rows]))


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add score (chance that the text is toxic) and predicted (1 from a score of 0.5) to ``docs``.

    Null and empty texts, and texts without letters, get a low score. All columns of ``docs``
    stay; equal names lose against the added ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in ("score", "predicted")]).alias("doc"), F.col("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        results = WordResults(model.word_scores)
        for batch in batches:
            odds = [model.text_odds(words, results(words)[:, 0]) for _, _, words in letter_words(batch["text"])]
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate([*odds, np.zeros(0)]), -500, 500)))
            done = batch_of(SCORED, (chance, (chance >= 0.5).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc"], *done.columns], names=["doc", "score", "predicted"])

    schema = StructType([packed.schema["doc"], *StructType.fromDDL(SCORED)])
    return map_batches(packed, score, schema).select("doc.*", "score", "predicted")
