"""Token ids of texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import functools
import os

import numpy as np

#: Letter runs, and blank-separated words, whose ids a task keeps at once (about 200 MB).
HELD_RUNS, HELD_WORDS = 900_000, 250_000
#: What may follow a word and never joins its letters to one piece.
TAIL = "0123456789.,;:!?()[]{}<>\"#$%&*+-/=@\\^_`|~"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens.

    A tokenizer that drops white space gives a text the ids of its blank-separated words
    one after another, and one that marks word ends ("</w>") gives a run of letters the same
    ids wherever it stands. For such a tokenizer each run is encoded once and looked up from
    then on; for others each text is encoded as a whole. Both give the same ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        a, b, both = (self._whole([x])[0] for x in ("ab, c", "Δ1.", " ab, c  Δ1."))
        self.by_word = both == a + b and bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self.any_case = self._whole(["Ab"]) == self._whole(["ab"])
        self.letters: dict[str, bool] = {}
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}
        if self.by_word:
            suffix = self.tokenizer.model.end_of_word_suffix
            self.ends = np.zeros(1 << 8 * self.dtype.itemsize if self.dtype.itemsize == 2 else self.tokenizer.get_vocab_size(), bool)
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn_runs(self, runs: list[str]) -> None:
        """Encode runs of letters many at a time; each one's ids close with a word end."""
        for i in range(0, len(runs), 200):
            part = runs[i : i + 200]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, self.dtype)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(part):
                data, size = ids.tobytes(), self.dtype.itemsize
                ends = (cuts * size).tolist()
                self.runs.update((run, data[a:b]) for run, a, b in zip(part, [0, *ends], ends))
            else:
                self.runs.update(zip(part, self._whole(part)))

    def _stays_letter(self, char: str) -> bool:
        """Whether the tokenizer sees a letter: some it takes apart into a letter and a mark, which joins what follows."""
        if char not in self.letters:
            normalizer = self.tokenizer.normalizer
            self.letters[char] = not normalizer or normalizer.normalize_str(char).isalpha()
        return self.letters[char]

    def forget(self) -> None:
        """Free the ids kept so far."""
        self.words, self.runs = {}, {}

    def _learn_words(self, words: list[str]) -> None:
        parts = []
        for word in words:
            head = word.rstrip(TAIL)
            if head.isalpha() and (head.isascii() or all(map(self._stays_letter, head))):
                parts.append((word, head.lower() if self.any_case and head.isascii() else head, word[len(head) :]))
            else:
                parts.append((word, "", word))
        heads = {x[1] for x in parts}.difference(self.runs)
        if len(self.runs) + len(heads) > HELD_RUNS:
            self.runs.clear()
            heads = {x[1] for x in parts}
        heads.discard("")
        self.runs[""] = b""
        self._learn_runs(list(heads))
        tails = list({x[2] for x in parts}.difference(self.words))
        tail_ids = dict(zip(tails, self._whole(tails)))
        for word, head, tail in parts:
            self.words[word] = self.runs[head] + (tail_ids[tail] if tail in tail_ids else self.words[tail])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian numbers of type ``dtype``; a null text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole([text])[0]
        words = text.replace("\n", " ").split(" ")
        if new := list(set(words).difference(self.words)):
            if len(self.words) + len(new) > HELD_WORDS:
                self.words.clear()
                new = list(set(words))
            self._learn_words(new)
        return b"".join(map(self.words.__getitem__, words))


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, which later tasks find with the words of earlier ones."""
    return Encoder(path)
