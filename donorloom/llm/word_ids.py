"""Token ids of whole texts, with each frequent word encoded once.

For tokenizers that split texts at blanks: a text's ids are then those of its
words in a row.  Words are told apart by their 64-bit hashes, so the memory of a
known word is a few numbers, and the rarely met ones are forgotten when there are
too many.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd

from .words import Texts, split_words

MOST_WORDS = 1_000_000
#: Latin letters whose lower case is one letter, then ASCII punctuation.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įıĲ-ɏ]*)([!-/:-@\\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte:
    itself if printable in Latin-1, else the next free one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = byte_letters()


class WordEncoder:
    """Ids as the tokenizer file at ``path`` gives them, without added special tokens.

    At most about ``most_words`` words are remembered, some 40 bytes each."""

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most_words = most_words
        samples = ["Plain", "Übung", "mañana", "x"]
        #: Whether letters reach the model as the bytes of their lower case.
        self.direct = self._whole(samples) == [self._letters(x) for x in samples]
        self.punctuation = lru_cache(4096)(lambda run: self._whole([run])[0] if run else [])
        self.hashes = np.zeros(0, np.uint64)  # ascending; the next three go with it
        self.begin, self.length, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word.lower().encode().decode("latin-1").translate(_LETTERS))]

    def _encoded(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; letters and the punctuation behind them apart."""
        out: list = [None] * len(words)
        for i, plain in enumerate(map(_PLAIN.fullmatch, words)):
            if plain and self.direct:
                letters, run = plain.groups()
                out[i] = (self._letters(letters) if letters else []) + self.punctuation(run)
        rest = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(rest, self._whole([words[i] for i in rest])):
            out[i] = ids
        return out

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._encoded(words)
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(length.sum()))])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.begin, self.length, self.uses = (
            np.insert(old, at, new[order]) for old, new in
            ((self.hashes, hashes), (self.begin, begin), (self.length, length), (self.uses, np.zeros(len(ids), np.int64))))

    def _forget(self) -> None:
        """Keep the half of the words that most runs of texts held."""
        keep = self.uses > max(1, np.median(self.uses))
        self.hashes, begin, self.length, self.uses = (x[keep] for x in (self.hashes, self.begin, self.length, self.uses // 2))
        self.ids, ends = _gathered(self.ids, begin, self.length)
        self.begin = ends - self.length

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        if len(self.hashes) > self.most_words:
            self._forget()
        words = split_words(texts)
        which, met = pd.factorize(words.hashes)
        order = np.argsort(met)
        which, met = np.argsort(order)[which], met[order]
        at = np.searchsorted(self.hashes, met)
        new = np.append(self.hashes, np.uint64(0))[at] != met
        new |= at == len(self.hashes)
        if new.any():
            first = np.zeros(len(met), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            data, first = texts.data.tobytes(), first[new]
            self._learn(met[new], [data[a:b].decode() for a, b in zip(words.starts[first], words.ends[first])])
            at = np.searchsorted(self.hashes, met)
        self.uses[at] += 1
        ids, ends = _gathered(self.ids, self.begin[at][which], self.length[at][which])
        return ids, np.concatenate([[0], ends])[words.first]


def _gathered(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that begin and are as long as told, in a row, and their ends there."""
    ends = np.cumsum(length)
    return values[np.repeat(begin - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)], ends


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that a Python worker keeps for its next tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
