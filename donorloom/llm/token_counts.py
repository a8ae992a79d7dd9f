"""Token counts of whole texts under a unigram model of word pieces.

A word is cut into the pieces with the highest product of probabilities.  Each
frequent word is cut once, and its piece count is kept for the texts to come.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, Words, chunks, split_words

REMEMBERED_WORDS = 2_000_000
RUN_BYTES = 1 << 20
WORD_START = "▁"


@dataclass(frozen=True)
class Pieces:
    """Log probabilities of pieces, the longest piece's characters, and the log
    probability of a single byte, in which characters without a piece are written."""

    scores: dict[str, float]
    longest: int
    byte: float

    @cached_property
    def single(self) -> frozenset[str]:
        """The characters that are pieces."""
        return frozenset(p for p in self.scores if len(p) == 1)

    @cached_property
    def model(self):
        """These pieces as a model of the tokenizers library, for words of ``single`` characters."""
        from tokenizers.models import Unigram

        return Unigram(list(self.scores.items()))

    @classmethod
    def ranked(cls, pieces: Iterable[str]) -> Pieces:
        """Pieces from most to least frequent, by Zipf's law: the n-th has a
        probability in proportion to 1/n."""
        names = list(dict.fromkeys(pieces))
        total = math.log(sum(1 / n for n in range(1, len(names) + 2)))
        return cls({p: -math.log(n) - total for n, p in enumerate(names, 1)}, max(map(len, names), default=0), -math.log(len(names) + 1) - total)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """The ordinary pieces of a sentencepiece model file, in its order."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        return cls.ranked(model.id_to_piece(i) for i in ids)


def piece_counts(words: list[str], pieces: Pieces) -> list[int]:
    """The number of pieces in the best cut of each of the ``words``; the cut
    with fewer pieces if two are equally good."""
    tokenize, single = pieces.model.tokenize, pieces.single
    counts = [len(tokenize(word)) if single.issuperset(word) else -1 for word in words]
    others = sorted({word for word, count in zip(words, counts) if count < 0})
    found = dict(zip(others, counts_with_bytes(others, pieces)))
    return [found[word] if count < 0 else count for word, count in zip(words, counts)]


def counts_with_bytes(words: list[str], pieces: Pieces) -> list[int]:
    """:func:`piece_counts` of sorted distinct ``words`` that may hold characters
    without a piece: these are written in bytes.

    The words are the leaves of a trie in depth-first order: the best score of every
    prefix is worked out once and serves all words below it."""
    scores, longest = pieces.scores, pieces.longest
    best: list[tuple[float, int]] = [(0.0, 0)]
    before, result = "", []
    for word in words:
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            score, count = best[end - 1]
            top = (score + size * pieces.byte, -count - size)
            for start in range(max(0, end - longest), end):
                own = scores.get(word[start:end])
                if own is not None:
                    score, count = best[start]
                    top = max(top, (score + own, -count - 1))
            best.append((top[0], -top[1]))
        result.append(best[len(word)][1])
        before = word
    return result


class WordCounts:
    """Piece counts of single words, each worked out once and kept for the texts to come.

    Past ``most_words``, only half as many are kept: those that most runs of texts held."""

    def __init__(self, pieces: Pieces, most_words: int = REMEMBERED_WORDS):
        self.pieces, self.most_words = pieces, most_words
        self.hashes = np.zeros(0, np.uint64)  # ascending; the next two go with it
        self.counts, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def of(self, part: Texts, words: Words) -> np.ndarray:
        """The piece count of each of the ``words`` of ``part``."""
        if len(self.hashes) > self.most_words:
            keep = np.sort(np.argsort(-self.uses, kind="stable")[:self.most_words // 2])
            self.hashes, self.counts, self.uses = self.hashes[keep], self.counts[keep], self.uses[keep] // 2
        met, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, met)
        new = (at == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[at] != met)
        if new.any():
            data, first = part.data.tobytes(), first[new]
            found = piece_counts([WORD_START + data[a:b].decode() for a, b in zip(words.starts[first], words.ends[first])], self.pieces)
            self.hashes, self.counts, self.uses = (np.insert(old, at[new], more) for old, more in (
                (self.hashes, met[new]), (self.counts, found), (self.uses, 0)))
            at = np.searchsorted(self.hashes, met)
        self.uses[at] += 1
        return self.counts[at][which]


@lru_cache(2)
def word_counts(model: str) -> WordCounts:
    """The counts that a Python worker keeps for its next tasks."""
    return WordCounts(Pieces.load(model))


def token_counts(documents: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_words`` and ``n_tokens`` of every document; none for null and empty texts.

    ``model``: path of a sentencepiece model file, readable on every executor.
    A Python worker remembers about ``REMEMBERED_WORDS`` words."""
    kind = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(model)
        for batch in batches:
            for part in chunks(batch.column(1), RUN_BYTES):
                words = split_words(part)
                total = np.concatenate([[0], np.cumsum(counts.of(part, words), dtype=np.int64)])[words.first]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows], pa.array(np.diff(words.first)), pa.array(np.diff(total))], [id_column, "n_words", "n_tokens"])

    return documents.select(id_column, F.col(text_column).cast("string")).mapInArrow(count, f"`{id_column}` {kind}, n_words long, n_tokens long")
