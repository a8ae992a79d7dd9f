"""Which tokens of one tokenizer overlap which of another, on the bytes of each text.

Both tokenizers cut the same bytes, a blank and the text, so a token is a byte
range.  Overlaps are found by two as-of joins on range starts, keyed by document:
each token's start lies in exactly one token of the other side, and of two ranges
that overlap, one's start lies in the other.  Overlapping tokens that end together
are linked, and these common ends cut both token rows into groups of equal bytes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .counters import hashed_counts
from .staging import Stage
from .word_ids import byte_letters
from .words import Texts, chunks

#: How the byte-level vocabulary splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest text that the quick encoder takes; its pattern gives up on endless blanks.
QUICK_CHARACTERS = 100_000


class ByteTokens:
    """A byte-level vocabulary file of the ``tokenizers`` library.  Special tokens in a text are plain text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        letters = {letter: byte for byte, letter in byte_letters().items()}
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.quick = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.quick.encode_ordinary(" " + x) if len(x) <= QUICK_CHARACTERS else self.whole.encode(" " + x, add_special_tokens=False).ids
                for x in texts]


class PieceTokens:
    """A ``sentencepiece`` model file, which puts a blank before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else
                      self.model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Side:
    """The tokens of one tokenizer over some texts: ids, byte ranges over all texts, and each text's place."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"text": self.text, "start": self.start, name: np.arange(len(self.ids))})


@dataclass
class Alignment:
    """Overlapping tokens as places ``a`` and ``b`` in the two rows; ``linked``: those that end together."""

    left: Side
    right: Side
    a: np.ndarray
    b: np.ndarray
    linked: np.ndarray


class Aligner:
    """Two tokenizers and every pair of their tokens that can end together.

    Of two tokens that end at the same byte, the shorter one is the end of the
    longer one.  So the vocabularies fix the pairs, no more than all their tokens
    have bytes, whatever is aligned.  A pair's number is its place in ``pairs``.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.left, self.right = ByteTokens(byte_level), PieceTokens(pieces)
        self.lengths = [np.array([len(x) for x in side.bytes]) for side in (self.left, self.right)]
        ids: tuple[dict, dict] = {}, {}
        for side, of in zip((self.left, self.right), ids):
            for i, token in enumerate(side.bytes):
                of.setdefault(token, []).append(i)
        found = {(a, b) for token, own in ids[0].items() for k in range(len(token)) for b in ids[1].get(token[k:], ()) for a in own}
        found |= {(a, b) for token, own in ids[1].items() for k in range(1, len(token)) for a in ids[0].get(token[k:], ()) for b in own}
        self.pairs = np.sort(np.array([a << 32 | b for a, b in found], np.int64))
        text = [f"{i}{end}" for side, ends in ((self.left, ",|"), (self.right, ",;")) for i in range(len(side.bytes)) for end in ends]
        self.written = pa.array(text, pa.large_binary())

    def align(self, texts: Texts) -> Alignment:
        """Tokens of texts that are null, empty or not given back by both tokenizers are left out."""
        data, at = texts.data.tobytes(), texts.at
        rows = np.flatnonzero(np.diff(at))
        strings = [data[at[i]:at[i + 1]].decode() for i in rows]
        both = [side.encode(strings) for side in (self.left, self.right)]
        for side, ids in zip((self.left, self.right), both):
            same = [b"".join(map(side.bytes.__getitem__, x)) == b" " + data[at[i]:at[i + 1]] for i, x in zip(rows, ids)]
            if not all(same):
                rows, both = rows[same], [[x for x, s in zip(y, same) if s] for y in both]
        left, right = (self._side(ids, rows, lengths) for ids, lengths in zip(both, self.lengths))
        a, b = left.frame("a"), right.frame("b")
        over = pd.merge_asof(a, b, on="start", by="text")
        back = pd.merge_asof(b, a, on="start", by="text")
        back = back[left.start[back["a"]] != back["start"]]  # two that start together are in both
        a, b = (np.concatenate([over[x], back[x]]) for x in "ab")
        return Alignment(left, right, a, b, left.end[a] == right.end[b])

    def _side(self, ids: list[list[int]], rows: np.ndarray, lengths: np.ndarray) -> Side:
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in ids)])
        end = np.cumsum(lengths[flat])
        return Side(flat, end - lengths[flat], end, np.repeat(rows, counts))

    def links(self, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all linked pairs in the order of the texts, and the text of each."""
        a, b = found.a[found.linked], found.b[found.linked]
        order = np.argsort(a)
        keys = found.left.ids[a[order]] << 32 | found.right.ids[b[order]]
        return np.searchsorted(self.pairs, keys), found.left.text[a[order]]

    def groups(self, found: Alignment) -> tuple[memoryview, np.ndarray, np.ndarray]:
        """All groups written as ``a1,a2|b1;a3|b2,b3;``, where each text's begin and end, and those texts."""
        ends, numbers = [], []
        for side, places in ((found.left, found.a), (found.right, found.b)):
            last = np.zeros(len(side.ids), np.int64)
            last[places[found.linked]] = 1
            ends.append(last)
            numbers.append(np.cumsum(last) - last)
        per_group = [np.cumsum(np.bincount(n)) if len(n) else n for n in numbers]
        place_a = np.arange(len(numbers[0])) + np.concatenate([[0], per_group[1]])[numbers[0]]
        place_b = np.arange(len(numbers[1])) + per_group[0][numbers[1]]
        codes = np.zeros(len(place_a) + len(place_b), np.int64)
        codes[place_a] = 2 * found.left.ids + ends[0]
        codes[place_b] = 2 * (len(self.left.bytes) + found.right.ids) + ends[1]
        text = np.zeros(len(codes), np.int64)
        text[place_a], text[place_b] = found.left.text, found.right.text
        first = np.flatnonzero(np.diff(text, prepend=-1))
        written = self.written.take(pa.array(codes))
        at = np.frombuffer(written.buffers()[1], np.int64)[:len(codes) + 1] if len(codes) else np.zeros(1, np.int64)
        return memoryview(written.buffers()[2] or b""), at[np.append(first, len(codes))], text[first]


@lru_cache(1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner that a Python process keeps for its next tasks."""
    return Aligner(byte_level, pieces)


def _lists(values: pa.Array, text: np.ndarray, n: int) -> pa.ListArray:
    """``values`` as one list for each of ``n`` texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), values)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))


def overlaps(documents: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The tokens of both sides and how they overlap, a row per document.

    ``a_ids``, ``b_ids``: token ids; ``overlaps``: all pairs of places in them whose
    bytes overlap, with ``linked``, whether they end together, in the order of the text.
    Texts that are null, empty, or changed by a tokenizer have empty lists.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        for batch in batches:
            for part in chunks(batch.column(1)):
                found, n = both.align(part), part.rows.stop - part.rows.start
                order = np.lexsort([found.b, found.a])
                a, b = found.a[order], found.b[order]
                text = found.left.text[a]
                first = [np.searchsorted(side.text, np.arange(n)) for side in (found.left, found.right)]
                pairs = pa.StructArray.from_arrays(
                    [pa.array(a - first[0][text], pa.int32()), pa.array(b - first[1][text], pa.int32()), pa.array(found.linked[order])], ["a", "b", "linked"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows.start:part.rows.stop], *(_lists(pa.array(x.ids, pa.int32()), x.text, n) for x in (found.left, found.right)),
                     _lists(pairs, text, n)], ["id", "a_ids", "b_ids", "overlaps"])

    schema = f"id {kind}, a_ids array<int>, b_ids array<int>, overlaps array<struct<a int, b int, linked boolean>>"
    return _texts(documents, id_column, text_column).mapInArrow(align, schema).withColumnRenamed("id", id_column)


def agreement(documents: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well the two tokenizers agree on each document, judged by the whole corpus.

    Columns: ``id_column``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_overlaps``;
    ``n_best``, links to the token that the corpus links most often with that token of
    the second side; ``count_sum``, how often the corpus holds the linked pairs, summed
    over links; ``groups_sha256`` of the groups, written as token ids.

    Null, empty and changed texts count nothing and have an empty checksum.  Texts are
    encoded once: links are stored as pair numbers and counted in a table whose size
    the vocabularies fix, so no text or link is shuffled.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    stage = Stage(documents.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        for batch in batches:
            for part in chunks(batch.column(1)):
                found, n = both.align(part), part.rows.stop - part.rows.start
                numbers, text = both.links(found)
                written, at, rows = both.groups(found)
                sums = [""] * n
                for row, a, b in zip(rows, at[:-1], at[1:]):
                    sums[row] = hashlib.sha256(written[a:b - 1]).hexdigest()
                per_text = [np.bincount(x, minlength=n) for x in (found.left.text, found.right.text, text, found.left.text[found.a])]
                place = np.searchsorted(text, np.arange(n + 1))
                data = numbers.astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows.start:part.rows.stop], *map(pa.array, per_text), pa.array(sums),
                     pa.array([data[a:b].tobytes() for a, b in zip(place[:-1], place[1:])], pa.binary())],
                    ["id", "n_a", "n_b", "n_links", "n_overlaps", "groups_sha256", "links"])

    known = stage.write(_texts(documents, id_column, text_column).mapInArrow(
        align, f"id {kind}, n_a long, n_b long, n_links long, n_overlaps long, groups_sha256 string, links binary"), "links")

    def numbers_in(links: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(links.to_pylist()), "<i4")

    pairs = aligner(byte_level, pieces).pairs
    counts = hashed_counts(known.select("links"), lambda batch: iter([numbers_in(batch.column(0))]), len(pairs)).astype(np.int64)
    of = pairs & 0xFFFFFFFF
    most = np.zeros(of.max() + 1, np.int64)
    np.maximum.at(most, of, counts)
    best = counts == most[of]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = numbers_in(batch["links"])
            at = np.concatenate([[0], np.cumsum(batch["n_links"].to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(x[links])])[at] for x in (best, counts)]
            n_links = batch["n_links"]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_a"], batch["n_b"], n_links, n_links, *(pa.array(np.diff(x)) for x in sums), batch["groups_sha256"], batch["n_overlaps"]],
                ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"])

    return known.mapInArrow(judge, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_overlaps long").withColumnRenamed("id", id_column)
