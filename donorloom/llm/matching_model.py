"""Scores of whole texts under a model by partial matching.

Bytes are predicted from the ``ORDER`` bytes before them.  In a trie of byte
contexts, a context that has seen a byte gives it its share of what the context
counted, less half a count; these halves are the probability of an escape, which
a byte not seen there pays, and the next shorter context decides among the bytes that
remain, those of the longer one excluded.  Below the empty context all
remaining bytes are equally likely.

A text is read as its words, A-Z as a-z, each followed by a blank, and an end.
The trie is the table of all runs of ``ORDER`` + 1 bytes in the corpus: its
counts are summed, and every run's probability is worked out once, by Spark.
Documents lie in blocks, and each block receives the values of just the runs
and words that occur in it, so nothing that grows with the corpus is broadcast.
A plain word-frequency model is scored beside it from the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Stage
from .words import Texts, Words, chunks, split_words

ORDER = 5
END = 0x0A
_WORD = np.uint64(1 << 63)
_MERGE_AT = 2_000_000
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


def byte_runs(texts: Texts, words: Words, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the normal form with the ``order`` bytes before it (0 before
    the start) as one number, and where each text's begin."""
    sizes = words.ends - words.starts
    counts = np.diff(words.first)
    spread = np.concatenate([[0], np.cumsum(sizes + 1)])
    at = np.concatenate([[0], np.cumsum(np.diff(spread[words.first]) + order + 1)])
    out = np.zeros(at[-1], np.uint8)
    begin = spread[:-1] + np.repeat(at[:-1] + order - spread[words.first[:-1]], counts)
    out[np.repeat(begin - words.starts, sizes) + _inside(words.starts, sizes)] = _TO_LOWER[texts.data[_inside(words.starts, sizes)]]
    out[begin + sizes] = 0x20
    out[at[1:] - 1] = END
    runs = np.zeros(max(0, len(out) - order), np.uint64)
    for k in range(order + 1):
        runs = runs << np.uint64(8) | out[k:len(runs) + k]
    lengths = np.diff(at) - order
    return runs[_inside(at[:-1], lengths)], np.concatenate([[0], np.cumsum(lengths)])


def _inside(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given spans in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values at sorted ``keys``, 0 for those not there."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def log_probabilities(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 probability of the last byte of each distinct run after the others.

    ``counts``: how often training texts hold a run, 0 for runs only seen
    elsewhere.  All runs that share their last two context bytes are there
    together; ``pairs[a, b]`` counts byte b after a in the whole corpus and
    stands for the two shortest contexts."""
    seen, times = runs[counts > 0], counts[counts > 0].astype(float)
    levels = []
    for k in range(order, 1, -1):
        mask = np.uint64((1 << 8 * (k + 1)) - 1)
        nodes, which = np.unique(seen & mask, return_inverse=True)
        levels.append((mask, nodes, np.bincount(which, times, len(nodes))))
    byte = np.arange(256, dtype=np.uint64)
    last = np.nonzero(pairs)
    levels.append((np.uint64(0xFFFF), byte[last[0]] << np.uint64(8) | byte[last[1]], pairs[last].astype(float)))
    single = pairs.sum(0)
    levels.append((np.uint64(0xFF), byte[single > 0], single[single > 0].astype(float)))

    result = np.zeros(len(runs))
    found = np.zeros(len(runs), bool)
    less_total, less_kinds = np.zeros(len(runs)), np.zeros(len(runs))
    for k, (mask, nodes, n) in enumerate(levels):
        contexts, which = np.unique(nodes >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(which, n, len(contexts)), np.bincount(which, minlength=len(contexts)).astype(float)
        here = (runs & mask) >> np.uint64(8)
        own = _lookup(nodes, n, runs & mask)
        rest_total = _lookup(contexts, total, here) - less_total
        rest_kinds = _lookup(contexts, kinds, here) - less_kinds
        hit = ~found & (own > 0)
        result[hit] += np.log10((own[hit] - 0.5) / rest_total[hit])
        found |= hit
        escape = ~found & (rest_total > 0)
        result[escape] += np.log10(0.5 * rest_kinds[escape] / rest_total[escape])
        less_kinds = _lookup(contexts, kinds, here)
        if k + 1 < len(levels):
            shorter, shorter_nodes, shorter_n = levels[k + 1]
            less_total = _lookup(contexts, np.bincount(which, _lookup(shorter_nodes, shorter_n, nodes & shorter), len(contexts)), here)
    result[~found] -= np.log10(256 - less_kinds[~found])
    return result


class Tally:
    """Distinct keys with summed counts, merged from time to time."""

    def __init__(self):
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, keys: np.ndarray, counted: bool) -> None:
        found, times = np.unique(keys, return_counts=True)
        self.keys.append(found), self.counts.append(times * counted)
        if sum(map(len, self.keys)) > _MERGE_AT and len(self.keys) > 8:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self.counts = [keys[first]], [np.add.reduceat(counts[order], first)]
        return self.keys[0], self.counts[0]


def occurrences(documents: DataFrame) -> DataFrame:
    """``block``, ``key``, ``n``: the runs and words (top bit set) that occur in
    each block and how often its training documents hold them.  A block that
    several tasks read has a row from each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[int, Tally] = {}
        for batch in batches:
            blocks, training = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for part in chunks(batch.column(2)):
                words = split_words(part, fold_case=True)
                runs, at = byte_runs(part, words)
                kinds = np.unique(np.stack([blocks[part.rows], training[part.rows]], 1), axis=0)
                for block, learnt in kinds:
                    rows = (blocks[part.rows] == block) & (training[part.rows] == learnt)
                    tally = tallies.setdefault(int(block), Tally())
                    tally.add(runs[np.repeat(rows, np.diff(at))], bool(learnt))
                    tally.add(words.hashes[np.repeat(rows, np.diff(words.first))] | _WORD, bool(learnt))
        for block, tally in tallies.items():
            keys, counts = tally.merge()
            for a in range(0, len(keys), 100_000):
                part_keys = keys[a:a + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part_keys), block)), pa.array(part_keys.view(np.int64)), pa.array(counts[a:a + 100_000])], ["block", "key", "n"])

    return documents.select("block", "training", "text").mapInArrow(count, "block long, key long, n long")


def scores(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every document's log10 probability under both models.

    ``documents``: an id, ``text`` (null: empty), ``training`` (whether the models
    learn from it) and ``block``, an integer.  Rows of a block should lie together
    in the input and fit in a task's memory.  Result: the id; ``n_tokens``, words
    and the end; ``n_known``, those that training texts hold; ``train_tokens``;
    ``base_score``, by word frequency with 0.1 added to each count; ``score``.
    Without training texts all bytes are equally likely.
    """
    stage = Stage(documents.sparkSession)
    found = stage.write(occurrences(documents), "occurrences")
    totals = stage.write(found.groupBy("key").agg(F.sum("n").alias("n")), "totals")
    words, runs = totals.filter("key < 0"), totals.filter("key >= 0")
    train_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = documents.filter("training").count()
    tokens, distinct = train_words + ends, distinct + (ends > 0)
    pairs = np.zeros((256, 256), np.int64)
    for pair, n in runs.groupBy(F.col("key").bitwiseAND(0xFFFF)).agg(F.sum("n")).collect():
        pairs[pair >> 8, pair & 255] = n

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            keys = np.concatenate([b.column(0).to_numpy() for b in rows])
            values = log_probabilities(keys.view(np.uint64), np.concatenate([b.column(1).to_numpy() for b in rows]), pairs)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values)], ["key", "value"])

    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    values = stage.write(runs.repartition(context).select("key", "n").mapInArrow(weigh, "key long, value double")
                         .unionAll(words.select("key", F.col("n").cast("double"))), "values")
    log_share = lambda n: np.log10((n + 0.1) / (tokens + 0.1 * (distinct + 1)))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        keys = known["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, value = keys[order], known["value"].to_numpy()[order]
        out = [np.zeros((0, 4))]
        for part in chunks(texts["text"]):
            words = split_words(part, fold_case=True)
            runs, at = byte_runs(part, words)
            codes, distinct_runs = pd.factorize(runs)
            total = np.concatenate([[0], np.cumsum(value[np.searchsorted(keys, distinct_runs)][codes])])
            n = value[np.searchsorted(keys, words.hashes | _WORD)] if len(words.hashes) else np.zeros(0)
            base, held = np.concatenate([[0], np.cumsum(log_share(n))]), np.concatenate([[0], np.cumsum(n > 0)])
            out.append(np.stack([np.diff(words.first) + 1, np.diff(held[words.first]) + (ends > 0), np.diff(base[words.first]) + log_share(ends), np.diff(total[at])], 1))
        columns = np.concatenate(out).T
        return pa.table({id_column: texts[id_column], "n_tokens": columns[0].astype(np.int64), "n_known": columns[1].astype(np.int64),
                         "train_tokens": np.full(len(columns[0]), tokens), "base_score": columns[2], "score": columns[3]})

    kind = documents.schema[id_column].dataType.simpleString()
    needed = found.select("block", "key").join(values, "key")
    return (documents.select("block", id_column, "text").groupBy("block").cogroup(needed.groupBy("block"))
            .applyInArrow(score, f"`{id_column}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
