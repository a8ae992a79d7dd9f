"""The best documents for each search item, found in trees of documents.

Documents are reduced to the terms that items ask for, and these are put in the
order of their frequency in the corpus, so that many documents begin alike.  Such
term vectors, sorted, are a tree of shared paths.  Each subtree knows, per term,
the largest number of times that a document of it has the term, and the length
norm of its shortest document; the two bound the score of every document below.
An item's search goes down the most promising branch first and skips each subtree
whose bound is under the scores already found.

Scores are whole numbers: a term's weight times
``10^9 tf / (1000 tf + 8 m)``, summed over the item's terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .counters import hashed_counts
from .staging import Stage
from .words import chunks, split_words

ITEMS_PER_BLOCK = 20_000
DOCUMENTS_PER_TREE = 16_384
DOCUMENTS_PER_LEAF = 24

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def saturation(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight; grows with ``tf`` and falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _kept(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups, ascending, and the largest value of each."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    return groups[first], np.maximum.reduceat(values[order], first) if len(first) else values


class DocumentTree:
    """Documents as paths of terms; ``terms`` are numbered from the most frequent one.

    ``at``: where each document's terms begin in ``terms`` and ``tf``, and the end of
    the last; none is empty and each is ascending.  ``m``: the documents' length norms.
    Equal scores rank by the order in which documents are given.
    """

    def __init__(self, terms: np.ndarray, tf: np.ndarray, at: np.ndarray, m: np.ndarray, n_terms: int):
        paths = terms.astype(">u4")
        keys = [paths[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
        self.order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        length = np.diff(at)[self.order]
        self.at = np.concatenate([[0], np.cumsum(length)])
        flat = np.repeat(at[:-1][self.order] - self.at[:-1], length) + np.arange(self.at[-1])
        self.terms, tf, m = terms[flat], tf[flat], m[self.order]
        self.gain = saturation(tf, np.repeat(m, length))
        self.weights = np.zeros(n_terms, np.int64)
        self.span: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        parent = self._grow(len(m))
        leaf = np.repeat([i for i, c in enumerate(self.children) if not c], [b - a for (a, b), c in zip(self.span, self.children) if not c])
        self._bound(parent, np.repeat(leaf, length), tf, leaf, m, n_terms)

    def _shared(self, low: int, high: int) -> int:
        """How many terms the documents from ``low`` to ``high`` all begin with."""
        a, b = (self.terms[self.at[i]:self.at[i + 1]] for i in (low, high - 1))
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    def _grow(self, n: int) -> np.ndarray:
        """Split the sorted documents where their paths part; leaves are in their order."""
        parents, open_ = [-1], [0]
        self.span, self.children = [(0, n)], [[]]
        while open_:
            node = open_.pop()
            low, high = self.span[node]
            if high - low <= DOCUMENTS_PER_LEAF:
                continue
            place = self.at[low:high] + self._shared(low, high)
            ended = place >= self.at[low + 1:high + 1]
            following = np.where(ended, -1, self.terms[np.minimum(place, len(self.terms) - 1)])
            cuts, begin = [], 0
            for cut in [*(np.flatnonzero(np.diff(following)) + 1).tolist(), high - low]:
                if cut - begin > DOCUMENTS_PER_LEAF or cut == high - low:  # small neighbours share a leaf
                    cuts.append((low + begin, low + cut))
                    begin = cut
            if len(cuts) > 1:
                self.children[node] = list(range(len(self.span), len(self.span) + len(cuts)))
                open_ += self.children[node]
                self.span += cuts
                self.children += [[] for _ in cuts]
                parents += [node] * len(cuts)
        leaves = sorted((i for i, c in enumerate(self.children) if not c), key=self.span.__getitem__)
        number = {old: new for new, old in enumerate([*leaves, *(i for i, c in enumerate(self.children) if c)])}
        back = sorted(number, key=number.__getitem__)
        self.span = [self.span[i] for i in back]
        self.children = [[number[c] for c in self.children[i]] for i in back]
        self.root = number[0]
        return np.array([number.get(parents[i], -1) for i in back])

    def _bound(self, parent: np.ndarray, node: np.ndarray, tf: np.ndarray, leaf: np.ndarray, m: np.ndarray, n_terms: int) -> None:
        """Carry each term's largest ``tf`` and the least ``m`` from the leaves up to the root."""
        least = np.full(len(self.span), np.iinfo(np.int64).max)
        np.minimum.at(least, leaf, m)
        keys, most = _kept(node * n_terms + self.terms, tf)
        found = []
        while len(keys):
            found.append((keys, most))
            up = parent[keys // n_terms]
            keys, most = _kept((up * n_terms + keys % n_terms)[up >= 0], most[up >= 0])
        keys, most = _kept(*(np.concatenate(x) for x in zip(*found)))
        for i in self._upwards(parent):
            least[parent[i]] = min(least[parent[i]], least[i])
        node, term = keys // n_terms, keys % n_terms
        by = np.argsort(term, kind="stable")
        self.nodes, self.most = node[by], saturation(most, least[node])[by]
        self.first = np.searchsorted(term[by], np.arange(n_terms + 1))

    def _upwards(self, parent: np.ndarray) -> Iterator[int]:
        """All nodes but the root, children before their parents."""
        order, open_ = [], [self.root]
        while open_:
            order.append(open_.pop())
            open_ += self.children[order[-1]]
        return (i for i in reversed(order) if parent[i] >= 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, floor: int = 1) -> list[tuple[int, int]]:
        """The ``top`` best (score, document) of an item with a score of ``floor`` or more."""
        places = [np.arange(self.first[t], self.first[t + 1]) for t in terms]
        places, weight = np.concatenate(places), np.repeat(weights, [len(x) for x in places])
        bounds = np.bincount(self.nodes[places], weight * self.most[places], len(self.span)).tolist()
        self.weights[terms] = weights
        best: list[tuple[int, int]] = []
        open_ = [self.root]
        while open_:
            node = open_.pop()
            if bounds[node] < floor:
                continue
            if self.children[node]:
                open_ += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.span[node]
            a, b = self.at[low], self.at[high]
            scores = np.add.reduceat(self.weights[self.terms[a:b]] * self.gain[a:b], self.at[low:high] - a)
            good = np.flatnonzero(scores >= floor)
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), self.order[low + good].tolist())])[:top]
                if len(best) == top:
                    floor = -best[-1][0]
        self.weights[terms] = 0
        return [(-score, document) for score, document in best]


def term_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The terms of each text with repeats, A-Z as a-z."""
    out = []
    for part in chunks(texts):
        words = split_words(part, True, _BREAKS)
        out += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    return out


def term_vectors(documents: DataFrame, asked: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``n`` (terms with repeats), and as 32-bit numbers ``terms`` (places in the
    ascending hashes ``asked``) and ``tf``, for all documents with a term."""
    kind = documents.schema[id_column].dataType.simpleString()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                words = split_words(part, True, _BREAKS)
                n = np.diff(words.first)
                place = np.searchsorted(asked, words.hashes)
                met = np.flatnonzero(np.append(asked, np.uint64(0))[place] == words.hashes) if len(asked) else np.zeros(0, np.int64)
                met = met[place[met] < len(asked)]
                keys, tf = np.unique(np.repeat(np.arange(len(n)), n)[met] * len(asked) + place[met], return_counts=True)
                at = np.searchsorted(keys, np.arange(len(n) + 1) * len(asked))
                terms, tf = (keys % max(1, len(asked))).astype("<i4"), tf.astype("<i4")
                rows = np.flatnonzero(n)
                lists = [pa.array([x[at[i]:at[i + 1]].tobytes() for i in rows], pa.binary()) for x in (terms, tf)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + part.rows.start)), pa.array(n[rows]), *lists], ["id", "n", "terms", "tf"])

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(vectors, f"id {kind}, n long, terms binary, tf binary"))


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit numbers of all rows in a row, and where each row's begin and end."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").astype(np.int64), np.concatenate([[0], np.cumsum([len(x) // 4 for x in rows], dtype=np.int64)])


def best_documents(documents: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``top`` documents of each item: ``item_column``, ``rank`` from 1, ``id_column``, ``score``.

    Only scores above 0 count, and equal ones rank by ascending document id.  Items
    without terms, or null, find nothing; documents without terms are never found.  An
    item that stands in several equal rows is searched once; with one id but different
    texts, each text has its own ranks.  Documents with equal ids are found each on its own.

    Items are taken in blocks of about ``ITEMS_PER_BLOCK``, and each block reads the
    documents once, so the memory for items is bounded.  Every task searches its own
    documents and passes on ``top`` rows an item.
    """
    spark = documents.sparkSession
    stage, result = Stage(spark), Stage(spark)
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((items, item_column), (documents, id_column))]
    items = stage.write(items.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text")).distinct(), "items")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        ids, asked = rows["item"].combine_chunks(), term_hashes(rows["text"])
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *asked]))
        vectors = stage.write(term_vectors(documents, vocabulary, id_column, text_column), "vectors")
        count, length = vectors.agg(F.count("*"), F.sum("n")).first()
        if not count or not len(vocabulary):
            continue
        df = hashed_counts(vectors.select("terms"), lambda batch: iter([_numbers(batch.column(0))[0]]), len(vocabulary)).astype(np.int64)
        number = np.argsort(np.argsort(-df, kind="stable"))
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
        searches = []
        for terms in asked:
            terms, repeats = np.unique(np.searchsorted(vocabulary, terms), return_counts=True)
            searches.append((number[terms], weights[terms] * repeats))
        found.append(result.write(_searched(vectors, ids, searches, number, count, length, top, kinds), "found"))
    stage.clear()
    schema = f"`{item_column}` {kinds[0]}, rank int, `{id_column}` {kinds[1]}, score long"
    if not found:
        return spark.createDataFrame([], schema)
    best = Window.partitionBy("block", "number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    every = reduce(DataFrame.unionAll, [x.withColumn("block", F.lit(i)) for i, x in enumerate(found)])
    return (every.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score"))


def _searched(vectors: DataFrame, ids: pa.Array, searches: list[tuple[np.ndarray, np.ndarray]], number: np.ndarray,
              count: int, length: int, top: int, kinds: list[str]) -> DataFrame:
    """The best documents of each item in each task."""

    def tree(batch: pa.Table) -> tuple[pa.Array, DocumentTree]:
        batch = batch.filter(pc.greater(pc.binary_length(batch["terms"]), 0)).sort_by("id")
        terms, at = _numbers(batch["terms"])
        tf, terms = _numbers(batch["tf"])[0], number[terms]
        order = np.argsort(np.repeat(np.arange(len(batch)) * len(number), np.diff(at)) + terms)
        m = 25 + 75 * batch["n"].to_numpy() * count // length
        return batch["id"].combine_chunks(), DocumentTree(terms[order], tf[order], at, m, len(number)) if len(batch) else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors, held, size = [1] * len(searches), [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += len(batch)
            if held and (batch is None or size >= DOCUMENTS_PER_TREE):
                documents, paths = tree(pa.Table.from_batches(held))
                held, size = [], 0
                rows = []
                for i, (terms, weights) in enumerate(searches if paths else []):
                    best = paths.search(terms, weights, top, floors[i]) if len(terms) else []
                    rows += [(i, score, document) for score, document in best]
                    if len(best) == top:
                        floors[i] = best[-1][0]
                items, scores, places = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], [])))
                yield pa.RecordBatch.from_arrays([items, ids.take(items), documents.take(places), scores], ["number", "item", "id", "score"])

    return vectors.mapInArrow(search, f"number long, item {kinds[0]}, id {kinds[1]}, score long")
