"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so their whole sets are never
alike.  Items are therefore partitioned by size, and for each size class every
document is read as overlapping windows of three cells, a cell as long as the
shortest item of the class and any item of it shorter than two.  A window that
holds an item whole is at least one third item, and one of ``HASHES`` minima is
then equal but for a chance of 1 in 280 million; for an item of which three
quarters are there, 1 in 280,000.  Equal minima only name candidates: the share
of the item's distinct shingles that occur in the document is then counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_duplicates import shingle_sets
from .staging import Stage
from .words import SHINGLE_WORDS, chunks, shingles, split_words

HASHES = 48
SHINGLES_PER_BLOCK = 1_000_000
_ORDERS = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LARGEST = np.uint64(2**64 - 1)
_LOW = np.uint64(2**20 - 1)


def _cells(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where cells of ``size`` begin, none across two texts, and the cells of each text."""
    cells = -(-counts // size)
    first = np.cumsum(counts) - counts
    number = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    return np.repeat(first, cells) + number * size, cells


class ItemIndex:
    """Minima of a bounded block of items, by size class."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        classes: dict[int, list[int]] = {}
        for i, s in enumerate(sets):
            classes.setdefault(len(s).bit_length() - 1, []).append(i)
        self.classes = []
        for level, items in sorted(classes.items()):
            minima = np.array([[(sets[i] * order).min() for i in items] for order in _ORDERS], np.uint64)
            by = np.argsort(minima, 1)
            marks = np.zeros((HASHES, int(_LOW) + 1), bool) if len(items) < 64 else np.zeros((1, int(_LOW) + 1), bool)
            for k in range(HASHES):
                marks[k % len(marks), minima[k] & _LOW] = True
            self.classes.append((level, np.array(items)[by], np.take_along_axis(minima, by, 1), marks))

    def candidates(self, found: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) where a window and an item share a minimum."""
        pairs: set[tuple[int, int]] = set()
        plans, counts, before = [], np.diff(at), 0
        for level, items, minima, marks in self.classes:
            starts, counts = _cells(counts, 2 ** (level - before))
            text = np.repeat(np.arange(len(counts)), counts)
            plans.append((starts, text, text[1:] != text[:-1], text[2:] != text[:-2], items, minima, marks))
            before = level
        if not len(found):
            return pairs
        for k, order in enumerate(_ORDERS):
            cell = found * order
            for starts, text, edge1, edge2, items, minima, marks in plans:
                cell = np.minimum.reduceat(cell, starts)
                window = cell.copy()
                window[:-1] = np.minimum(window[:-1], np.where(edge1, _LARGEST, cell[1:]))
                window[:-2] = np.minimum(window[:-2], np.where(edge2, _LARGEST, cell[2:]))
                hits = np.flatnonzero(marks[k % len(marks)][window & _LOW])
                left, right = (np.searchsorted(minima[k], window[hits], side) for side in ("left", "right"))
                for h, a, b in zip(hits[left < right], left[left < right], right[left < right]):
                    pairs.update((int(text[h]), int(i)) for i in items[k, a:b])
        return pairs


def contained_items(documents: DataFrame, items: DataFrame, percent: int = 75, width: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text") -> DataFrame:
    """Every (document, item) where the document holds at least ``percent``
    hundredths of the item's distinct ``width``-word shingles (A-Z as a-z).

    Columns: both ids, ``n_item_shingles``, ``n_shared`` and ``containment``.
    An item with fewer words is one shingle, found only in a document of just
    these words; one without words, or null, is found nowhere.  Repeated items
    are found each on its own.  Items are taken in blocks of about
    ``SHINGLES_PER_BLOCK`` shingles, so memory is bounded for any number of
    them; each block reads the documents once.
    """
    spark = documents.sparkSession
    stage = Stage(spark)
    item_kind = items.schema[item_column].dataType.simpleString()
    kind = documents.schema[id_column].dataType.simpleString()
    sets = stage.write(shingle_sets(items.select(F.col(item_column).alias("id"), F.col(item_text_column).cast("string").alias("text")), width)
                       .filter(F.size("shingles") > 0), "items")
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = max(1, -(-total // SHINGLES_PER_BLOCK))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"`{id_column}` {kind}, `{item_column}` {item_kind}, n_item_shingles long, n_shared long"

    def search(block: pa.Table):
        ids = block["id"].combine_chunks()
        hashes = [s.values.to_numpy().view(np.uint64) for s in block["shingles"]]

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(hashes)
            for batch in batches:
                rows, found_items, shared = [], [], []
                for part in chunks(batch.column(1)):
                    found, at = shingles(split_words(part, fold_case=True), width)
                    for text, item in sorted(index.candidates(found, at)):
                        n = int(np.isin(hashes[item], found[at[text]:at[text + 1]]).sum())
                        if 100 * n >= percent * len(hashes[item]):
                            rows.append(part.rows.start + text), found_items.append(item), shared.append(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), ids.take(pa.array(found_items, pa.int64())),
                     pa.array([len(hashes[i]) for i in found_items], pa.int64()), pa.array(shared, pa.int64())],
                    [id_column, item_column, "n_item_shingles", "n_shared"])

        return texts.mapInArrow(find, schema)

    parts = [search(sets.filter(F.pmod(F.xxhash64("id", "shingles"), F.lit(blocks)) == b).toArrow()) for b in range(blocks)]
    stage.clear()
    return reduce(DataFrame.unionAll, parts).withColumn("containment", F.col("n_shared") / F.col("n_item_shingles"))
