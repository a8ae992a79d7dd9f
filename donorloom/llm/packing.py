"""Best-fit packing of tokenised documents into training sequences.

Documents become pieces of at most one sequence each; only a document longer
than a sequence is cut.  Pieces are dealt at random into blocks of bounded
size, and each block is packed by vector best fit: a sequence has a token, a
document-count and an attention-cost capacity, and each piece, longest first,
goes to the open sequence that it fits most tightly under all three.  A block
leaves at most a few sequences partly filled, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_ids import word_encoder
from .words import chunks

PIECES_PER_BLOCK = 8192


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds.  Attention cost: the squared lengths of its
    pieces, as each document attends to itself only.  With no limits given
    beside ``tokens``, only tokens bind."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, max_tokens: int = 4096,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's token ids with ``end_id`` behind, in pieces of at most ``max_tokens``.

    ``tokenizer``: path of a tokenizer file that never joins characters across
    blanks, readable on every executor.  Columns: ``id_column``; ``piece`` from
    0; ``start``, the document's ids before it; ``length``; ``ids``, unsigned
    little-endian 32-bit numbers.  A null or empty text is the end id alone.
    Rows with a null or repeated id are documents of their own.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in chunks(batch.column(1)):
                ids, at = encoder.encode(part)
                rows, number, start, length, out = [], [], [], [], []
                for row, (first, end) in enumerate(zip(at[:-1], at[1:]), part.rows.start):
                    found = np.append(ids[first:end], np.uint32(end_id)).astype("<u4", copy=False)
                    for k, a in enumerate(range(0, len(found), max_tokens)):
                        piece = found[a:a + max_tokens]
                        rows.append(row), number.append(k), start.append(a), length.append(len(piece)), out.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(out, pa.binary())], ["id", "piece", "start", "length", "ids"])

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column))


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity(), weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece.

    Pieces are taken longest first.  Of the open sequences whose free tokens,
    documents and attention cost all suffice, a piece takes the one with the
    smallest weighted norm of what would be left (``rule="norm"``), or the
    smallest weighted dot product of need and free capacity (``"dot"``); the
    earlier one on ties.  If there is none it opens a new sequence.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"rule must be 'norm' or 'dot', not {rule!r}")
    full, w = capacity.vector(), np.array(weights)
    need = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], 1)
    if len(need) and (need > full).any():
        raise ValueError("a piece exceeds what one sequence holds")
    need /= full
    used = np.zeros(len(lengths), np.int64)
    free = np.ones((len(lengths), 3))
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    still_open, bins = np.zeros(0, np.int64), 0
    least = need.min(0) - 1e-12 if len(need) else None
    for i in np.argsort(-lengths, kind="stable"):
        v, r = need[i], free[still_open]
        fits = np.flatnonzero((r >= v - 1e-12).all(1))
        if len(fits):
            r = r[fits]
            cost = ((r - v) ** 2) @ w if rule == "norm" else r @ (w * v)
            k = still_open[fits[np.argmin(cost)]]
        else:
            k, bins = bins, bins + 1
            still_open = np.append(still_open, k)
        place[i], offset[i] = k, used[k]
        used[k] += lengths[i]
        free[k] -= v
        if (free[k] < least).any():
            still_open = still_open[still_open != k]
    return place, offset


def pack(pieces: DataFrame, expected_pieces: int, capacity: Capacity = Capacity(),
         weights: tuple[float, float, float] = (1.0, 0.1, 0.1), rule: str = "norm") -> DataFrame:
    """``pieces`` (any columns, with ``length``) with ``sequence_id`` and ``offset``, gapless from 0.

    ``expected_pieces`` is about how many rows there are; it sets the number of
    blocks, not the result's completeness.  Blocks are drawn by a hash of the
    row, so equal rows and hot keys spread only as far as some column differs.
    """
    blocks = max(1, round(expected_pieces / PIECES_PER_BLOCK))
    names = pieces.columns
    clash = {"sequence_id", "offset"} & set(names)
    if clash:
        raise ValueError(f"columns {sorted(clash)} are already there")

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        table = rows.select(names)
        bins, offsets = best_fit(table["length"].to_numpy(), capacity, weights, rule)
        return table.append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32))).append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    keys = [c for c in names if c != "ids"]
    return (pieces.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
            .groupBy("_block").applyInArrow(place, f"{schema}, sequence_id long, offset long"))
