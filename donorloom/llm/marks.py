"""Which rows of a large table have a wanted key, told without shuffling the table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
_BITMAP = 1 << 15  # bits that Spark's bitmap functions put in one row


class Marks:
    """A bit for each wanted 64-bit hash, in a table of at most ``MOST_BITS`` (128 MB).

    No wanted hash is missed.  Of others one in eight or fewer is taken for a wanted one while
    the table can grow with their number, up to about 130 million; a later join
    on the few rows found removes these.  With more ``probes``, each hash has as many
    bits, and far fewer others have all of theirs set.
    """

    def __init__(self, hashes: DataFrame, probes: int = 1):
        """``hashes``: one column of hashes, cheap to read twice; ``probes``: 1 to 3."""
        wanted = 8 * hashes.count()
        self.size = min(MOST_BITS, max(LEAST_BITS, 1 << wanted.bit_length()))
        self.shifts = range(0, 17 * probes, 17)
        bits = [F.pmod(F.shiftrightunsigned(hashes[0], k), F.lit(self.size)) + 1 for k in self.shifts]
        place = hashes.select(F.explode(F.array(*bits)).alias("at"))
        rows = place.groupBy(F.bitmap_bucket_number("at").alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        self.bits = np.zeros(self.size // 8, np.uint8)
        for r in rows.collect():
            begin = (r["row"] - 1) * _BITMAP // 8
            self.bits[begin:begin + _BITMAP // 8] = np.frombuffer(r["bits"], np.uint8)

    def __contains__(self, value: int) -> bool:
        return bool(self.of(np.array([value]))[0])

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be wanted."""
        found = np.ones(len(hashes), bool)
        for k in self.shifts:
            at = (hashes.view(np.uint64) >> np.uint64(k)) % np.uint64(self.size)
            found &= (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def marks_of(ids: DataFrame) -> Marks:
    """Marks of the column ``id``, for :func:`rows_of`."""
    return Marks(ids.select(F.xxhash64("id")))


def rows_of(documents: DataFrame, ids: DataFrame | Marks, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
            schema: str | None = None) -> DataFrame:
    """The rows of ``documents`` (``id`` and other columns) whose id is in the column
    ``id`` of ``ids``, and a few others.  Texts stay where they are.

    ``then``: what to make of these rows, with its ``schema``.  It runs in the same
    Python worker, where a second ``mapInArrow`` would take another one for each task."""
    marks = ids if isinstance(ids, Marks) else marks_of(ids)
    names = documents.columns

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(names).filter(pa.array(marks.of(batch["_hash"].to_numpy())))

    hashed = documents.withColumn("_hash", F.xxhash64("id"))
    return hashed.mapInArrow(lambda batches: then(choose(batches)), schema) if then else hashed.mapInArrow(choose, documents.schema)
