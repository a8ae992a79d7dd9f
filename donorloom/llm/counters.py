"""Counts over a whole corpus in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE = 512  # counters in one row, so that batches of rows stay small for any number of tasks


def hashed_counts(rows: DataFrame, counters_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How often ``counters_of`` names each counter below ``size``, over all rows.

    Each task counts what it reads, so a frequent value costs no more than a rare
    one; slices of the tasks' tables are then added up, and the driver receives
    ``size`` numbers whatever the number of rows."""
    schema = "slice int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for named in counters_of(batch):
                np.add.at(counts, named.astype(np.int64), 1)
        for first in range(0, size, 256 * _SLICE):
            slices = [counts[a:a + _SLICE].astype("<f8").tobytes() for a in range(first, min(size, first + 256 * _SLICE), _SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(first // _SLICE, first // _SLICE + len(slices)), pa.int32()), pa.array(slices)], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_buffer(), "<f8")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slice", "counts"])

    sums = rows.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).orderBy("slice").collect()
    return np.concatenate([np.frombuffer(r["counts"], "<f8") for r in sums]) if sums else np.zeros(size)
