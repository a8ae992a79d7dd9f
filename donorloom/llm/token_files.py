"""Token ids in binary files that give any token without decoding others.

An id is split into bytes, lowest first.  Level k of a file holds the k-th byte
of all ids that have one, a bitmap that tells which of them go on in level k+1,
and a rank directory: for every ``RANKED`` ids, how many went on before.  The
place of an id in the next level is thus the rank at its place in this one, so
one token costs a few small reads at computed offsets, and a run of tokens one
contiguous read a level.

Layout, all numbers little-endian: ``MAGIC``; the number of levels and the ids in
each, 64 bits each; then per level its bytes, its bitmap (lowest bit first, padded
to whole blocks of ``RANKED``) and its directory (32 bits an entry).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import Stage
from .word_ids import word_encoder
from .words import CHUNK_BYTES, chunks

MAGIC = b"tokens01"
RANKED = 512
TOKENS_PER_FILE = 1 << 24


def packed(ids: np.ndarray) -> bytes:
    """A file's content for up to 2^32 unsigned 32-bit ids."""
    rest, counts, parts = ids.astype(np.uint32, copy=False), [], []
    while len(rest) or not counts:
        goes_on = rest > 0xFF
        blocks = -(-len(rest) // RANKED)
        bitmap = np.zeros(blocks * RANKED // 8, np.uint8)
        bits = np.packbits(goes_on, bitorder="little")
        bitmap[:len(bits)] = bits
        ranks = np.cumsum(np.bitwise_count(bitmap).reshape(blocks, RANKED // 8).sum(1, dtype=np.int64))
        counts.append(len(rest))
        parts += [rest.astype(np.uint8).tobytes(), bitmap.tobytes(), np.concatenate([[0], ranks])[:blocks].astype("<u4").tobytes()]
        rest = rest[goes_on] >> np.uint32(8)
    return b"".join([MAGIC, np.array([len(counts), *counts], "<u8").tobytes(), *parts])


class TokenFile:
    """Reads from a file by its offsets; ``source`` is any seekable Arrow file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        if self._read(0, 8).tobytes() != MAGIC:
            raise ValueError("not a token file")
        levels = int(self._read(8, 8).view("<u8")[0])
        self.counts = self._read(16, 8 * levels).view("<u8").astype(int).tolist()
        self.offsets, at = [], 16 + 8 * levels
        for n in self.counts:
            blocks = -(-n // RANKED)
            self.offsets.append((at, at + n, at + n + blocks * RANKED // 8))
            at += n + blocks * (RANKED // 8 + 4)

    def _read(self, offset: int, size: int) -> np.ndarray:
        self.source.seek(offset)
        return np.frombuffer(self.source.read(size), np.uint8)

    def __len__(self) -> int:
        return self.counts[0]

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, 1)[0])

    def read(self, first: int, n: int) -> np.ndarray:
        """The ids from ``first`` on, ``n`` of them."""
        if first < 0 or n < 0 or first + n > len(self):
            raise IndexError(f"ids {first} to {first + n} of {len(self)}")
        ids, where = np.zeros(n, np.uint32), np.arange(n)
        for level, (at, bitmap, ranks) in enumerate(self.offsets):
            if not n:
                break
            ids[where] |= self._read(at + first, n).astype(np.uint32) << np.uint32(8 * level)
            block = first // RANKED
            byte = block * RANKED // 8
            bits = np.unpackbits(self._read(bitmap + byte, -(-(first + n) // 8) - byte), bitorder="little")
            before, here = bits[:first - block * RANKED], bits[first - block * RANKED:][:n].astype(bool)
            first = int(self._read(ranks + 4 * block, 4).view("<u4")[0]) + int(before.sum())
            where = where[here]
            n = len(where)
        return ids


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path there."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1, tokens_per_file: int = TOKENS_PER_FILE,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ids of all documents, each with ``end_id`` behind, in ascending order of their ids.

    ``folder``: a new folder that all executors can write to, as a URI or an absolute
    path.  ``tokenizer``: a tokenizer file that never joins characters across blanks.
    Returns the directory of the files, a row per document: ``id_column``; ``file``
    and ``first``, the place of its first token; ``n_tokens``; ``start``, the tokens
    of all documents before it.  It is stored beside the files, as Parquet.

    A null or empty text is the end id alone.  Null ids come first; rows with equal
    ids are documents of their own, in the order of a hash of their text.  A document
    lies in one file whatever its length; otherwise a file holds about
    ``tokens_per_file`` ids.  A task that is run again writes files of new names, and
    the directory names only those of the run that counted.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    names = ["id", "file", "first", "n_tokens", "part", "before"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get()
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        held, ids, lengths, size, files, before = [], [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal held, ids, lengths, size, files, before
            name = f"{task.partitionId():06d}-{files:04d}-{task.taskAttemptId()}.tokens"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(packed(np.concatenate(ids)))
            n = np.concatenate(lengths)
            first = np.cumsum(n) - n
            row = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(held), pa.array([name] * len(n)), pa.array(first), pa.array(n),
                 pa.array(np.full(len(n), task.partitionId(), np.int32)), pa.array(before + first)], names)
            held, ids, lengths, size, files, before = [], [], [], 0, files + 1, before + size
            return row

        for batch in batches:
            for part in chunks(batch.column(1), min(CHUNK_BYTES, tokens_per_file)):
                found, at = encoder.encode(part)
                held.append(batch.column(0)[part.rows.start:part.rows.stop])
                ids.append(np.insert(found, at[1:], end_id))
                lengths.append(np.diff(at) + 1)
                size += len(ids[-1])
                if size >= tokens_per_file:
                    yield flush()
        if held:
            yield flush()

    order = ["id", F.xxhash64("text")]
    directory = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
                 .repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(write, f"id {kind}, file string, first long, n_tokens long, part int, before long"))
    stage = Stage(documents.sparkSession)
    written = stage.write(directory, "files")
    parts = written.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    rows = written.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_column), "file", "first", "n_tokens", (F.col("base") + F.col("before")).alias("start"))
    rows.write.parquet(f"{folder}/directory")
    stage.clear()
    return documents.sparkSession.read.schema(rows.schema).parquet(f"{folder}/directory")


def read_tokens(directory: DataFrame, folder: str, tokens_per_task: int = TOKENS_PER_FILE) -> DataFrame:
    """``directory`` (any columns, with ``file``, ``first``, ``n_tokens`` and ``start``) with ``ids``:
    the tokens as unsigned little-endian 32-bit numbers, read from the files.

    Only the rows given are read, by their places, so a filtered directory reads no more."""
    names = directory.columns
    if "ids" in names:
        raise ValueError("column 'ids' is already there")
    tokens = directory.agg(F.sum("n_tokens")).first()[0] or 0

    def runs(file: list[str], first: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, int]]:
        """Rows that lie in a row in one file, up to about a million tokens."""
        a = 0
        for i in range(1, len(file) + 1):
            if i == len(file) or file[i] != file[a] or first[i] != first[i - 1] + n[i - 1] or first[i] - first[a] > 1 << 20:
                yield a, i
                a = i

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, source = None, None
        for batch in batches:
            file, first, n = batch["file"].to_pylist(), batch["first"].to_numpy(), batch["n_tokens"].to_numpy()
            for a, b in runs(file, first, n):
                if file[a] != name:
                    name = file[a]
                    source = TokenFile(store.open_input_file(f"{path}/{name}"))
                ids = source.read(int(first[a]), int(first[b - 1] + n[b - 1] - first[a])).astype("<u4", copy=False)
                at = first[a:b] - first[a]
                found = [ids[x:x + m].tobytes() for x, m in zip(at, n[a:b])]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array(found, pa.binary())], [*names, "ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in directory.schema)
    return directory.repartitionByRange(tokens // tokens_per_task + 1, "start").sortWithinPartitions("start").mapInArrow(read, f"{schema}, ids binary")
