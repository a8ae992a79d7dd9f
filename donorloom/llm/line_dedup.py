"""Removal of repeated lines across documents by an exact set-similarity join.

A line is the set of its word shingles.  Shingles are ordered by how rare they
are in the corpus, and two lines that are similar enough must share one of the
rarest few of each (the prefix), at positions and with set sizes that leave
room for the needed overlap.  Pairs that pass are verified on the full sets.

Lines with equal sets are one class from the start, so a line that a third of
all documents repeat is joined once.  To be removed, a line needs only one
earlier match: each class is first compared with the earliest line that shares
a prefix shingle, and only classes left without a match are then compared with
all earlier lines that do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .counters import hashed_counts
from .marks import Marks, marks_of, rows_of
from .near_duplicates import _signed
from .staging import Stage
from .words import SHINGLE_WORDS, Texts, Words, chunks, mix, shingles, split_words

COUNTERS = 1 << 20  # a power of two
_NEWLINE = 0x0A
#: Parts the marks of a document's lines.
LINE_STEP = 1_000_003


@dataclass
class Lines:
    """The lines with words of some texts: line i is line ``number[i]`` of text ``text[i]``,
    has the words from ``words.first[i]`` and the shingles ``found`` from ``at[i]``."""

    text: np.ndarray
    number: np.ndarray
    words: Words
    found: np.ndarray
    at: np.ndarray


def split_lines(part: Texts, width: int) -> Lines:
    words = split_words(part, fold_case=True)
    breaks = np.cumsum(part.data == _NEWLINE, dtype=np.int64)
    text = np.repeat(np.arange(len(part.at) - 1), np.diff(words.first))
    line = breaks[words.starts] + text
    first = np.flatnonzero(np.diff(line, prepend=-1))
    words = Words(words.hashes, words.starts, words.ends, np.append(first, len(line)))
    row = text[first]
    before = breaks[np.maximum(part.at[row] - 1, 0)] * (row > 0) if len(row) else row
    return Lines(row, breaks[words.starts[first]] - before, words, *shingles(words, width))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


@dataclass
class Rarity:
    """How often shingles and words occur in the lines of a corpus, as quarters of a power
    of two, in ``COUNTERS`` hashed counters each: tables of fixed size for any corpus.

    A shingle is no more frequent than its counter says, nor than its rarest word.  In a
    large corpus all counters of shingles fill up, while words still tell rare from common.
    This only orders shingles: that some share a counter costs time and never a match.
    """

    shingles: np.ndarray
    words: np.ndarray

    @staticmethod
    def of_corpus(documents: DataFrame, width: int = SHINGLE_WORDS) -> Rarity:
        def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for part in chunks(batch.column(0)):
                lines = split_lines(part, width)
                yield np.concatenate([_counter(lines.found), COUNTERS + _counter(lines.words.hashes)])

        counts = hashed_counts(documents.select("text"), count, 2 * COUNTERS)
        return Rarity(*np.minimum(4 * np.log2(1 + counts), 255).astype(np.uint8).reshape(2, COUNTERS))

    def of(self, lines: Lines, width: int) -> np.ndarray:
        """The rarity of each shingle of ``lines``: the same wherever it stands."""
        first, sizes = lines.words.first, np.diff(lines.at)
        each = self.words[_counter(lines.words.hashes)]
        least, left = each.copy(), np.repeat(first[1:], np.diff(first)) - np.arange(len(each))
        for j in range(1, width):
            inside = np.flatnonzero(left > j)
            least[inside] = np.minimum(least[inside], each[inside + j])
        start = np.arange(len(lines.found)) + np.repeat(first[:-1] - lines.at[:-1], sizes)
        return np.minimum(self.shingles[_counter(lines.found)], least[start])


def line_sets(texts: pa.Array, width: int, rarity: Rarity | None = None):
    """Runs of texts: the text and number of each line with a word, its distinct
    shingles in a row, rarest first, and where each line's begin."""
    for part in chunks(texts):
        lines = split_lines(part, width)
        found, n = lines.found, len(lines.text)
        group = np.repeat(np.arange(n), np.diff(lines.at))
        rank = np.uint64(56 - n.bit_length())
        key = group.astype(np.uint64) << np.uint64(8)
        if rarity:
            key |= rarity.of(lines, width)
        order = np.argsort(key << rank | found >> (np.uint64(64) - rank))
        found, group = found[order], group[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (group[1:] != group[:-1])
        yield part.rows.start + lines.text, lines.number, found[new], np.searchsorted(group[new], np.arange(n + 1))


def line_prefixes(documents: DataFrame, rarity: Rarity, percent: int, width: int) -> DataFrame:
    """Per line with a word: its place, two hashes of its set, the set's size, and
    its rarest shingles: all but the number that a match must share, plus one."""
    kind = documents.schema["id"].dataType.simpleString()

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, number, found, at in line_sets(batch.column(1), width, rarity):
                n = np.diff(at)
                if not len(n):
                    continue
                length = n + (-percent * n // 100) + 1
                keep = np.arange(len(found)) - np.repeat(at[:-1], n) < np.repeat(length, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), _signed(np.add.reduceat(mix(found), at[:-1])),
                     _signed(np.add.reduceat(mix(found ^ np.uint64(0x5851F42D4C957F2D)), at[:-1])), pa.array(n, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), _signed(found[keep]))],
                    ["id", "line", "set1", "set2", "n", "prefix"])

    return documents.mapInArrow(prefixes, f"id {kind}, line int, set1 long, set2 long, n int, prefix array<long>")


def may_match(x: str, y: str, percent: int) -> Column:
    """The size and positional filters for two lines (structs with ``n`` and the
    position ``pos`` of their first common shingle in order of rarity)."""
    nx, ny, px, py = (F.col(f"{a}.{c}") for c in ("n", "pos") for a in (x, y))
    overlap = F.least(nx - px, ny - py)
    return (100 * F.least(nx, ny) >= percent * F.greatest(nx, ny)) & (overlap * (100 + percent) >= percent * (nx + ny))


def _line_base(id_column: str = "id") -> Column:
    """A hash of the document, with room for the numbers of its lines."""
    return F.shiftright(F.xxhash64(id_column), 1)


def _line_hash(line: Column) -> Column:
    """The mark of a line of document ``id``."""
    return _line_base() + line.cast("long") * F.lit(LINE_STEP)


def shared_prefixes(lines: DataFrame, places: DataFrame, stage: Stage) -> DataFrame:
    """Those ``lines`` whose ``id`` is in ``places``, and a few others, with only those prefix
    shingles, as ``pos`` and ``shingle``, that another of them may have in its prefix too.  All
    others, and lines left with none, can match nothing and are not shuffled on."""
    wanted = marks_of(places)
    repeated = rows_of(lines, wanted).select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().filter("count > 1").select("shingle")
    marks = Marks(stage.write(repeated, "repeated-shingles"), probes=3)
    kept = [f.name for f in lines.schema if f.name != "prefix"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pc.list_value_length(batch["prefix"]).to_numpy().astype(np.int64)
            found = batch["prefix"].flatten().to_numpy()
            stays = marks.of(found)
            at = np.concatenate([[0], np.cumsum(stays)])[np.concatenate([[0], np.cumsum(n)])]
            pos = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n)
            pairs = pa.StructArray.from_arrays([pa.array(pos[stays], pa.int32()), pa.array(found[stays])], ["pos", "shingle"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pairs)], [*kept, "prefix"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema if f.name != "prefix")
    return rows_of(lines.select(*kept, "prefix"), wanted, choose, f"{columns}, prefix array<struct<pos int, shingle long>>").filter("size(prefix) > 0")


def full_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The place, as ``id``, and ``shingles`` of the ``wanted`` lines (``id``, ``line``), and of a few others.  Texts are not shuffled."""
    kind = documents.schema["id"].dataType.simpleString()
    marks = Marks(wanted.select(_line_hash(F.col("line"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(2).to_numpy()
            for row, number, found, at in line_sets(batch.column(1), width):
                chosen = marks.of(hashes[row] + number * LINE_STEP)
                sizes = np.diff(at)
                ends = np.concatenate([[0], np.cumsum(sizes[chosen])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[chosen])), pa.array(number[chosen], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(found[np.repeat(chosen, sizes)]))], ["id", "line", "shingles"])

    found = documents.select("id", "text", _line_base()).mapInArrow(sets, f"id {kind}, line int, shingles array<long>")
    return found.select(F.struct("id", "line").alias("id"), "shingles")


def matched(pairs: DataFrame, sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """The places ``x`` of those ``pairs`` (``x``, ``y``: structs with ``id`` and
    ``line``) whose full sets are similar enough."""
    pairs = stage.write(pairs.select(*(F.struct(f"{c}.id", f"{c}.line").alias(c) for c in "xy")).distinct(), "pairs")
    sets = rows_of(sets, pairs.select(F.explode(F.array("x", "y")).alias("id")))
    sides = [sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "xy"]
    common = F.size(F.array_intersect("x_set", "y_set"))
    return (pairs.join(sides[0], "x").join(sides[1], "y")
            .filter(100 * common >= percent * (F.size("x_set") + F.size("y_set") - common)).select("x.*").distinct())


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75,
                   width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document with repeated lines: their numbers, from 0, in ``repeated``.

    A line is repeated if an earlier one (by document id, then line number)
    has a set of distinct ``width``-word shingles (A-Z as a-z) such that at
    least ``percent`` hundredths of the union are common, whether that line is
    itself repeated or not.  A line with fewer words is one shingle.  Lines
    without words and lines of documents without an id stay.
    """
    stage = Stage(documents.sparkSession)
    documents = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
                 .filter("id is not null and text is not null"))
    lines = stage.write(line_prefixes(documents, Rarity.of_corpus(documents, width), percent, width), "lines")
    place = F.struct("id", "line")
    classes = stage.write(lines.groupBy("set1", "set2").agg(F.min(place).alias("place"), F.count("*").alias("copies")), "classes")
    placed = lines.select(place.alias("id"), "set1", "set2", "n", "prefix")
    compared = shared_prefixes(placed, classes.select(F.col("place").alias("id")), stage).groupBy("set1", "set2").agg(
        F.min("id").alias("place"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))

    keys = compared.select("place.*", "n", F.explode("prefix").alias("_key")).select("id", "line", "n", "_key.*")
    line = F.struct("id", "line", "n", "pos")
    group = Window.partitionBy("shingle")
    shared = keys.select("shingle", line.alias("x"), F.min(line).over(group).alias("y"), F.count("*").over(group).alias("size"))
    shared = stage.write(shared.filter("size > 1").drop("size"), "shared")
    place = [F.col("x.id").alias("id"), F.col("x.line").alias("line")]
    later = shared.filter("x.id != y.id or x.line != y.line")
    sets = stage.write(full_sets(documents, shared.select(*place).distinct(), width), "sets")
    near = stage.write(matched(later.filter(may_match("x", "y", percent)), sets, percent, stage), "near")
    open_lines = later.select("shingle", "x", *place).join(near, ["id", "line"], "left_anti").select("shingle", "x")
    earlier = shared.select("shingle", F.col("x").alias("y"))
    rest = open_lines.join(earlier, "shingle").filter("y.id < x.id or y.id = x.id and y.line < x.line").filter(may_match("x", "y", percent))
    near = near.unionAll(matched(rest, sets, percent, stage))

    copies = (lines.select("id", "line", "set1", "set2")
              .join(classes.filter("copies > 1").select("set1", "set2", "place"), ["set1", "set2"])
              .filter("id != place.id or line != place.line").select("id", "line"))
    found = copies.unionAll(near).groupBy(F.col("id").alias(id_column)).agg(F.array_sort(F.collect_set("line")).alias("repeated"))
    found = Stage(documents.sparkSession).write(found, "repeated")
    stage.clear()
    return found


def marked_lines(marks: Marks, doubtful: Marks | None = None) -> Callable[[Column, Column], Column]:
    """A function of a document's line base and number of lines: the lines that may be
    in ``marks``, or null if the document may be in ``doubtful``."""

    def found(base: pa.Array, lines: pa.Array) -> pa.Array:
        base, n = base.to_numpy(zero_copy_only=False), lines.to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(n)])
        number = np.arange(ends[-1]) - np.repeat(ends[:-1], n)
        hit = marks.of(np.repeat(base, n) + number * LINE_STEP)
        at = np.concatenate([[0], np.cumsum(hit)])[ends]
        open_rows = pa.array(doubtful.of(base)) if doubtful else None
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(number[hit], pa.int32()), mask=open_rows)

    # as the result is filtered and used, it would be worked out twice if it could be moved
    return F.arrow_udf(found, "array<int>").asNondeterministic()


def without_lines(documents: DataFrame, repeated: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  removed_column: str | None = None) -> DataFrame:
    """``documents`` with the lines that ``repeated`` names taken out of their
    texts; all rows and columns stay, in order.  ``removed_column``: a further
    column for the numbers of these lines.

    Texts stay where they are: tasks know the lines from marks, which may name a few
    others too.  Only documents for which marks and ``repeated`` differ are joined.
    ``repeated`` is read several times, best from a stored copy."""
    named = repeated.select(F.col(id_column).alias("id"), F.col("repeated").alias("_repeated"))
    marks = Marks(named.select(F.explode(F.transform("_repeated", _line_hash))), probes=3)
    text = F.col(text_column).cast("string")
    lines = F.coalesce(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    base = _line_base(id_column)

    told = documents.select(F.col(id_column).alias("id"), marked_lines(marks)(base, lines).alias("_told")).filter("size(_told) > 0")
    differ = told.join(named, "id", "full").filter(~F.col("_told").eqNullSafe(F.col("_repeated"))).select(_line_base())
    stage = Stage(documents.sparkSession)
    doubtful = Marks(stage.write(differ.toDF("hash"), "doubtful"), probes=3)
    stage.clear()

    rows = documents.withColumn("_repeated", marked_lines(marks, doubtful)(base, lines))
    joined = rows.filter("_repeated is null").drop("_repeated").join(named.withColumnRenamed("id", "_id"), F.col(id_column) == F.col("_id"), "left")
    kept = F.array_join(F.filter(F.split(text_column, "\n"), lambda _, i: ~F.array_contains("_repeated", i)), "\n")
    text = F.when(F.size("_repeated") > 0, kept).otherwise(F.col(text_column))

    def cut(part: DataFrame) -> DataFrame:
        return part.select(*[text.alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns],
                           *[F.coalesce("_repeated", F.array().cast("array<int>")).alias(c) for c in [removed_column] if c])

    return cut(rows.filter("_repeated is not null")).unionAll(cut(joined))
