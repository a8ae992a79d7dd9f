"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its distinct word shingles.  Of ``BANDS * ROWS``
minima under random orders, whole ones form band keys, and the lowest two bits
of each are kept, packed in four numbers.  Documents that share a band key are
candidates; equal bits, corrected for chance, estimate their similarity, and
candidates far below the threshold go.  What remains is confirmed on the full
shingle sets, so no link is wrong.  Two documents just at the threshold share
no band key with a chance of 1 in 190,000.

Large groups never meet pair by pair.  Documents with equal sets count as one.
Then each document is compared with one partner, the smallest document of the
bands they share most, and the confirmed links give components.  Only bands
that still hold several components compare documents across them, and only those
that have enough shingles in common with any other: many edited copies of one
text, each changed in its own places, are ruled out without being compared.  For
the others ``FINE_HASHES`` minima sharpen the estimate before sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components, relabel
from .marks import rows_of
from .staging import Stage
from .words import SHINGLE_WORDS, chunks, mix, powers, shingles, split_words

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
_ORDERS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = [f"bits{i}" for i in range(HASHES * 2 // 64)]
#: More minima for the documents that must be compared with many others.
FINE_HASHES = 1024
_FINE_ORDERS = np.random.default_rng(8).integers(1, 2**63, FINE_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FINE_WORDS = [f"fine{i}" for i in range(FINE_HASHES * 2 // 64)]


def distinct_shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts: their sorted distinct shingle hashes in a row, and where each text's begin."""
    for part in chunks(texts):
        found, at = shingles(split_words(part, fold_case=True), width)
        sets = [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def low_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest two bits of each minimum, 32 minima in a number."""
    return ((minima & np.uint64(3)).reshape(len(minima), -1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(2, dtype=np.uint64)


def fine_bits(sets: DataFrame) -> DataFrame:
    """``id`` and the packed low bits of ``FINE_HASHES`` minima, for sets (``id``, ``shingles``) that are not empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                found, at = part["shingles"].flatten().to_numpy().view(np.uint64), np.cumsum([0, *(len(x) for x in part["shingles"])])[:-1]
                bits = low_bits(np.stack([np.minimum.reduceat(found * order, at) for order in _FINE_ORDERS], 1))
                yield pa.RecordBatch.from_arrays([part["id"], *(_signed(bits[:, i]) for i in range(len(_FINE_WORDS)))], ["id", *_FINE_WORDS])

    columns = ", ".join(f"{c} long" for c in _FINE_WORDS)
    return sets.filter(F.size("shingles") > 0).select("id", "shingles").mapInArrow(sign, f"id {sets.schema['id'].dataType.simpleString()}, {columns}")


def signatures(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``documents`` (``id``, ``text``): ``n_shingles``; two hashes of
    the whole set; the packed low bits; the band keys.  Sets without shingles
    have no band keys."""
    kind = documents.schema["id"].dataType

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found, at in distinct_shingles(batch.column(1), width):
                n = np.diff(at)
                full, begin = n > 0, at[:-1][n > 0]
                minima = np.zeros((len(n), HASHES), np.uint64)
                whole = np.zeros((len(n), 2), np.uint64)
                if len(begin):
                    for k, order in enumerate(_ORDERS):
                        minima[full, k] = np.minimum.reduceat(found * order, begin)
                    whole[full, 0] = np.add.reduceat(mix(found), begin)
                    whole[full, 1] = np.add.reduceat(mix(found ^ np.uint64(0x5851F42D4C957F2D)), begin)
                bits = low_bits(minima)
                keys = mix((minima.reshape(len(n), BANDS, ROWS) * powers(0x9E3779B97F4A7C15, ROWS + 1)[1:]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)), _signed(keys[full].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(n), _signed(whole[:, 0]), _signed(whole[:, 1]),
                     *(_signed(bits[:, i]) for i in range(len(_WORDS))), bands],
                    ["id", "n_shingles", "set1", "set2", *_WORDS, "bands"])
                row += len(n)

    columns = ", ".join(f"{c} long" for c in ["n_shingles", "set1", "set2", *_WORDS])
    return documents.mapInArrow(sign, f"id {kind.simpleString()}, {columns}, bands array<long>")


def shingle_sets(documents: DataFrame, width: int = SHINGLE_WORDS, among: DataFrame | None = None) -> DataFrame:
    """``id`` and ``shingles``, the hashes of the full set.  ``among``: only for ids in its
    column ``id``, and a few others."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found, at in distinct_shingles(batch.column(1), width):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(at) - 1), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), _signed(found))], ["id", "shingles"])
                row += len(at) - 1

    schema = f"id {documents.schema['id'].dataType.simpleString()}, shingles array<long>"
    return documents.mapInArrow(sets, schema) if among is None else rows_of(documents, among, sets, schema)


def may_match(x: str, y: str, percent: int, words: list[str] = _WORDS, sigmas: float = 5.0) -> Column:
    """Whether sets ``x`` and ``y`` (aliases with ``n_shingles`` and the packed bits)
    can be similar enough: by size for certain, by equal low bits within ``sigmas``
    standard errors.  Two random minima agree in both bits one time in four, so
    the agreeing share is s + (1 - s) / 4 for a similarity of s."""
    sizes = [F.col(f"{a}.n_shingles") for a in (x, y)]
    share = percent / 100 + (1 - percent / 100) / 4
    hashes = 32 * len(words)
    least = hashes * (share - sigmas * (share * (1 - share) / hashes) ** 0.5)
    both = F.lit(0x5555555555555555)
    differ = [F.col(f"{x}.{w}").bitwiseXOR(F.col(f"{y}.{w}")) for w in words]
    unequal = reduce(Column.__add__, [F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(both)) for d in differ])
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (hashes - unequal >= F.lit(int(least)))


def common_shingles(sets: DataFrame) -> DataFrame:
    """``id`` and ``n_common``, the number of its shingles that another of these sets has too."""
    single = F.count("*").alias("n")
    alone = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(single, F.min("id").alias("id"))
             .filter("n = 1").groupBy("id").agg(single))
    return sets.select("id", F.size("shingles").alias("size")).join(alone, "id", "left").select("id", (F.col("size") - F.coalesce("n", F.lit(0))).alias("n_common"))


def can_overlap(x: str, y: str, percent: int) -> Column:
    """Whether the shingles that sets ``x`` and ``y`` (aliases with ``n_shingles`` and
    ``n_common``) do not have alone leave room for the needed overlap.  This is exact."""
    most = F.least(f"{x}.n_common", f"{y}.n_common")
    return 100 * most >= percent * (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles") - most)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``x``, ``y``, ...) of ids whose full ``sets`` have at least
    ``percent`` hundredths of their union in common."""
    common = F.size(F.array_intersect("x_set", "y_set"))
    return (pairs.join(sets.select(F.col("id").alias("x"), F.col("shingles").alias("x_set")), "x")
            .join(sets.select(F.col("id").alias("y"), F.col("shingles").alias("y_set")), "y")
            .filter(100 * common >= percent * (F.size("x_set") + F.size("y_set") - common)).select(*pairs.columns))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: its shingle count, its group of near-duplicates and whether it stays.

    Two documents are linked if their sets of distinct ``width``-word shingles
    (A-Z as a-z) have at least ``percent`` hundredths of their union in common.
    ``component_id`` is the smallest id reachable over links; ``kept`` marks that
    document.  A text with fewer words is one shingle; one without words, or
    null, has none and is linked with nothing, and so is a row without an id.
    Ids are otherwise unique integers; other columns are ignored.
    """
    stage = Stage(documents.sparkSession)
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stage.write(signatures(documents, width), "signatures")
    member = signed.filter("n_shingles > 0 and id is not null").groupBy("set1", "set2").agg(F.min("id").alias("first_id"))
    first = stage.write(signed.join(member.select(F.col("first_id").alias("id")), "id", "left_semi"), "distinct")
    slim = first.drop("set1", "set2", "bands")

    keys = first.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("partner"), F.count("*").alias("n")).filter("n > 1").drop("n")
    shared = stage.write(keys.join(shared, "band"), "bands")

    star = (shared.filter("id > partner").groupBy("id", "partner").count()
            .groupBy("id").agg(F.max_by("partner", F.struct("count", "partner")).alias("partner")))
    star = (slim.alias("x").join(star, "id").join(slim.alias("y"), F.col("partner") == F.col("y.id"))
            .filter(may_match("x", "y", percent)).select(F.col("x.id").alias("x"), F.col("y.id").alias("y")))
    star = stage.write(star, "star")
    partners = stage.write(star.selectExpr("stack(2, x, y) id").distinct(), "partners")
    sets = Stage(documents.sparkSession)
    groups = components(confirmed(star, sets.write(shingle_sets(documents, width, partners), "sets"), percent), stage)
    sets.clear()

    placed = relabel(shared.select("band", "id", F.col("id").alias("component")), "component", groups)
    sizes = placed.groupBy("band", "component").count()
    mixed = (sizes.groupBy("band").agg(F.count("*").alias("n"), F.max_by("component", F.struct("count", "component")).alias("main"))
             .filter("n > 1").drop("n"))
    placed = stage.write(placed.join(mixed, "band"), "mixed")
    compared = stage.write(placed.select("id").distinct(), "compared")
    sets = stage.write(shingle_sets(documents, width, compared).join(compared, "id", "left_semi"), "sets")
    common = common_shingles(sets).join(first.select("id", "n_shingles", "bands"), "id").filter(100 * F.col("n_common") >= percent * F.col("n_shingles"))
    common = stage.write(common, "common")
    fine = fine_bits(sets.join(common.select("id"), "id", "left_semi"))
    placed = placed.join(stage.write(common.join(fine, "id"), "fine"), "id")
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("band")  # not in every band that two share
    across = (placed.filter("component != main").alias("x").join(placed.alias("y"), "band")
              .filter("x.component != y.component and (y.component = y.main or x.id < y.id)").filter(can_overlap("x", "y", percent) & may_match("x", "y", percent, _FINE_WORDS) & once)
              .select(F.col("x.id").alias("x"), F.col("y.id").alias("y"), F.col("x.component").alias("x_in"), F.col("y.component").alias("y_in")).distinct())
    joined = components(confirmed(stage.write(across, "across"), sets, percent).select("x_in", "y_in"), stage)

    classes = member.select("set1", "set2", F.col("first_id").alias("component_id"))
    classes = relabel(relabel(classes, "component_id", groups), "component_id", joined)
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    found = (signed.select("id", "n_shingles", "set1", "set2").join(classes, ["set1", "set2"], "left")
             .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))
    found = Stage(documents.sparkSession).write(found, "groups")
    stage.clear()
    return found
