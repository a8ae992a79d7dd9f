"""A stored table of gift versions in which a merge rewrites only what changed.

The latest version of every gift lies in one of a fixed number of buckets, by a
hash of its tenant and id.  A merge finds the buckets in which a batch brings a
newer version and overwrites these; the files of all others stay as they are.
Rows are never taken out: a gift that no longer counts is left out when the table
is read, so a bucket cannot go stale by running empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunSettings
from ..operators.filters import keep_latest, key_hash, latest_version_order, split_by_keys
from ..operators.gifts import clean_from_versions, keyed_records, latest_versions
from ..operators.incremental import apply_deletes

KEYS = ["client", "gift_id"]
_PREFIX = "bucket_of_"


def _bucketed(rows: DataFrame, column: str) -> DataFrame:
    buckets = int(column.removeprefix(_PREFIX))
    return rows.withColumn(column, F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int"))


def create(raw: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the latest version of every gift of ``raw`` to a new table.

    ``buckets`` stays fixed for the table's life (it is part of the column's name);
    choose it so that one bucket is a few hundred megabytes."""
    column = f"{_PREFIX}{buckets}"
    _bucketed(latest_versions(raw), column).hint("rebalance", column).write.partitionBy(column).parquet(path)


def merge(spark: SparkSession, path: str, batch: DataFrame) -> list[int]:
    """Bring the table up to date with a batch of raw records; the buckets written anew.

    Older versions that come again change nothing, so a replayed batch writes
    nothing.  The new files are complete before the old ones of a bucket go; a merge
    that was cut off is repeated with the same batch."""
    stored = spark.read.parquet(path)
    column = next(c for c in stored.columns if c.startswith(_PREFIX))
    records = _bucketed(keep_latest(keyed_records(batch), KEYS, latest_version_order()), column).select(*stored.columns)
    hashes = records.select(key_hash(KEYS).alias("_hash"))
    versions, _ = split_by_keys(stored.select(*KEYS, column, latest_version_order().alias("_stored")), KEYS, hashes)
    newer = records.withColumn("_own", latest_version_order()).join(versions, [*KEYS, column], "left").filter(
        F.col("_stored").isNull() | (F.col("_own") > F.col("_stored")))
    touched = sorted(r[0] for r in newer.select(column).distinct().collect())
    if touched:
        # gifts that the batch does not name lie by bucket already and are copied as they lie
        named, others = split_by_keys(stored.filter(F.col(column).isin(touched)), KEYS, hashes)
        both = named.unionByName(records.filter(F.col(column).isin(touched)))
        (others.unionByName(keep_latest(both, KEYS, latest_version_order()).hint("rebalance", column))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    return touched


def read_gifts(spark: SparkSession, path: str, deletes: DataFrame, settings: RunSettings) -> DataFrame:
    """The cleaned gifts of the table, less those with a tombstone."""
    return apply_deletes(clean_from_versions(spark.read.parquet(path), settings), deletes, None)
