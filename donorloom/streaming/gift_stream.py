"""Keep the cleaned gift table current from gift records arriving as a stream.

The latest version of each (client, gift id) is Structured Streaming state:
a keyed ``max_by`` aggregation in update mode, so each micro-batch emits only
the gifts whose winning version changed, however the records are ordered or
split into batches, and a record older than the stored version changes
nothing.  Each micro-batch's changed winners are written to their own
folder named by the batch id (overwritten on a replay), so a restart after a
failure neither loses nor repeats a record: offsets and state are restored
from the checkpoint and a replayed batch rewrites the same folder.  Reading
the table takes the newest emitted version of each gift and applies the
cleaning filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import RunSettings
from ..operators.filters import keep_complete_gifts, latest_version_order, synthetic_gift_id
from ..operators.gifts import conform_gift_records, gift_calendar
from ..schemas import CLEAN_GIFT, RAW_GIFT


def latest_versions(records: DataFrame) -> DataFrame:
    """Streaming or batch: the latest conformed version per (client, gift id)."""
    rec = conform_gift_records(records)
    rec = rec.withColumn("gift_id", F.coalesce(F.col("gift_id"), synthetic_gift_id()))
    payload = [c for c in rec.columns if c not in ("client", "gift_id")]
    agg = rec.groupBy("client", "gift_id").agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in payload]), latest_version_order()).alias("w"))
    return agg.select("client", "gift_id", *[F.col(f"w.`{c}`").alias(c) for c in payload])


def start_gift_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      schema: T.StructType = RAW_GIFT, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start the stream from Parquet files arriving under ``source``, a folder
    or a glob pattern.

    Returns the running ``StreamingQuery``; with ``available_now`` it stops
    after processing what is there.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = latest_versions(reader.parquet(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/changes/_batch={batch_id}"))

    w = (versions.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _latest(changes: DataFrame) -> DataFrame:
    """Newest emitted version per (client, gift id), by micro-batch id."""
    cols = [c for c in changes.columns if c not in ("client", "gift_id", "_batch")]
    latest = changes.groupBy("client", "gift_id").agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col("_batch")).alias("w"),
        F.max("_batch").alias("_batch"))
    return latest.select("client", "gift_id", *[F.col(f"w.`{c}`").alias(c) for c in cols], "_batch")


def _snapshot_mark(spark: SparkSession, table_root: str) -> int | None:
    """Micro-batch id up to which the newest snapshot folds the changes."""
    path = f"{table_root.rstrip('/')}/snapshots"
    try:
        row = spark.read.parquet(path).agg(F.max("upto")).first()
    except AnalysisException:  # no snapshot yet
        return None
    return None if row is None else row[0]


def current_versions(spark: SparkSession, table_root: str) -> DataFrame:
    """Latest version of every gift: the newest snapshot plus the change
    folders of later micro-batches (older folders are pruned by their
    ``_batch`` partition value and never read)."""
    root = table_root.rstrip("/")
    changes = spark.read.parquet(f"{root}/changes")
    upto = _snapshot_mark(spark, root)
    if upto is None:
        return _latest(changes)
    snap = (spark.read.parquet(f"{root}/snapshots").filter(F.col("upto") == F.lit(upto)).drop("upto")
            .select(*changes.columns))
    return _latest(snap.unionByName(changes.filter(F.col("_batch") > F.lit(upto))))


def compact_gift_table(spark: SparkSession, table_root: str) -> int | None:
    """Fold all change folders into a new snapshot (one row per gift) and
    return the micro-batch id it covers.  Safe while the stream runs: the
    snapshot covers only batches already written, and readers keep using
    the previous snapshot until the new one is complete."""
    root = table_root.rstrip("/")
    versions = current_versions(spark, root).persist()
    upto = versions.agg(F.max("_batch")).first()[0]
    if upto is not None:
        versions.withColumn("upto", F.lit(upto).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{root}/snapshots/upto={upto}")
    versions.unpersist()
    return upto


def read_gift_table(spark: SparkSession, table_root: str, settings: RunSettings) -> DataFrame:
    """The cleaned gifts as of the last completed micro-batch."""
    win = current_versions(spark, table_root).drop("_batch")
    kept = keep_complete_gifts(win)
    out = gift_calendar(kept.withColumnRenamed("_update_ts", "update_ts"), settings)
    return out.select(*[f.name for f in CLEAN_GIFT.fields])
