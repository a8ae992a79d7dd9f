"""Incremental maintenance: merges, deletes, marks and curated sync.

Parquet tables cannot be updated in place, so every operator returns the
next version of a table; the caller writes it to a new location.  Each
operator touches only the keys a batch or a tombstone names: those keys are
found with semi and anti joins, never by rescanning history row by row.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import RunSettings
from .filters import (keep_keys, keep_latest, key_hash, latest_version_order, resolve_gift_id, split_by_keys,
                      synthetic_gift_id)
from .gifts import clean_gifts


def _ts(mark: dt.datetime) -> Column:
    return F.lit(mark).cast("timestamp")


def tombstones_after(deletes: DataFrame, mark: dt.datetime | None, table_name: str = "gift") -> DataFrame:
    """Distinct keys tombstoned for ``table_name`` (exact) after ``mark``."""
    d = deletes.filter(F.col("table_name") == F.lit(table_name))
    if mark is not None:
        d = d.filter(F.col("delete_ts") > _ts(mark))
    return d.select(F.col("effective_pk").alias("gift_bronze_sk")).distinct()


def raw_gift_keys(raw: DataFrame) -> DataFrame:
    """(client, gift_id) of raw records, synthetic where the record has none."""
    return raw.select("client", F.coalesce(resolve_gift_id(), synthetic_gift_id()).alias("gift_id"))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Insert or replace rows of ``target`` by ``keys`` with those of ``batch``.

    Columns in ``keep`` (such as ``ingest_ts``) keep the target's value for
    replaced rows.  Replaying the same batch gives the same table.
    """
    keys = list(keys)
    out_batch = batch
    if keep:
        old = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep])
        out_batch = batch.join(old, on=keys, how="left").withColumns(
            {c: F.coalesce(F.col(f"_old_{c}"), F.col(c)) for c in keep}).drop(*[f"_old_{c}" for c in keep])
    rest = target.join(batch.select(*keys).distinct(), on=keys, how="left_anti")
    return rest.unionByName(out_batch.select(*target.columns))


def upsert_gifts(stored: DataFrame, batch_raw: DataFrame, history_raw: DataFrame,
                 settings: RunSettings, keep: Sequence[str] = ()) -> DataFrame:
    """Merge a batch of raw gift records into the stored cleaned gifts.

    Every gift id the batch touches is rebuilt from all of its raw records
    (``history_raw`` restricted by a semi join to the touched ids), so the
    result equals a full rebuild: a winning batch version replaces the stored
    row, a winning version that fails the filters removes it, a gift moved to
    another donor appears once under its new donor, and an older re-sent
    version changes nothing.
    """
    touched = raw_gift_keys(batch_raw).distinct()
    hist = history_raw.withColumn("_gid", F.coalesce(resolve_gift_id(), synthetic_gift_id()))
    hist = hist.join(touched.withColumnRenamed("gift_id", "_gid"), on=["client", "_gid"], how="left_semi")
    rebuilt = clean_gifts(hist.drop("_gid"), settings)
    rest = stored.join(touched, on=["client", "gift_id"], how="left_anti")
    if keep:
        old = stored.select("client", "gift_id", *[F.col(c).alias(f"_old_{c}") for c in keep])
        rebuilt = rebuilt.join(old, on=["client", "gift_id"], how="left").withColumns(
            {c: F.coalesce(F.col(f"_old_{c}"), F.col(c)) for c in keep}).drop(*[f"_old_{c}" for c in keep])
    return rest.unionByName(rebuilt.select(*stored.columns))


def upsert_versions(stored: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Merge a batch of raw records into the stored latest versions.

    For each (client, gift id) the batch touches, the stored version and the
    batch's versions compete by load order; untouched versions are carried
    over.  Only the stored table and the batch are read, never the raw
    history.  Replaying a batch changes nothing.
    """
    from .gifts import keyed_records
    recs = keyed_records(batch_raw).select(*stored.columns)
    keys = ["client", "gift_id"]
    named, others = split_by_keys(stored, keys, recs.select(key_hash(keys).alias("_hash")))
    new = keep_latest(named.unionByName(recs), keys, latest_version_order())
    return others.unionByName(new.select(*stored.columns))


def apply_deletes(target: DataFrame, deletes: DataFrame, mark: dt.datetime | None,
                  table_name: str = "gift", key: str = "gift_bronze_sk") -> DataFrame:
    """Remove rows whose key is tombstoned for ``table_name`` after ``mark``."""
    dead = tombstones_after(deletes, mark, table_name).withColumnRenamed("gift_bronze_sk", key)
    return target.join(dead, on=key, how="left_anti")


def donors_of_deleted_gifts(gifts: DataFrame, deletes: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Distinct (client, donor_id) owning a gift tombstoned after ``mark``;
    taken before the delete is applied."""
    dead = tombstones_after(deletes, mark)
    return gifts.join(dead, on="gift_bronze_sk", how="left_semi").select("client", "donor_id").distinct()


def touched_donors(old_gifts: DataFrame, new_gifts: DataFrame, batch_raw: DataFrame,
                   deleted_donors: DataFrame) -> DataFrame:
    """Donors whose metrics a batch or delete may change: donors of rebuilt
    gifts (new owners), donors that owned a touched gift id before (old
    owners, also when the gift now fails the filters), and donors of deleted
    gifts."""
    touched_ids = raw_gift_keys(batch_raw).distinct()
    new_owners, old_owners = (keep_keys(g.select("client", "gift_id", "donor_id"), touched_ids, ["client", "gift_id"])
                              .select("client", "donor_id") for g in (new_gifts, old_gifts))
    return new_owners.unionByName(old_owners).unionByName(deleted_donors.select("client", "donor_id")).distinct()


def impacted_history(gifts: DataFrame, donors: DataFrame) -> DataFrame:
    """Every current gift of the given donors, for recomputing their metrics."""
    return gifts.join(donors.select("client", "donor_id").distinct(), on=["client", "donor_id"], how="left_semi")


def drop_orphan_donors(donor: DataFrame, gifts: DataFrame) -> DataFrame:
    """Keep only donors that still have a gift."""
    return donor.join(gifts.select("client", "donor_id").distinct(), on=["client", "donor_id"], how="left_semi")


def next_watermark(raw: DataFrame, deletes: DataFrame, table_name: str = "gift",
                   stage: str = "staged") -> DataFrame:
    """Next update and delete marks per tenant.

    The update mark is the source load time (latest ``_update_ts``), not the
    write time.  The delete mark is the latest tombstone time of the table,
    the same for every tenant: a one-row aggregate joined on a constant key.
    """
    upd = raw.groupBy("client").agg(F.max("_update_ts").alias("update_mark")).withColumn("_k", F.lit(1))
    dm = (deletes.filter(F.col("table_name") == F.lit(table_name))
          .agg(F.max("delete_ts").alias("delete_mark")).withColumn("_k", F.lit(1)))
    out = upd.join(F.broadcast(dm), on="_k", how="left")
    return out.select("client", F.lit(table_name).alias("table_name"), F.lit(stage).alias("stage"),
                      "update_mark", "delete_mark")


def upsert_marks(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Replace the marks of the (client, table, stage) keys in ``new``."""
    if stored is None:
        return new
    return upsert(stored, new, ["client", "table_name", "stage"])


def publish_incremental(curated: DataFrame, staged: DataFrame, mark: dt.datetime | None,
                        keys: Sequence[str] = ("client", "gift_id")) -> DataFrame:
    """Merge staged rows newer than the curated mark (or without load time)
    into curated by ``keys``.  Deletes are synced separately."""
    newer = staged if mark is None else staged.filter(F.col("update_ts").isNull() | (F.col("update_ts") > _ts(mark)))
    return upsert(curated.select(*staged.columns), newer, keys)


def sync_deletes(curated: DataFrame, staged: DataFrame, key: str = "gift_bronze_sk") -> DataFrame:
    """Keep curated rows whose key still exists in staged."""
    return curated.join(staged.select(key).distinct(), on=key, how="left_semi")


def sync_columns(curated: DataFrame, staged: DataFrame) -> tuple[DataFrame, bool]:
    """Drop curated columns staged no longer has.

    Returns the new curated table and whether it must be replaced outright
    (a column kept under a changed type cannot be carried over; then the
    staged table replaces curated).
    """
    stypes = {f.name: f.dataType for f in staged.schema.fields}
    keep = [f.name for f in curated.schema.fields if f.name in stypes]
    if any(curated.schema[c].dataType != stypes[c] for c in keep):
        return staged, True
    return curated.select(*keep), False


def replace_where(target: DataFrame, rows: DataFrame, predicate: Column) -> DataFrame:
    """Delete the slice of ``target`` matching ``predicate`` and append ``rows``."""
    return target.filter(~F.coalesce(predicate, F.lit(False))).unionByName(rows.select(*target.columns))


def schema_changes(stored: T.StructType, current: T.StructType) -> list[tuple[str, str | None, str | None]]:
    """(column, stored type, current type) of every added, dropped or retyped column."""
    a = {f.name: f.dataType.simpleString() for f in stored.fields}
    b = {f.name: f.dataType.simpleString() for f in current.fields}
    return [(n, a.get(n), b.get(n)) for n in sorted(set(a) | set(b)) if a.get(n) != b.get(n)]


def reload_on_schema_change(stored: T.StructType | None, current: T.StructType) -> bool:
    """A full load is due when there is no stored schema or it differs."""
    return stored is None or bool(schema_changes(stored, current))


def max_gift_dates(trx: DataFrame, curated: DataFrame) -> DataFrame:
    """Freshness per tenant: latest gift date of the transactions
    (``trx_parquet``) and of the curated gifts (``curated``, null if none)."""
    a = trx.groupBy("client").agg(F.max("gift_date").alias("trx_parquet"))
    b = curated.groupBy("client").agg(F.max("gift_date").alias("curated"))
    return a.join(b, on="client", how="left")


def upsert_freshness(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Replace each tenant's freshness row (never add a second one)."""
    return new if stored is None else upsert(stored, new, ["client"])
