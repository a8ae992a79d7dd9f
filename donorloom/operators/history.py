"""What became of gift records over time: outcomes, books at a closing, addresses."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money_sum
from ..functions.dates import is_epoch_date, is_real_date
from .filters import latest_version_order
from .gifts import gift_sequence_order, keyed_records
from .incremental import tombstones_after


def gift_record_outcomes(raw: DataFrame, deletes: DataFrame) -> DataFrame:
    """Every raw gift record with the record that stands for its gift, and its fate.

    ``winner_sk`` is the load key of the latest version of the same gift, the
    record's own for a gift without an id.  ``outcome`` is the first that holds:
    ``superseded`` by another version; ``no donor``, ``no amount`` or ``no date``,
    as the cleaning leaves these out; ``deleted`` by a tombstone of this very
    record; else ``kept``.  A deleted version does not bring an older one back.
    """
    newest = Window.partitionBy("client", "gift_id").orderBy(latest_version_order().desc())
    records = keyed_records(raw).withColumn("winner_sk", F.first("gift_bronze_sk").over(newest))
    dead = tombstones_after(deletes, None).withColumn("_dead", F.lit(True))
    outcome = (F.when(F.col("winner_sk") != F.col("gift_bronze_sk"), "superseded")
               .when(F.col("donor_id").isNull(), "no donor")
               .when(F.coalesce(F.col("gift_amount"), F.lit(0.0)) == 0, "no amount")
               .when(F.col("gift_date").isNull() | is_epoch_date("gift_date"), "no date")
               .when(F.col("_dead"), "deleted").otherwise("kept"))
    return records.join(dead, "gift_bronze_sk", "left").select("gift_bronze_sk", "client", "winner_sk", outcome.alias("outcome"))


def write_quarantine(raw: DataFrame, outcomes: DataFrame, path: str) -> None:
    """Set aside every raw record that is not kept, unchanged but for its
    ``winner_sk`` and ``outcome``, in a new table with a folder per outcome."""
    left_out = outcomes.filter("outcome <> 'kept'").select("gift_bronze_sk", "winner_sk", "outcome")
    (raw.join(left_out, "gift_bronze_sk").hint("rebalance", "outcome")
     .write.partitionBy("outcome").parquet(path))


def monthly_revenue_restated(raw: DataFrame, deletes: DataFrame) -> DataFrame:
    """Each month's revenue as booked at its closing, and as it stands now.

    A month closes at 00:00 UTC on the first day of the second month after it.
    Every version of a gift stands in the books from its load time (always, if
    unknown) until the next version is loaded or the version is deleted.  So one
    pass over the versions tells for each whether it counted at the closing of its
    own month and whether it counts today; no closing is replayed.
    """
    versions = Window.partitionBy("client", "gift_id").orderBy(latest_version_order().asc())
    records = keyed_records(raw).withColumns({
        "_next": F.lead(F.struct(F.col("_update_ts").alias("ts"))).over(versions)})
    dead = (deletes.filter("table_name = 'gift'").groupBy(F.col("effective_pk").alias("gift_bronze_sk"))
            .agg(F.min("delete_ts").alias("_deleted")))
    month = F.trunc("gift_date", "month")
    counted = records.filter(F.col("donor_id").isNotNull() & is_real_date("gift_date") & (F.col("gift_amount") != 0))
    counted = counted.join(dead, "gift_bronze_sk", "left").withColumns({
        "month": month, "_close": F.timestamp_seconds(F.unix_date(F.add_months(month, 2)).cast("long") * 86400)})

    def by_close(time: str) -> Column:
        return F.coalesce(F.col(time) < F.col("_close"), F.lit(False))

    loaded = F.col("_update_ts").isNull() | by_close("_update_ts")
    replaced = F.col("_next").isNotNull() & (F.col("_next.ts").isNull() | by_close("_next.ts"))
    closed = loaded & ~replaced & ~by_close("_deleted")
    current = F.col("_next").isNull() & F.col("_deleted").isNull()
    out = counted.groupBy("client", "month").agg(*[x for name, when in (("closed", closed), ("current", current)) for x in (
        F.count_if(when).alias(f"{name}_gifts"),
        F.round(F.coalesce(money_sum(F.when(when, F.col("gift_amount"))), F.lit(0.0)), 2).alias(f"{name}_revenue"))])
    return out.filter("closed_gifts + current_gifts > 0").withColumn(
        "restatement", F.round(F.col("current_revenue") - F.col("closed_revenue"), 2))


def value_runs(rows: DataFrame, group: Sequence[str], values: Sequence[str], order: Sequence[Column],
               since: Column, bucket: Column) -> DataFrame:
    """The unbroken runs of equal ``values`` in each group's history.

    One row per run: the group, ``period`` from 1, the values (never null), ``since`` of the
    run's first row as ``valid_from``, the next run's as ``valid_to`` (null for the
    last) and ``rows``.  ``order`` must order each group totally, and neither
    ``since`` nor ``bucket`` may fall along it.

    No task ever holds a whole group.  Runs are found within each bucket; then only
    the edges of a group's buckets, one row each, are put in order to tell which
    runs go on from one bucket to the next and how many began before.
    """
    group, keys = list(group), [*group, "_bucket"]
    value = F.struct(*values)
    inside = Window.partitionBy(*keys).orderBy(*order)
    rows = rows.withColumns({"_bucket": bucket, "_since": since})
    rows = rows.withColumn("_change", F.coalesce((F.lag(value).over(inside) != value).cast("int"), F.lit(0)))
    parts = (rows.withColumn("_run", F.sum("_change").over(inside)).groupBy(*keys, "_run", *values)
             .agg(F.min("_since").alias("_since"), F.count(F.lit(1)).alias("_rows")))

    edges = parts.groupBy(*keys).agg(F.min_by(value, "_run").alias("_first"), F.max_by(value, "_run").alias("_last"),
                                     F.max("_run").alias("_changes"))
    buckets = Window.partitionBy(*group).orderBy("_bucket")
    edges = edges.withColumn("_begins", F.coalesce(F.lag("_last").over(buckets) != F.col("_first"), F.lit(True)))
    begun = F.sum(F.col("_changes") + F.col("_begins").cast("int")).over(buckets)
    edges = edges.select(*keys, "_begins", (begun - F.col("_changes")).alias("_before"))

    placed = parts.join(edges, keys).withColumn("period", (F.col("_before") + F.col("_run")).cast("int"))
    starts = (F.col("_run") > 0) | F.col("_begins")
    own = F.struct("period", value.alias("value"), F.col("_since").alias("valid_from"), F.lit(None).cast(rows.schema["_since"].dataType).alias("valid_to"),
                   F.col("_rows").alias("rows"))
    ended = F.when(starts, F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast(placed.select(value).schema[0].dataType).alias("value"),
                                    F.lit(None).cast(rows.schema["_since"].dataType).alias("valid_from"), F.col("_since").alias("valid_to"), F.lit(0).cast("long").alias("rows")))
    both = placed.select(*group, F.explode(F.array_compact(F.array(own, ended))).alias("_x")).select(*group, "_x.*").filter("period > 0")
    runs = both.groupBy(*group, "period").agg(F.max("value").alias("value"), F.min("valid_from").alias("valid_from"),
                                              F.max("valid_to").alias("valid_to"), F.sum("rows").alias("rows"))
    return runs.select(*group, "period", "value.*", "valid_from", "valid_to", "rows")


def five_digit_zip(zip_code: Column | str) -> Column:
    """The five-digit part of a US ZIP code, lost leading zeros put back; longer text stays."""
    text = F.trim(F.substring_index(F.trim(zip_code), "-", 1))
    return F.lpad(text, F.greatest(F.length(text), F.lit(5)), F.lit("0"))


def donor_address_history(gifts: DataFrame) -> DataFrame:
    """The dated addresses (state and five-digit ZIP code) of each donor, from gifts that give both.

    A row per unbroken run of gifts from one address, in the order of the donor's
    gifts; a return to an earlier address is a new row.  Spelling differences start
    no run."""
    known = gifts.filter("state is not null and zip_code is not null").withColumns(
        {"state": F.upper(F.trim("state")), "zip5": five_digit_zip("zip_code")})
    day = F.to_date("gift_date")
    runs = value_runs(known, ["client", "donor_id"], ["state", "zip5"], gift_sequence_order(), day, day)
    return runs.select("client", "donor_id", "period", "state", "zip5", "valid_from", "valid_to",
                       F.col("valid_to").isNull().alias("is_current"), F.col("rows").alias("gifts"))
