"""Row filters and deduplication of gifts and listed codes."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunSettings
from ..functions.dates import fiscal_year, is_real_date, parse_mail_date
from ..functions.text import GIFT_ID_SENTINELS


def drop_zero_gifts(df: DataFrame, amount: str = "GiftAmount") -> DataFrame:
    """Drop gifts whose amount is null or zero (0.0 and -0.0); refunds stay."""
    return df.filter(F.col(amount).isNotNull() & (F.col(amount) != 0))


def drop_epoch_dates(df: DataFrame, date: str = "GiftDate") -> DataFrame:
    """Drop gifts dated on the 1970-01-01 marker (any time of day) or undated.
    Earlier dates such as 1899-12-30 stay."""
    return df.filter(is_real_date(date))


def keep_complete_gifts(df: DataFrame, donor: str = "donor_id", date: str = "gift_date",
                        amount: str = "gift_amount") -> DataFrame:
    """Require a donor, a real (non-marker) date and a non-zero amount."""
    return df.filter(F.col(donor).isNotNull() & is_real_date(date)
                     & F.col(amount).isNotNull() & (F.col(amount) != 0))


def keep_dated_codes(df: DataFrame, first_month: Column, mail_text: str = "MailDate") -> DataFrame:
    """Keep listed codes whose mail date parses to a fiscal year after 1900.

    Adds ``mail_date`` and ``fy``.
    """
    md = parse_mail_date(mail_text)
    out = df.withColumns({"mail_date": md, "fy": fiscal_year(md, first_month)})
    return out.filter(F.col("fy") > 1900)


def is_blank_code(c: Column) -> Column:
    """Null, empty or exactly one space."""
    return c.isNull() | c.isin("", " ")


def keep_coded_rows(df: DataFrame, campaign: str = "CampaignCode", package: str = "PackageCode") -> DataFrame:
    """Keep listed rows with both a campaign and a package code (other
    whitespace counts as a value)."""
    return df.filter(~is_blank_code(F.col(campaign)) & ~is_blank_code(F.col(package)))


def resolve_gift_id(first: str = "GiftID", second: str = "Gift_ID",
                    missing: Sequence[str] = GIFT_ID_SENTINELS) -> Column:
    """The gift id: the first spelling, or the second when the first is null
    or a placeholder; placeholders and empty text in the result are missing."""
    a, b = F.col(first), F.col(second)
    gid = F.when(a.isNull() | a.isin(*missing), b).otherwise(a)
    return F.when(gid.isin(*missing, ""), F.lit(None).cast("string")).otherwise(gid)


def with_gift_id(df: DataFrame) -> DataFrame:
    """Add the resolved ``gift_id``.  Column names resolve case-insensitively,
    so the second spelling ``Gift_ID`` is folded into it and dropped."""
    return df.withColumn("_gift_id", resolve_gift_id()).drop("Gift_ID").withColumnRenamed("_gift_id", "gift_id")


def synthetic_gift_id(key: str = "gift_bronze_sk") -> Column:
    """Stable id of a record without a gift id: ``_`` + its load key.

    Each such record is its own gift.  The load key is unique and fixed per
    record, so the id is the same across runs, partitionings and additions,
    distinct between records, and never equal to a real id (real ids do not
    start with ``_``).
    """
    return F.concat(F.lit("_"), F.col(key).cast("string"))


def assign_missing_ids(df: DataFrame, gift_id: str = "gift_id", key: str = "gift_bronze_sk") -> DataFrame:
    """Fill missing gift ids with :func:`synthetic_gift_id`; adds ``has_real_id``."""
    return df.withColumns({
        "has_real_id": F.col(gift_id).isNotNull(),
        gift_id: F.coalesce(F.col(gift_id), synthetic_gift_id(key)),
    })


def latest_version_order(update_ts: str = "_update_ts", key: str = "gift_bronze_sk") -> Column:
    """Ordering struct of record versions: loaded later wins, unknown load time
    loses, then the higher load key wins."""
    return F.struct(F.col(update_ts).isNotNull().alias("known"), F.col(update_ts).alias("ts"),
                    F.col(key).alias("sk"))


def split_by_keys(df: DataFrame, keys: Sequence[str], wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key may be among ``wanted``, and rows whose key is not.

    ``wanted`` holds hashes of keys (:func:`key_hash`) as ``_hash``.  Each sets one of 2^27
    bits, and all tasks read these bits (2 million numbers at most), so no row of ``df`` is
    shuffled.  Two keys may share a bit: the first part can hold a few rows with other
    keys, the second never holds a wanted one."""
    place = F.col("_hash").bitwiseAND(F.lit((1 << 27) - 1))
    words = wanted.select(F.shiftright(place, 6).alias("_word"), place.bitwiseAND(F.lit(63)).cast("int").alias("_bit")).groupBy(
        "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = df.withColumn("_hash", key_hash(keys)).withColumn("_word", F.shiftright(place, 6)).join(F.broadcast(words), "_word", "left")
    hit = F.coalesce(F.getbit("_bits", place.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False))
    return found.filter(hit).select(*df.columns), found.filter(~hit).select(*df.columns)


def key_hash(keys: Sequence[str]) -> Column:
    """The hash of a key for :func:`split_by_keys`."""
    return F.xxhash64(*keys)


def keep_keys(df: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``few``.  Meant for a small share of the rows: the others are not shuffled."""
    maybe, _ = split_by_keys(df, keys, few.select(key_hash(keys).alias("_hash")))
    return maybe.join(few.select(*keys), on=list(keys), how="left_semi").select(*df.columns)


def drop_keys(df: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``few``; see :func:`keep_keys`."""
    maybe, others = split_by_keys(df, keys, few.select(key_hash(keys).alias("_hash")))
    return others.unionByName(maybe.join(few.select(*keys), on=list(keys), how="left_anti").select(*df.columns))


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key may occur in several rows, and rows alone with
    their key.  Of each row only the hash of its key is shuffled."""
    counts = df.select(key_hash(keys).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    return split_by_keys(df, keys, counts.filter("_rows > 1").select("_hash"))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Meant for keys with few versions each, such as gift ids.  Most have one, so only rows
    of repeated keys are shuffled and ranked; columns nobody asks for are never read.
    """
    repeated, single = split_repeated(df, keys)
    newest = Window.partitionBy(*keys).orderBy(order.desc())
    latest = repeated.withColumn("_version", F.row_number().over(newest)).filter("_version = 1").drop("_version")
    return latest.unionByName(single)


def dedupe_gifts(df: DataFrame) -> DataFrame:
    """Keep one record per (client, gift id): the latest version.

    The gift id is resolved with :func:`resolve_gift_id` and added as
    ``gift_id`` (see :func:`with_gift_id`); records with no gift id are all
    kept.
    """
    withid = with_gift_id(df)
    keyed = withid.withColumn("_dedupe_id", F.coalesce(F.col("gift_id"), synthetic_gift_id()))
    return keep_latest(keyed, ["client", "_dedupe_id"], latest_version_order()).drop("_dedupe_id")


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key, chosen deterministically: the least row by ``order``
    (default: all remaining columns in their order)."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = list(order) if order else rest
    ordering = F.struct(*[F.col(f"`{c}`") for c in order_cols])
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in payload]), ordering).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.`{c}`").alias(c) for c in payload]).select(*df.columns)


def drop_suppressed_records(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """Raw gift records without those that match a ``record_rules`` entry of their own
    tenant.  Rules that name no text column match nothing."""
    text = {f.name for f in raw.schema if f.dataType.simpleString() == "string"}
    for tenant, t in sorted(settings.tenants.items()):
        for _, column, value in t.record_rules:
            if column in text:
                raw = raw.filter(~F.coalesce((F.col("client") == tenant) & (F.col(f"`{column}`") == value), F.lit(False)))
    return raw


def drop_suppressed_gifts(gifts: DataFrame, settings: RunSettings) -> DataFrame:
    """Gifts without those that a suppression of their own tenant matches."""
    for tenant, t in sorted(settings.tenants.items()):
        own = [(name, lambda rule=rule: (F.col("client") == tenant) & rule()) for name, rule in t.suppressions]
        gifts = apply_suppressions(gifts, own)
    return gifts


def apply_suppressions(df: DataFrame, rules) -> DataFrame:
    """Apply named suppression rules in order.

    ``rules`` is a sequence of (name, predicate) pairs where the predicate is
    a zero-argument callable returning a Column; a row is dropped when the
    predicate is true, kept when false or null.
    """
    out = df
    for _, rule in rules:
        out = out.filter(~F.coalesce(rule(), F.lit(False)))
    return out
