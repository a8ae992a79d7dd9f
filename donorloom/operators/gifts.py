"""Gift conformance: cleaning, calendar, donor profile and gift sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import RunSettings
from ..functions.dates import fiscal_year, is_real_date
from ..functions.text import (GIFT_SENTINELS, is_landing_code, list_slot_code, nullify, pad_source_code, strip_float_zeros,
                              strip_one_float_suffix)
from ..schemas import CLEAN_GIFT, RAW_GIFT
from .conform import add_missing_columns, normalize_headers, nullify_sentinels
from .ranking import row_number_within
from .filters import (drop_suppressed_gifts, keep_complete_gifts, keep_latest, latest_version_order, resolve_gift_id,
                      synthetic_gift_id)


def clean_donor_id(c: Column | str = "DonorID") -> Column:
    """Donor id less one trailing ``.0``; null, ``nan``, ``None`` and empty
    text are missing."""
    c = F.col(c) if isinstance(c, str) else c
    return nullify(strip_one_float_suffix(nullify(c, GIFT_SENTINELS)), ("",))


def conform_gift_records(raw: DataFrame) -> DataFrame:
    """Record-level conformance of raw gifts, before deduplication.

    Resolves the gift id from its two spellings, normalises headers, turns
    text placeholders into nulls, and removes float suffixes from donor ids
    and list codes.  One row per raw record; ``_update_ts`` is kept for
    ordering versions.
    """
    df = add_missing_columns(raw, RAW_GIFT)
    df = df.withColumn("GiftID", resolve_gift_id()).drop("Gift_ID")
    df = normalize_headers(df)
    df = nullify_sentinels(df, GIFT_SENTINELS)
    return df.withColumns({
        "donor_id": clean_donor_id("donor_id"),
        "list_code": strip_one_float_suffix("list_code"),
    })


def gift_calendar(df: DataFrame, settings: RunSettings, date: str = "gift_date") -> DataFrame:
    """Fiscal year (int), month and calendar year (bigint) of each gift by
    its tenant's fiscal start."""
    d = F.col(date)
    return df.withColumns({
        "gift_fy": fiscal_year(d, settings.first_month("client")),
        "gift_month": F.month(d).cast("bigint"),
        "gift_cy": F.year(d).cast("bigint"),
    })


def clean_gifts(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """One cleaned row per surviving gift.

    Records of one (client, gift id) are reduced to the latest version
    (:func:`keep_latest`); only that version is then checked.  A gift goes
    when its donor is missing, its amount is null or zero, or its date is
    missing or the 1970-01-01 marker.  Records without a gift id are each a
    gift of their own with a synthetic ``_`` id.  Refunds stay.
    """
    return clean_from_versions(latest_versions(raw), settings)


def keyed_records(raw: DataFrame) -> DataFrame:
    """Conformed raw records keyed by (client, gift id), synthetic ids filled."""
    rec = conform_gift_records(raw)
    return rec.withColumn("gift_id", F.coalesce(F.col("gift_id"), synthetic_gift_id()))


def latest_versions(raw: DataFrame) -> DataFrame:
    """The latest conformed version of every (client, gift id), before the
    cleaning filters.  Stored beside the gift tables, it lets a later batch
    be merged without rereading superseded raw versions."""
    return keep_latest(keyed_records(raw), ["client", "gift_id"], latest_version_order())


def clean_from_versions(versions: DataFrame, settings: RunSettings) -> DataFrame:
    """Cleaned gifts from the latest versions: the filters, the tenants' suppressions, then the calendar."""
    kept = drop_suppressed_gifts(keep_complete_gifts(versions), settings)
    out = gift_calendar(kept.withColumnRenamed("_update_ts", "update_ts"), settings)
    return out.select(*[f.name for f in CLEAN_GIFT.fields])


def donor_gift_profile(raw: DataFrame) -> DataFrame:
    """Tag each raw record with its donor's first gift date and whether the
    donor has one or several dated records (``donor_group``) and distinct
    gift ids (``gift_history``).

    Only records with a real date count.  The per-donor aggregate is joined
    back by (client, donor): one row per donor on the build side, so a hot
    donor is a skewed join key that AQE splits, never one window task.
    """
    rec = add_missing_columns(raw, RAW_GIFT).withColumns({
        "donor_id": clean_donor_id("DonorID"),
        "_gid": resolve_gift_id(),
    })
    prof = (rec.filter(is_real_date("GiftDate") & F.col("donor_id").isNotNull())
            .groupBy("client", "donor_id")
            .agg(F.min("GiftDate").alias("first_gift_date"),
                 F.count(F.lit(1)).alias("_records"),
                 F.min("_gid").alias("_gmin"), F.max("_gid").alias("_gmax")))
    prof = prof.select(
        "client", "donor_id", "first_gift_date",
        F.when(F.col("_records") > 1, "Multi").otherwise("Single").alias("donor_group"),
        F.when(F.coalesce(F.col("_gmin") != F.col("_gmax"), F.lit(False)), "Multi")
        .otherwise("Single").alias("gift_history"))
    return rec.join(prof, on=["client", "donor_id"], how="left").drop("_gid")


def gift_date_range(gifts: DataFrame, date: str = "gift_date") -> DataFrame:
    """Earliest and latest gift date per tenant (one row per tenant)."""
    return gifts.groupBy("client").agg(F.min(date).alias("min_gift_date"),
                                       F.max(date).alias("max_gift_date"))


def gift_sequence_order() -> list[Column]:
    """Order of a donor's gifts: date ascending, amount descending, gift id
    ascending as text (so ``'10'`` precedes ``'9'``)."""
    return [F.col("gift_date").asc(), F.col("gift_amount").desc(), F.col("gift_id").asc(),
            F.col("gift_bronze_sk").asc()]


def donor_gift_number(gifts: DataFrame) -> DataFrame:
    """``gift_number``: 1-based position of each gift in its donor's history.

    House accounts can hold a large share of all gifts, so gifts are numbered
    day by day (:func:`row_number_within`), not in one task per donor.
    """
    out = row_number_within(gifts, ["client", "donor_id"], gift_sequence_order(), "gift_number",
                            F.to_date("gift_date"))
    return out.withColumn("gift_number", F.col("gift_number").cast("int"))


def flag_tracked_campaign(gifts: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """``tracked_campaign``: the gift's campaign code is a campaign code of the
    same tenant in the raw mailing plan, exactly as given; false for a null
    code.  A left join to the distinct (client, campaign) keys."""
    keys = (raw_codes.select("client", F.col("CampaignCode").alias("campaign_code"))
            .filter(F.col("campaign_code").isNotNull()).distinct()
            .withColumn("_tracked", F.lit(True)))
    out = gifts.join(keys, on=["client", "campaign_code"], how="left")
    return out.withColumn("tracked_campaign", F.coalesce(F.col("_tracked"), F.lit(False))).drop("_tracked")


def gift_level(amount: Column, settings: RunSettings, client: str = "client") -> Column:
    """The tenant's gift-level band of an amount: the label of the highest
    band whose lower bound the amount reaches (null without bands)."""
    expr = None
    for tenant, t in sorted(settings.tenants.items()):
        if not t.gift_bands:
            continue
        inner = None
        for label, lower in sorted(t.gift_bands, key=lambda b: b[1], reverse=True):
            cond = amount >= F.lit(lower)
            inner = F.when(cond, F.lit(label)) if inner is None else inner.when(cond, F.lit(label))
        cond = F.col(client) == F.lit(tenant)
        expr = F.when(cond, inner) if expr is None else expr.when(cond, inner)
    return F.lit(None).cast("string") if expr is None else expr


def first_gift_amount(gifts: DataFrame, settings: RunSettings) -> DataFrame:
    """``first_amount``: the amount of the donor's first gift, the larger one of a day.

    An aggregate per donor is joined back; without any gift bands nobody asks for the
    amount, and there is no join."""
    if not any(t.gift_bands for t in settings.tenants.values()):
        return gifts.withColumn("first_amount", F.lit(None).cast("double"))
    first = gifts.groupBy("client", "donor_id").agg(
        F.min(F.struct(F.col("gift_date"), (-F.col("gift_amount")).alias("less"))).alias("_first"))
    first = first.select("client", "donor_id", (-F.col("_first.less")).alias("first_amount"))
    return gifts.join(first, on=["client", "donor_id"], how="left")


def file_health_attributes(gifts: DataFrame, settings: RunSettings) -> DataFrame:
    """Segmentation attributes of each gift and its donor.

    ``gift_level``: the band of the gift amount (tenant ``gift_bands``, the
    last band whose lower bound is reached); ``gift_month_name``: the month
    name of the gift; ``gift_amount_flag``: ``Refund`` below zero, ``Major``
    from the major-gift amount, else ``Regular``; ``join_level``: the band of
    the donor's first gift amount (:func:`first_gift_amount`, unless ``gifts`` has it already).
    """
    def band(amount: Column) -> Column:
        return gift_level(amount, settings)

    out = gifts if "first_amount" in gifts.columns else first_gift_amount(gifts, settings)
    amt = F.col("gift_amount")
    return out.withColumns({
        "gift_level": band(amt),
        "gift_month_name": F.date_format("gift_date", "MMMM"),
        "gift_amount_flag": F.when(amt < 0, "Refund").when(amt >= settings.major_gift, "Major")
        .otherwise("Regular"),
        "join_level": band(F.col("first_amount")),
    }).drop("first_amount")


def white_mail_codes(gifts: DataFrame, settings: RunSettings, code: str = "source_code") -> DataFrame:
    """Fill blank source codes with the tenant's white-mail rule, when it has one."""
    rules = {n: t.white_mail for n, t in settings.tenants.items() if t.white_mail is not None}
    if not rules:
        return gifts
    expr = None
    for tenant, rule in sorted(rules.items()):
        cond = F.col("client") == F.lit(tenant)
        expr = F.when(cond, rule()) if expr is None else expr.when(cond, rule())
    return gifts.withColumn(code, F.coalesce(F.col(code), expr))


def clean_gift_codes(gifts: DataFrame, settings: RunSettings) -> DataFrame:
    """Bring the codes of gifts into the form of the source-code dimension.

    The code is repaired; ``slot_code`` is its list-slot form; then float suffixes go
    from the code and the list code, and codes of a landing page get package ``LAND``.
    Case is kept.  A missing code stays missing and leaves the package alone."""
    repaired = pad_source_code("source_code", settings.code_width, settings.code_fill)
    code = strip_float_zeros(repaired)
    return gifts.withColumns({
        "slot_code": list_slot_code(repaired, "campaign_code"),
        "source_code": code,
        "list_code": strip_float_zeros("list_code"),
        "package_id": F.when(is_landing_code(code), F.lit("LAND")).otherwise(F.col("package_id")),
    })
