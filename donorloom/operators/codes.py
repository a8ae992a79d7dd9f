"""The source-code dimension: listed codes, synthetic codes, placeholders and
codes inferred from gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import RunSettings
from ..functions.dates import days_between, fiscal_year, month_name, parse_mail_date
from ..functions.labels import (campaign_label, inferred_campaign_label, inferred_key, listed_key,
                                placeholder_key)
from ..functions.text import (CODE_SENTINELS, is_landing_code, list_slot_code, nullify,
                              strip_float_zeros)
from .conform import conform_to_schema, fill_processed_at, normalize_headers
from .filters import dedupe_by_key, keep_coded_rows
from .ranking import dense_rank_within


def mail_date(codes: DataFrame, text: str = "MailDate") -> DataFrame:
    """Add ``mail_date``: the parsed mixed-format mail date."""
    return codes.withColumn("mail_date", parse_mail_date(text))


def default_campaign_name(codes: DataFrame, settings: RunSettings, name: str = "CampaignName",
                          package_name: str = "PackageName", text: str = "MailDate") -> DataFrame:
    """``campaign_name``: the listed name, or ``FY{yy}_{Month}_{package name}``
    from the mail date's fiscal year and month (null without a mail date)."""
    md = parse_mail_date(text)
    fy = fiscal_year(md, settings.first_month("client"))
    yy = F.lpad(F.pmod(fy, F.lit(100)).cast("string"), 2, "0")
    made = F.concat(F.lit("FY"), yy, F.lit("_"), month_name(md), F.lit("_"),
                    F.coalesce(F.col(package_name), F.lit("")))
    return codes.withColumn("campaign_name",
                            F.when(F.col(name).isNotNull(), F.col(name)).when(md.isNotNull(), made))


def mail_date_features(codes: DataFrame, date_range: DataFrame, settings: RunSettings,
                       text: str = "MailDate") -> DataFrame:
    """``mail_date_original``, its fiscal year ``fy`` and ``days_to_latest_gift``
    (from the mail date to the tenant's latest gift; negative when the
    mailing is later).  The date range holds one row per tenant, a bound
    that does not grow with the data, so it is broadcast."""
    md = parse_mail_date(text)
    latest = date_range.select("client", F.col("max_gift_date").alias("_latest_gift"))
    out = codes.join(F.broadcast(latest), on="client", how="left")
    return out.withColumns({
        "mail_date_original": md,
        "fy": fiscal_year(md, settings.first_month("client")),
        "days_to_latest_gift": days_between(F.col("_latest_gift"), md),
    }).drop("_latest_gift")


def tag_origin(codes: DataFrame, code: str = "SourceCode") -> DataFrame:
    """``source``: ``budget_missing_sc`` for budget placeholder codes
    (``BUDGET_SC...``), else ``load_source_codes``."""
    return codes.withColumn("source", F.when(F.col(code).startswith("BUDGET_SC"), F.lit("budget_missing_sc"))
                            .otherwise(F.lit("load_source_codes")))


def landing_package(codes: DataFrame, code: str = "SourceCode", package: str = "PackageCode",
                    upper: bool = True) -> DataFrame:
    """Upper-case the code (dimension side) and set the package to ``LAND``
    when characters 8 to 11 say so.  Gift codes keep their case
    (``upper=False``); only the package rule applies to them."""
    c = F.upper(F.col(code)) if upper else F.col(code)
    return codes.withColumns({code: c, package: F.when(is_landing_code(c), F.lit("LAND"))
                              .otherwise(F.col(package))})


def rollup_quantity(codes: DataFrame, code: str = "SourceCode", qty: str = "Quantity") -> DataFrame:
    """One row per (client, code) with the quantity summed over its drops.

    ``Quantity`` becomes the total (null when all are null), ``_Quantity``
    keeps the surviving row's own value and ``rows`` counts the drops.  The
    surviving row is the least by its remaining columns, so the choice is
    deterministic.  One grouped aggregate (a null code is a group of its
    own), combined map-side.
    """
    rest = [c for c in codes.columns if c not in ("client", code)]
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    agg = codes.groupBy("client", code).agg(F.sum(qty).alias("_total"), F.count(F.lit(1)).alias("rows"),
                                           F.min_by(row, row).alias("_w"))
    out = agg.select("client", code, *[F.col(f"_w.`{c}`").alias(c) for c in rest], "_total", "rows")
    return out.withColumns({"_Quantity": F.col(qty), qty: F.col("_total")}).drop("_total")


def synth_package_codes(coded: DataFrame) -> DataFrame:
    """One synthetic code per (client, campaign, package):
    ``campaign + package + 'XXX'``, with no quantity.  Names, package cost
    and mail date come from the least row of the pair."""
    keep = [c for c in ("CampaignName", "PackageName", "PackageCPP", "MailDate") if c in coded.columns]
    one = dedupe_by_key(coded.select("client", "CampaignCode", "PackageCode", *keep),
                        ["client", "CampaignCode", "PackageCode"])
    return one.withColumns({
        "RFMCode": F.lit("XXX"),
        "SourceCode": F.concat(F.col("CampaignCode"), F.col("PackageCode"), F.lit("XXX")),
        "Quantity": F.lit(None).cast("bigint"),
    })


def synth_landing_codes(coded: DataFrame) -> DataFrame:
    """One synthetic landing-page code per (client, campaign):
    ``campaign + 'LANDXXX'`` with package ``LAND``.  Name and mail date come
    from the least row of the campaign."""
    keep = [c for c in ("CampaignName", "MailDate") if c in coded.columns]
    one = dedupe_by_key(coded.select("client", "CampaignCode", *keep), ["client", "CampaignCode"])
    return one.withColumns({
        "PackageCode": F.lit("LAND"),
        "RFMCode": F.lit("XXX"),
        "SourceCode": F.concat(F.col("CampaignCode"), F.lit("LANDXXX")),
    })


def clean_codes(raw_codes: DataFrame) -> DataFrame:
    """The tenant code rules on the listed codes (dimension side).

    Quantity rollup per code, coded rows only, plus synthetic package and
    landing codes; then the list-slot form ``_SourceCode``, float suffixes
    off list and source codes, upper-case codes and the landing package.
    """
    rolled = rollup_quantity(raw_codes)
    coded = keep_coded_rows(rolled)
    allc = (coded.unionByName(synth_package_codes(coded), allowMissingColumns=True)
            .unionByName(synth_landing_codes(coded), allowMissingColumns=True))
    allc = allc.withColumn("_SourceCode", list_slot_code("SourceCode", "CampaignCode"))
    allc = allc.withColumns({"SourceCode": strip_float_zeros("SourceCode")})
    if "ListCode" in allc.columns:
        allc = allc.withColumn("ListCode", strip_float_zeros("ListCode"))
    return landing_package(allc)


def unsourced_placeholders(date_range: DataFrame, settings: RunSettings) -> DataFrame:
    """Per tenant one placeholder per calendar year from the year before the
    earliest gift to the year of the latest, plus a yearless ``XXXX`` one.

    Code and campaign ``UNSOURCED-FY{y}``, name ``Unsourced FY{y}``, label
    ``TENANT-UNSOURCED-FY{y}``, ``fy`` = y and mail date = day 1 of the
    tenant's first month in year y (null for ``XXXX``).  Rows per tenant are
    bounded by the span of calendar years.
    """
    years = date_range.select(
        "client",
        F.explode(F.concat(
            F.transform(F.sequence(F.year("min_gift_date") - 1, F.year("max_gift_date")),
                        lambda y: y.cast("string")),
            F.array(F.lit("XXXX")))).alias("y"))
    fy = F.col("y").try_cast("int")
    code = F.concat(F.lit("UNSOURCED-FY"), F.col("y"))
    return years.select(
        "client",
        code.alias("source_code"),
        code.alias("campaign_code"),
        F.concat(F.lit("Unsourced FY"), F.col("y")).alias("campaign_name"),
        F.concat(F.upper("client"), F.lit("-UNSOURCED-FY"), F.col("y")).alias("client_campaign"),
        fy.alias("fy"),
        F.when(fy.isNotNull(), F.make_timestamp_ntz(fy, settings.first_month("client"), F.lit(1),
                                                     F.lit(0), F.lit(0), F.lit(0))).alias("mail_date"),
        placeholder_key("client", "y").alias("sc_key_curated"),
    )


def listed_code_keys(raw_codes: DataFrame, code: str = "SourceCode") -> DataFrame:
    """Distinct (client, code) with their ``source_code_key`` (dense, zero-based,
    binary text order per tenant)."""
    d = raw_codes.select("client", F.col(code).alias("source_code")).distinct()
    return dense_rank_within(d, ["client"], "source_code", "source_code_key")


def unmatched_codes(gifts: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """Cleaned gifts whose source code is not a listed code of the tenant
    (exact text); null codes never match and are kept."""
    listed = raw_codes.select("client", F.col("SourceCode").alias("source_code")).distinct()
    return gifts.join(listed, on=["client", "source_code"], how="left_anti")


def estimate_mail_date(unmatched: DataFrame, settings: RunSettings) -> DataFrame:
    """Earliest gift date per (client, code or name, gift FY) of unmatched gifts.

    Rows lacking the code-or-name or the FY form one group per tenant.  A
    grouped aggregate (combined map-side) instead of a window, so a large
    group of code-less gifts is never one task.
    """
    con = F.coalesce(F.col("source_code"), F.col("campaign_name"))
    whole = con.isNotNull() & F.col("gift_fy").isNotNull()
    keyed = unmatched.select(
        "client", "gift_date",
        F.when(whole, con).alias("code_or_name"),
        F.when(whole, F.col("gift_fy")).alias("gift_fy"))
    agg = keyed.groupBy("client", "code_or_name", "gift_fy").agg(
        F.min("gift_date").alias("est_mail_date"), F.count(F.lit(1)).alias("gifts"))
    return agg.withColumn("est_fy", fiscal_year("est_mail_date", settings.first_month("client"))).select(
        "client", "code_or_name", "gift_fy", "est_mail_date", "est_fy", "gifts")


def backfill_campaign_group(raw_codes: DataFrame) -> DataFrame:
    """Most frequent listed campaign group per (client, campaign code).

    Placeholder groups count as null; repeated rows count each time; a tie
    goes to the lowest text.  ``listed_rows`` counts the chosen group's rows.
    """
    g = raw_codes.filter(F.col("CampaignCode").isNotNull()).select(
        "client", F.col("CampaignCode").alias("campaign_code"),
        nullify("CampaignGroup", CODE_SENTINELS).alias("campaign_group"))
    counts = (g.filter(F.col("campaign_group").isNotNull())
              .groupBy("client", "campaign_code", "campaign_group").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("client", "campaign_code").agg(
        F.min_by(F.struct("campaign_group", "n"), F.struct((-F.col("n")).alias("neg"), "campaign_group"))
        .alias("_b"))
    return best.select("client", "campaign_code", F.col("_b.campaign_group").alias("campaign_group"),
                       F.col("_b.n").alias("listed_rows"))


def build_listed_codes(raw_codes: DataFrame, date_range: DataFrame, settings: RunSettings) -> DataFrame:
    """The listed part of the dimension, in snake case.

    Tenant code rules (:func:`clean_codes`), mail date features, dated codes
    only, default names, processing times, origin tag, labels, keys and the
    three fiscal text columns.
    """
    c = clean_codes(raw_codes)
    c = mail_date_features(c, date_range, settings)
    c = c.filter(F.col("fy") > 1900)
    # keys come from the dated codes before the label steps, a smaller plan
    keys = dense_rank_within(c.select("client", F.col("SourceCode").alias("source_code")).distinct(),
                             ["client"], "source_code", "source_code_key")
    c = c.withColumn("fy_mail_date_original", F.col("fy"))
    c = default_campaign_name(c, settings)
    c = c.drop("CampaignName")
    c = fill_processed_at(c, settings.run_ts, source=raw_codes)
    c = tag_origin(c)
    c = normalize_headers(c.withColumnRenamed("Quantity", "quantity").withColumnRenamed("_Quantity", "raw_quantity"))
    c = c.withColumns({
        "mail_date": F.col("mail_date_original"),
        "client_campaign": campaign_label(),
        "sc_key_curated": listed_key(),
        "fy_sc": F.trim(F.col("fy").cast("string")),
        "fy_month_sc": F.trim(F.month("mail_date_original").cast("string")),
        "fy_quarter_sc": F.trim(F.quarter("mail_date_original").cast("string")),
    })
    return c.join(keys, on=["client", "source_code"], how="left")


def infer_missing_codes(gifts: DataFrame, raw_codes: DataFrame, settings: RunSettings) -> DataFrame:
    """Dimension rows for codes seen on gifts but not listed.

    One row per distinct (client, source code, campaign code, name, FY) of
    unmatched gifts, with the estimated mail date of its code-or-name and FY,
    the inferred label, the campaign's most frequent listed group, origin
    ``inferred from trx`` and key ``TENANT_trx_{code}``.
    """
    un = unmatched_codes(gifts, raw_codes)
    est = estimate_mail_date(un, settings)
    con = F.coalesce(F.col("source_code"), F.col("campaign_name"))
    whole = con.isNotNull() & F.col("gift_fy").isNotNull()
    rows = un.select("client", "source_code", "campaign_code", "campaign_name", "gift_fy",
                     F.when(whole, con).alias("code_or_name"),
                     F.when(whole, F.col("gift_fy")).alias("_est_fy_key")).distinct()
    est = est.select(F.col("client").alias("_e_client"), F.col("code_or_name").alias("_e_con"),
                     F.col("gift_fy").alias("_e_fy"), F.col("est_mail_date").alias("mail_date"),
                     F.col("est_fy").alias("fy"))
    # code-less rows form one group per tenant with null keys: a null-safe join
    cond = ((rows.client == est._e_client) & rows.code_or_name.eqNullSafe(est._e_con)
            & rows._est_fy_key.eqNullSafe(est._e_fy))
    rows = rows.join(est, cond, how="left").drop("_e_client", "_e_con", "_e_fy")
    groups = backfill_campaign_group(raw_codes).select("client", "campaign_code", "campaign_group")
    rows = rows.join(groups, on=["client", "campaign_code"], how="left")
    return rows.select(
        "client", "source_code", "campaign_code", "campaign_name", "gift_fy", "mail_date", "fy",
        "campaign_group",
        inferred_campaign_label(fy="gift_fy").alias("client_campaign"),
        F.lit("inferred from trx").alias("source"),
        inferred_key().alias("sc_key_curated"),
    )


def union_code_dimension(listed: DataFrame, placeholders: DataFrame, inferred: DataFrame,
                         schema: T.StructType) -> DataFrame:
    """Bag union by name of the three parts, conformed to the dimension schema."""
    p = placeholders.withColumn("source", F.lit("unsourced fallbacks"))
    parts = [conform_to_schema(x, schema) for x in (listed, p, inferred)]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out
