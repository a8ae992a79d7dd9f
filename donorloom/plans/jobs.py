"""Named jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw tables
(``gift_raw``, ``source_code_raw``, ``budget_raw``, ``delete_lookup``,
``response_curve``) and returns the DataFrame of one reporting step, for the
reporting run described by :data:`donorloom.config.DEFAULT_RUN` (run time
2026-01-01 UTC; the previous run's update and delete marks are 2025-01-01
UTC).  Jobs are lazy: nothing runs until the caller writes or collects.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_MARK, DEFAULT_RUN, EXAMPLE_RULES_RUN
from ..functions import labels
from ..functions.dates import fiscal_year
from ..functions.dates import parse_mail_date as parse_mail_date_rule
from ..functions.text import list_slot_code as list_slot_rule
from ..functions.text import pad_source_code as pad_code_rule
from ..functions.text import report_channel as report_channel_rule
from ..functions.text import strip_float_zeros, strip_one_float_suffix
from ..operators import attribution, codes, conform, donors, filters, gifts, history, incremental, quality, reports, scores
from ..schemas import GIFT, RAW_GIFT, RESPONSE_CURVE
from ..session import checkpoint_dir
from ..sources import gift_store, tables
from ..streaming import gift_stream
from . import hooks, pipeline

RUN = DEFAULT_RUN
MARK = DEFAULT_MARK
BANDED_RUN = EXAMPLE_RULES_RUN


def _raw_gifts(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_gifts(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned gifts, not cached: each job reads just the columns it needs."""
    return gifts.clean_gifts(_raw_gifts(spark, root), RUN)


# ---- gifts: record-level steps ----------------------------------------------------------

def clean_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, deduplicated gifts with fiscal calendar fields."""
    return _clean(spark, root)


def dedupe_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Latest version per (client, gift id); records without an id all kept."""
    out = filters.dedupe_gifts(_raw_gifts(spark, root))
    return out.select("gift_bronze_sk", "client", "gift_id", "GiftAmount", "DonorID", "_update_ts")


def assign_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every record's gift id, synthetic where the record has none."""
    df = filters.with_gift_id(_raw_gifts(spark, root))
    return filters.assign_missing_ids(df).select("gift_bronze_sk", "client", "gift_id", "has_real_id")


def merge_alias_columns(spark: SparkSession, root: str) -> DataFrame:
    """Gift id filled from its second spelling where the first is null or ``nan``."""
    df = conform.merge_alias_columns(_raw_gifts(spark, root), [("gift_id", "GiftID", "Gift_ID")], ("nan",))
    return df.select("gift_bronze_sk", "client", "gift_id")


def nullify_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Raw gifts with ``nan``, ``None`` and empty text as nulls."""
    df = conform.nullify_sentinels(_raw_gifts(spark, root))
    return df.select("gift_bronze_sk", "client", "GiftID", "Gift_ID", "DonorID", "GiftAmount", "SourceCode",
                     "CampaignCode", "CampaignName", "PackageID", "ListCode", "State", "ZipCode",
                     "PaymentMethod")


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw gifts with snake-case headers, colliding columns merged."""
    return conform.normalize_headers(_raw_gifts(spark, root))


def drop_zero_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Raw gifts without zero or missing amounts."""
    return filters.drop_zero_gifts(_raw_gifts(spark, root)).select("gift_bronze_sk", "client", "GiftID",
                                                                    "GiftAmount")


def drop_epoch_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw gifts without missing or marker dates."""
    return filters.drop_epoch_dates(_raw_gifts(spark, root)).select("gift_bronze_sk", "client", "GiftDate")


def gift_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year, calendar year and month of each dated raw gift."""
    df = _raw_gifts(spark, root).filter(F.col("GiftDate").isNotNull())
    df = df.select("gift_bronze_sk", "client", F.col("GiftDate").alias("gift_date"))
    return gifts.gift_calendar(df, RUN).select("gift_bronze_sk", "client", "gift_date", "gift_fy", "gift_cy",
                                               "gift_month")


def strip_float_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Donor ids and list codes without float-export suffixes."""
    return _raw_gifts(spark, root).select("gift_bronze_sk",
                                          strip_one_float_suffix("DonorID").alias("donor_id"),
                                          strip_float_zeros("ListCode").alias("list_code"))


def pad_source_code(spark: SparkSession, root: str) -> DataFrame:
    """Repaired gift source codes."""
    return _raw_gifts(spark, root).select("gift_bronze_sk",
                                          pad_code_rule("SourceCode", RUN.code_width, RUN.code_fill)
                                          .alias("source_code"))


def load_gifts_since_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Raw gifts loaded after each tenant's update mark of the previous run
    (the latest load time it saw, at or before the run's mark), or without
    load time."""
    raw = _raw_gifts(spark, root)
    marks = incremental.next_watermark(tables.read_until_watermark(raw, MARK), _deletes(spark, root))
    return tables.read_since_marks(raw, marks)


def donor_gift_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each raw record with its donor's first gift date and gift-count groups."""
    return gifts.donor_gift_profile(_raw_gifts(spark, root)).select(
        "gift_bronze_sk", "client", "donor_id", "first_gift_date", "donor_group", "gift_history")


def gift_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest cleaned gift date per tenant."""
    return gifts.gift_date_range(_clean(spark, root))


# ---- donors ---------------------------------------------------------------------------

def build_donor_table(spark: SparkSession, root: str) -> DataFrame:
    """The donor table."""
    return donors.build_donor_table(_clean(spark, root), RUN)


def donor_base(spark: SparkSession, root: str) -> DataFrame:
    """Distinct donor attribute combinations."""
    return donors.donor_base(_clean(spark, root))


# ---- mailing plan ---------------------------------------------------------------------

def _codes(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_source_codes(spark, root)


def keep_dated_codes(spark: SparkSession, root: str) -> DataFrame:
    """Listed codes whose mail date parses to a fiscal year after 1900."""
    out = filters.keep_dated_codes(_codes(spark, root), RUN.first_month("client"))
    return out.select("client", F.col("SourceCode").alias("source_code"), "mail_date", "fy")


def keep_coded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Listed rows with both a campaign and a package code."""
    return filters.keep_coded_rows(_codes(spark, root)).select("client", "SourceCode", "CampaignCode",
                                                                "PackageCode", "Quantity")


def rollup_quantity(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed code with the mailed quantity summed."""
    out = codes.rollup_quantity(_codes(spark, root))
    return out.select("client", F.col("SourceCode").alias("source_code"), F.col("Quantity").alias("quantity"),
                      "rows")


def synth_package_codes(spark: SparkSession, root: str) -> DataFrame:
    """One synthetic code per campaign and package."""
    out = codes.synth_package_codes(filters.keep_coded_rows(_codes(spark, root)))
    return out.select("client", F.col("CampaignCode").alias("campaign_code"),
                      F.col("PackageCode").alias("package_code"), F.col("SourceCode").alias("source_code"),
                      F.col("Quantity").alias("quantity"))


def synth_landing_codes(spark: SparkSession, root: str) -> DataFrame:
    """One synthetic landing-page code per campaign."""
    out = codes.synth_landing_codes(filters.keep_coded_rows(_codes(spark, root)))
    return out.select("client", F.col("CampaignCode").alias("campaign_code"),
                      F.col("PackageCode").alias("package_code"), F.col("SourceCode").alias("source_code"))


def clean_listed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Listed codes after the tenant code rules."""
    return codes.clean_codes(_codes(spark, root))


def parse_mail_date(spark: SparkSession, root: str) -> DataFrame:
    """Parsed mail dates of the listed codes."""
    return _codes(spark, root).select("client", F.col("SourceCode").alias("source_code"),
                                      F.col("MailDate").alias("mail_date_text"),
                                      parse_mail_date_rule("MailDate").alias("mail_date"))


def default_campaign_name(spark: SparkSession, root: str) -> DataFrame:
    """Listed names, defaulted from fiscal year, month and package."""
    return codes.default_campaign_name(_codes(spark, root), RUN).select(
        "client", F.col("SourceCode").alias("source_code"), "campaign_name")


def mail_date_features(spark: SparkSession, root: str) -> DataFrame:
    """Mail date, its fiscal year and days to the tenant's latest gift."""
    rng = gifts.gift_date_range(_clean(spark, root))
    out = codes.mail_date_features(_codes(spark, root), rng, RUN)
    return out.select("client", F.col("SourceCode").alias("source_code"), "mail_date_original", "fy",
                      "days_to_latest_gift")


def campaign_label(spark: SparkSession, root: str) -> DataFrame:
    """``client_campaign`` labels of listed codes."""
    df = codes.default_campaign_name(_codes(spark, root), RUN)
    md = parse_mail_date_rule("MailDate")
    df = df.withColumn("fy", fiscal_year(md, RUN.first_month("client")))
    return df.select("client", F.col("SourceCode").alias("source_code"),
                     labels.campaign_label(campaign_code="CampaignCode", source_code="SourceCode")
                     .alias("client_campaign"))


def curated_key(spark: SparkSession, root: str) -> DataFrame:
    """Curated keys of the distinct listed codes."""
    d = _codes(spark, root).select("client", F.col("SourceCode").alias("source_code")).distinct()
    return d.withColumn("sc_key_curated", labels.listed_key())


def tag_origin(spark: SparkSession, root: str) -> DataFrame:
    """Origin tag of each listed row."""
    return codes.tag_origin(_codes(spark, root)).select("client", F.col("SourceCode").alias("source_code"),
                                                         "source")


def list_slot_code(spark: SparkSession, root: str) -> DataFrame:
    """List-slot form of each listed code."""
    return _codes(spark, root).select("client", F.col("SourceCode").alias("source_code"),
                                      list_slot_rule("SourceCode", "CampaignCode").alias("slot_code"))


def landing_package(spark: SparkSession, root: str) -> DataFrame:
    """Upper-case listed codes with the landing package rule."""
    df = _codes(spark, root).withColumn("raw_source_code", F.col("SourceCode"))
    out = codes.landing_package(df)
    return out.select("client", "raw_source_code", F.col("SourceCode").alias("source_code"),
                      F.col("PackageCode").alias("package_code"))


def report_channel(spark: SparkSession, root: str) -> DataFrame:
    """Report channel of each listed campaign."""
    d = (_codes(spark, root).filter(F.col("CampaignCode").isNotNull())
         .select("client", F.col("CampaignCode").alias("campaign_code")).distinct())
    return d.withColumn("report_channel", report_channel_rule("campaign_code"))


def fill_processed_at(spark: SparkSession, root: str) -> DataFrame:
    """Processing times of listed rows, filled per tenant."""
    out = conform.fill_processed_at(_codes(spark, root), RUN.run_ts)
    return out.select("client", F.col("SourceCode").alias("source_code"), F.col("Quantity").alias("quantity"),
                      "data_processed_at", "data_processed_at_og_sc")


def source_code_key(spark: SparkSession, root: str) -> DataFrame:
    """Dense zero-based keys of the listed codes per tenant."""
    return codes.listed_code_keys(_codes(spark, root))


def backfill_campaign_group(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent listed campaign group per campaign."""
    return codes.backfill_campaign_group(_codes(spark, root))


def unsourced_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Unsourced placeholder codes per tenant and year."""
    return codes.unsourced_placeholders(gifts.gift_date_range(_clean(spark, root)), RUN)


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned gifts whose code is not listed."""
    return codes.unmatched_codes(_clean(spark, root), _codes(spark, root)).select(
        "gift_bronze_sk", "client", "source_code", "campaign_name", "gift_fy")


def estimate_mail_date(spark: SparkSession, root: str) -> DataFrame:
    """Estimated mail dates of unlisted codes per fiscal year."""
    un = codes.unmatched_codes(_clean(spark, root), _codes(spark, root))
    return codes.estimate_mail_date(un, RUN)


def inferred_campaign_label(spark: SparkSession, root: str) -> DataFrame:
    """Labels of codes inferred from unmatched gifts."""
    un = codes.unmatched_codes(_clean(spark, root), _codes(spark, root))
    d = un.select("client", "source_code", "campaign_code", "campaign_name", "gift_fy").distinct()
    return d.withColumn("client_campaign", labels.inferred_campaign_label(fy="gift_fy"))


def infer_missing_codes(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows for repaired gift codes that the listed codes lack."""
    clean, raw_codes = _clean(spark, root), _codes(spark, root)
    listed = codes.build_listed_codes(raw_codes, gifts.gift_date_range(clean), RUN)
    return pipeline.inferred_codes(clean, raw_codes, listed, RUN)


def build_source_code_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The source-code dimension of every tenant."""
    return pipeline.build_source_code_dimension(_clean(spark, root), _codes(spark, root), RUN)


# ---- attribution and facts ------------------------------------------------------------

def join_gifts_to_codes(spark: SparkSession, root: str) -> DataFrame:
    """Listed facts attached to each cleaned gift."""
    out = attribution.join_gifts_to_codes(_clean(spark, root), _codes(spark, root), RUN)
    return out.select("gift_bronze_sk", "client", "gift_code", "listed", F.col("listed_quantity").cast("bigint"),
                      "campaign_code")


def match_curated_key(spark: SparkSession, root: str) -> DataFrame:
    """Curated source-code key of each cleaned gift by four tiers."""
    clean = _clean(spark, root)
    ph = codes.unsourced_placeholders(gifts.gift_date_range(clean), RUN)
    dim = attribution.listed_dimension_for_matching(_codes(spark, root), RUN).unionByName(
        ph.select("client", F.col("source_code").alias("code"), F.col("campaign_name").alias("name"),
                  F.col("campaign_code").alias("campaign"), "sc_key_curated"))
    out = attribution.match_curated_key(clean, dim, ph)
    return out.select("gift_bronze_sk", "client", "sc_key_curated", "match_tier")


def resolve_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Campaign code and name of each gift after dimension and lookups."""
    trx = build_transactions(spark, root)
    return trx.select("gift_bronze_sk", "client", "gift_id", "gift_code", "campaign_code", "campaign_name")


def build_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The wide transactions table, over cleaned gifts and a dimension written first."""
    folder = _run_folder(spark, "transactions")
    clean = _stored(_clean(spark, root), f"{folder}/clean_gift")
    raw_codes = _codes(spark, root)
    stored = f"{folder}/source_code"
    tables.write_table(pipeline.build_source_code_dimension(clean, raw_codes, RUN), stored)
    return pipeline.build_transactions(clean, raw_codes, spark.read.parquet(stored), RUN, _raw_gifts(spark, root))


def build_gift_table(spark: SparkSession, root: str) -> DataFrame:
    """The gift fact."""
    return pipeline.build_gift_table(_clean(spark, root), _codes(spark, root), RUN)


def file_health_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned gifts with segmentation attributes (tenants' gift bands)."""
    return gifts.file_health_attributes(_clean(spark, root), BANDED_RUN)


def white_mail_codes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned gifts with white-mail codes for code-less gifts."""
    return gifts.white_mail_codes(_clean(spark, root), BANDED_RUN).select(
        "gift_bronze_sk", "client", "gift_id", "source_code")


def apply_suppressions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned gifts less those matched by the tenants' suppression rules."""
    return filters.drop_suppressed_gifts(_clean(spark, root), BANDED_RUN)


def budget_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed budget rows (shared by the budget jobs)."""
    return pipeline.build_budget_table(tables.load_budget(spark, root), RUN)


def build_budget_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed budget rows."""
    return budget_table(spark, root)


def passthrough_response_curve(spark: SparkSession, root: str) -> DataFrame:
    """Response curves with normalised headers and audit times."""
    out = pipeline.passthrough_response_curve(tables.read_tenant_table(spark, root, "response_curve"), RUN)
    if out is None:
        return spark.createDataFrame([], RESPONSE_CURVE)
    return out


# ---- incremental ----------------------------------------------------------------------

def _deletes(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_deletes(spark, root, None)


def _stored_clean(spark: SparkSession, root: str) -> DataFrame:
    return gifts.clean_gifts(tables.read_until_watermark(_raw_gifts(spark, root), MARK), RUN)


def _staged_clean(spark: SparkSession, root: str) -> DataFrame:
    return incremental.apply_deletes(_clean(spark, root), _deletes(spark, root), MARK)


def upsert_gifts(spark: SparkSession, root: str) -> DataFrame:
    """The stored gifts (as of the mark) merged with the later batch: the
    batch is merged into the stored latest versions, which are then cleaned."""
    raw = _raw_gifts(spark, root)
    stored = gifts.latest_versions(tables.read_until_watermark(raw, MARK))
    merged = incremental.upsert_versions(stored, tables.read_since_watermark(raw, MARK))
    out = gifts.clean_from_versions(merged, RUN)
    return out.select("gift_bronze_sk", "client", "gift_id", "donor_id", "gift_date", "gift_amount",
                      "source_code", "campaign_code", "update_ts", "gift_fy")


def apply_gift_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned gifts less those tombstoned after the delete mark."""
    return _staged_clean(spark, root).select("gift_bronze_sk", "client", "gift_id", "donor_id", "gift_date",
                                             "gift_amount")


def donors_of_deleted_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Donors owning a gift tombstoned after the delete mark."""
    return incremental.donors_of_deleted_gifts(_clean(spark, root), _deletes(spark, root), MARK)


def impacted_donor_history(spark: SparkSession, root: str) -> DataFrame:
    """Remaining gift history of every donor touched by the batch or a delete."""
    raw = _raw_gifts(spark, root)
    old = _stored_clean(spark, root)
    new = _staged_clean(spark, root)
    deleted = incremental.donors_of_deleted_gifts(_clean(spark, root), _deletes(spark, root), MARK)
    touched = incremental.touched_donors(old, new, tables.read_since_watermark(raw, MARK), deleted)
    return incremental.impacted_history(new, touched).select(
        "gift_bronze_sk", "client", "gift_id", "donor_id", "gift_date", "gift_amount", "state", "zip_code")


def drop_orphan_donors(spark: SparkSession, root: str) -> DataFrame:
    """Stored donors that still have a gift after merges and deletes."""
    stored = donors.build_donor_table(_stored_clean(spark, root), RUN)
    out = incremental.drop_orphan_donors(stored, _staged_clean(spark, root))
    return out.select("client", "donor_id")


def next_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Next update and delete marks per tenant."""
    return incremental.next_watermark(_raw_gifts(spark, root), _deletes(spark, root))


def publish_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Curated gifts (as of the mark) merged with newer staged gifts."""
    out = incremental.publish_incremental(_stored_clean(spark, root), _staged_clean(spark, root), MARK)
    return out.select("gift_bronze_sk", "client", "gift_id", "donor_id", "gift_date", "gift_amount", "update_ts")


def sync_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Curated gifts (as of the mark) whose key still exists in staged."""
    out = incremental.sync_deletes(_stored_clean(spark, root), _staged_clean(spark, root))
    return out.select("gift_bronze_sk", "client", "gift_id", "donor_id", "gift_amount")


def max_gift_dates(spark: SparkSession, root: str) -> DataFrame:
    """Latest gift date per tenant in transactions and curated gifts."""
    return incremental.max_gift_dates(_clean(spark, root), _staged_clean(spark, root))


def sync_columns(spark: SparkSession, root: str) -> DataFrame:
    """Curated transactions (as of the mark) reduced to the staged columns."""
    staged = pipeline.build_gift_table(_clean(spark, root), _codes(spark, root), RUN)
    curated = _stored_clean(spark, root)
    out, _ = incremental.sync_columns(curated, staged)
    return out


def replace_where(spark: SparkSession, root: str) -> DataFrame:
    """Check results with one dataset's slice replaced by a rerun."""
    raw = _raw_gifts(spark, root)
    clean = _clean(spark, root)
    first = quality.union_results([quality.qa_volume(clean), quality.qa_ids_present(raw)])
    rerun = quality.union_results([quality.qa_ids_present(raw)])
    return incremental.replace_where(first, rerun, F.col("check").isin("missing_donor_id", "missing_gift_id"))


def reload_on_schema_change(spark: SparkSession, root: str) -> DataFrame:
    """Schema differences of the raw gifts against the declared raw schema,
    and whether a full load is due."""
    raw = _raw_gifts(spark, root)
    changes = incremental.schema_changes(RAW_GIFT, raw.schema)
    full = incremental.reload_on_schema_change(RAW_GIFT, raw.schema)
    rows = [("gift_raw", c, a, b, full) for c, a, b in changes] or [("gift_raw", None, None, None, full)]
    report = spark.createDataFrame(rows, "table_name string, column_name string, stored_type string, "
                                         "current_type string, full_load boolean")
    # tie the report to the scanned table: one row per tenant present
    tenants = raw.select("client").distinct().withColumn("table_name", F.lit("gift_raw"))
    return report.join(F.broadcast(tenants), on="table_name", how="inner")


# ---- checks ---------------------------------------------------------------------------

def _ph(spark: SparkSession, root: str) -> DataFrame:
    return codes.unsourced_placeholders(gifts.gift_date_range(_clean(spark, root)), RUN)


def qa_codes_populated(spark: SparkSession, root: str) -> DataFrame:
    """Error check: the dimension holds a non-empty code."""
    return quality.qa_codes_populated(_codes(spark, root), _ph(spark, root), _clean(spark, root))


def qa_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Error check: the dimension holds an unsourced placeholder."""
    return quality.qa_placeholders(_codes(spark, root), _ph(spark, root), _clean(spark, root))


def qa_volume(spark: SparkSession, root: str) -> DataFrame:
    """Number of dated cleaned gifts per tenant; never fails."""
    return quality.qa_volume(_clean(spark, root))


def qa_ids_present(spark: SparkSession, root: str) -> DataFrame:
    """Warnings for records with a missing donor id or gift id."""
    return quality.qa_ids_present(_raw_gifts(spark, root))


def qa_gift_codes(spark: SparkSession, root: str) -> DataFrame:
    """Warning when a tenant's gifts carry no source code."""
    return quality.qa_gift_codes(_clean(spark, root))


def qa_reconcile_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Warning when positive raw amounts exceed the gift table's net amount."""
    return quality.qa_reconcile_amounts(_raw_gifts(spark, root), _clean(spark, root))


def qa_donor_missing(spark: SparkSession, root: str) -> DataFrame:
    """Warning for donor rows with a null donor id."""
    return quality.qa_donor_missing(donors.build_donor_table(_clean(spark, root), RUN))


def qa_donor_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Error when donor attribute rows outnumber donor keys."""
    return quality.qa_donor_duplicates(donors.donor_base(_clean(spark, root)))


def qa_donor_count(spark: SparkSession, root: str) -> DataFrame:
    """Error when donor rows differ from the distinct donors of the gifts."""
    clean = _clean(spark, root)
    return quality.qa_donor_count(clean, donors.build_donor_table(clean, RUN))


def qa_gate(spark: SparkSession, root: str) -> DataFrame:
    """Warnings, errors and the publish decision per tenant and dataset."""
    raw, raw_codes = _raw_gifts(spark, root), _codes(spark, root)
    stored = _run_folder(spark, "checked")  # the checks and the donor table read the cleaned gifts from here
    _clean(spark, root).write.parquet(stored)
    clean = spark.read.parquet(stored)
    dim = codes.unsourced_placeholders(gifts.gift_date_range(clean), RUN).withColumn("source", F.lit("unsourced fallbacks"))
    return quality.qa_gate(pipeline.run_checks(raw, raw_codes, clean, dim, donors.build_donor_table(clean, RUN), RUN))


def qa_sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count of the ``<NA>`` placeholder per raw text column."""
    return quality.qa_sentinel_profile(_raw_gifts(spark, root))


def qa_inferred_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Inferred codes per tenant and how many got a campaign group."""
    return quality.qa_inferred_coverage(infer_missing_codes(spark, root))


def qa_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Presence and null counts of the file-health columns per tenant."""
    return quality.qa_required_columns(_clean(spark, root), pipeline.FILE_HEALTH_COLUMNS)


# ---- reports --------------------------------------------------------------------------

def campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """Gifts, donors, revenue and response rate per campaign."""
    return reports.campaign_results(_clean(spark, root), _codes(spark, root))


def budget_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Budgeted against actual revenue and gifts per campaign."""
    return reports.budget_vs_actual(budget_table(spark, root), _clean(spark, root))


def campaign_response_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Expected response-curve points beside actual cumulative shares."""
    curve = tables.read_tenant_table(spark, root, "response_curve")
    return reports.campaign_response_actuals(curve, _codes(spark, root), _clean(spark, root))


def approx_campaign_donors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct donors per campaign (HyperLogLog++, 1%)."""
    return reports.approx_campaign_donors(_clean(spark, root))


def donor_retention_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Active, new and retained donors and retention rate per fiscal year."""
    return reports.donor_retention_by_fy(_clean(spark, root))


# ---- schema steps, hooks and whole refreshes ------------------------------------------

def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned gifts conformed to the gift fact's declared schema."""
    return conform.conform_to_schema(_clean(spark, root), GIFT)


def rename_keep_target(spark: SparkSession, root: str) -> DataFrame:
    """Raw gifts after a tenant rename map in which existing targets win
    (the second gift-id spelling is kept over the first)."""
    return conform.rename_keep_target(_raw_gifts(spark, root), {"GiftID": "Gift_ID", "ZipCode": "PostalCode"})


def strip_tenant_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Budget lines of each tenant with its name prefix stripped from headers
    and headers normalised."""
    raw = tables.load_budget(spark, root)
    tenants = sorted(RUN.tenants)
    out = None
    for t in tenants:
        part = conform.normalize_headers(conform.strip_tenant_prefix(raw.filter(F.col("Client") == t), t))
        out = part if out is None else out.unionByName(part)
    rest = conform.normalize_headers(raw.filter(~F.col("Client").isin(*tenants)))
    return out.unionByName(rest)


def read_tenant_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each logical input per tenant, whether it has settings or not."""
    parts = []
    for kind in ("gifts", "source_codes", "budget"):
        df = tables.read_tenant_table(spark, root, kind)
        if df is not None:
            parts.append(df.groupBy(F.col(tables.TABLES[kind][1]).alias("client")).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(kind).alias("input"), "client", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_tenant_hooks(spark: SparkSession, root: str) -> DataFrame:
    """Transactions in which every tenant's gift codes are repaired and its gifts tagged
    with a report channel by its own hooks."""
    tenants = {name: replace(t, hooks=hooks.EXAMPLE_HOOKS) for name, t in RUN.tenants.items()}
    run = replace(RUN, tenants=tenants)
    clean, listed = _stored(_clean(spark, root), _run_folder(spark, "hooked-gifts")), _codes(spark, root)
    dimension = _run_folder(spark, "hooked-codes")
    pipeline.build_source_code_dimension(clean, listed, run).write.parquet(dimension)
    return pipeline.build_transactions(clean, listed, spark.read.parquet(dimension), run)


def apply_optional_hook(spark: SparkSession, root: str) -> DataFrame:
    """The donor table through the optional donor hook."""
    return hooks.apply_optional_hook(donors.build_donor_table(_clean(spark, root), RUN), hooks.add_donor_segment)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read again, for jobs that read it several times."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/donorloom-{name}-{uuid.uuid4().hex}"


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild, check and publish every table; rows per layer, table and
    tenant as written, read back."""
    out = _run_folder(spark, "refresh")
    pipeline.full_refresh(spark, root, out, RUN)
    return pipeline.summarize(spark, out)


def publish_curated(spark: SparkSession, root: str) -> DataFrame:
    """Gate and publish: curated rows per table and tenant with the gate's
    decision."""
    out = _run_folder(spark, "publish")
    gate = pipeline.full_refresh(spark, root, out, RUN)
    decision = gate.groupBy("client").agg(F.min(F.col("publish").cast("int")).cast("boolean").alias("publish"))
    cur = pipeline.summarize(spark, out).filter(F.col("layer") == "curated")
    return decision.join(cur, on="client", how="left")


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The refresh as of the stored mark, brought up to date incrementally;
    rows per layer, table and tenant as written, read back."""
    raw = _raw_gifts(spark, root)
    deletes = _deletes(spark, root)
    state = _run_folder(spark, "state")
    pipeline.refresh_from(spark, tables.read_until_watermark(raw, MARK), _codes(spark, root),
                          tables.load_budget(spark, root), tables.read_tenant_table(spark, root, "response_curve"),
                          deletes.filter(F.col("delete_ts") <= F.lit(MARK).cast("timestamp")), state, RUN)
    out = _run_folder(spark, "incremental")
    pipeline.incremental_refresh(spark, root, state, out, MARK, RUN)
    return pipeline.summarize(spark, out)


def gift_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned gift table maintained by the streaming upsert over the raw
    gift records, as of the end of the stream."""
    out = _run_folder(spark, "stream")
    # as a pattern, the path may name one file or a folder of part files
    source = tables.table_path(root, "gift_raw").replace("gift_raw.", "gift_raw[.]")
    q = gift_stream.start_gift_stream(spark, source, f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return gift_stream.read_gift_table(spark, f"{out}/table", RUN).select(
        "gift_bronze_sk", "client", "gift_id", "donor_id", "gift_date", "gift_amount", "update_ts")


def campaign_cost_per_dollar(spark: SparkSession, root: str) -> DataFrame:
    """Mailing cost against revenue per campaign."""
    return reports.campaign_cost_per_dollar(_clean(spark, root), _codes(spark, root))


def donor_giving_change_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Donors who upgraded, downgraded or kept their giving per fiscal year."""
    return reports.donor_giving_change_by_fy(_clean(spark, root))


def lapsed_donors_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Donors lost per fiscal year and their previous-year giving."""
    return reports.lapsed_donors_by_fy(_clean(spark, root))


def donor_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Active donors and revenue per first-gift cohort and fiscal year."""
    return reports.donor_cohort_revenue(_clean(spark, root))


def campaign_gift_level_mix(spark: SparkSession, root: str) -> DataFrame:
    """Gifts and revenue per campaign and gift level (the tenants' bands)."""
    return reports.campaign_gift_level_mix(_clean(spark, root), BANDED_RUN)


def source_code_results(spark: SparkSession, root: str) -> DataFrame:
    """Gifts, donors, revenue and response rate per listed source code."""
    return reports.source_code_results(_clean(spark, root), _codes(spark, root), RUN)


def acquisition_list_results(spark: SparkSession, root: str) -> DataFrame:
    """Cost, new donors and their giving since per rented list."""
    return reports.acquisition_list_results(_clean(spark, root), _codes(spark, root))


# ---- what became of records over time ---------------------------------------------------

def gift_record_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """:func:`quarantined_records` with a new folder under the checkpoint folder."""
    return quarantined_records(spark, root, _run_folder(spark, "quarantine"))


def quarantined_records(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Every raw gift record: kept, deleted, or left out and why.  Those not kept are
    written to the new folder ``quarantine``."""
    raw = _raw_gifts(spark, root)
    outcomes = history.gift_record_outcomes(raw, _deletes(spark, root))
    history.write_quarantine(raw, outcomes, quarantine)
    return outcomes


def donor_address_history(spark: SparkSession, root: str) -> DataFrame:
    """The dated addresses of every donor, the current one marked."""
    return history.donor_address_history(_clean(spark, root))


def monthly_revenue_restated(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month as booked at its closing and as it stands now."""
    return history.monthly_revenue_restated(_raw_gifts(spark, root), _deletes(spark, root))


def merge_gift_batch(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned gifts after the records loaded since the last run were merged into
    a bucketed table of that run, of which only changed buckets are written."""
    raw, deletes, table = _raw_gifts(spark, root), _deletes(spark, root), _run_folder(spark, "gift-store")
    seen = tables.read_until_watermark(raw, MARK)
    gift_store.create(seen, table)
    gift_store.merge(spark, table, tables.read_since_marks(raw, incremental.next_watermark(seen, deletes)))
    return gift_store.read_gifts(spark, table, deletes, RUN)


def donor_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores of every donor within the charity."""
    return scores.donor_rfm_scores(_clean(spark, root))


FORECAST_DAY = dt.date(2024, 7, 1)


def campaign_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Final gifts and revenue of each mailed campaign as foreseen on 1 July 2024."""
    curve = tables.read_tenant_table(spark, root, "response_curve")
    return reports.campaign_forecast(curve, _codes(spark, root), _clean(spark, root), FORECAST_DAY)


def fiscal_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by fiscal month and to date against the previous fiscal year."""
    return reports.fiscal_year_to_date(_clean(spark, root), RUN)


def clean_gift_codes(spark: SparkSession, root: str) -> DataFrame:
    """Gift codes in the form of the source-code dimension."""
    return gifts.clean_gift_codes(_clean(spark, root), RUN).select("gift_bronze_sk", "client", "source_code", "slot_code", "list_code", "package_id")


def parse_date_columns(spark: SparkSession, root: str) -> DataFrame:
    """The mailing plan with its text date columns as timestamps."""
    return conform.parse_date_columns(_codes(spark, root)).select("client", "SourceCode", "MailDate")


def file_health_report(spark: SparkSession, root: str) -> DataFrame:
    """:func:`file_health_and_rules` with a new folder under the checkpoint folder."""
    return file_health_and_rules(spark, root, _run_folder(spark, "applied-rules"))


def file_health_and_rules(spark: SparkSession, root: str, rules: str) -> DataFrame:
    """Who gives at which level each fiscal year, by the stored settings of each tenant.  The
    suppression rules applied are written to the new folder ``rules``."""
    settings, raw = tables.load_settings(spark, root, RUN.run_ts), _raw_gifts(spark, root)
    reports.applied_rules(raw, settings).write.parquet(rules)
    left = filters.drop_suppressed_records(raw, settings)
    return reports.file_health_report(gifts.clean_gifts(left, settings), settings)
