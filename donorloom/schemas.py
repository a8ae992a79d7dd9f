"""Declared schemas of the raw inputs and the published tables."""

from __future__ import annotations

from pyspark.sql import types as T


# Type names used in the declarations below.
TYPES = {
    "string": T.StringType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name type, ..."``; every field is nullable."""
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().split(" ")
        fields.append(T.StructField(name, TYPES[typ], True))
    return T.StructType(fields)


RAW_GIFT = _schema(
    "gift_bronze_sk bigint, client string, GiftID string, Gift_ID string, DonorID string, "
    "GiftDate timestamp_ntz, GiftAmount double, SourceCode string, CampaignCode string, "
    "CampaignName string, PackageID string, ListCode string, State string, ZipCode string, "
    "PaymentMethod string, _update_ts timestamp, data_processed_at timestamp")

RAW_SOURCE_CODE = _schema(
    "client string, SourceCode string, CampaignCode string, PackageCode string, RFMCode string, "
    "CampaignName string, PackageName string, CampaignGroup string, Quantity bigint, "
    "PackageCPP double, ListCPP double, ListCode string, MailDate string, data_processed_at timestamp")

CLEAN_GIFT = _schema(
    "gift_bronze_sk bigint, client string, gift_id string, donor_id string, gift_date timestamp_ntz, "
    "gift_amount double, source_code string, campaign_code string, campaign_name string, "
    "package_id string, list_code string, state string, zip_code string, payment_method string, "
    "update_ts timestamp, gift_fy int, gift_month bigint, gift_cy bigint")

GIFT = _schema(
    "gift_bronze_sk bigint, client string, gift_id string, donor_id string, gift_date timestamp_ntz, "
    "gift_amount double, source_code string, campaign_code string, gift_fy int, gift_number int, "
    "tracked_campaign boolean, ingest_ts timestamp")

DONOR = _schema(
    "client string, donor_id string, gifts bigint, min_gift_amount double, max_gift_amount double, "
    "donor_average_gift double, first_gift_date timestamp_ntz, join_fy int, join_cy int, "
    "last_gift_date date, state_last_gift string, zip_code_last_gift string, "
    "min_major_gift_date timestamp_ntz, max_major_gift_date timestamp_ntz, "
    "major_gift_definition double, lifespan double, core_donor string")

BUDGET = _schema(
    "client string, budg_type string, budg_fy bigint, budg_fy_qtr bigint, budg_fy_month bigint, "
    "budg_campaign_code string, budg_campaign_name string, budg_campaign_group string, "
    "budg_channel string, budg_program string, budg_mail_date timestamp_ntz, budg_quantity double, "
    "budg_gifts double, budg_revenue double, budg_cost double, budg_ye_gifts double, "
    "budg_ye_revenue double, budg_client_campcode string, data_processed_at timestamp, "
    "ingest_ts timestamp, update_ts timestamp")

SOURCE_CODE = _schema(
    "client string, source_code string, campaign_code string, package_code string, rfm_code string, "
    "campaign_name string, package_name string, campaign_group string, quantity bigint, "
    "package_cpp double, list_cpp double, list_code string, mail_date timestamp_ntz, "
    "mail_date_original timestamp, fy int, fy_mail_date_original int, days_to_latest_gift int, "
    "client_campaign string, source_code_key bigint, sc_key_curated string, source string, "
    "fy_sc string, fy_month_sc string, fy_quarter_sc string, data_processed_at timestamp, "
    "data_processed_at_og_sc timestamp, ingest_ts timestamp, update_ts timestamp")

QA_RESULT = _schema(
    "client string, dataset string, check string, level string, failed boolean, observed bigint, "
    "detail string")

RESPONSE_CURVE = _schema(
    "client string, campaign_code string, week_number int, cum_response_pct double, "
    "cum_revenue_pct double, ingest_ts timestamp, update_ts timestamp")
