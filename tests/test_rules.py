"""Hand-computed cases of the column rules and operators.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from donorloom.config import RunSettings, TenantSettings, utc
from donorloom.functions import labels
from donorloom.functions.dates import fiscal_year, parse_mail_date
from donorloom.functions.text import (list_slot_code, pad_source_code, report_channel, snake_case,
                                      strip_float_zeros, strip_one_float_suffix)
from donorloom.operators import codes, conform, filters, gifts, incremental, quality

JULY = RunSettings(run_ts=utc(2024, 2, 1), tenants={"acme": TenantSettings("acme", first_month=7)})
D = dt.datetime


def one(df, col):
    rows = df.select(col).collect()
    assert len(rows) == 1
    return rows[0][0]


def test_fiscal_year_july_start(spark):
    df = spark.createDataFrame([(D(2024, 6, 30),), (D(2024, 7, 1),)], "d timestamp_ntz")
    got = [r[0] for r in df.select(fiscal_year("d", 7)).collect()]
    assert got == [2024, 2025]
    assert [r[0] for r in df.select(fiscal_year("d", 1)).collect()] == [2024, 2024]


@pytest.mark.parametrize("raw,want", [("Budg_FYQtr", "budg_fy_qtr"), ("Check #", "check_nmb"),
                                      ("_SourceCode", "_source_code"), ("GiftID", "gift_id"),
                                      ("Gift_ID", "gift_id"), ("ZipCode", "zip_code"),
                                      ("_update_ts", "_update_ts")])
def test_snake_case(raw, want):
    assert snake_case(raw) == want


def test_normalize_headers_merges_left_to_right(spark):
    df = spark.createDataFrame([(None, "7"), ("nan", "8")], "GiftID string, Gift_ID string")
    out = conform.normalize_headers(df)
    assert out.columns == ["gift_id"]
    assert [r[0] for r in out.collect()] == ["7", "nan"]


def test_rename_keep_target_boolean_flags(spark):
    df = spark.createDataFrame([(True, None), (False, True)], "a boolean, b boolean")
    out = conform.rename_keep_target(df, {"a": "b"})
    assert out.columns == ["b"]
    assert [r[0] for r in out.collect()] == ["0", "1"]


def test_strip_tenant_prefix_prefixed_wins(spark):
    df = spark.createDataFrame([("plain", "prefixed", "x")], "Revenue string, ACME_Revenue string, other string")
    out = conform.strip_tenant_prefix(df, "acme")
    assert sorted(out.columns) == ["Revenue", "other"]
    assert one(out, "Revenue") == "prefixed"


def test_default_campaign_name(spark):
    df = spark.createDataFrame([("acme", None, "Card", "2024-03-15")],
                               "client string, CampaignName string, PackageName string, MailDate string")
    assert one(codes.default_campaign_name(df, JULY), "campaign_name") == "FY24_March_Card"


def test_labels_of_listed_and_inferred_codes(spark):
    df = spark.createDataFrame([("acme", None, "Spring", "X1", 2024)],
                               "client string, campaign_code string, campaign_name string, source_code string, fy int")
    assert one(df.select(labels.campaign_label().alias("l")), "l") == "ACME--Spring-MD_FY2024"
    assert one(df.select(labels.inferred_campaign_label(fy="fy").alias("l")), "l") == "ACME-CN Spring-MD_FY2024"


def test_tag_origin(spark):
    df = spark.createDataFrame([("BUDGET_SC01",), ("DM0001AP001R01",)], "SourceCode string")
    assert [r[0] for r in codes.tag_origin(df).select("source").collect()] == ["budget_missing_sc",
                                                                               "load_source_codes"]


def test_pad_and_landing_package(spark):
    df = spark.createDataFrame([("DM0012ALANDnan", "P001"), ("DM0012AP001R00XYZ", "P001"), ("", "P1"),
                                ("DM0012AP001", "P001")], "source_code string, package_id string")
    out = df.select(pad_source_code("source_code").alias("c"))
    assert [r[0] for r in out.collect()] == ["DM0012ALANDXXX", "DM0012AP001R00XYZ", "X" * 14, "DM0012AP001XXX"]
    land = codes.landing_package(df.withColumn("source_code", pad_source_code("source_code")),
                                 code="source_code", package="package_id", upper=False)
    assert land.collect()[0]["package_id"] == "LAND"


def test_list_slot_code(spark):
    df = spark.createDataFrame([("DM0012AP001R00", "DM0012A"), ("DM0012RP001R00", "DM0012R"),
                                ("DM0012AP001R00", None)], "c string, k string")
    got = [r[0] for r in df.select(list_slot_code("c", "k")).collect()]
    assert got == ["DM0012AP001___R00", "DM0012RP001R00___", "DM0012AP001R00___"]


def test_report_channel(spark):
    df = spark.createDataFrame([("DM0008L",), ("CRD038E",), ("EM0003R",), ("SO0001W",), ("DM0001E",)], "c string")
    got = [r[0] for r in df.select(report_channel("c")).collect()]
    assert got == ["Lapsed", "CAT/Aflac", None, "Leadership", "Renewal"]


def test_float_suffixes(spark):
    df = spark.createDataFrame([("1000.0",), ("7.00",), ("123",), (None,)], "c string")
    assert [r[0] for r in df.select(strip_one_float_suffix("c")).collect()] == ["1000", "7.00", "123", None]
    assert [r[0] for r in df.select(strip_float_zeros("c")).collect()] == ["1000", "7", "123", None]


def test_parse_mail_date_formats(spark):
    df = spark.createDataFrame([("2024-03-15",), ("3/5/2024",), ("2021-11-06 00:00:00",), ("",), (None,),
                                ("2024-13-45",), ("03/15/1998 00:00:00",)], "t string")
    got = [r[0] for r in df.select(parse_mail_date("t")).collect()]
    assert got == [D(2024, 3, 15), D(2024, 3, 5), D(2021, 11, 6), None, None, None, D(1998, 3, 15)]


def test_unsourced_placeholders_years(spark):
    rng = spark.createDataFrame([("acme", D(2020, 5, 1), D(2021, 8, 1))],
                                "client string, min_gift_date timestamp_ntz, max_gift_date timestamp_ntz")
    out = codes.unsourced_placeholders(rng, JULY).collect()
    assert sorted(r["source_code"] for r in out) == ["UNSOURCED-FY2019", "UNSOURCED-FY2020", "UNSOURCED-FY2021",
                                                      "UNSOURCED-FYXXXX"]
    by = {r["source_code"]: r for r in out}
    assert by["UNSOURCED-FY2020"]["mail_date"] == D(2020, 7, 1)
    assert by["UNSOURCED-FYXXXX"]["fy"] is None and by["UNSOURCED-FYXXXX"]["mail_date"] is None
    assert by["UNSOURCED-FY2021"]["sc_key_curated"] == "ACME_unsourced_FY2021"


def test_backfill_campaign_group_mode_and_tie(spark):
    df = spark.createDataFrame([("acme", "C1", "B"), ("acme", "C1", "B"), ("acme", "C1", "A"),
                                ("acme", "C2", "Z"), ("acme", "C2", "Y"), ("acme", "C3", "NONE")],
                               "client string, CampaignCode string, CampaignGroup string")
    got = {r["campaign_code"]: (r["campaign_group"], r["listed_rows"])
           for r in codes.backfill_campaign_group(df).collect()}
    assert got == {"C1": ("B", 2), "C2": ("Y", 1)}


def _gifts(spark, rows):
    return spark.createDataFrame(rows, "gift_bronze_sk bigint, client string, gift_id string, donor_id string, "
                                       "gift_date timestamp_ntz, gift_amount double, state string, zip_code string")


def test_donor_profile_ignores_epoch_records(spark):
    raw = spark.createDataFrame([(1, "acme", "10", None, "7", D(2020, 1, 1)), (2, "acme", "11", None, "7.0",
                                                                                D(1970, 1, 1, 12))],
                                "gift_bronze_sk bigint, client string, GiftID string, Gift_ID string, "
                                "DonorID string, GiftDate timestamp_ntz")
    out = gifts.donor_gift_profile(raw).collect()
    assert {r["donor_group"] for r in out} == {"Single"}
    assert {r["donor_id"] for r in out} == {"7"}


def test_reconcile_warns_on_refunds(spark):
    raw = spark.createDataFrame([(1, "acme", D(2020, 1, 1), 100.0), (2, "acme", D(2020, 1, 1), -25.0)],
                                "gift_bronze_sk bigint, client string, GiftDate timestamp_ntz, GiftAmount double")
    g = _gifts(spark, [(1, "acme", "1", "7", D(2020, 1, 1), 100.0, None, None),
                       (2, "acme", "2", "7", D(2020, 1, 1), -25.0, None, None)])
    row = quality.qa_reconcile_amounts(raw, g).collect()[0]
    assert (row["raw_total"], row["gift_total"], row["failed"]) == (100, 75, True)


def test_dedupe_prefers_latest_then_highest_key(spark):
    def ts(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    raw = spark.createDataFrame([(1, "acme", "5", None, 10.0, ts(2)), (2, "acme", "5", None, 20.0, ts(1)),
                                 (3, "acme", "5", None, 30.0, None), (4, "acme", "6", None, 1.0, ts(1)),
                                 (5, "acme", "6", None, 2.0, ts(1)), (6, "acme", None, "nan", 3.0, None),
                                 (7, "acme", "nan", None, 4.0, None)],
                                "gift_bronze_sk bigint, client string, GiftID string, Gift_ID string, "
                                "GiftAmount double, _update_ts timestamp")
    out = sorted(r["gift_bronze_sk"] for r in filters.dedupe_gifts(raw).collect())
    assert out == [1, 5, 6, 7]


def test_suppressions_drop_only_true_rows(spark):
    df = spark.createDataFrame([("1000",), ("7",), (None,)], "donor_id string")
    out = filters.apply_suppressions(df, [("house", lambda: F.col("donor_id") == "1000")])
    assert sorted((r[0] or "") for r in out.collect()) == ["", "7"]


def test_qa_gate_errors_block_warnings_do_not(spark):
    rows = [("a", "gift", "c1", "warning", True, 1, None), ("b", "donor", "c2", "error", True, 1, None),
            ("b", "gift", "c3", "warning", False, 0, None)]
    res = spark.createDataFrame(rows, "client string, dataset string, check string, level string, "
                                      "failed boolean, observed bigint, detail string")
    gate = {(r["client"], r["dataset"]): (r["warnings"], r["errors"], r["publish"])
            for r in quality.qa_gate(res).collect()}
    assert gate[("a", "gift")] == (1, 0, True)
    assert gate[("b", "donor")] == (0, 1, False) and gate[("b", "gift")] == (0, 0, False)


def test_tenant_may_publish_despite_code_errors(spark):
    from donorloom.plans.pipeline import publishable
    gate = spark.createDataFrame([("a", "source_code", 0, 1, False), ("a", "gift", 0, 0, False),
                                  ("b", "source_code", 0, 1, False), ("c", "donor", 2, 0, True)],
                                 "client string, dataset string, warnings bigint, errors bigint, publish boolean")
    settings = RunSettings(run_ts=utc(2026, 1, 1),
                           tenants={"a": TenantSettings("a", allow_code_errors=True), "b": TenantSettings("b")})
    assert sorted(r[0] for r in publishable(gate, settings).collect()) == ["a", "c"]
    assert sorted(r[0] for r in publishable(gate).collect()) == ["c"]


def test_schema_change_forces_full_load():
    from donorloom.schemas import RAW_GIFT
    from pyspark.sql import types as T
    assert incremental.reload_on_schema_change(None, RAW_GIFT)
    assert not incremental.reload_on_schema_change(RAW_GIFT, RAW_GIFT)
    changed = T.StructType(RAW_GIFT.fields[:-1] + [T.StructField("extra", T.StringType())])
    assert incremental.reload_on_schema_change(RAW_GIFT, changed)
