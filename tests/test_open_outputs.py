"""Jobs whose output is an estimate or a design of this library, checked
against brute-force versions and their purpose."""

from pyspark.sql import functions as F

from donorloom.plans import jobs
from donorloom.sources import tables


def test_approx_donors_within_five_percent(spark, small_dir):
    est = jobs.approx_campaign_donors(spark, small_dir)
    clean = jobs.clean_gifts(spark, small_dir).filter(F.col("campaign_code").isNotNull())
    exact = clean.groupBy("client", "campaign_code").agg(F.count_distinct("donor_id").alias("exact"),
                                                        F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, on=["client", "campaign_code"], how="full").collect()
    assert rows
    for r in rows:
        assert r["gifts"] == r["n"]
        assert abs(r["donors_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_suppressions_remove_only_the_house_account(spark, small_dir):
    clean = jobs.clean_gifts(spark, small_dir)
    kept = jobs.apply_suppressions(spark, small_dir)
    house = clean.filter("client = 'bluefen' AND donor_id = '1000'").count()
    assert house > 0
    assert kept.count() == clean.count() - house
    assert kept.filter("client = 'bluefen' AND donor_id = '1000'").count() == 0


def test_gift_levels_follow_the_bands(spark, small_dir):
    out = jobs.file_health_attributes(spark, small_dir)
    assert out.count() == jobs.clean_gifts(spark, small_dir).count()
    bad = out.filter(((F.col("gift_amount") >= 10000) & (F.col("gift_level") != "10000+"))
                     | ((F.col("gift_amount") < 25) & (F.col("gift_level") != "Under 25")))
    assert bad.count() == 0
    assert out.filter(F.col("join_level").isNull()).count() == 0


def test_white_mail_fills_only_missing_codes(spark, small_dir):
    clean = jobs.clean_gifts(spark, small_dir).select("gift_bronze_sk", F.col("source_code").alias("before"),
                                                      "campaign_code")
    out = jobs.white_mail_codes(spark, small_dir).join(clean, on="gift_bronze_sk")
    assert out.filter(F.col("before").isNotNull() & (F.col("before") != F.col("source_code"))).count() == 0
    filled = out.filter(F.col("before").isNull() & F.col("campaign_code").isNotNull())
    assert filled.count() > 0
    assert filled.filter(~F.col("source_code").endswith("WHITXXX")).count() == 0


def test_required_columns_profile_counts_nulls(spark, small_dir):
    prof = {(r["client"], r["column_name"]): r for r in jobs.qa_required_columns(spark, small_dir).collect()}
    clean = jobs.clean_gifts(spark, small_dir)
    for client in ("bluefen", "corvid", "lantern"):
        want = clean.filter(F.col("client") == client).filter(F.col("state").isNull()).count()
        assert prof[(client, "state")]["null_values"] == want
        assert prof[(client, "state")]["present"]


def test_read_tenant_table_covers_every_row(spark, small_dir):
    got = {(r["input"], r["client"]): r["rows"] for r in jobs.read_tenant_table(spark, small_dir).collect()}
    raw = tables.load_gifts(spark, small_dir)
    for client, n in raw.groupBy("client").count().collect():
        assert got[("gifts", client)] == n
    assert tables.read_tenant_table(spark, small_dir + "/missing", "gifts") is None


def test_tenant_hooks_repair_codes(spark, small_dir):
    out = jobs.apply_tenant_hooks(spark, small_dir)
    assert out.filter(F.col("source_code").isNotNull() & (F.length("source_code") < 14)).count() == 0
    assert "report_channel" in out.columns and "slot_code" in out.columns


def test_optional_hook_adds_segment(spark, small_dir):
    out = jobs.apply_optional_hook(spark, small_dir)
    assert out.filter(F.col("donor_segment").isNull()).count() == 0


def test_dimension_keys_are_dense_per_tenant(spark, small_dir):
    dim = jobs.build_source_code_dimension(spark, small_dir)
    listed = dim.filter(F.col("source").isin("load_source_codes", "budget_missing_sc"))
    per = listed.groupBy("client").agg(F.count_distinct("source_code").alias("codes"),
                                       F.count_distinct("source_code_key").alias("keys"),
                                       F.min("source_code_key").alias("lo"), F.max("source_code_key").alias("hi"))
    for r in per.collect():
        assert r["codes"] == r["keys"] == r["hi"] + 1 and r["lo"] == 0
    inferred = dim.filter(F.col("source") == "inferred from trx")
    per = inferred.groupBy("client").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("source_code_key").alias("k"),
                                         F.min("source_code_key").alias("lo"), F.max("source_code_key").alias("hi"))
    for r in per.collect():
        assert r["n"] == r["k"] == r["hi"] and r["lo"] == 1
    placeholders = dim.filter(F.col("source") == "unsourced fallbacks")
    assert placeholders.filter(~F.col("sc_key_curated").contains("_unsourced_FY")).count() == 0
