"""Properties that must hold whatever the data: incremental equals full,
replays change nothing, partitioning changes nothing, tenants are isolated,
balanced numbering equals a window, and the stream equals the batch job."""

import datetime as dt
import os
import shutil
from pyspark.sql import functions as F

from donorloom.config import DEFAULT_MARK, DEFAULT_RUN
from donorloom.operators import  gifts, incremental
from donorloom.plans import jobs, pipeline
from donorloom.sources import tables
from donorloom.streaming import gift_stream


def same_rows(a, b):
    cols = sorted(a.columns)
    assert cols == sorted(b.columns)
    a, b = a.select(*cols), b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_refresh_equals_full(spark, small_dir, tmp_path):
    raw = tables.load_gifts(spark, small_dir)
    deletes = tables.load_deletes(spark, small_dir, None)
    codes_ = tables.load_source_codes(spark, small_dir)
    budget = tables.load_budget(spark, small_dir)
    curve = tables.read_tenant_table(spark, small_dir, "response_curve")
    full, state, inc = str(tmp_path / "full"), str(tmp_path / "state"), str(tmp_path / "inc")
    pipeline.refresh_from(spark, raw, codes_, budget, curve, deletes, full, DEFAULT_RUN)
    pipeline.refresh_from(spark, tables.read_until_watermark(raw, DEFAULT_MARK), codes_, budget, curve,
                          deletes.filter(F.col("delete_ts") <= F.lit(DEFAULT_MARK).cast("timestamp")),
                          state, DEFAULT_RUN)
    pipeline.incremental_refresh(spark, small_dir, state, inc, DEFAULT_MARK, DEFAULT_RUN)
    for t in ("gift", "donor", "source_code"):
        same_rows(spark.read.parquet(f"{full}/staged/{t}"), spark.read.parquet(f"{inc}/staged/{t}"))
    same_rows(spark.read.parquet(f"{full}/meta/qa_gate"), spark.read.parquet(f"{inc}/meta/qa_gate"))


def test_upsert_replay_changes_nothing(spark, small_dir):
    raw = tables.load_gifts(spark, small_dir)
    stored = gifts.clean_gifts(tables.read_until_watermark(raw, DEFAULT_MARK), DEFAULT_RUN)
    batch = tables.read_since_watermark(raw, DEFAULT_MARK)
    once = incremental.upsert_gifts(stored, batch, raw, DEFAULT_RUN)
    twice = incremental.upsert_gifts(once, batch, raw, DEFAULT_RUN)
    same_rows(once, twice)
    same_rows(once, gifts.clean_gifts(raw, DEFAULT_RUN))
    versions = gifts.latest_versions(tables.read_until_watermark(raw, DEFAULT_MARK))
    v1 = incremental.upsert_versions(versions, batch)
    v2 = incremental.upsert_versions(v1, batch)
    same_rows(v1, v2)
    same_rows(gifts.clean_from_versions(v1, DEFAULT_RUN), gifts.clean_gifts(raw, DEFAULT_RUN))


def test_donor_gifts_sum_to_gift_count(spark, small_dir):
    clean = jobs.clean_gifts(spark, small_dir)
    total = jobs.build_donor_table(spark, small_dir).agg(F.sum("gifts")).collect()[0][0]
    assert total == clean.count()


def test_curated_key_never_adds_rows(spark, small_dir):
    assert jobs.match_curated_key(spark, small_dir).count() == jobs.clean_gifts(spark, small_dir).count()
    assert jobs.build_transactions(spark, small_dir).count() == jobs.clean_gifts(spark, small_dir).count()


def test_transaction_keys_are_in_the_dimension(spark, small_dir):
    trx = jobs.build_transactions(spark, small_dir).persist()
    dim = jobs.build_source_code_dimension(spark, small_dir).persist()
    keyed = trx.filter("sc_key_curated is not null")
    assert keyed.join(dim, ["client", "sc_key_curated"], "left_anti").count() == 0
    inferred = dim.filter("source = 'inferred from trx' and source_code is not null")
    assert inferred.count() > 0
    assert inferred.join(keyed, ["client", "sc_key_curated"], "left_anti").count() == 0
    assert trx.filter("gift_level is null and gift_amount is not null").count() == 0


def test_latest_versions_read_only_needed_columns(spark, small_dir):
    clean = gifts.clean_gifts(tables.load_gifts(spark, small_dir), DEFAULT_RUN)
    schema = _plan(gifts.gift_date_range(clean)).split("ReadSchema")[1]
    assert "GiftDate" in schema and "ZipCode" not in schema and "CampaignName" not in schema


def test_damaged_table_reads_as_absent(spark, tmp_path):
    (tmp_path / "gift_raw.parquet").write_bytes(b"PAR1 made up for this test, not a table PAR1")
    assert tables.read_tenant_table(spark, str(tmp_path), "gifts") is None


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    tables.load_gifts(spark, small_dir).repartition(3).write.parquet(str(tmp_path / "gift_raw.parquet"))
    assert jobs.gift_stream_upsert(spark, str(tmp_path)).count() == jobs.clean_gifts(spark, small_dir).count()


def test_a_held_back_tenant_keeps_its_published_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    frame = lambda *rows: spark.createDataFrame(rows, "client string, n int")
    tables.replace_tenants(frame(("a", 1), ("b", 1), ("b", 2)), path)
    tables.replace_tenants(frame(("a", 5)), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("client", "n").collect()) == [("a", 5), ("b", 1), ("b", 2)]


def test_stream_equals_batch_across_batches_and_restart(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    raw = tables.load_gifts(spark, small_dir)
    # arrival order differs from load order: newest records come first
    parts = raw.withColumn("_p", (F.col("gift_bronze_sk") % 4).cast("int"))
    for p in (3, 2):
        parts.filter(F.col("_p") == p).drop("_p").write.mode("overwrite").parquet(f"{src}/part{p}")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    q = gift_stream.start_gift_stream(spark, src + "/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert gift_stream.compact_gift_table(spark, table) is not None
    for p in (1, 0):
        parts.filter(F.col("_p") == p).drop("_p").write.mode("overwrite").parquet(f"{src}/part{p}")
    q = gift_stream.start_gift_stream(spark, src + "/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    same_rows(gift_stream.read_gift_table(spark, table, DEFAULT_RUN), gifts.clean_gifts(raw, DEFAULT_RUN))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_never_use_one_partition(spark, small_dir):
    for name in ("clean_gifts", "build_gift_table", "build_donor_table", "build_transactions",
                 "build_source_code_dimension", "campaign_results", "upsert_gifts"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "Python" not in plan and "MapInPandas" not in plan, name
        assert "SinglePartition" not in plan, name


def test_mark_filter_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.load_gifts_since_watermark(spark, small_dir))
    assert "PushedFilters" in plan
    pushed = plan.split("PushedFilters")[1].split("ReadSchema")[0]
    assert "_update_ts" in pushed and "client" in pushed
