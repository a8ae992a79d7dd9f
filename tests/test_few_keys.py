"""Rows are told apart by key without shuffling those that no other table names."""

import contextlib
import datetime as dt
import io

from donorloom.config import DEFAULT_MARK, EXAMPLE_RULES_RUN
from donorloom.operators.filters import drop_keys, keep_keys, keep_latest, split_repeated
from donorloom.operators.gifts import first_gift_amount, latest_versions
from donorloom.operators.incremental import upsert_versions
from donorloom.sources.tables import load_gifts, read_since_watermark, read_until_watermark
from pyspark.sql import functions as F


def test_only_rows_of_repeated_keys_are_ranked(spark):
    df = spark.range(3000).select(F.when(F.col("id") < 10, F.lit(None)).otherwise(F.col("id") % 2500).alias("k"), F.col("id").alias("v"))
    repeated, single = split_repeated(df, ["k"])
    assert repeated.count() == 10 + 2 * 490 + 0 and single.count() == 3000 - 990
    latest = {tuple(r) for r in keep_latest(df, ["k"], F.col("v")).collect()}
    assert latest == {(None, 9)} | {(v % 2500, v) for v in range(500, 3000)}


def test_keys_are_kept_and_dropped_as_by_joins(spark):
    df = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id") % 400).alias("k"), "id")
    few = spark.createDataFrame([(3,), (3,), (399,), (5000,), (None,)], "k long")
    for mine, how in ((keep_keys, "left_semi"), (drop_keys, "left_anti")):
        assert sorted(mine(df, few, ["k"]).collect(), key=str) == sorted(df.join(few, "k", how).collect(), key=str)


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(True)
    return text.getvalue().split("== Optimized Logical Plan ==")[1]


def test_first_amounts_are_joined_only_where_they_are_read(spark):
    day, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    given = spark.createDataFrame([("bluefen", "7", "a", later, 900.0), ("bluefen", "7", "b", day, 20.0), ("bluefen", "7", "c", day, 60.0),
                                   ("bluefen", "8", "d", day, -5.0)], "client string, donor_id string, gift_id string, gift_date timestamp_ntz, gift_amount double")
    out = first_gift_amount(given, EXAMPLE_RULES_RUN)
    assert {r.gift_id: r.first_amount for r in out.collect()} == {"a": 60.0, "b": 60.0, "c": 60.0, "d": -5.0}
    assert "Join" in plan_of(out) and "Join" not in plan_of(out.select("gift_id"))


def test_a_batch_is_merged_without_joining_all_stored_versions(spark, small_dir):
    raw = load_gifts(spark, small_dir)
    merged = upsert_versions(latest_versions(read_until_watermark(raw, DEFAULT_MARK)), read_since_watermark(raw, DEFAULT_MARK))
    assert "LeftAnti" not in plan_of(merged) and "LeftSemi" not in plan_of(merged)
    assert sorted(r[0] for r in merged.select("gift_bronze_sk").collect()) == sorted(r[0] for r in latest_versions(raw).select("gift_bronze_sk").collect())
