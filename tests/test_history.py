"""Record outcomes, stored gifts, address runs and scores on small rows made up for these tests."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from donorloom.config import DEFAULT_RUN
from donorloom.operators import gifts, history, incremental, scores
from donorloom.schemas import RAW_GIFT
from donorloom.sources import gift_store

DELETES = "table_name string, effective_pk long, delete_ts timestamp"


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def records(spark):
    """Invented gift records: corrections, moves to another month, re-sends, late and undated loads."""
    rng = random.Random(2)
    fields = "gift_bronze_sk, client, GiftID, DonorID, GiftDate, GiftAmount, _update_ts".split(", ")
    rows = []
    for sk in range(400):
        gift = rng.choice([None, "nan", *map(str, range(90))])
        given = dt.datetime(2024, rng.randrange(1, 7), rng.randrange(1, 28), rng.randrange(24))
        loaded = rng.choice([None, utc(2024, rng.randrange(1, 13), rng.randrange(1, 28)), utc(2024, 5, 1), utc(2024, 4, 30, 23, 59)])
        rows.append((sk, rng.choice(["bluefen", "corvid"]), gift, rng.choice(["7", "8.0", "1000", None, "nan"] + ["9"] * 4),
                     rng.choice([given] * 9 + [None, dt.datetime(1970, 1, 1, 12)]), rng.choice([10.0, 25.5, -5.0, 99.99, 0.0, None]), loaded))
    types = {f.name: f.dataType.simpleString() for f in RAW_GIFT}
    return spark.createDataFrame(rows, ", ".join(f"{f} {types[f]}" for f in fields)).repartition(3).cache()


@pytest.fixture(scope="module")
def deletes(spark):
    """Invented tombstones, some repeated, one of another table and one of an unknown record."""
    rows = [("gift", sk, utc(2024, 1 + sk % 12, 1)) for sk in range(0, 400, 7)] + [("gift", 7, utc(2025, 1, 1)), ("Gift", 8, utc(2024, 1, 1)), ("gift", 9999, utc(2024, 1, 1))]
    return spark.createDataFrame(rows, DELETES)


def test_every_record_has_one_outcome(spark, records, deletes, tmp_path):
    outcomes = history.gift_record_outcomes(records, deletes)
    got = {r.gift_bronze_sk: r for r in outcomes.collect()}
    assert sorted(got) == list(range(400))
    clean = {r.gift_bronze_sk for r in gifts.clean_gifts(records, DEFAULT_RUN).collect()}
    assert {sk for sk, r in got.items() if r.outcome in ("kept", "deleted")} == clean
    assert all(got[r.winner_sk].outcome != "superseded" for r in got.values())
    assert {r.outcome for r in got.values()} == {"superseded", "no donor", "no amount", "no date", "deleted", "kept"}
    history.write_quarantine(records, outcomes, str(tmp_path / "left-out"))
    aside = spark.read.parquet(str(tmp_path / "left-out"))
    assert {r.gift_bronze_sk: (r.outcome, r.winner_sk) for r in aside.collect()} == {sk: (r.outcome, r.winner_sk) for sk, r in got.items() if r.outcome != "kept"}
    assert aside.select(records.columns).exceptAll(records).isEmpty()


def test_restated_months_equal_the_books_of_each_closing(records, deletes):
    def books(at):
        raw, dead = records, deletes
        if at:
            raw, dead = raw.filter(F.col("_update_ts").isNull() | (F.col("_update_ts") < F.lit(at))), dead.filter(F.col("delete_ts") < F.lit(at))
        return incremental.apply_deletes(gifts.clean_gifts(raw, DEFAULT_RUN), dead, None).select("client", "gift_date", "gift_amount").collect()

    def month(rows, client, m):
        amounts = [r.gift_amount for r in rows if r.client == client and r.gift_date.month == m]
        return len(amounts), round(sum(amounts), 2)

    got = {(r.client, r.month.month): r for r in history.monthly_revenue_restated(records, deletes).collect()}
    now = books(None)
    for m in range(1, 7):
        closing = books(utc(2024, m + 2, 1))
        for client in ("bluefen", "corvid"):
            closed, current = month(closing, client, m), month(now, client, m)
            row = got.pop((client, m), None)
            assert (row is None) == (closed[0] + current[0] == 0)
            if row:
                assert (row.closed_gifts, row.closed_revenue, row.current_gifts, row.current_revenue) == pytest.approx((*closed, *current))
                assert row.restatement == pytest.approx(current[1] - closed[1], abs=0.005)
    assert not got


def test_a_merge_leaves_untouched_buckets_alone(spark, records, deletes, tmp_path):
    path = str(tmp_path / "gifts")
    files = lambda: set(glob.glob(os.path.join(path, "*", "*.parquet")))
    early = F.col("_update_ts").isNull() | (F.col("_update_ts") < F.lit(utc(2024, 11, 20)))
    gift_store.create(records.filter(early), path, buckets=32)
    before = files()
    touched = gift_store.merge(spark, path, records.filter(~early))
    after = files()
    assert 0 < len(touched) < 32
    changed = {int(f.split("bucket_of_32=")[1].split("/")[0]) for f in before ^ after}
    assert changed == set(touched)
    assert gift_store.merge(spark, path, records.filter(~early)) == [] and gift_store.merge(spark, path, records) == [] and files() == after
    merged = gift_store.read_gifts(spark, path, deletes, DEFAULT_RUN)
    rebuilt = incremental.apply_deletes(gifts.clean_gifts(records, DEFAULT_RUN), deletes, None)
    assert sorted(map(tuple, merged.select(rebuilt.columns).collect()), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)


@pytest.mark.parametrize("days", [1, 4, 300])
def test_runs_within_and_across_buckets(spark, days):
    """Invented histories in few and in many buckets, with returns to earlier values."""
    rng = random.Random(days)
    rows = [(rng.choice("ab"), n, dt.date(2024, 1, 1) + dt.timedelta(n * days // 300), rng.choice(["x", "x", "x", "y"]), rng.choice(["1", "1", "2"])) for n in range(300)]
    df = spark.createDataFrame(rows, "owner string, n int, day date, v string, w string").repartition(4)
    want = []
    for owner in "ab":
        runs = []
        for _, _, day, v, w in sorted(r for r in rows if r[0] == owner):
            if not runs or runs[-1][0] != (v, w):
                runs.append([(v, w), day, 0])
            runs[-1][2] += 1
        want += [(owner, i + 1, *value, since, runs[i + 1][1] if i + 1 < len(runs) else None, n) for i, (value, since, n) in enumerate(runs)]
    got = history.value_runs(df, ["owner"], ["v", "w"], [F.col("n")], F.col("day"), F.col("day"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_zip_codes(spark):
    got = spark.createDataFrame([(z,) for z in ["2139-1201", " 02139 ", "123456", "7", None]], "z string").select(history.five_digit_zip("z")).collect()
    assert [r[0] for r in got] == ["02139", "02139", "123456", "00007", None]


def test_scores_count_strictly_lower_values(spark):
    rng = random.Random(1)
    values = [("a", "m", float(rng.choice([-3, 0, 0, 1, 1.25, 1.5, 7, 7, 7, 40]))) for _ in range(83)] + [("b", "m", 5.0)]
    df = spark.createDataFrame(values, "client string, measure string, value double")
    bounds = scores.score_bounds(df)
    got = df.join(bounds, ["client", "measure"]).select("client", "value", scores.score_of(F.col("value"), F.col("bounds")).alias("score")).distinct().collect()
    for r in got:
        same = [v for c, _, v in values if c == r.client]
        assert r.score == 1 + 5 * sum(v < r.value for v in same) // len(same)


def test_inferred_codes_are_not_listed(spark, small_dir):
    from donorloom.plans import jobs
    inferred = jobs.infer_missing_codes(spark, small_dir)
    known = jobs.build_source_code_dimension(spark, small_dir).filter("source <> 'inferred from trx'").select("client", "source_code")
    assert inferred.count() > 0 and inferred.join(known, ["client", "source_code"]).isEmpty()


def test_a_tenant_without_rows_left_is_emptied(spark, tmp_path):
    """Invented budget lines of three tenants: one stays, one has no lines any more, one is held back."""
    from donorloom.plans import pipeline
    from donorloom.sources import tables
    layout = pipeline.Layout(str(tmp_path))
    lines = lambda *tenants: spark.createDataFrame([(5.0, t) for t in tenants], "budg_revenue double, client string")
    gate = spark.createDataFrame([("a", "budget", 0), ("b", "budget", 0), ("c", "budget", 1)], "client string, dataset string, errors int")
    tables.write_table(lines("a", "b", "c"), layout.curated("budget"))
    tables.write_table(lines("a", "a"), layout.staged("budget"))
    pipeline.publish_curated(spark, layout, gate, ("budget",))
    assert sorted(r.client for r in spark.read.parquet(layout.curated("budget")).collect()) == ["a", "a", "c"]


def test_tenant_rules_change_only_their_tenant(spark, small_dir, tmp_path):
    """Invented rules of one tenant reach every refreshed table; the other tenants' rows stay as without them."""
    from dataclasses import replace

    from donorloom.plans import pipeline
    tenants = dict(DEFAULT_RUN.tenants)
    add = lambda name: (lambda df: df.withColumn(name, F.lit("by rule")))
    tenants["corvid"] = replace(
        tenants["corvid"], record_rules=(("stock", "PaymentMethod", "Stock"), ("none", "GiftAmount", "5")), suppressions=(("large", lambda: F.col("gift_amount") >= 1000),),
        hooks={"listed_codes": (lambda df: df.filter("SourceCode not like 'BUDGET%'"),), "dimension_attributes": (add("package_name"),), "inferred_codes": (add("campaign_group"),),
               "gift_codes": (lambda df: df.withColumn("list_code", F.lit("L1")),), "joined_gifts": (add("report_channel"),), "donors": (add("state_last_gift"), lambda df: df.select("no such column"))})
    plain, ruled = str(tmp_path / "plain"), str(tmp_path / "ruled")
    pipeline.full_refresh(spark, small_dir, plain, DEFAULT_RUN)
    pipeline.full_refresh(spark, small_dir, ruled, replace(DEFAULT_RUN, tenants=tenants))
    read = lambda root, table: spark.read.parquet(f"{root}/staged/{table}")
    for table in ("clean_gift", "transactions", "gift", "donor", "source_code"):
        others = [read(root, table).filter("client <> 'corvid'") for root in (plain, ruled)]
        assert others[0].exceptAll(others[1].select(others[0].columns)).isEmpty() and others[0].count() == others[1].count()
    own = {table: read(ruled, table).filter("client = 'corvid'") for table in ("clean_gift", "transactions", "donor", "source_code")}
    assert own["clean_gift"].filter("gift_amount >= 1000 or payment_method = 'Stock'").isEmpty() and own["clean_gift"].count() > 0
    assert own["transactions"].filter("report_channel is distinct from 'by rule' or list_code is distinct from 'L1'").isEmpty()
    assert own["donor"].filter("state_last_gift is distinct from 'by rule'").isEmpty()
    assert own["source_code"].filter("source = 'load_source_codes' and package_name is distinct from 'by rule'").isEmpty()
    assert own["source_code"].filter("source = 'inferred from trx' and campaign_group is distinct from 'by rule'").isEmpty()
