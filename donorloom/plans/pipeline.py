"""Table builders and the full and incremental refresh of all tenants.

A refresh writes the latest gift versions and the cleaned gifts first and reads
them back for the date range, the dimension, the fact and the donors; it runs the checks, writes the staged layer, and copies to the curated
layer only the tenants whose checks raised no error.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunSettings
from ..functions.text import pad_source_code, report_channel
from ..operators.ranking import CAMPAIGN_PART, row_number_within
from ..operators import attribution, codes, conform, donors, filters, gifts, incremental, quality
from ..schemas import BUDGET, CLEAN_GIFT, GIFT, RESPONSE_CURVE, SOURCE_CODE
from ..sources import tables
from .hooks import apply_by_tenant

# Raw budget headers whose snake-case form is fixed explicitly.
BUDGET_RENAMES = {"Client": "client", "Budg_Client_CampCode": "budg_client_campcode"}

# Columns whose presence and completeness the file-health profile reports.
FILE_HEALTH_COLUMNS = ("donor_id", "gift_date", "gift_amount", "source_code", "campaign_code",
                       "campaign_name", "state", "zip_code", "payment_method", "gift_fy")


# ---- builders ---------------------------------------------------------------------------

def build_budget_table(raw_budget: DataFrame, settings: RunSettings) -> DataFrame:
    """Typed budget rows: snake-case headers, trimmed text, numbers parsed
    from padded text (unreadable values null), audit times."""
    df = conform.normalize_headers(conform.rename_columns(raw_budget, BUDGET_RENAMES))
    df = conform.cast_by_schema(df, BUDGET)
    df = conform.stamp_audit(df, settings.run_ts)
    return conform.conform_to_schema(df, BUDGET)


def passthrough_response_curve(curve: DataFrame | None, settings: RunSettings) -> DataFrame | None:
    """Response curves with snake-case headers and audit times (``None``
    when the table is absent)."""
    if curve is None:
        return None
    df = conform.normalize_headers(curve)
    df = conform.stamp_audit(df, settings.run_ts, processed_col=None)
    return conform.conform_to_schema(df, RESPONSE_CURVE)


def build_gift_table(clean: DataFrame, raw_codes: DataFrame, settings: RunSettings) -> DataFrame:
    """The gift fact: each donor's gift sequence number, whether the campaign
    is in the raw mailing plan, and the ingest time."""
    g = gifts.donor_gift_number(clean)
    g = gifts.flag_tracked_campaign(g, raw_codes)
    g = g.withColumn("ingest_ts", settings.run_ts_col())
    return conform.conform_to_schema(g, GIFT)


def inferred_codes(clean: DataFrame, raw_codes: DataFrame, listed: DataFrame, settings: RunSettings) -> DataFrame:
    """Codes that gifts carry after repair and that the ``listed`` part of the dimension lacks."""
    repaired = clean.withColumn("source_code", pad_source_code("source_code", settings.code_width, settings.code_fill))
    inferred = codes.infer_missing_codes(repaired, raw_codes, settings)
    return inferred.join(listed.select("client", "source_code").distinct(), on=["client", "source_code"], how="left_anti")


def build_source_code_dimension(clean: DataFrame, raw_codes: DataFrame, settings: RunSettings) -> DataFrame:
    """Listed codes (with synthetic package and landing codes), unsourced
    placeholders and codes inferred from gifts, with curated keys."""
    clean = apply_by_tenant(clean, settings, "gift_codes")
    raw_codes = apply_by_tenant(raw_codes, settings, "listed_codes")
    rng = gifts.gift_date_range(clean)
    listed = apply_by_tenant(codes.build_listed_codes(raw_codes, rng, settings), settings, "dimension_attributes")
    ph = codes.unsourced_placeholders(rng, settings)
    inferred = apply_by_tenant(inferred_codes(clean, raw_codes, listed, settings), settings, "inferred_codes")
    inferred = row_number_within(inferred, ["client"],
                                 [F.col(c).asc() for c in ("source_code", "campaign_code", "campaign_name",
                                                           "gift_fy")], "source_code_key",
                                 F.substring("source_code", 1, CAMPAIGN_PART))
    inferred = conform.stamp_audit(inferred, settings.run_ts, force_processed=True)
    ph = ph.withColumn("source_code_key", F.lit(None).cast("bigint"))
    ph = conform.stamp_audit(ph, settings.run_ts, force_processed=True)
    listed = conform.stamp_audit(listed, settings.run_ts)
    return codes.union_code_dimension(listed, ph, inferred, SOURCE_CODE)


def code_attributes(listed: DataFrame) -> DataFrame:
    """One row per (client, code) of the listed dimension rows for joining
    gifts (mailing-plan rows preferred over budget placeholders)."""
    rank = F.when(F.col("source") == "load_source_codes", 0).otherwise(1)
    d = listed.select(
        "client", F.col("source_code").alias("gift_code"), rank.alias("_rank"),
        F.col("campaign_code").alias("dim_campaign_code"), F.col("campaign_name").alias("dim_campaign_name"),
        "campaign_group", "package_name", F.col("mail_date").alias("mail_date"), "client_campaign")
    return filters.dedupe_by_key(d, ["client", "gift_code"]).drop("_rank")


def build_transactions(clean: DataFrame, raw_codes: DataFrame, dimension: DataFrame, settings: RunSettings,
                       raw_gifts: DataFrame | None = None) -> DataFrame:
    """The wide transactions table: cleaned gifts with file-health attributes,
    listed facts, resolved campaign, listed code attributes, report channel
    and curated source-code key.

    ``dimension`` is the built source-code dimension, best read from a stored
    copy.  Gifts are matched by repaired code to all of its rows, so every key is
    one of the dimension's.  Every lookup holds one row per key, so the row count
    equals the cleaned gifts.  ``clean`` is read several times, best from a stored copy."""
    listed = dimension.filter(F.col("source").isin("load_source_codes", "budget_missing_sc"))
    placeholders = dimension.filter(F.col("source") == "unsourced fallbacks")
    g = gifts.white_mail_codes(apply_by_tenant(clean, settings, "gift_codes"), settings)
    by = ["client", "source_code", "campaign_code", "campaign_name", "gift_fy"]
    if raw_gifts is not None:
        rec = gifts.conform_gift_records(raw_gifts)
        g = attribution.add_names_by_id(g, rec.select("client", "gift_id", "campaign_name").filter(F.col("gift_id").isNotNull()))
        by.append("name_by_id")
    keys = dimension.select("client", F.col("source_code").alias("code"), F.col("campaign_name").alias("name"),
                            F.col("campaign_code").alias("campaign"), "sc_key_curated")

    def attribute(c: DataFrame) -> DataFrame:
        c = attribution.join_gifts_to_codes(c, raw_codes, settings)
        c = c.join(code_attributes(listed), on=["client", "gift_code"], how="left")
        c = attribution.resolve_campaign(c, listed.filter(F.col("source") == "load_source_codes"))
        c = attribution.match_curated_key(c, keys, placeholders, code="gift_code")
        return c.withColumn("report_channel", report_channel("campaign_code")).drop("dim_campaign_code", "dim_campaign_name")

    # levels and month names are added behind the join, so that they are not shuffled with the gifts
    out = attribution.once_per_combination(gifts.first_gift_amount(g, settings), by, attribute, seen=g)
    out = gifts.file_health_attributes(out, settings)
    first = ["client", "gift_fy", *(["gift_id"] if raw_gifts is not None else []), "campaign_code", "gift_code", "donor_id"]
    out = out.select(*[c for c in dict.fromkeys([*first, *g.columns, *out.columns]) if c in out.columns])
    return apply_by_tenant(out, settings, "joined_gifts")


def build_donor_table(clean: DataFrame, settings: RunSettings) -> DataFrame:
    """The donor table after the tenants' donor hooks."""
    return apply_by_tenant(donors.build_donor_table(clean, settings), settings, "donors", optional=True)


# ---- checks -----------------------------------------------------------------------------

def run_checks(raw: DataFrame, raw_codes: DataFrame, clean: DataFrame, dimension: DataFrame,
               donor: DataFrame, settings: RunSettings) -> DataFrame:
    """Every check of a refresh, in the common result layout."""
    ph = dimension.filter(F.col("source") == "unsourced fallbacks")
    without_codes = [n for n, t in settings.tenants.items() if "source_codes" not in t.report_menu]
    return quality.all_checks(raw, raw_codes, ph, clean, donor, without_codes)


def publishable(gate: DataFrame, settings: RunSettings | None = None) -> DataFrame:
    """Tenants whose checks raised no error.  A tenant that allows
    source-code errors publishes despite errors of the ``source_code``
    dataset alone."""
    allow = [n for n, t in (settings.tenants.items() if settings else []) if t.allow_code_errors]
    blocking = gate.filter(F.col("errors") > 0)
    if allow:
        blocking = blocking.filter(~(F.col("client").isin(*allow) & (F.col("dataset") == "source_code")))
    return gate.select("client").distinct().join(blocking.select("client").distinct(), on="client",
                                                 how="left_anti")


# ---- refresh ----------------------------------------------------------------------------

@dataclass
class Layout:
    """Folders of one refresh's outputs under a root."""
    root: str

    def staged(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/staged/{table}"

    def curated(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/curated/{table}"

    def meta(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/meta/{table}"


STAGED_TABLES = ("gift_versions", "clean_gift", "transactions", "gift", "donor", "source_code", "budget", "response_curve")
FIRST_STAGED = ("gift_versions", "clean_gift", "source_code", "donor")  # other tables are built from these


def split_by_tombstones(clean: DataFrame, deletes: DataFrame, mark: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """The gifts that may be tombstoned after ``mark``, and those that are not (:func:`filters.split_by_keys`)."""
    dead = incremental.tombstones_after(deletes, mark).select(filters.key_hash(["gift_bronze_sk"]).alias("_hash"))
    return filters.split_by_keys(clean, ["gift_bronze_sk"], dead)


def build_all(spark: SparkSession, raw: DataFrame, raw_codes: DataFrame, raw_budget: DataFrame,
              curve: DataFrame | None, deletes: DataFrame | None, settings: RunSettings,
              layout: Layout, delete_mark: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Every reporting table of every tenant.  Those that others are built from are
    written to ``layout`` and read back, the rest is lazy.  Gifts tombstoned after
    ``delete_mark`` (all, without a mark) are removed from the gift-based tables."""
    versions = tables.stage(gifts.latest_versions(raw), layout.staged("gift_versions"))
    clean = gifts.clean_from_versions(versions, settings)
    if deletes is not None:
        named, others = split_by_tombstones(clean, deletes, delete_mark)
        clean = others.unionByName(incremental.apply_deletes(named, deletes, delete_mark))
    clean = tables.stage(clean, layout.staged("clean_gift"))
    dim = tables.stage(build_source_code_dimension(clean, raw_codes, settings), layout.staged("source_code"))
    donor = tables.stage(build_donor_table(clean, settings), layout.staged("donor"))
    out = {
        "dimension": dim,
        "clean": clean,
        "gift_versions": versions,
        "clean_gift": clean,
        "transactions": build_transactions(clean, raw_codes, dim, settings, raw),
        "gift": build_gift_table(clean, raw_codes, settings),
        "donor": donor,
        "source_code": dim,
        "budget": build_budget_table(raw_budget, settings),
        "checks": run_checks(raw, raw_codes, clean, dim, donor, settings),
    }
    rc = passthrough_response_curve(curve, settings)
    if rc is not None:
        out["response_curve"] = rc
    return out


def publish_curated(spark: SparkSession, layout: Layout, gate: DataFrame, tables_: tuple[str, ...],
                    settings: RunSettings | None = None) -> None:
    """Replace the curated tables of tenants allowed to publish by their staged
    ones.  A tenant held back keeps what was last published; one that may publish and
    has no rows left in a table has none there either."""
    ok = publishable(gate, settings)
    for t in tables_:
        staged = spark.read.parquet(layout.staged(t))
        tables.replace_tenants(staged.join(F.broadcast(ok), on="client", how="left_semi"), layout.curated(t))
        gone = ok.join(staged.select("client").distinct(), on="client", how="left_anti").collect()  # tenants, a few
        for tenant in gone:
            tables.empty_tenant(staged, layout.curated(t), tenant["client"])


def full_refresh(spark: SparkSession, root: str, out_root: str, settings: RunSettings) -> DataFrame:
    """Rebuild, check, write staged, gate and publish every table of every
    tenant from the raw tables under ``root``.  Returns the gate as written."""
    return refresh_from(spark, filters.drop_suppressed_records(tables.load_gifts(spark, root), settings), tables.load_source_codes(spark, root),
                        tables.load_budget(spark, root), tables.read_tenant_table(spark, root, "response_curve"),
                        tables.load_deletes(spark, root, None), out_root, settings)


def refresh_from(spark: SparkSession, raw: DataFrame, raw_codes: DataFrame, raw_budget: DataFrame,
                 curve: DataFrame | None, deletes: DataFrame, out_root: str, settings: RunSettings) -> DataFrame:
    """:func:`full_refresh` over given raw frames (for instance the records
    an earlier run saw)."""
    layout = Layout(out_root)
    built = build_all(spark, raw, raw_codes, raw_budget, curve, deletes, settings, layout)
    for t in STAGED_TABLES:
        if t in built and t not in FIRST_STAGED:
            tables.write_table(built[t], layout.staged(t))
    tables.write_table(built["checks"], layout.meta("qa_results"))
    gate = quality.qa_gate(spark.read.parquet(layout.meta("qa_results")))
    tables.write_table(gate, layout.meta("qa_gate"))
    gate = spark.read.parquet(layout.meta("qa_gate"))
    publish_curated(spark, layout, gate, tuple(t for t in STAGED_TABLES if t in built and t != "gift_versions"),
                    settings)
    raw_schema = spark.createDataFrame([(raw.schema.json(),)], "raw_gift_schema string")
    tables.write_table(raw_schema, layout.meta("raw_schema"), partition_by=None)
    marks = incremental.next_watermark(raw, deletes)
    tables.write_table(marks, layout.meta("watermarks"), partition_by=None)
    fresh = incremental.max_gift_dates(
        built["clean"], tables.read_written(spark, layout.curated("gift"), _written_schema(built["gift"])))
    tables.write_table(fresh, layout.meta("max_gift_dates"), partition_by=None)
    return gate


def _written_schema(df: DataFrame):
    """Schema of ``df`` as read back from a tenant-partitioned write."""
    from pyspark.sql import types as T
    fields = [f for f in df.schema.fields if f.name != "client"]
    if "client" in df.columns:
        fields.append(T.StructField("client", T.StringType(), True))
    return T.StructType(fields)


def summarize(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows per (layer, table, client) of a refresh's outputs, read back.
    Curated tables of tenants held back by the gate are empty."""
    from pyspark.sql import types as T
    layout = Layout(out_root)
    parts = []
    for layer in ("staged", "curated"):
        for t in STAGED_TABLES:
            path = getattr(layout, layer)(t)
            try:
                df = tables.read_written(spark, path, T.StructType([T.StructField("client", T.StringType())]))
                df.schema
            except AnalysisException:  # the table was skipped (absent input)
                continue
            parts.append(df.groupBy("client").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "client", "rows"))
    return reduce(DataFrame.unionByName, parts)


def stored_marks(spark: SparkSession, layout: Layout) -> DataFrame | None:
    """The update marks per tenant stored by a refresh, or ``None``."""
    try:
        return spark.read.parquet(layout.meta("watermarks")).filter(F.col("table_name") == "gift")
    except AnalysisException:  # that refresh stored no marks
        return None


def stored_raw_schema(spark: SparkSession, layout: Layout):
    """The raw gift schema a refresh was built from, or ``None``."""
    from pyspark.sql import types as T
    try:
        row = spark.read.parquet(layout.meta("raw_schema")).first()
    except AnalysisException:  # no schema stored by that refresh
        return None
    return None if row is None else T.StructType.fromJson(json.loads(row[0]))


def incremental_refresh(spark: SparkSession, root: str, state_root: str, out_root: str,
                        mark: dt.datetime, settings: RunSettings) -> DataFrame:
    """Bring the gift, donor and freshness tables of ``state_root`` (a
    refresh as of ``mark``) up to date with raw records loaded after each
    tenant's stored update mark (all records of a tenant without one) and
    tombstones made after ``mark``.  Merges the batch into the stored latest
    versions of each gift id (no raw history is reread), rebuilds the touched
    gift ids from them and recomputes touched donors from their full
    remaining history, so the result equals a full rebuild.  Writes staged and curated tables
    under ``out_root`` and returns the gate."""
    state = Layout(state_root)
    layout = Layout(out_root)
    raw_all = filters.drop_suppressed_records(tables.load_gifts(spark, root), settings)
    if incremental.reload_on_schema_change(stored_raw_schema(spark, state), raw_all.schema):
        # a changed raw schema cannot be merged into tables built from the old one
        return full_refresh(spark, root, out_root, settings)
    batch = tables.read_since_marks(raw_all, stored_marks(spark, state))
    raw_codes = tables.load_source_codes(spark, root)
    deletes = tables.load_deletes(spark, root, None)

    old_clean = spark.read.parquet(state.staged("clean_gift")).select(*[f.name for f in CLEAN_GIFT.fields])
    old_gift = spark.read.parquet(state.staged("gift"))
    old_donor = spark.read.parquet(state.staged("donor"))

    deleted_donors = incremental.donors_of_deleted_gifts(split_by_tombstones(old_clean, deletes, mark)[0], deletes, mark)
    rebuilt_ids = incremental.raw_gift_keys(batch).distinct()
    old_versions = spark.read.parquet(state.staged("gift_versions"))
    versions = incremental.upsert_versions(old_versions.select(*gifts.latest_versions(raw_all).columns), batch)
    versions = tables.stage(versions, layout.staged("gift_versions"))
    gift_key, donor_key = ["client", "gift_id"], ["client", "donor_id"]
    rebuilt = gifts.clean_from_versions(filters.keep_keys(versions, rebuilt_ids, gift_key), settings)
    merged = filters.drop_keys(old_clean, rebuilt_ids, gift_key).unionByName(rebuilt.select(*old_clean.columns))
    named, others = split_by_tombstones(merged, deletes, None)
    merged = tables.stage(others.unionByName(incremental.apply_deletes(named, deletes, None)), layout.staged("clean_gift"))
    touched = tables.stage(incremental.touched_donors(old_clean, merged, batch, deleted_donors), layout.meta("touched_donors"))

    # the same split of donors in every table: all rows of a donor are on one side, so a
    # few untouched donors among the touched ones are only computed again
    marked = touched.select(filters.key_hash(donor_key).alias("_hash"))
    history, _ = filters.split_by_keys(merged, donor_key, marked)
    _, kept_donor = filters.split_by_keys(old_donor, donor_key, marked)
    donor = tables.stage(kept_donor.unionByName(build_donor_table(history, settings).select(*old_donor.columns)),
                         layout.staged("donor"))

    # gifts of untouched donors are unchanged (the donors that owned a touched or deleted
    # gift are touched), so they are carried over as stored
    renumbered, kept_gift = filters.split_by_keys(old_gift, donor_key, marked)
    new_gift_rows = build_gift_table(history, raw_codes, settings)
    old_ingest = renumbered.select("client", "gift_id", F.col("ingest_ts").alias("_old_ingest"))
    new_gift_rows = (new_gift_rows.join(old_ingest, on=["client", "gift_id"], how="left")
                     .withColumn("ingest_ts", F.coalesce("_old_ingest", "ingest_ts")).drop("_old_ingest"))
    gift = kept_gift.unionByName(new_gift_rows.select(*old_gift.columns))
    # the mailing plan may have changed since: flag every gift by the present one
    gift = gifts.flag_tracked_campaign(gift.drop("tracked_campaign"), raw_codes).select(*old_gift.columns)

    # the dimension and transactions depend on all gifts: rebuilt from the merged gifts
    dim = build_source_code_dimension(merged, raw_codes, settings)
    dim = tables.stage(dim, layout.staged("source_code"))
    trx = build_transactions(merged, raw_codes, dim, settings, raw_all)
    checks = run_checks(raw_all, raw_codes, merged, dim, donor, settings)
    out = {"clean_gift": merged, "transactions": trx, "gift": gift, "donor": donor, "source_code": dim,
           "budget": build_budget_table(tables.load_budget(spark, root), settings)}
    rc = passthrough_response_curve(tables.read_tenant_table(spark, root, "response_curve"), settings)
    if rc is not None:
        out["response_curve"] = rc
    for t, df in out.items():
        if t not in FIRST_STAGED:
            tables.write_table(df, layout.staged(t))
    tables.write_table(checks, layout.meta("qa_results"))
    gate = quality.qa_gate(spark.read.parquet(layout.meta("qa_results")))
    tables.write_table(gate, layout.meta("qa_gate"))
    gate = spark.read.parquet(layout.meta("qa_gate"))

    # tenants that pass get all their staged rows, as gift numbers and keys of
    # gifts outside the batch may have changed; the others keep the published ones
    ok = publishable(gate, settings)
    for t in out:
        staged = spark.read.parquet(layout.staged(t))
        published = tables.read_written(spark, state.curated(t), staged.schema).select(*staged.columns)
        current = published.join(F.broadcast(ok), on="client", how="left_anti").unionByName(
            staged.join(F.broadcast(ok), on="client", how="left_semi").select(*staged.columns))
        tables.write_table(current, layout.curated(t))
    tables.write_table(spark.createDataFrame([(raw_all.schema.json(),)], "raw_gift_schema string"),
                       layout.meta("raw_schema"), partition_by=None)
    fresh = incremental.max_gift_dates(
        merged, tables.read_written(spark, layout.curated("gift"), _written_schema(gift)))
    tables.write_table(fresh, layout.meta("max_gift_dates"), partition_by=None)
    marks = incremental.next_watermark(raw_all, deletes)
    tables.write_table(marks, layout.meta("watermarks"), partition_by=None)
    return gate
