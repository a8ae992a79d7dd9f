"""Data-quality checks and the publication gate.

Every check returns rows of (client, dataset, check, level, failed,
observed): one row per tenant, so results of different checks union into one
table and the gate is a grouped aggregate over it.  Checks are lazy
aggregates; they run when the results are written.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import MONEY
from ..functions.text import GIFT_SENTINELS
from .filters import resolve_gift_id

CHECK_COLUMNS = ["client", "dataset", "check", "level", "failed", "observed"]


def _check(df: DataFrame, dataset: str, check: str, level: str, failed: Column,
           observed: str = "observed") -> DataFrame:
    return df.select("client", F.lit(dataset).alias("dataset"), F.lit(check).alias("check"),
                     F.lit(level).alias("level"), failed.alias("failed"),
                     F.col(observed).cast("bigint").alias("observed"))


def _clients(*frames: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        c = f.select("client")
        out = c if out is None else out.unionByName(c)
    return out.distinct()


def qa_codes_populated(raw_codes: DataFrame, placeholders: DataFrame, gifts: DataFrame) -> DataFrame:
    """Error when a tenant's dimension has no non-empty code.  Listed codes
    and unsourced placeholders count; inferred codes do not, so a tenant with
    gifts passes through its placeholders."""
    codes = (raw_codes.select("client", F.col("SourceCode").alias("c"))
             .unionByName(placeholders.select("client", F.col("source_code").alias("c"))))
    n = (codes.filter(F.length(F.trim("c")) > 0).groupBy("client")
         .agg(F.count_distinct("c").alias("observed")))
    base = _clients(raw_codes, gifts).join(n, on="client", how="left").fillna(0, ["observed"])
    return _check(base, "source_code", "codes_populated", "error", F.col("observed") == 0)


def qa_placeholders(raw_codes: DataFrame, placeholders: DataFrame, gifts: DataFrame) -> DataFrame:
    """Error when a tenant's dimension holds no unsourced placeholder."""
    n = placeholders.groupBy("client").agg(F.count_distinct("source_code").alias("observed"))
    base = _clients(raw_codes, gifts).join(n, on="client", how="left").fillna(0, ["observed"])
    return _check(base, "source_code", "placeholders", "error", F.col("observed") == 0)


def qa_volume(gifts: DataFrame) -> DataFrame:
    """Records the number of dated cleaned gifts per tenant; never fails."""
    n = gifts.filter(F.col("gift_date").isNotNull()).groupBy("client").agg(F.count(F.lit(1)).alias("observed"))
    return _check(n, "transactions", "volume", "warning", F.lit(False))


def qa_ids_present(raw: DataFrame) -> DataFrame:
    """Warnings for raw records with a missing donor id and with a missing
    gift id: two rows per tenant from one aggregate."""
    donor_missing = F.col("DonorID").isNull() | F.col("DonorID").isin(*GIFT_SENTINELS)
    agg = raw.groupBy("client").agg(F.count_if(donor_missing).alias("missing_donor_id"),
                                    F.count_if(resolve_gift_id().isNull()).alias("missing_gift_id"))
    long = agg.select("client", F.expr("stack(2, 'missing_donor_id', missing_donor_id, "
                                       "'missing_gift_id', missing_gift_id) AS (check, observed)"))
    return long.select("client", "check", F.lit("transactions").alias("dataset"), F.lit("warning").alias("level"),
                       (F.col("observed") > 0).alias("failed"), F.col("observed").cast("bigint").alias("observed"))


def qa_gift_codes(gifts: DataFrame) -> DataFrame:
    """Warning when a tenant's gifts carry no source code at all."""
    n = gifts.groupBy("client").agg(F.count_distinct("source_code").alias("observed"))
    return _check(n, "gift", "gift_codes", "warning", F.col("observed") == 0)


def qa_reconcile_amounts(raw: DataFrame, gifts: DataFrame) -> DataFrame:
    """Warning when positive raw amounts exceed the gift table's net amount
    within the raw date range (both rounded half-to-even to whole units).

    The per-tenant range is a one-row-per-tenant aggregate, broadcast to the
    gifts; both totals are grouped aggregates.
    """
    pos = raw.filter((F.col("GiftAmount") > 0) & F.col("GiftDate").isNotNull())
    r = pos.groupBy("client").agg(F.sum(F.col("GiftAmount").cast(MONEY)).alias("_raw"), F.min("GiftDate").alias("_lo"),
                                  F.max("GiftDate").alias("_hi"))
    g = (gifts.join(F.broadcast(r.select("client", "_lo", "_hi")), on="client", how="inner")
         .filter((F.col("gift_date") >= F.col("_lo")) & (F.col("gift_date") <= F.col("_hi")))
         .groupBy("client").agg(F.sum(F.col("gift_amount").cast(MONEY)).alias("_gift")))
    j = r.join(g, on="client", how="left")
    raw_total = F.bround(F.col("_raw"), 0).cast("bigint")
    gift_total = F.bround(F.coalesce(F.col("_gift"), F.lit(0).cast(MONEY)), 0).cast("bigint")
    return j.select("client", F.lit("gift").alias("dataset"), F.lit("reconcile_amounts").alias("check"),
                    F.lit("warning").alias("level"), (raw_total > gift_total).alias("failed"),
                    raw_total.alias("raw_total"), gift_total.alias("gift_total"))


def qa_donor_missing(donor: DataFrame) -> DataFrame:
    """Warning for donor rows with a null donor id."""
    n = donor.groupBy("client").agg(F.count_if(F.col("donor_id").isNull()).alias("observed"))
    return _check(n, "donor", "donor_missing", "warning", F.col("observed") > 0)


def qa_donor_duplicates(base: DataFrame) -> DataFrame:
    """Error when donor attribute rows outnumber distinct donor keys."""
    n = base.groupBy("client").agg((F.count(F.lit(1)) - F.count_distinct("donor_id")
                                    - F.max(F.when(F.col("donor_id").isNull(), 1).otherwise(0)))
                                   .alias("observed"))
    return _check(n, "donor", "donor_duplicates", "error", F.col("observed") > 0)


def qa_donor_count(gifts: DataFrame, donor: DataFrame) -> DataFrame:
    """Error when the donor table's row count differs from the distinct
    donors of the cleaned gifts."""
    a = gifts.groupBy("client").agg(F.count_distinct("donor_id").alias("trx_donors"))
    b = donor.groupBy("client").agg(F.count(F.lit(1)).alias("donor_rows"))
    j = a.join(b, on="client", how="left").fillna(0, ["donor_rows"])
    return j.select("client", F.lit("donor").alias("dataset"), F.lit("donor_count").alias("check"),
                    F.lit("error").alias("level"), (F.col("trx_donors") != F.col("donor_rows")).alias("failed"),
                    F.col("trx_donors").cast("bigint"), F.col("donor_rows").cast("bigint"))


def as_results(check: DataFrame) -> DataFrame:
    """Any check's rows in the common result layout; extra measures go to
    ``detail`` as JSON and ``observed`` is filled from the first of them."""
    extra = [c for c in check.columns if c not in CHECK_COLUMNS]
    obs = F.col("observed") if "observed" in check.columns else (
        F.col(extra[0]).cast("bigint") if extra else F.lit(None).cast("bigint"))
    detail = F.to_json(F.struct(*extra)) if extra else F.lit(None).cast("string")
    return check.select("client", "dataset", "check", "level", "failed", obs.alias("observed"),
                        detail.alias("detail"))


def union_results(checks: Iterable[DataFrame]) -> DataFrame:
    out = None
    for c in checks:
        r = as_results(c)
        out = r if out is None else out.unionByName(r)
    return out


def all_checks(raw: DataFrame, raw_codes: DataFrame, placeholders: DataFrame, gifts: DataFrame, donor: DataFrame,
               without_codes: Iterable[str] = ()) -> DataFrame:
    """Every check above in the common result layout, from one aggregate per table.

    Raw records, gifts and donors are each read once and reduced to a row per tenant;
    the checks are comparisons within these rows.  As the donor table is what gets
    published, ``donor_duplicates`` fails here when a donor has several rows in it;
    addresses that differ between gifts do not count.  Tenants in ``without_codes``
    ask for no source-code processing and have no ``gift_codes`` check.
    """
    missing = F.col("DonorID").isNull() | F.col("DonorID").isin(*GIFT_SENTINELS)
    positive = (F.col("GiftAmount") > 0) & F.col("GiftDate").isNotNull()
    of_raw = raw.groupBy("client").agg(
        F.count_if(missing).alias("no_donor"), F.count_if(resolve_gift_id().isNull()).alias("no_gift"),
        F.sum(F.when(positive, F.col("GiftAmount").cast(MONEY))).alias("raw_sum"),
        F.min(F.when(positive, F.col("GiftDate"))).alias("low"), F.max(F.when(positive, F.col("GiftDate"))).alias("high"))
    # sums by day are few, so the raw date range is applied to them, not to the gifts
    days = gifts.groupBy("client", "gift_date").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("gift_amount").cast(MONEY)).alias("sum"))
    in_range = F.col("gift_date").between(F.col("low"), F.col("high"))
    of_days = days.join(of_raw.select("client", "low", "high"), "client", "left").groupBy("client").agg(
        F.sum(F.when(F.col("gift_date").isNotNull(), F.col("n"))).alias("dated"), F.sum(F.when(in_range, F.col("sum"))).alias("gift_sum"))
    of_gifts = gifts.groupBy("client").agg(F.count_distinct("source_code").alias("gift_codes"), F.count_distinct("donor_id").alias("gift_donors"))
    of_donors = donor.groupBy("client").agg(
        F.count(F.lit(1)).alias("donors"), F.count_if(F.col("donor_id").isNull()).alias("null_donors"),
        (F.count_distinct("donor_id") + F.max(F.col("donor_id").isNull().cast("int"))).alias("distinct_donors"))
    codes = (raw_codes.select("client", F.col("SourceCode").alias("code"), F.lit(False).alias("placeholder"))
             .unionByName(placeholders.select("client", F.col("source_code").alias("code"), F.lit(True).alias("placeholder"))))
    of_codes = codes.distinct().groupBy("client").agg(
        F.count_distinct(F.when(F.length(F.trim("code")) > 0, F.col("code"))).alias("codes"), F.count_if("placeholder").alias("placeholders"))
    rows = of_raw
    for part in (of_days, of_gifts, of_donors, of_codes):
        rows = rows.join(part, "client", "full")

    def check(on: Column, dataset: str, name: str, level: str, failed: Column, observed: Column, **detail: Column) -> Column:
        text = F.to_json(F.struct(*[c.alias(k) for k, c in detail.items()])) if detail else F.lit(None).cast("string")
        return F.when(on, F.struct(F.lit(dataset).alias("dataset"), F.lit(name).alias("check"), F.lit(level).alias("level"), failed.alias("failed"),
                                   observed.cast("bigint").alias("observed"), text.alias("detail")))

    def whole(c: str) -> Column:
        return F.bround(F.coalesce(F.col(c), F.lit(0).cast(MONEY)), 0).cast("bigint")

    known = {c: F.col(c).isNotNull() for c in rows.columns}
    number = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("codes", "placeholders", "donors")}
    listed = known["codes"] | known["gift_donors"]
    asks = known["gift_codes"] & ~F.col("client").isin(*without_codes) if without_codes else known["gift_codes"]
    extra = F.col("donors") - F.col("distinct_donors")
    checks = F.array_compact(F.array(
        check(listed, "source_code", "codes_populated", "error", number["codes"] == 0, number["codes"]),
        check(listed, "source_code", "placeholders", "error", number["placeholders"] == 0, number["placeholders"]),
        check(known["dated"], "transactions", "volume", "warning", F.lit(False), F.col("dated")),
        check(known["no_donor"], "transactions", "missing_donor_id", "warning", F.col("no_donor") > 0, F.col("no_donor")),
        check(known["no_gift"], "transactions", "missing_gift_id", "warning", F.col("no_gift") > 0, F.col("no_gift")),
        check(asks, "gift", "gift_codes", "warning", F.col("gift_codes") == 0, F.col("gift_codes")),
        check(known["raw_sum"], "gift", "reconcile_amounts", "warning", whole("raw_sum") > whole("gift_sum"), whole("raw_sum"),
              raw_total=whole("raw_sum"), gift_total=whole("gift_sum")),
        check(known["donors"], "donor", "donor_missing", "warning", F.col("null_donors") > 0, F.col("null_donors")),
        check(known["donors"], "donor", "donor_duplicates", "error", extra > 0, extra),
        check(known["gift_donors"], "donor", "donor_count", "error", F.col("gift_donors") != number["donors"], F.col("gift_donors"),
              trx_donors=F.col("gift_donors"), donor_rows=number["donors"])))
    return rows.select("client", F.explode(checks).alias("_check")).select("client", "_check.*")


def qa_gate(results: DataFrame) -> DataFrame:
    """Warnings and errors per (client, dataset) and whether the tenant may
    publish: only failed error rows, in any dataset, block."""
    per = results.groupBy("client", "dataset").agg(
        F.count_if(F.col("failed") & (F.col("level") == "warning")).alias("warnings"),
        F.count_if(F.col("failed") & (F.col("level") == "error")).alias("errors"))
    blocked = per.groupBy("client").agg((F.sum("errors") == 0).alias("publish"))
    return per.join(blocked, on="client", how="left").select(
        "client", "dataset", F.col("warnings").cast("bigint"), F.col("errors").cast("bigint"), "publish")


def qa_sentinel_profile(raw: DataFrame, token: str = "<NA>") -> DataFrame:
    """Count of the exact ``token`` in every text column, one row per column,
    from a single aggregate pass."""
    text = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    agg = raw.agg(*[F.count_if(F.col(f"`{c}`") == F.lit(token)).alias(c) for c in text])
    pairs = ", ".join(f"'{c}', `{c}`" for c in text)
    return agg.select(F.expr(f"stack({len(text)}, {pairs}) AS (column_name, na_values)")).select(
        "column_name", F.col("na_values").cast("bigint"))


def qa_inferred_coverage(inferred: DataFrame) -> DataFrame:
    """Inferred codes per tenant and how many got a campaign group."""
    return inferred.groupBy("client").agg(
        F.count(F.lit(1)).alias("inferred_codes"),
        F.count_if(F.col("campaign_group").isNotNull()).alias("with_campaign_group"))


def qa_required_columns(df: DataFrame, names: Iterable[str], exclude: Iterable[str] = ()) -> DataFrame:
    """Profile a tenant's required columns: one row per (client, column) with
    whether the column is present and how many rows lack a value."""
    skip = set(exclude)
    cols = [n for n in names if n not in skip]
    present = [c for c in cols if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in present]
    agg = df.groupBy("client").agg(*aggs)
    parts = ", ".join(f"'{c}', {('true' if c in present else 'false')}, "
                      f"{('CAST(`' + c + '` AS BIGINT)') if c in present else 'CAST(NULL AS BIGINT)'}"
                      for c in cols)
    return agg.select("client", "_rows", F.expr(f"stack({len(cols)}, {parts}) AS (column_name, present, null_values)")) \
        .select("client", "column_name", "present", "null_values", F.col("_rows").alias("rows"))
