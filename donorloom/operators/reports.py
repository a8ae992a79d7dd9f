"""Campaign and donor reports over the cleaned gifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunSettings
from ..functions import MONEY, money_sum
from ..functions.dates import parse_mail_date, wall_clock_seconds
from ..functions.text import nullify, strip_float_zeros
from .gifts import file_health_attributes


def mailed_quantity(raw_codes: DataFrame) -> DataFrame:
    """Pieces mailed per (client, campaign): Quantity summed over every listed
    row of the campaign, repeats included; null when none is known."""
    return (raw_codes.filter(F.col("CampaignCode").isNotNull())
            .groupBy("client", F.col("CampaignCode").alias("campaign_code"))
            .agg(F.sum("Quantity").alias("mailed")))


def campaign_results(gifts: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """Per (client, campaign): gifts, distinct donors, revenue (refunds
    included), average gift, first and last gift date, pieces mailed and
    response rate (gifts per piece, null without a positive quantity).

    Distinct donors are counted by Spark's two-level distinct aggregate, whose
    first level is combined map-side per (campaign, donor), so a house donor
    with many gifts in one campaign costs one row per task.
    """
    g = (gifts.filter(F.col("campaign_code").isNotNull())
         .groupBy("client", "campaign_code")
         .agg(F.count(F.lit(1)).alias("gifts"), F.count_distinct("donor_id").alias("donors"),
              money_sum("gift_amount").alias("revenue"), F.min("gift_date").alias("first_gift_date"),
              F.max("gift_date").alias("last_gift_date")))
    j = g.join(mailed_quantity(raw_codes), on=["client", "campaign_code"], how="left")
    return j.select(
        "client", "campaign_code", "gifts", "donors", "revenue",
        (F.col("revenue") / F.col("gifts")).alias("average_gift"),
        "first_gift_date", "last_gift_date", F.col("mailed").cast("bigint"),
        F.when(F.col("mailed").isNotNull() & (F.col("mailed") != 0), F.col("gifts") / F.col("mailed"))
        .alias("response_rate"))


def approx_campaign_donors(gifts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct donors per (client, campaign) by HyperLogLog++ with
    the given relative standard deviation (1% by default, so a 5% error is
    five deviations), plus the exact gift count.  Sketches merge map-side,
    so the cost does not depend on how donors spread over campaigns."""
    return (gifts.filter(F.col("campaign_code").isNotNull())
            .groupBy("client", "campaign_code")
            .agg(F.approx_count_distinct("donor_id", relative_error).cast("bigint").alias("donors_estimate"),
                 F.count(F.lit(1)).alias("gifts")))


def budget_vs_actual(budget: DataFrame, gifts: DataFrame) -> DataFrame:
    """Budgeted revenue and gifts per (client, campaign) of ``Budget`` lines
    beside the actual cleaned gifts of that campaign (0 when none)."""
    b = (budget.filter((F.col("budg_type") == "Budget") & F.col("budg_campaign_code").isNotNull())
         .groupBy("client", F.col("budg_campaign_code").alias("campaign_code"))
         .agg(money_sum("budg_revenue").alias("budget_revenue"), money_sum("budg_gifts").alias("budget_gifts")))
    a = (gifts.filter(F.col("campaign_code").isNotNull()).groupBy("client", "campaign_code")
         .agg(money_sum("gift_amount").alias("actual_revenue"), F.count(F.lit(1)).alias("actual_gifts")))
    j = b.join(a, on=["client", "campaign_code"], how="left")
    actual_revenue = F.coalesce(F.col("actual_revenue"), F.lit(0.0))
    return j.select("client", "campaign_code", "budget_revenue", "budget_gifts",
                    actual_revenue.alias("actual_revenue"),
                    F.coalesce(F.col("actual_gifts"), F.lit(0)).cast("bigint").alias("actual_gifts"),
                    (actual_revenue - F.col("budget_revenue")).alias("revenue_variance"))


def campaign_mail_dates(raw_codes: DataFrame) -> DataFrame:
    """Earliest parsed mail date per (client, campaign code)."""
    return (raw_codes.filter(F.col("CampaignCode").isNotNull())
            .groupBy("client", F.col("CampaignCode").alias("campaign_code"))
            .agg(F.min(parse_mail_date("MailDate")).alias("mail_date")))


def campaign_response_actuals(curve: DataFrame, raw_codes: DataFrame, gifts: DataFrame) -> DataFrame:
    """Each expected response-curve point beside the actual cumulative share
    of the campaign's gifts received within that many weeks of mailing.

    Gifts are first reduced to a histogram per (client, campaign, week since
    mail), a size bounded by the weeks a campaign spans; each curve point
    then sums the histogram weeks before it through an equi-join on the
    campaign with a range condition.
    """
    c = curve.select(F.col("Client").alias("client"), F.col("CampaignCode").alias("campaign_code"),
                     F.col("WeekNumber").alias("week_number"), F.col("CumResponsePct").alias("expected_cum_pct"))
    md = campaign_mail_dates(raw_codes)
    seconds = wall_clock_seconds("gift_date") - wall_clock_seconds("mail_date")
    hist = (gifts.join(md, on=["client", "campaign_code"], how="inner")
            .filter(F.col("mail_date").isNotNull() & (F.col("gift_date") >= F.col("mail_date")))
            .groupBy("client", "campaign_code", F.floor(seconds / F.lit(7 * 86400)).alias("week"))
            .agg(F.count(F.lit(1)).alias("n")))
    totals = hist.groupBy("client", "campaign_code").agg(F.sum("n").alias("total"))
    pts = c.join(md, on=["client", "campaign_code"], how="left")
    h = hist.withColumnsRenamed({"client": "_hc", "campaign_code": "_hcc"})
    within = (pts.join(h, (pts.client == h._hc) & (pts.campaign_code == h._hcc) & (h.week < pts.week_number), "left")
              .groupBy("client", "campaign_code", "week_number")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_within")))
    out = (pts.join(within, on=["client", "campaign_code", "week_number"], how="left")
           .join(totals, on=["client", "campaign_code"], how="left"))
    pct = F.when(F.col("mail_date").isNotNull() & (F.col("total") > 0),
                 F.lit(100.0) * F.col("_within") / F.col("total"))
    return out.select("client", "campaign_code", "week_number", "mail_date", "expected_cum_pct",
                      pct.alias("actual_cum_pct"))


def donor_retention_by_fy(gifts: DataFrame) -> DataFrame:
    """Per (client, fiscal year): active donors, new donors (first gift in that
    FY), donors retained from the previous FY, and retention rate (retained
    over the previous FY's donors, null when it had none).

    Built from the distinct (client, donor, FY) triples: the previous year is
    an equi-join on FY - 1, never a window over a donor's whole history.
    """
    dfy = gifts.select("client", "donor_id", "gift_fy").filter(F.col("gift_fy").isNotNull()).distinct()
    first = dfy.groupBy("client", "donor_id").agg(F.min("gift_fy").alias("_first_fy"))
    prev = dfy.select("client", "donor_id", (F.col("gift_fy") + 1).alias("gift_fy"), F.lit(True).alias("_prev"))
    tagged = (dfy.join(first, on=["client", "donor_id"], how="left")
              .join(prev, on=["client", "donor_id", "gift_fy"], how="left"))
    per = tagged.groupBy("client", "gift_fy").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("_first_fy") == F.col("gift_fy")).alias("new_donors"),
        F.count_if(F.coalesce(F.col("_prev"), F.lit(False))).alias("retained"))
    before = per.select("client", (F.col("gift_fy") + 1).alias("gift_fy"), F.col("donors").alias("_prior"))
    out = per.join(before, on=["client", "gift_fy"], how="left")
    rate = F.when(F.coalesce(F.col("_prior"), F.lit(0)) > 0, F.col("retained") / F.col("_prior"))
    return out.select("client", F.col("gift_fy").cast("int"), F.col("donors").cast("bigint"),
                      F.col("new_donors").cast("bigint"), F.col("retained").cast("bigint"),
                      rate.alias("retention_rate"))


def campaign_cost_per_dollar(gifts: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """Per (client, campaign) of the mailing plan: mailing cost (pieces times
    package plus list cost per piece, summed over the campaign's drops),
    revenue of its cleaned gifts, net revenue and cost per dollar raised
    (null unless revenue is positive)."""
    cost = (raw_codes.filter(F.col("CampaignCode").isNotNull())
            .groupBy("client", F.col("CampaignCode").alias("campaign_code"))
            .agg(money_sum(F.col("Quantity") * (F.coalesce(F.col("PackageCPP"), F.lit(0.0))
                                                + F.coalesce(F.col("ListCPP"), F.lit(0.0)))).alias("cost")))
    rev = (gifts.filter(F.col("campaign_code").isNotNull()).groupBy("client", "campaign_code")
           .agg(money_sum("gift_amount").alias("revenue"), F.count(F.lit(1)).alias("gifts")))
    j = cost.join(rev, on=["client", "campaign_code"], how="left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    return j.select("client", "campaign_code", "cost", revenue.alias("revenue"),
                    F.coalesce(F.col("gifts"), F.lit(0)).cast("bigint").alias("gifts"),
                    (revenue - F.col("cost")).alias("net_revenue"),
                    F.when(revenue > 0, F.col("cost") / revenue).alias("cost_per_dollar"))


def acquisition_list_results(gifts: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """Per (client, rented list): pieces mailed and their cost, the gifts that came
    through the list, the donors whose first gift did, all that those donors have given
    since, whatever the list, and the cost of each new donor.

    Gifts are reduced to one row per donor, with the list of the first gift, before they
    are counted by list, so no join carries gifts."""
    code = nullify(strip_float_zeros(F.col("list_code")))
    plan = raw_codes.select("client", nullify(strip_float_zeros(F.col("ListCode"))).alias("list_code"), "Quantity", (
        F.col("Quantity") * (F.coalesce("PackageCPP", F.lit(0.0)) + F.coalesce("ListCPP", F.lit(0.0)))).alias("_cost"))
    mailed = plan.groupBy("client", "list_code").agg(F.sum("Quantity").cast("bigint").alias("mailed"), money_sum("_cost").alias("cost"))
    listed = gifts.select("client", "donor_id", "gift_date", "gift_amount", "gift_id", code.alias("list_code"))
    through = listed.groupBy("client", "list_code").agg(F.count(F.lit(1)).alias("gifts"), money_sum("gift_amount").alias("revenue"))
    donors = listed.filter("donor_id is not null").groupBy("client", "donor_id").agg(
        F.min_by("list_code", F.struct("gift_date", -F.col("gift_amount"), "gift_id")).alias("list_code"),
        F.sum(F.col("gift_amount").cast(MONEY)).alias("_given"))
    joined = donors.groupBy("client", "list_code").agg(F.count(F.lit(1)).alias("new_donors"), F.sum("_given").cast("double").alias("donor_revenue"))
    keys = ["client", "list_code"]
    found = (mailed.filter("list_code is not null").join(through.filter("list_code is not null"), keys, "full").join(joined, keys, "left")
             .fillna(0, ["gifts", "revenue", "new_donors", "donor_revenue"]))
    return found.select(*keys, "mailed", "cost", "gifts", "revenue", "new_donors", "donor_revenue",
                        F.when(F.col("new_donors") > 0, F.col("cost") / F.col("new_donors")).alias("cost_per_new_donor"))


def _donor_years(gifts: DataFrame) -> DataFrame:
    """Giving per (client, donor, fiscal year), summed exactly."""
    return (gifts.filter(F.col("gift_fy").isNotNull()).groupBy("client", "donor_id", "gift_fy")
            .agg(F.sum(F.col("gift_amount").cast("decimal(38,10)")).alias("_total")))


def donor_giving_change_by_fy(gifts: DataFrame) -> DataFrame:
    """Per (client, fiscal year): donors who gave more, less or the same as
    in the previous fiscal year, and donors without a gift the year before
    (new or returning).  The previous year is an equi-join on FY - 1 of the
    per-donor annual totals."""
    years = _donor_years(gifts)
    prev = years.select("client", "donor_id", (F.col("gift_fy") + 1).alias("gift_fy"),
                        F.col("_total").alias("_prev"))
    j = years.join(prev, on=["client", "donor_id", "gift_fy"], how="left")
    return j.groupBy("client", "gift_fy").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("_total") > F.col("_prev")).alias("upgraded"),
        F.count_if(F.col("_total") < F.col("_prev")).alias("downgraded"),
        F.count_if(F.col("_total") == F.col("_prev")).alias("unchanged"),
        F.count_if(F.col("_prev").isNull()).alias("new_or_returning"),
    ).select("client", F.col("gift_fy").cast("int"), *[F.col(c).cast("bigint") for c in
                                                        ("donors", "upgraded", "downgraded", "unchanged",
                                                         "new_or_returning")])


def lapsed_donors_by_fy(gifts: DataFrame) -> DataFrame:
    """Per (client, fiscal year present in the gifts): donors who gave in the
    previous fiscal year but not in this one, and what they gave that
    previous year.  An anti join of last year's donors against this year's."""
    years = _donor_years(gifts)
    fys = years.select("client", "gift_fy").distinct()
    prev = years.select("client", "donor_id", (F.col("gift_fy") + 1).alias("gift_fy"), "_total")
    lapsed = (prev.join(fys, on=["client", "gift_fy"], how="left_semi")
              .join(years.select("client", "donor_id", "gift_fy"), on=["client", "donor_id", "gift_fy"],
                    how="left_anti"))
    agg = lapsed.groupBy("client", "gift_fy").agg(F.count(F.lit(1)).alias("lapsed_donors"),
                                                  F.sum("_total").cast("double").alias("lapsed_prior_revenue"))
    return (fys.join(agg, on=["client", "gift_fy"], how="left")
            .select("client", F.col("gift_fy").cast("int"),
                    F.coalesce(F.col("lapsed_donors"), F.lit(0)).cast("bigint").alias("lapsed_donors"),
                    F.coalesce(F.col("lapsed_prior_revenue"), F.lit(0.0)).alias("lapsed_prior_revenue")))


def donor_cohort_revenue(gifts: DataFrame) -> DataFrame:
    """Per (client, cohort, fiscal year): donors whose first gift fell in the
    cohort fiscal year and who gave in that fiscal year, and their revenue.
    Gifts are first reduced to one row per donor and fiscal year, so the
    join to each donor's cohort carries a few rows per donor, not every gift."""
    years = (gifts.filter(F.col("gift_fy").isNotNull()).groupBy("client", "donor_id", "gift_fy")
             .agg(F.sum(F.col("gift_amount").cast(MONEY)).alias("_total")))
    cohort = years.groupBy("client", "donor_id").agg(F.min("gift_fy").alias("cohort_fy"))
    j = years.join(cohort, on=["client", "donor_id"], how="inner")
    return (j.groupBy("client", "cohort_fy", "gift_fy")
            .agg(F.count(F.lit(1)).alias("donors"), F.sum("_total").cast("double").alias("revenue"))
            .select("client", F.col("cohort_fy").cast("int"), F.col("gift_fy").cast("int"),
                    F.col("donors").cast("bigint"), "revenue"))


def campaign_gift_level_mix(gifts: DataFrame, settings) -> DataFrame:
    """Per (client, campaign, gift level): gifts and revenue, by the tenant's
    gift-level bands."""
    from .gifts import gift_level
    g = gifts.filter(F.col("campaign_code").isNotNull()).withColumn("gift_level",
                                                                    gift_level(F.col("gift_amount"), settings))
    return (g.groupBy("client", "campaign_code", "gift_level")
            .agg(F.count(F.lit(1)).alias("gifts"), money_sum("gift_amount").alias("revenue")))


def source_code_results(gifts: DataFrame, raw_codes: DataFrame, settings) -> DataFrame:
    """Per listed source code (segment, upper case): pieces mailed, the
    cleaned gifts whose repaired code is that code, their donors and
    revenue, and the response rate (null without a positive quantity).
    Both sides are reduced to one row per code before the join."""
    from ..functions.text import pad_source_code
    mailed = (raw_codes.filter(F.col("SourceCode").isNotNull())
              .groupBy("client", F.upper("SourceCode").alias("source_code"))
              .agg(F.sum("Quantity").alias("mailed")))
    code = pad_source_code("source_code", settings.code_width, settings.code_fill)
    got = (gifts.filter(F.col("source_code").isNotNull()).groupBy("client", code.alias("source_code"))
           .agg(F.count(F.lit(1)).alias("gifts"), F.count_distinct("donor_id").alias("donors"),
                money_sum("gift_amount").alias("revenue")))
    j = mailed.join(got, on=["client", "source_code"], how="left")
    gifts_n = F.coalesce(F.col("gifts"), F.lit(0)).cast("bigint")
    return j.select("client", "source_code", F.col("mailed").cast("bigint"), gifts_n.alias("gifts"),
                    F.coalesce(F.col("donors"), F.lit(0)).cast("bigint").alias("donors"),
                    F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
                    F.when(F.col("mailed").isNotNull() & (F.col("mailed") != 0), gifts_n / F.col("mailed"))
                    .alias("response_rate"))


def fiscal_year_to_date(gifts: DataFrame, settings: RunSettings) -> DataFrame:
    """Revenue by fiscal month and to date, beside the same point of the year before.

    Every fiscal year with a gift has all its twelve months, with zeros where
    nothing came in, up to the month of the client's latest gift.  ``pace`` is this
    year's revenue to date over last year's, null without a positive one."""
    month = F.pmod(F.month("gift_date") - settings.first_month("client"), F.lit(12)) + 1
    given = (gifts.groupBy("client", "gift_fy", month.cast("int").alias("fiscal_month"))
             .agg(F.count(F.lit(1)).alias("gifts"), F.sum(F.col("gift_amount").cast(MONEY)).alias("_sum")))
    years = given.groupBy("client", "gift_fy").agg(F.max("fiscal_month").alias("_last_month"))
    latest = F.max(F.struct("gift_fy", "_last_month")).over(Window.partitionBy("client"))
    calendar = years.withColumn("_latest", latest).select("client", "gift_fy", "_latest", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("fiscal_month"))
    to_date = Window.partitionBy("client", "gift_fy").orderBy("fiscal_month")
    same_point = Window.partitionBy("client", "fiscal_month").orderBy("gift_fy")
    dense = calendar.join(given, ["client", "gift_fy", "fiscal_month"], "left").withColumn("_to_date", F.coalesce(F.sum("_sum").over(to_date), F.lit(0)))
    dense = dense.withColumn("_before", F.when(F.lag("gift_fy").over(same_point) == F.col("gift_fy") - 1, F.lag("_to_date").over(same_point)))
    dense = dense.filter(F.struct("gift_fy", F.col("fiscal_month").alias("_last_month")) <= F.col("_latest"))
    cents = {name: F.round(F.col(c).cast("double"), 2) for name, c in (("revenue_to_date", "_to_date"), ("last_year_to_date", "_before"))}
    return dense.select(
        "client", "gift_fy", "fiscal_month", F.coalesce("gifts", F.lit(0)).alias("gifts"),
        F.round(F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)), 2).alias("revenue"),
        *[c.alias(name) for name, c in cents.items()],
        F.when(cents["last_year_to_date"] > 0, cents["revenue_to_date"] / cents["last_year_to_date"]).alias("pace"))


def campaign_forecast(curve: DataFrame, raw_codes: DataFrame, gifts: DataFrame, as_of: dt.date) -> DataFrame:
    """Final gifts and revenue of each mailed campaign, from what it brought in its full
    weeks before ``as_of`` and the share that its response curve expects by then.

    The curve's latest point at or before these weeks counts.  There is no forecast
    without one or with a share of 0; past its curve's end a campaign is complete
    and the forecast is what it brought.  Later gifts change nothing."""
    end = F.lit(as_of).cast("date")
    keys = ["client", "campaign_code"]
    mailed = campaign_mail_dates(raw_codes).filter(F.to_date("mail_date") < end)
    mailed = mailed.withColumn("weeks", F.floor(F.datediff(end, F.to_date("mail_date")) / 7).cast("int"))
    points = curve.select(F.col("Client").alias("client"), F.col("CampaignCode").alias("campaign_code"), F.col("WeekNumber").alias("week"),
                          F.struct(F.col("WeekNumber").alias("week"), F.col("CumResponsePct").alias("gifts"),
                                   F.coalesce("CumRevenuePct", "CumResponsePct").alias("revenue")).alias("point"))
    campaigns = points.join(mailed, keys).groupBy(*keys, "mail_date", "weeks").agg(
        F.max("week").alias("_last_week"), F.max(F.when(F.col("week") <= F.col("weeks"), F.col("point"))).alias("_point"))
    day = F.to_date("gift_date")
    brought = (gifts.filter(day < end).join(mailed, keys)
               .filter((F.col("gift_date") >= F.col("mail_date")) & (day < F.date_add(F.to_date("mail_date"), 7 * F.col("weeks"))))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("gifts"), money_sum("gift_amount").alias("revenue")))
    complete = F.col("weeks") > F.col("_last_week")
    found = campaigns.join(brought, keys, "left").withColumns({
        "gifts": F.coalesce("gifts", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0.0)), "complete": complete})

    def final(name: str) -> Column:
        share = F.col(f"_point.{name}")
        return F.when(complete, F.col(name).cast("double")).when(share != 0, 100 * F.col(name) / share).alias(f"forecast_{name}")

    return found.select(*keys, "mail_date", "weeks", "gifts", "revenue", "complete", final("gifts"), final("revenue"))


def file_health_report(gifts: DataFrame, settings: RunSettings) -> DataFrame:
    """Gifts, donors and revenue per fiscal year, level at which the donor joined and level
    of the gift, for the tenants whose menu has ``FileHealth``.  Having no level counts as one."""
    asking = [name for name, t in settings.tenants.items() if "FileHealth" in t.report_menu]
    leveled = file_health_attributes(gifts.filter(F.col("client").isin(asking)), settings)
    return leveled.groupBy("client", "gift_fy", "join_level", "gift_level").agg(
        F.count(F.lit(1)).alias("gifts"), F.count_distinct("donor_id").alias("donors"), F.round(money_sum("gift_amount"), 2).alias("revenue"))


def applied_rules(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """The suppression rules of every tenant and how many of its raw records each matches."""
    text = {f.name for f in raw.schema if f.dataType.simpleString() == "string"}
    rules = [(tenant, *rule) for tenant, t in sorted(settings.tenants.items()) for rule in t.record_rules if rule[1] in text]
    matched = F.array_compact(F.array(*[
        F.when((F.col("client") == tenant) & (F.col(f"`{column}`") == value), F.struct(
            F.lit(name).alias("rule"), F.lit(column).alias("column"), F.lit(value).alias("value"))) for tenant, name, column, value in rules]))
    listed = raw.sparkSession.createDataFrame(rules, "client string, rule string, column string, value string")
    if not rules:
        return listed.withColumn("records", F.lit(0).cast("long"))
    counts = raw.select("client", F.explode(matched).alias("_rule")).groupBy("client", "_rule.rule", "_rule.column", "_rule.value").agg(
        F.count(F.lit(1)).alias("records"))
    return listed.join(counts, listed.columns, "left").fillna(0, ["records"])
