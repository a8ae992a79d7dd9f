"""Scores of donors within their charity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money_sum

LEVELS = 5


def score_bounds(values: DataFrame, levels: int = LEVELS) -> DataFrame:
    """From which value on each score is reached, per client and measure.

    ``values``: ``client``, ``measure`` and a number ``value``, higher the better, one row per
    scored thing.  A score is 1 plus the whole part of ``levels`` times the share of
    rows with a lower value, so equal values score alike.  Result: ``client``, ``measure``
    and ``bounds``, the least values with a score of 2, 3, ... or more (null when none has).

    Rows are first counted per value.  Counts are then added up within spans of
    values and over the spans before, so no task ranks a whole client.
    """
    group = ["client", "measure"]
    counts = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n")).withColumn("_span", F.floor("value"))
    lower = Window.partitionBy(*group, "_span").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_within", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    spans = counts.groupBy(*group, "_span").agg(F.sum("n").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*group, "_span", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                         F.sum("_size").over(Window.partitionBy(*group)).alias("_all"))
    worse = F.col("_before") + F.col("_within")
    score = F.lit(1) + F.floor(F.lit(levels) * worse / F.col("_all"))
    scored = counts.join(spans, [*group, "_span"]).withColumn("_score", score)
    return scored.groupBy(*group).agg(
        F.array(*[F.min(F.when(F.col("_score") >= k, F.col("value"))) for k in range(2, levels + 1)]).alias("bounds"))


def score_of(value: Column, bounds: Column) -> Column:
    """The score of a value by the ``bounds`` of :func:`score_bounds`."""
    return reduce(lambda a, k: a + F.coalesce((value >= bounds[k]).cast("int"), F.lit(0)), range(LEVELS - 1), F.lit(1))


def donor_rfm_scores(gifts: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every donor, each scored 1 to 5 within the charity.

    Days since the donor's latest gift are counted to the charity's latest one.
    Refunds count.  The bounds of all scores are a few numbers per charity, so
    donors are scored by comparing, not by sorting."""
    donors = gifts.groupBy("client", "donor_id").agg(
        F.to_date(F.max("gift_date")).alias("_latest"), F.count(F.lit(1)).alias("frequency"), F.round(money_sum("gift_amount"), 2).alias("monetary"))
    # recency is scored by the day itself: a later one is better
    measures = {"recency": F.unix_date("_latest"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    values = donors.select("client", F.explode(F.create_map(*[x for name, c in measures.items() for x in (F.lit(name), c.cast("double"))]))
                           .alias("measure", "value"))
    bounds = score_bounds(values).groupBy("client").agg(*[
        F.first(F.when(F.col("measure") == name, F.col("bounds")), ignorenulls=True).alias(f"_{name}") for name in measures])
    ends = donors.groupBy("client").agg(F.max("_latest").alias("_end"))
    scored = donors.join(bounds.join(ends, "client"), "client").withColumns(
        {f"{name}_score": score_of(c.cast("double"), F.col(f"_{name}")) for name, c in measures.items()})
    scores = [f"{name}_score" for name in measures]
    return scored.select("client", "donor_id", F.datediff("_end", "_latest").alias("recency_days"), "frequency", "monetary", *scores,
                         F.concat(*[F.col(c).cast("string") for c in scores]).alias("rfm"))
