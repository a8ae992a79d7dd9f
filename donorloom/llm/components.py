"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Stage


def components(links: DataFrame, stage: Stage) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every end of a link.

    ``links``: two columns with the ends; repeated links and loops do no harm.
    Every node hooks onto its smallest smaller neighbour, the resulting trees are
    flattened by pointer jumping, and links between trees are carried on to the
    next turn.  The number of trees at least halves each turn.  All turns are written,
    and only the result stays, in ``stage``.
    """
    result, stage = stage, Stage(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = stage.write(links, "links")
    known = links.selectExpr("stack(2, high, low) node").distinct().withColumn("component", F.col("node"))
    while True:
        edges = links.filter("high > low")
        up = stage.write(edges.groupBy("high").agg(F.min("low").alias("up")), "hooks")
        if up.isEmpty():
            known = result.write(known, "components")
            stage.clear()
            return known
        while True:
            higher = up.select(F.col("high").alias("up"), F.col("up").alias("top"))
            jumped = stage.write(up.join(higher, "up", "left").select(
                "high", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")), "jumps")
            up = jumped.select("high", "up")
            if jumped.filter("moved").isEmpty():
                break
        known = stage.write(relabel(known, "component", up), "labels")
        links = stage.write(relabel(relabel(edges, "high", up), "low", up)
                            .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                            .filter("high > low").distinct(), "links")


def relabel(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """``rows`` with the values of ``column`` replaced where the two-column ``mapping`` has them."""
    old, new = mapping.columns
    to = mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = rows.join(to, rows[column] == to["_old"], "left")
    return joined.select(*[F.coalesce("_new", column).alias(column) if c == column else c for c in rows.columns])
