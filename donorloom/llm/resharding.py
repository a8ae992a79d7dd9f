"""Resharding that moves the fewest bytes.

Old shard sizes and new capacities make a transport problem: every byte goes
from its old shard to a new one, staying is free and moving costs.  A
minimum-cost flow over this small graph says how many bytes go where.
Documents, in a fixed random order, then fill the flows.  Large documents are
placed first, short of the brim by one of them where that is possible, and each
later, smaller size class gets the capacity that is really left, so that only the smallest documents decide how even shards are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import Stage

BLOCKS = 1024
CLASS_STEPS = (16, 128, 1024)


def minimum_cost_flow(supply: Sequence[int], capacity: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each target that use up ``supply`` within
    ``capacity`` at the least total ``cost`` per unit, by shortest augmenting paths."""
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the supply exceeds the capacity")
    m, n = len(left), len(room)
    flow = np.zeros((m, n), np.int64)
    while left.any():
        far = np.where(left > 0, 0.0, np.inf)
        to, via = np.full(n, np.inf), np.zeros(n, int)
        back = np.full(m, -1)
        while True:
            reach = far[:, None] + cost
            via = np.where(reach.min(0) < to - 1e-9, reach.argmin(0), via)
            to = np.minimum(to, reach.min(0))
            undo = np.where(flow > 0, to - cost, np.inf)
            better = undo.min(1) < far - 1e-9
            if not better.any():
                break
            back[better], far[better] = undo.argmin(1)[better], undo.min(1)[better]
        end = int(np.where(room > 0, to, np.inf).argmin())
        path, j = [], end
        while True:
            i = int(via[j])
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = int(back[i])
            path.append((i, j, -1))
        amount = min(left[i], room[end], *(flow[a, b] for a, b, sign in path if sign < 0))
        for a, b, sign in path:
            flow[a, b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def _in_order(*keys: str):
    return Window.partitionBy(*keys).orderBy("_order", "_key")


def in_blocks(rows: DataFrame, names: list[str], key: str) -> DataFrame:
    """``rows`` with their block and their fixed random order in it, told from the columns ``names``."""
    return (rows.withColumn("_key", F.col(key)).withColumn("_order", F.xxhash64(*names))
            .withColumn("_block", F.pmod(F.xxhash64(F.lit(1), *names), F.lit(BLOCKS))))


def size_class(size: Column, even: int) -> Column:
    """0 for rows that are large beside a shard of ``even`` bytes, up to the number of ``CLASS_STEPS``."""
    return F.size(F.filter(F.array(*(F.lit(even // step) for step in CLASS_STEPS)), lambda least: size <= least))


def reshard(rows: DataFrame, key: str, size: str, old_shard: str, shards: int, cost: np.ndarray | None = None) -> DataFrame:
    """``rows`` with ``shard``, 0 to ``shards`` - 1, and ``slot``, their gapless place there from 0.

    Shards end up near equal in the sum of ``size``, and the fewest
    bytes leave their ``old_shard`` (an integer from 0; below ``shards``, it goes
    on as the new shard of that number).  ``cost``: what a byte costs from each
    old to each new shard, by default 0 to stay and 1 to move.  ``key`` orders
    rows; rows alike in all columns may swap places.  Null sizes and
    old shards become 0.
    """
    stage = Stage(rows.sparkSession)
    names = rows.columns
    if clash := {"shard", "slot"} & set(names):
        raise ValueError(f"columns {sorted(clash)} are already there")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)) for c in (size, old_shard)})
    rows = stage.write(in_blocks(rows, names, key), "rows")
    total, sources = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.max(old_shard) + 1, F.lit(0))).first()
    room = np.full(shards, total // shards, np.int64)
    room[:total % shards] += 1
    if cost is None:
        cost = 1.0 - np.eye(sources, shards)
    placed = []
    for number in range(len(CLASS_STEPS) + 1):
        of_class = rows.filter(size_class(F.col(size), total // shards) == number)
        blocks = of_class.groupBy(old_shard, "_block").agg(F.sum(size), F.max(size)).orderBy(old_shard, "_block").collect()
        if not blocks:
            continue
        supply = np.zeros(sources, np.int64)
        before = []
        for old, block, held, _ in blocks:
            before.append((old, block, int(supply[old])))
            supply[old] += held
        spare = max(0, int(room.sum() - supply.sum())) // shards
        limit = np.maximum(room - min(spare, max(b[3] for b in blocks)), 0)
        short = max(0, int(supply.sum() - limit.sum()))
        flow = minimum_cost_flow(supply, limit + -(-short // shards), cost)
        ends = np.cumsum(flow, 1)
        spans = rows.sparkSession.createDataFrame([(*b, [int(e) for e in ends[b[0]]]) for b in before], "_old int, _at int, _before long, _ends array<long>")
        start = F.col("_before") + F.sum(size).over(_in_order(old_shard, "_block").rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)
        filled = (of_class.join(F.broadcast(spans), (F.col(old_shard) == F.col("_old")) & (F.col("_block") == F.col("_at")))
                  .withColumn("_start", start).withColumn("shard", F.size(F.filter("_ends", lambda end: (end <= F.col("_start")) & (end < F.array_max("_ends")))))
                  .select(*names, "_key", "_order", "_block", "shard"))
        placed.append(stage.write(filled, "placed"))
        for shard, held in placed[-1].groupBy("shard").agg(F.sum(size)).collect():
            room[shard] -= held
    result = placed[0] if placed else rows.withColumn("shard", F.lit(0))
    for more in placed[1:]:
        result = result.unionAll(more)
    result = Stage(rows.sparkSession).write(with_slots(result, "shard").select(*names, "shard", "slot"), "placed")
    stage.clear()
    return result


def with_slots(rows: DataFrame, shard: str) -> DataFrame:
    """A gapless number from 0 within each shard, block by block, so that no task numbers a whole shard."""
    counts = rows.groupBy(shard, "_block").count()
    before = F.sum("count").over(Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    first = counts.select(F.col(shard).alias("_shard"), F.col("_block").alias("_at"), F.coalesce(before, F.lit(0)).alias("_first"))
    slot = F.col("_first") + F.row_number().over(_in_order(shard, "_block")) - 1
    return rows.join(F.broadcast(first), (F.col(shard) == F.col("_shard")) & (F.col("_block") == F.col("_at"))).withColumn("slot", slot.cast("long"))


def rewrite_affected(rows: DataFrame, placed: DataFrame, key: str, size: str, old_shard: str, shards: int, path: str) -> list[int]:
    """Write anew, under ``path``/shard=N, every shard that gains or loses rows, and return their numbers.

    ``placed``: what :func:`reshard` made of some columns of ``rows``; the others, such as texts,
    are written too.  The files of all other shards are still right.  Null sizes and old shards are written as 0.

    Within a block, each shard takes one run of rows, so that a small table of where runs begin
    tells every row its shard, and whole rows are shuffled only once, to their new files.
    """
    names = [c for c in placed.columns if c not in ("shard", "slot")]
    moved = placed.filter(F.col("shard") != F.col(old_shard))
    affected = sorted(r[0] for r in moved.select(F.explode(F.array("shard", F.col(old_shard).cast("int")))).distinct().collect())
    even = (placed.agg(F.sum(size)).first()[0] or 0) // shards
    group = [old_shard, "_block", "_class"]
    located = lambda df: in_blocks(df, names, key).withColumn("_class", size_class(F.col(size), even))
    runs = (located(placed).groupBy(*group, "shard").agg(F.min("_order").alias("begin"))
            .groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("begin", "shard"))).alias("_runs")))
    own = F.element_at(F.filter("_runs", lambda run: run["begin"] <= F.col("_order")), -1)["shard"]
    whole = rows.withColumns({c: F.coalesce(c, F.lit(0)) for c in (size, old_shard)})
    now = located(whole).join(F.broadcast(runs), group).withColumn("shard", own).filter(F.col("shard").isin(affected))
    order = ["shard", "_block", "_order", "_key"]
    now.repartitionByRange(*order[:3]).sortWithinPartitions(*order).select(*rows.columns, "shard").write.partitionBy("shard").parquet(path)
    return affected
