"""Schema alignment: header normalisation, renames, placeholders and typing.

All operators here change the projection only; each emits one ``select`` so
Catalyst collapses them into the scan's projection.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import GIFT_SENTINELS, nullify, snake_case


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to snake case (:func:`snake_case`).

    Columns whose normalised names collide are merged left to right with
    ``coalesce``: the first non-null value wins.  The merged column keeps the
    position of its first source.
    """
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        groups.setdefault(snake_case(c), []).append(c)
    cols = []
    for new, olds in groups.items():
        e = _q(olds[0]) if len(olds) == 1 else F.coalesce(*[_q(o) for o in olds])
        cols.append(e.alias(new))
    return df.select(*cols)


def strip_tenant_prefix(df: DataFrame, tenant: str) -> DataFrame:
    """Remove a ``tenant_`` prefix (any case of the tenant name) from names.

    When a prefixed and an unprefixed column end up with the same name, the
    prefixed column wins.
    """
    pre = tenant.lower() + "_"
    prefixed = {c[len(pre):]: c for c in df.columns if c.lower().startswith(pre) and len(c) > len(pre)}
    cols, seen = [], set()
    for c in df.columns:
        if c.lower().startswith(pre) and len(c) > len(pre):
            name = c[len(pre):]
        else:
            name = c
            if name in prefixed:
                continue
        if name in seen:
            continue
        seen.add(name)
        cols.append(_q(prefixed.get(name, c)).alias(name))
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that are present; others are kept."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def rename_keep_target(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply a tenant rename map in which an existing target column wins.

    When both source and target exist the source is dropped.  A boolean
    target becomes the text flags ``'1'``/``'0'``, null counting as ``'0'``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    drop = {s for s, t in mapping.items() if s in fields and t in fields and s != t}
    rename = {s: t for s, t in mapping.items() if s in fields and t not in fields}
    cols = []
    for c in df.columns:
        if c in drop:
            continue
        name = rename.get(c, c)
        e = _q(c)
        if name in mapping.values() and isinstance(fields[c], T.BooleanType):
            e = F.when(F.coalesce(e, F.lit(False)), F.lit("1")).otherwise(F.lit("0"))
        cols.append(e.alias(name))
    return df.select(*cols)


def merge_alias_columns(df: DataFrame, pairs: Sequence[tuple[str, str, str]],
                        missing: Iterable[str] = ("nan",)) -> DataFrame:
    """Fill a column from its second spelling, then drop the second spelling.

    ``pairs`` holds (output, first spelling, second spelling).  The first
    spelling counts as missing when null or one of the ``missing`` tokens.
    """
    tokens = list(missing)
    out = df
    for target, first, second in pairs:
        if first not in out.columns and second not in out.columns:
            continue
        if first not in out.columns:
            expr = _q(second)
        elif second not in out.columns:
            expr = _q(first)
        else:
            a = _q(first)
            miss = a.isNull() | (a.isin(*tokens) if tokens else F.lit(False))
            expr = F.when(miss, _q(second)).otherwise(a)
        keep = [c for c in out.columns if c not in (first, second, target)]
        pos = out.columns.index(first if first in out.columns else second)
        cols = [_q(c) for c in keep]
        cols.insert(min(pos, len(cols)), expr.alias(target))
        out = out.select(*cols)
    return out


def nullify_sentinels(df: DataFrame, tokens: Iterable[str] = GIFT_SENTINELS,
                      columns: Iterable[str] | None = None) -> DataFrame:
    """Exact placeholder tokens become null in every text column (or the given ones)."""
    toks = list(tokens)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    target = text if columns is None else set(columns) & text
    return df.select(*[(nullify(_q(c), toks) if c in target else _q(c)).alias(c) for c in df.columns])


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the declared columns in declared order, typed by the schema.

    Absent columns become typed nulls; present ones are cast with ``try_cast``
    so a bad value becomes null instead of failing the job.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(_q(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Strict form of :func:`conform_to_schema` used just before a write."""
    return conform_to_schema(df, schema)


def add_missing_columns(df: DataFrame, *schemas: T.StructType) -> DataFrame:
    """Add the columns of the schemas that are absent, as typed nulls; keep the
    extras.  The first schema that declares a name gives its type."""
    adds: dict[str, T.DataType] = {}
    for s in schemas:
        for f in s.fields:
            if f.name not in df.columns and f.name not in adds:
                adds[f.name] = f.dataType
    if not adds:
        return df
    return df.withColumns({n: F.lit(None).cast(t) for n, t in adds.items()})


def parse_number(c: Column | str, kind: str = "double") -> Column:
    """Trimmed text read as a number; anything unreadable (``n/a``, empty,
    thousands separators) gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c.cast("string")).try_cast(kind)


def cast_by_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared numeric columns from text with :func:`parse_number` and
    trim declared text columns; other columns are kept as they are."""
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in df.columns:
        t = types.get(c)
        e = _q(c)
        if isinstance(t, (T.LongType, T.IntegerType)):
            e = parse_number(e, "bigint").cast(t)
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            e = parse_number(e, "double").cast(t)
        elif isinstance(t, T.StringType):
            e = F.trim(e.cast("string"))
        cols.append(e.alias(c))
    return df.select(*cols)


def fill_processed_at(df: DataFrame, run_ts: dt.datetime, col: str = "data_processed_at",
                      by: str = "client", source: DataFrame | None = None) -> DataFrame:
    """Fill null processing times with the tenant's latest one, else the run time.

    The per-tenant maximum is an aggregate joined back by tenant.  It holds
    one row per tenant, a bound that does not grow with the data, so it is
    broadcast; a window over the tenant would put a whole tenant in one task.
    Adds
    ``{col}_og_sc``: the filled value truncated to whole seconds.  When the
    times come unchanged from another frame (``source``), the maximum is
    taken there, which keeps the plan small.
    """
    latest = (source if source is not None else df).groupBy(by).agg(F.max(col).alias("_latest_processed"))
    out = df.join(F.broadcast(latest), on=by, how="left")
    filled = F.coalesce(F.col(col), F.col("_latest_processed"), F.lit(run_ts).cast("timestamp"))
    out = out.withColumn(col, filled).drop("_latest_processed")
    return out.withColumn(f"{col}_og_sc", F.date_trunc("second", F.col(col)))


def stamp_audit(df: DataFrame, run_ts: dt.datetime, processed_col: str | None = "data_processed_at",
                force_processed: bool = False) -> DataFrame:
    """Set ``ingest_ts`` and ``update_ts`` to the run time and fill a null
    processing time with it (or always set it, with ``force_processed``)."""
    ts = F.lit(run_ts).cast("timestamp")
    cols = {"ingest_ts": ts, "update_ts": ts}
    if processed_col:
        if force_processed or processed_col not in df.columns:
            cols[processed_col] = ts
        else:
            cols[processed_col] = F.coalesce(F.col(processed_col), ts)
    return df.withColumns(cols)


#: A day, alone or with a time of day behind it.
_TIMESTAMP_TEXT = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*$"


def parse_date_columns(df: DataFrame) -> DataFrame:
    """Text columns with the word ``date`` in their name as zone-less timestamps.

    Read is year-month-day text, alone or with a time of day; blank text,
    impossible dates and other forms become null.  All other columns stay."""
    dates = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and "date" in snake_case(f.name).split("_")]
    return df.withColumns({c: F.when(F.col(f"`{c}`").rlike(_TIMESTAMP_TEXT), F.trim(f"`{c}`").try_cast("timestamp_ntz")) for c in dates})
