"""Helpers that run reference SQL in DuckDB and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("gift_raw", "source_code_raw", "budget_raw", "delete_lookup", "response_curve", "tenant_settings")


def data_dir(sf: str) -> str:
    """Folder of one scale of the raw tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, columns=None) -> list[tuple]:
    cols = list(columns or pdf.columns)
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in r))


EXACT = os.environ.get("ORACLE_EXACT") == "1"


def _same(a, b) -> bool:
    if EXACT:
        return a == b
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df, columns=None) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    return rows(pdf, columns)


def assert_same(spark_df, sql: str, root: str) -> None:
    """The Spark result and the DuckDB result hold the same bag of rows."""
    expected = run_sql(root, sql)
    assert list(expected.columns) == list(spark_df.columns), (list(expected.columns), spark_df.columns)
    got = spark_rows(spark_df)
    want = rows(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), f"first difference:\n got  {g}\n want {w}"
