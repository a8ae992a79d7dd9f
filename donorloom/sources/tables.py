"""Reading raw tenant tables and writing reporting tables.

Raw inputs are Parquet tables under one root folder, one table per logical
input holding every tenant (column ``client``/``Client``).  Tenant and mark
filters are plain ``filter`` calls, so they reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunSettings, TenantSettings

# Logical input -> stored table name and its tenant column.
TABLES = {
    "gifts": ("gift_raw", "client"),
    "source_codes": ("source_code_raw", "client"),
    "budget": ("budget_raw", "Client"),
    "deletes": ("delete_lookup", None),
    "response_curve": ("response_curve", "Client"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table by name."""
    return spark.read.parquet(table_path(root, name))


def read_tenant_table(spark: SparkSession, root: str, kind: str, tenant: str | None = None) -> DataFrame | None:
    """Resolve a logical input (``gifts``, ``source_codes``, ``budget``,
    ``deletes``, ``response_curve``) to its stored table and scan it,
    restricted to one tenant when given.  Returns ``None`` when the table is
    missing or unreadable."""
    name, tenant_col = TABLES[kind]
    try:
        df = read_table(spark, root, name)
        df.schema  # resolves the scan; a missing path raises here
    except (PySparkException, Py4JJavaError):  # missing, or a damaged file
        return None
    if tenant is not None and tenant_col is not None:
        df = df.filter(F.col(tenant_col) == F.lit(tenant))
    return df


def read_since_watermark(df: DataFrame, mark: dt.datetime | None, col: str = "_update_ts") -> DataFrame:
    """Records loaded after ``mark`` or with no load time.  Without a mark
    (or without the column) every record is read."""
    if mark is None or col not in df.columns:
        return df
    return df.filter(F.col(col).isNull() | (F.col(col) > F.lit(mark).cast("timestamp")))


def read_since_marks(df: DataFrame, marks: DataFrame | None, col: str = "_update_ts") -> DataFrame:
    """Records loaded after their tenant's stored update mark, or with no
    load time; a tenant without a stored mark is read in full.

    ``marks`` holds one row per tenant (``client``, ``update_mark``); that
    bounded table is read on the driver and turned into one predicate per
    tenant, so the filter reaches the Parquet scan and row groups loaded
    before the mark are skipped by their statistics.
    """
    if marks is None:
        return df
    rows = [(r["client"], r["update_mark"]) for r in
            marks.select("client", "update_mark").filter(F.col("update_mark").isNotNull()).distinct().collect()]
    if not rows:
        return df
    ts = F.col(col)
    keep = F.col("client").isNull() | ~F.col("client").isin(*[c for c, _ in rows])
    for client, mark in rows:
        keep = keep | ((F.col("client") == F.lit(client)) & (ts.isNull() | (ts > F.lit(mark).cast("timestamp"))))
    return df.filter(keep)


def read_until_watermark(df: DataFrame, mark: dt.datetime, col: str = "_update_ts") -> DataFrame:
    """Records loaded at or before ``mark``: what an earlier run saw."""
    return df.filter(F.col(col) <= F.lit(mark).cast("timestamp"))


def load_gifts(spark: SparkSession, root: str, tenant: str | None = None,
               mark: dt.datetime | None = None) -> DataFrame:
    """Raw gift records, optionally one tenant's and only those after a mark.
    A lower-case ``gift_date`` column is accepted as ``GiftDate``."""
    df = read_tenant_table(spark, root, "gifts", tenant)
    if df is None:
        raise FileNotFoundError(table_path(root, TABLES["gifts"][0]))
    if "GiftDate" not in df.columns and "gift_date" in df.columns:
        df = df.withColumnRenamed("gift_date", "GiftDate")
    return read_since_watermark(df, mark)


def load_source_codes(spark: SparkSession, root: str, tenant: str | None = None) -> DataFrame:
    """The raw mailing plan (mandatory)."""
    df = read_tenant_table(spark, root, "source_codes", tenant)
    if df is None:
        raise FileNotFoundError(table_path(root, TABLES["source_codes"][0]))
    return df


def load_budget(spark: SparkSession, root: str, tenant: str | None = None) -> DataFrame:
    """The raw budget lines (mandatory)."""
    df = read_tenant_table(spark, root, "budget", tenant)
    if df is None:
        raise FileNotFoundError(table_path(root, TABLES["budget"][0]))
    return df


def load_deletes(spark: SparkSession, root: str, table_name: str | None = "gift") -> DataFrame:
    """Tombstones, optionally of one target table (exact name)."""
    df = read_tenant_table(spark, root, "deletes")
    if df is None:
        raise FileNotFoundError(table_path(root, TABLES["deletes"][0]))
    return df if table_name is None else df.filter(F.col("table_name") == F.lit(table_name))


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table written by :func:`write_table`.  An empty table
    written with tenant partitions leaves no data file, so the schema it was
    written with is given."""
    return spark.read.schema(schema).parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """``df`` written by :func:`write_table` and read back, for tables that others are built from."""
    write_table(df, path)
    return read_written(df.sparkSession, path, df.schema).select(*df.columns)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = "client") -> None:
    """Write a reporting table as Parquet, partitioned by tenant when it has
    a tenant column so later tenant filters prune whole folders.  Rows are
    written where they are, not shuffled by tenant first: a task writes at most
    one file per tenant."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by and partition_by in df.columns:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_tenants(df: DataFrame, path: str) -> None:
    """Write a table partitioned by tenant so that the tenants in ``df`` are
    replaced and all others stay as they are."""
    (df.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic")
     .partitionBy("client").parquet(path))


def empty_tenant(df: DataFrame, path: str, tenant: str) -> None:
    """Leave no rows of ``tenant`` in a table partitioned by tenant; ``df`` has the table's columns."""
    df.drop("client").limit(0).write.mode("overwrite").parquet(f"{path}/client={tenant}")


def load_settings(spark: SparkSession, root: str, run_ts: dt.datetime) -> RunSettings:
    """The run's settings from the table ``tenant_settings``, one row per tenant.

    Null lists are empty; gift levels and suppression rules with a null field are
    ignored.  The menu entry ``SourceCodeProcessing`` asks for source-code checks."""
    found = {}
    for r in read_table(spark, root, "tenant_settings").collect():
        menu = tuple(r["ReportMenu"] or ())
        levels, rules = ([tuple(x) for x in r[c] or () if x is not None and None not in tuple(x)] for c in ("GiftLevels", "Suppressions"))
        found[r["client"]] = TenantSettings(
            r["client"], first_month=r["firstMonthFiscalYear"], gift_bands=tuple(sorted(levels, key=lambda x: x[1])), record_rules=tuple(rules),
            report_menu=menu + (("source_codes",) if "SourceCodeProcessing" in menu else ()))
    return RunSettings(run_ts=run_ts, tenants=found)
