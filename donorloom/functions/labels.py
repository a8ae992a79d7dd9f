"""Campaign labels and curated source-code keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_fy(label: Column, fy: Column) -> Column:
    return F.when(fy.isNotNull(), F.concat(label, F.lit("-MD_FY"), fy.cast("string"))).otherwise(label)


def campaign_label(client="client", campaign_code="campaign_code", campaign_name="campaign_name",
                   source_code="source_code", fy="fy") -> Column:
    """``client_campaign`` of a listed code.

    ``TENANT-{code or ''}`` plus ``-{name}`` when there is a name, less one
    trailing ``-``; when only the tenant is left, ``-{source code}`` is
    appended (null when the code is null); then ``-MD_FY{fy}`` when the fiscal
    year is known.
    """
    t = F.upper(_col(client))
    name = _col(campaign_name)
    base = F.concat(t, F.lit("-"), F.coalesce(_col(campaign_code), F.lit("")),
                    F.when(name.isNotNull(), F.concat(F.lit("-"), name)).otherwise(F.lit("")))
    base = F.regexp_replace(base, "-$", "")
    base = F.when(base == t, F.concat(base, F.lit("-"), _col(source_code))).otherwise(base)
    return _with_fy(base, _col(fy))


def inferred_campaign_label(client="client", campaign_code="campaign_code",
                            campaign_name="campaign_name", source_code="source_code",
                            fy="gift_fy") -> Column:
    """``client_campaign`` of a code inferred from gifts: the first of
    ``T-code-name``, ``T-code``, ``T-CN name``, ``T-source_code``, ``T`` whose
    parts are present, then ``-MD_FY{fy}`` when known."""
    t = F.upper(_col(client))
    code, name, sc = _col(campaign_code), _col(campaign_name), _col(source_code)
    base = (F.when(code.isNotNull() & name.isNotNull(), F.concat(t, F.lit("-"), code, F.lit("-"), name))
            .when(code.isNotNull(), F.concat(t, F.lit("-"), code))
            .when(name.isNotNull(), F.concat(t, F.lit("-CN "), name))
            .when(sc.isNotNull(), F.concat(t, F.lit("-"), sc))
            .otherwise(t))
    return _with_fy(base, _col(fy))


def listed_key(client="client", source_code="source_code") -> Column:
    """Curated key of a listed code: ``TENANT_sc_{code}`` (null parts empty)."""
    return F.concat(F.coalesce(F.upper(_col(client)), F.lit("")), F.lit("_sc_"),
                    F.coalesce(_col(source_code).cast("string"), F.lit("")))


def placeholder_key(client="client", year="year") -> Column:
    """Curated key of an unsourced placeholder: ``TENANT_unsourced_FY{year}``."""
    return F.concat(F.coalesce(F.upper(_col(client)), F.lit("")), F.lit("_unsourced_FY"),
                    F.coalesce(_col(year).cast("string"), F.lit("")))


def inferred_key(client="client", source_code="source_code") -> Column:
    """Curated key of a code inferred from gifts: ``TENANT_trx_{code}``."""
    return F.concat(F.coalesce(F.upper(_col(client)), F.lit("")), F.lit("_trx_"),
                    F.coalesce(_col(source_code).cast("string"), F.lit("")))
