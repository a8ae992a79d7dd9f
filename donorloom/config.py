"""Tenant and run settings.

Settings are plain frozen dataclasses handed to operators as arguments, so one
plan can serve many tenants and nothing reads a clock or a global.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TenantSettings:
    """Rules of one tenant (charity).

    first_month: first calendar month of the fiscal year (1 = calendar year).
    report_menu: reports the tenant subscribes to; ``"source_codes"`` turns on
        the gift source-code check.
    suppressions: ordered (name, predicate) pairs; a gift is dropped when the
        predicate is true (see :func:`donorloom.operators.filters.apply_suppressions`).
    gift_bands: (label, lower bound) pairs for the gift-level attribute, in
        ascending order of bound.
    white_mail: optional Column expression that supplies a source code for
        gifts without one.
    allow_code_errors: publish the source-code dimension despite its error checks.
    record_rules: (name, column, value); a raw gift record whose text column holds
        exactly this value is left out before anything else.
    hooks: the tenant's own transformations by stage (see :mod:`donorloom.plans.hooks`).
    """

    name: str
    first_month: int = 1
    report_menu: tuple[str, ...] = ("source_codes",)
    suppressions: tuple[tuple[str, Callable[[], Column]], ...] = ()
    gift_bands: tuple[tuple[str, float], ...] = ()
    white_mail: Callable[[], Column] | None = None
    allow_code_errors: bool = False
    record_rules: tuple[tuple[str, str, str], ...] = ()
    hooks: Mapping[str, tuple[Callable[[DataFrame], DataFrame], ...]] = field(default_factory=dict)


@dataclass(frozen=True)
class RunSettings:
    """Settings of one run.

    run_ts: the run time stamped into audit columns (UTC).
    tenants: settings per tenant name.
    major_gift: amount from which a gift counts as a major gift.
    code_width / code_fill: width and fill character of repaired gift codes.
    """

    run_ts: dt.datetime
    tenants: Mapping[str, TenantSettings] = field(default_factory=dict)
    major_gift: float = 10000.0
    code_width: int = 14
    code_fill: str = "X"

    def tenant(self, name: str) -> TenantSettings:
        return self.tenants.get(name, TenantSettings(name))

    def first_month(self, client: Column | str = "client") -> Column:
        """Fiscal start month of each row's tenant, as one folded CASE expression.

        Folding the (small, fixed) settings map into an expression keeps the
        lookup inside whole-stage codegen; no join is needed.  Unknown tenants
        use the calendar year.
        """
        c = F.col(client) if isinstance(client, str) else client
        expr = None
        for name, t in sorted(self.tenants.items()):
            expr = (F.when(c == F.lit(name), F.lit(t.first_month)) if expr is None
                    else expr.when(c == F.lit(name), F.lit(t.first_month)))
        return F.lit(1) if expr is None else expr.otherwise(F.lit(1))

    def run_ts_col(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp")


def utc(*args: int) -> dt.datetime:
    """A timezone-aware UTC datetime, e.g. ``utc(2026, 1, 1)``."""
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


# Gift levels by amount, from each lower bound on.
GIFT_BANDS = (("Under 25", float("-inf")), ("25-99", 25.0), ("100-999", 100.0), ("1000-9999", 1000.0),
              ("10000+", 10000.0))

# Fiscal-year starts and gift levels of the three charities whose data this job receives.
KNOWN_TENANTS: Mapping[str, TenantSettings] = {
    "bluefen": TenantSettings("bluefen", first_month=7, gift_bands=GIFT_BANDS),
    "corvid": TenantSettings("corvid", first_month=1, gift_bands=GIFT_BANDS),
    "lantern": TenantSettings("lantern", first_month=10, gift_bands=GIFT_BANDS),
}

# The reporting run of 2026-01-01 00:00 UTC, whose previous run (and stored
# update and delete marks) is that of 2025-01-01 00:00 UTC.
DEFAULT_RUN = RunSettings(run_ts=utc(2026, 1, 1), tenants=KNOWN_TENANTS)
DEFAULT_MARK = utc(2025, 1, 1)


# Example tenant rules for the rule-driven steps (suppressions, gift bands,
# white-mail codes).  Tenants configure their own; these illustrate the shape:
# bluefen suppresses its house donor account from reporting, every tenant
# bands gifts by amount, and code-less gifts of a known campaign get a
# white-mail code of that campaign.

def _house_account() -> Column:
    return F.col("donor_id") == F.lit("1000")


def _white_mail_code() -> Column:
    return F.when(F.col("campaign_code").isNotNull(), F.concat(F.col("campaign_code"), F.lit("WHITXXX")))


EXAMPLE_RULES_RUN = RunSettings(
    run_ts=DEFAULT_RUN.run_ts,
    tenants={
        name: TenantSettings(name, first_month=t.first_month, gift_bands=GIFT_BANDS,
                             white_mail=_white_mail_code,
                             suppressions=(("house_account", _house_account),) if name == "bluefen" else ())
        for name, t in KNOWN_TENANTS.items()
    },
)
