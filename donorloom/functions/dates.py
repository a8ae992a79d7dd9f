"""Fiscal calendar and date parsing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MARKER = "1970-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date: Column | str, first_month: Column | int) -> Column:
    """Fiscal year named for the year it ends in.

    Year + 1 when the fiscal year does not start in January and the month is
    on or after the first month; otherwise the calendar year.
    """
    d = _col(date)
    fm = F.lit(first_month) if isinstance(first_month, int) else first_month
    return (F.when((fm != 1) & (F.month(d) >= fm), F.year(d) + 1)
            .otherwise(F.year(d))).cast("int")


def is_epoch_date(date: Column | str) -> Column:
    """True on the 1970-01-01 missing-date marker, whatever the time of day."""
    return F.to_date(_col(date)) == F.lit(EPOCH_MARKER).cast("date")


def is_real_date(date: Column | str) -> Column:
    """Not null and not the 1970-01-01 marker (null-safe: null gives false)."""
    d = _col(date)
    return F.coalesce(d.isNotNull() & ~is_epoch_date(d), F.lit(False))


def parse_mail_date(text: Column | str) -> Column:
    """Parse the mixed-format mail dates of the mailing plan.

    The first 10 characters as ``yyyy-MM-dd``; failing that, the text before
    the first space as month/day/year with one- or two-digit month and day;
    otherwise null.  Never raises, whatever the text.  Result is a zone-less
    timestamp at midnight.
    """
    t = _col(text).cast("string")
    iso = F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd"))
    us = F.try_to_timestamp(F.substring_index(t, " ", 1), F.lit("M/d/yyyy"))
    return F.coalesce(iso, us).cast("timestamp_ntz")


def month_name(date: Column | str) -> Column:
    """Full English month name of a date."""
    return F.date_format(_col(date), "MMMM")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (negative if reversed)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))


def wall_clock_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, read from its
    date and clock parts, so no session time zone (and no daylight-saving
    gap) is involved; increases with the timestamp."""
    c = _col(c)
    return (F.unix_date(F.to_date(c)).cast("double") * 86400.0 + F.hour(c) * 3600.0 + F.minute(c) * 60.0
            + F.date_part(F.lit("SECOND"), c).cast("double"))
