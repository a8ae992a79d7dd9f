"""Text rules for ids and source codes."""

from __future__ import annotations

import re
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text placeholders that mean "missing" in raw gift exports.
GIFT_SENTINELS = ("nan", "None", "")
# Placeholders a raw gift id can carry instead of a value.
GIFT_ID_SENTINELS = ("nan", "None")
# Placeholders of campaign codes and groups in the mailing plan.
CODE_SENTINELS = ("", " ", "NONE", "None")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: Column | str, tokens: Iterable[str] = GIFT_SENTINELS) -> Column:
    """Exact, case-sensitive placeholder tokens become null."""
    c = _col(c)
    return F.when(c.isin(*list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_one_float_suffix(c: Column | str) -> Column:
    """Remove one trailing ``.0`` left by a float export (``1000.0`` -> ``1000``).
    A suffix test and a substring, cheaper than a regular expression."""
    c = _col(c)
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)) \
        .otherwise(c)


def strip_float_zeros(c: Column | str) -> Column:
    """Remove a trailing ``.`` followed by zeros (``123.00`` -> ``123``)."""
    return F.regexp_replace(_col(c), r"\.0+$", "")


def pad_source_code(c: Column | str, width: int = 14, fill: str = "X") -> Column:
    """Repair a gift source code.

    Every ``nan`` fragment is deleted, then the code is padded on the right
    with ``fill`` up to ``width``; longer codes are never truncated.
    """
    s = F.replace(_col(c), F.lit("nan"), F.lit(""))
    return F.rpad(s, F.greatest(F.length(s), F.lit(width)), F.lit(fill))


def list_slot_code(code: Column | str, campaign: Column | str) -> Column:
    """List-slot form of a code: acquisition campaigns (ending in ``A``) get
    ``___`` after character 11, all others have it appended."""
    code, campaign = _col(code), _col(campaign)
    acq = F.coalesce(campaign.endswith("A"), F.lit(False))
    rest = F.substring(code, 12, 1 << 30)
    return (F.when(acq, F.concat(F.substring(code, 1, 11), F.lit("___"), rest))
            .otherwise(F.concat(code, F.lit("___"))))


def is_landing_code(code: Column | str) -> Column:
    """Characters 8 to 11 of a code are ``LAND``: the code is a landing page."""
    return F.substring(_col(code), 8, 4) == F.lit("LAND")


# Report channels by campaign-code prefix and last character, first match wins.
CHANNEL_RULES = (
    ("DM", ("R", "E"), "Renewal"),
    ("DM", ("L",), "Lapsed"),
    ("DM", ("A",), "ACQ"),
    ("SO", ("S", "R", "W"), "Leadership"),
    ("CR", ("T", "F"), "CAT/Aflac"),
    ("CRD", None, "CAT/Aflac"),
)


def report_channel(campaign: Column | str, rules=CHANNEL_RULES) -> Column:
    """Report channel of a campaign code: the first rule whose prefix matches
    and whose suffix list (if any) holds the last character; else null."""
    c = _col(campaign)
    expr = None
    for prefix, suffixes, label in rules:
        cond = c.startswith(prefix)
        if suffixes:
            cond = cond & F.substring(c, -1, 1).isin(*suffixes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


_CAMEL_1 = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_CAMEL_2 = re.compile(r"(?<=[A-Z])(?=[A-Z][a-z])")
_PUNCT = re.compile(r"[^0-9A-Za-z_#]")


def snake_case(name: str) -> str:
    """Normalised column name.

    Camel case is split at lower-to-upper changes and before a capital that
    starts a word after capitals; the name is lower-cased; spaces and
    punctuation become ``_``, ``#`` becomes ``nmb``; ``__`` collapses to
    ``_`` and trailing ``_`` go.  ``Budg_FYQtr`` -> ``budg_fy_qtr``,
    ``Check #`` -> ``check_nmb``, ``_SourceCode`` -> ``_source_code``.
    """
    n = _CAMEL_2.sub("_", _CAMEL_1.sub("_", name)).lower()
    n = _PUNCT.sub("_", n).replace("#", "nmb")
    n = n.replace("__", "_")
    return n.rstrip("_")
