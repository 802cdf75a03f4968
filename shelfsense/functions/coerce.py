"""Typed parsing of raw feed text.

CSV feeds arrive as text. Each parser accepts a strict grammar and yields null for
anything else, so a malformed value never raises under ANSI mode and never sneaks
through as a surprising number (Spark's cast alone accepts ``12d`` and ``NaN``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsense.functions.text import _col, strip_space

# Date layouts accepted for a retail week start, in the order they are tried.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?$"
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
_COMPACT_DATE = r"^\d{8}$"

# Decimal literal: optional sign, digits with at most one point, optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INFINITY = r"(?i)^([+-]?)inf(inity)?$"

# Texts that mean "on promotion"; every other non-null text means "not on promotion".
TRUE_FLAGS = ("1", "t", "true", "y", "yes")


def coerce_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd[ time]``, ``M/d/yyyy`` or ``yyyyMMdd`` text into a date.

    Impossible dates (``2025-02-30``), other layouts and junk give null. Date and
    timestamp inputs are truncated to their date.
    """
    s = strip_space(c)
    return (
        F.when(s.rlike(_ISO_DATE), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
        .when(s.rlike(_US_DATE), F.try_to_date(s, "M/d/yyyy"))
        .when(s.rlike(_COMPACT_DATE), F.try_to_date(s, "yyyyMMdd"))
    )


def coerce_number(c: Column | str) -> Column:
    """Parse a decimal literal or ``inf``/``infinity`` (any case, signed) as a double.

    Thousands separators, currency symbols, ``NaN``, type suffixes and hex floats give null.
    """
    s = strip_space(c)
    sign = F.regexp_extract(s, _INFINITY, 1)
    return (
        F.when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(s.rlike(_INFINITY) & (sign == "-"), F.lit(float("-inf")))
        .when(s.rlike(_INFINITY), F.lit(float("inf")))
    )


def coerce_flag(c: Column | str) -> Column:
    """Map a promotion flag to boolean: null stays null, listed truthy texts are true."""
    raw = _col(c)
    s = F.lower(strip_space(raw))
    return F.when(raw.isNull(), F.lit(None).cast("boolean")).otherwise(s.isin(*TRUE_FLAGS))


def nan_to_null(c: Column | str) -> Column:
    """Spark keeps NaN apart from null and orders it above infinity; treat it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
