"""ISO week labels and week arithmetic.

A fiscal week is labelled ``YYYYWW``: the ISO week-numbering year times 100 plus the
ISO week. Weeks start on Monday, so a Sunday belongs to the week before, and the
calendar year is never used (2024-12-30 is ``202501``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsense.functions.text import _col

# Monday of ISO week 1 of 1970 (1969-12-29); week indexes count Mondays from here.
_EPOCH_MONDAY = "1969-12-29"


def _label(year: Column, week: Column) -> Column:
    return F.concat(year.cast("string"), F.lpad(week.cast("string"), 2, "0"))


def iso_fiscal_week(d: Column | str) -> Column:
    """``YYYYWW`` label of a date's ISO week; null for a null date."""
    day = _col(d).cast("date")
    return _label(F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day))


def fiscal_week_offset(d: Column | str, offset: int | Column, rollover: str = "label") -> Column:
    """Shift a date's ISO week label by ``offset`` weeks.

    ``rollover="calendar"`` labels the date moved by ``7 * offset`` days, which always
    lands on a real ISO week. ``rollover="label"`` adds the offset to the week number
    and wraps the year with fixed 52-week (backward) and 53-week (forward) years, a
    simple label shift that can produce labels such as ``202553`` that no calendar
    has. Both agree at offset 0.
    """
    day = _col(d).cast("date")
    n = offset if isinstance(offset, Column) else F.lit(offset)
    if rollover == "calendar":
        return iso_fiscal_week(F.date_add(day, n * 7))
    if rollover != "label":
        raise ValueError(f"rollover must be 'label' or 'calendar', not {rollover!r}")
    year = F.extract(F.lit("YEAROFWEEK"), day)
    week = F.weekofyear(day) + n
    new_year = F.when(week < 1, year - 1).when(week > 53, year + 1).otherwise(year)
    new_week = (
        F.when(week < 1, F.greatest(F.lit(1), week + 52))
        .when(week > 53, F.pmod(week - 1, F.lit(53)) + 1)
        .otherwise(week)
    )
    return F.when(day.isNotNull(), _label(new_year, new_week))


def week_monday(label: Column | str) -> Column:
    """Monday that starts the ISO week labelled ``YYYYWW`` (null for a malformed label)."""
    lab = _col(label)
    year = F.substring(lab, 1, 4).try_cast("int")
    week = F.substring(lab, 5, 2).try_cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    # Monday of week 1 is the Monday on or before January 4th.
    week1 = F.date_sub(jan4, F.pmod(F.dayofweek(jan4) + 5, F.lit(7)))
    return F.date_add(week1, (week - 1) * 7)


def week_index(label: Column | str) -> Column:
    """Consecutive integer for an ISO week label: 202053 + 1 is 202101."""
    return F.floor(F.datediff(week_monday(label), F.lit(_EPOCH_MONDAY)) / 7).cast("int")


def week_label_from_index(idx: Column | str) -> Column:
    """Inverse of :func:`week_index`."""
    return iso_fiscal_week(F.date_add(F.lit(_EPOCH_MONDAY).cast("date"), _col(idx) * 7))
