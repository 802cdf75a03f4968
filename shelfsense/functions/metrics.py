"""Guarded ratio expressions used by the sales metrics.

ANSI mode raises on division by zero, and IEEE arithmetic turns ``inf - inf`` and
``inf / inf`` into NaN. Every ratio here is guarded and maps NaN to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsense.functions.coerce import nan_to_null
from shelfsense.functions.text import _col


def as_double(c: Column | str) -> Column:
    return nan_to_null(_col(c).cast("double"))


def ratio_when_positive(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when ``den > 0``, else null; NaN results become null."""
    n, d = as_double(num), as_double(den)
    return nan_to_null(F.when(d > 0, n / d))


def unit_price(net_sales: Column | str = "net_sales", units: Column | str = "units") -> Column:
    """Average price per unit: net sales over units when units are above zero."""
    return ratio_when_positive(net_sales, units)


def sum_or_zero(c: Column | str) -> Column:
    """Sum as double, 0 when every value is null, NaN (opposite infinities) as null."""
    return nan_to_null(F.coalesce(F.sum(_col(c)).cast("double"), F.lit(0.0)))
