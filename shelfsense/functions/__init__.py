"""Native column expressions: text cleaning, typed parsing, ISO weeks and guarded ratios."""

from shelfsense.functions.calendar import (
    fiscal_week_offset,
    iso_fiscal_week,
    week_index,
    week_label_from_index,
    week_monday,
)
from shelfsense.functions.coerce import (
    TRUE_FLAGS,
    coerce_date,
    coerce_flag,
    coerce_number,
    nan_to_null,
)
from shelfsense.functions.metrics import ratio_when_positive, sum_or_zero, unit_price
from shelfsense.functions.text import clean_text, strip_space

__all__ = [
    "TRUE_FLAGS",
    "clean_text",
    "coerce_date",
    "coerce_flag",
    "coerce_number",
    "fiscal_week_offset",
    "iso_fiscal_week",
    "nan_to_null",
    "ratio_when_positive",
    "strip_space",
    "sum_or_zero",
    "unit_price",
    "week_index",
    "week_label_from_index",
    "week_monday",
]
