"""Restated lines, date texts and folded names on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from shelfsense.functions.coerce import coerce_date


def test_impossible_times_of_day_are_no_dates(spark):
    texts = ["2025-10-06 23:59", "2025-10-06 99:99", "2025-10-06 24:00", "2025-10-06T7:05:09"]
    got = [spark.range(1).select(coerce_date(F.lit(t))).first()[0] for t in texts]
    assert got == [dt.date(2025, 10, 6), None, None, dt.date(2025, 10, 6)]
