"""Scalar behaviour of the cleaning, parsing, week and ratio expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfsense.functions import (
    clean_text,
    coerce_date,
    coerce_flag,
    coerce_number,
    fiscal_week_offset,
    iso_fiscal_week,
    unit_price,
    week_index,
    week_label_from_index,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    rows = one_col(spark, values, dtype).select(F.col("v"), fn("v").alias("out")).collect()
    return {r.v: r.out for r in rows}


def test_clean_text(spark):
    out = apply(spark, clean_text, [" a\tb\x00c ", "a  b\u0085", "\x7f ", "a​b", "", "  x  y  "])
    assert out[" a\tb\x00c "] == "a b c"
    assert out["a  b\u0085"] == "a b"
    assert out["\x7f "] is None
    assert out["a​b"] == "a​b"
    assert out[""] is None
    assert out["  x  y  "] == "x y"


def test_clean_text_is_idempotent(spark):
    values = [" A\r\nb ", "\t　q r", "Café  Co.", "x\x1fy"]
    df = one_col(spark, values).select(clean_text("v").alias("once"))
    twice = df.select("once", clean_text("once").alias("twice")).collect()
    assert all(r.once == r.twice for r in twice)


def test_coerce_date(spark):
    out = apply(spark, coerce_date, [
        "2025-10-06 13:00:00", "10/06/2025", "20251006", " 2025-10-06 ", "2025-10-06T08:30",
        "2025-02-30", "junk", "13/45/2024", "0000-00-00", "N/A", "", "TBD",
    ])
    day = dt.date(2025, 10, 6)
    assert out["2025-10-06 13:00:00"] == out["10/06/2025"] == out["20251006"] == day
    assert out[" 2025-10-06 "] == out["2025-10-06T08:30"] == day
    for bad in ("2025-02-30", "junk", "13/45/2024", "0000-00-00", "N/A", "", "TBD"):
        assert out[bad] is None, bad


def test_coerce_number(spark):
    out = apply(spark, coerce_number, [" 12 ", "1e3", ".5", "+3", "inf", "-Infinity", "12.", "-4.25",
                                        "1,200", "$5", "", "NaN", "12d", "12f", "0x1p3", "NA"])
    assert out[" 12 "] == 12 and out["1e3"] == 1000 and out[".5"] == 0.5 and out["+3"] == 3
    assert out["inf"] == float("inf") and out["-Infinity"] == float("-inf")
    assert out["12."] == 12 and out["-4.25"] == -4.25
    for bad in ("1,200", "$5", "", "NaN", "12d", "12f", "0x1p3", "NA"):
        assert out[bad] is None, bad


def test_coerce_flag(spark):
    out = apply(spark, coerce_flag, [" YES ", "\tt\n", "1", "True", "y", "0", "1.0", "maybe", "", "n", None])
    assert out[" YES "] and out["\tt\n"] and out["1"] and out["True"] and out["y"]
    for no in ("0", "1.0", "maybe", "", "n"):
        assert out[no] is False, no
    assert out[None] is None


def test_unit_price(spark):
    rows = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0), (0.0, 5.0), (None, 2.0), (5.0, -1.0)],
                                 "net_sales double, units double")
    got = [r.p for r in rows.select(unit_price().alias("p")).collect()]
    assert got == [2.5, None, 0.0, None, None]


@pytest.mark.parametrize(
    "day, offset, label, calendar",
    [
        ("2025-10-06", 0, "202541", "202541"),
        ("2025-10-05", 0, "202540", "202540"),
        ("2024-12-30", 0, "202501", "202501"),
        ("2021-01-03", 0, "202053", "202053"),
        ("2020-12-28", 1, "202101", "202101"),
        ("2025-12-22", 1, "202553", "202601"),
        ("2025-12-22", 2, "202601", "202602"),
        ("2021-01-04", -1, "202052", "202053"),
        ("2025-01-06", -60, "202401", "202346"),
        ("2026-12-31", 0, "202653", "202653"),
    ],
)
def test_fiscal_weeks(spark, day, offset, label, calendar):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    r = df.select(
        fiscal_week_offset("d", offset, "label").alias("label"),
        fiscal_week_offset("d", offset, "calendar").alias("calendar"),
        iso_fiscal_week("d").alias("iso"),
    ).first()
    assert (r.label, r.calendar) == (label, calendar)
    if offset == 0:
        assert r.iso == label


def test_null_date_has_no_week(spark):
    df = spark.createDataFrame([(None,)], "d date")
    r = df.select(iso_fiscal_week("d").alias("a"), fiscal_week_offset("d", 3).alias("b")).first()
    assert r.a is None and r.b is None


def test_week_index_is_consecutive(spark):
    labels = ["202052", "202053", "202101", "202152", "202201", "202652", "202653"]
    rows = one_col(spark, labels).select("v", week_index("v").alias("i")).collect()
    idx = {r.v: r.i for r in rows}
    assert idx["202053"] - idx["202052"] == 1
    assert idx["202101"] - idx["202053"] == 1
    assert idx["202201"] - idx["202152"] == 1
    back = one_col(spark, labels).select("v", week_label_from_index(week_index("v")).alias("b")).collect()
    assert all(r.v == r.b for r in back)
