"""Rows whose key occurs once are deduplicated without moving them."""

from __future__ import annotations

import pytest

from shelfsense.operators import quality
from shelfsense.session import stored


@pytest.mark.parametrize("words", [1, quality.REPEAT_WORDS])
@pytest.mark.parametrize("prefer", ["units", None])
def test_stored_rows_have_the_same_winners(spark, monkeypatch, words, prefer):
    """Also where the table of repeated keys is so small that most of its bits are set."""
    monkeypatch.setattr(quality, "REPEAT_WORDS", words)
    rows = [(f"{i % 700}" if i % 11 else None, f"{i % 3}" if i % 7 else None, float(i * 37 % 50) if i % 5 else None, i) for i in range(1000)]
    rows = stored(spark.createDataFrame(rows, "upc string, retailer string, units double, __row_order long"), "rows")
    found = quality.dedupe_stored(rows, prefer=prefer)
    assert sorted(map(str, found.collect())) == sorted(map(str, quality.dedupe(rows, prefer=prefer).collect()))


def test_only_rows_with_repeated_keys_are_sorted(spark):
    rows = stored(spark.range(5000).selectExpr("cast(greatest(id, 10) as string) upc", "id units", "id __row_order"), "rows")
    found = quality.dedupe_stored(rows)
    found.write.format("noop").mode("overwrite").save()
    assert found.count() == 4990
    several = found._jdf.queryExecution().optimizedPlan().toString()
    window = several[several.index("Window"):]
    assert "getbit" in window, "the window must sit above the choice of rows that may repeat"
