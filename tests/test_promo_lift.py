"""Promotion lift per retailer and brand on hand-worked rows."""

from shelfsense.operators.forecast import promo_lift_by_retailer

SCHEMA = "retailer string, brand string, upc string, fiscal_week string, units double, promo_flag boolean"


def test_promoted_weeks_are_compared_with_regular_ones_of_the_same_item(spark):
    rows = [
        ("A", "x", "1", "202501", 10.0, False), ("A", "x", "1", "202502", 20.0, False),
        ("A", "x", "1", "202503", 20.0, True), ("A", "x", "1", "202503", 10.0, False),  # one promoted week of 30
        ("A", "x", "2", "202501", 99.0, True),  # never sold without promotion
        ("A", "x", "1", "202504", 50.0, None), ("A", "x", "1", "202505", float("inf"), True), ("A", "x", "1", "202505", float("nan"), True),
        ("B", None, "1", "202501", 0.0, False), ("B", None, "1", "202502", 5.0, True),
    ]
    got = {(r.retailer, r.brand): tuple(r)[2:] for r in promo_lift_by_retailer(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("A", "x"): (1, 30.0, 15.0, 1.0), ("B", None): (1, 5.0, 0.0, None)}
