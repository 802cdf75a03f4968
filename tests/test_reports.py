"""Changes, unified names, the product master and sales drivers on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfsense.operators import drivers

KEYS = ["week", "upc"]
VERSION = "week string, upc string, units double, share double, brand string"


def rows_of(table):
    return Counter(tuple(r) for r in table.collect())


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(9)
    rows = [(rng.choice(["Red", "Blue", None]), rng.choice(["internal", "circana"]), rng.choice(["North", "South"]), str(rng.randrange(6)),
             rng.choice(["202052", "202053", "202101", "202150", "202201", "202402"]), float(rng.randrange(9)), round(rng.uniform(0, 40), 2)) for _ in range(300)]
    return rows + [("Lone", "internal", "North", "1", "202101", 3.0, 9.0), ("Red", "internal", "North", "1", "202101", math.inf, 1.0),
                   ("Red", "internal", "North", "1", "202101", 1.0, math.nan)]


SALES = "brand string, __source string, retailer string, upc string, fiscal_week string, units double, net_sales double"


def test_elasticity_matches_a_regression_within_series(spark, sales):
    weeks = defaultdict(lambda: [0.0, 0.0])
    for *item, week, units, value in sales:
        if 0 < units < math.inf and 0 < value < math.inf:
            weeks[(*item, week)][0] += units
            weeks[(*item, week)][1] += value
    series = defaultdict(list)
    for (*item, _), (units, value) in weeks.items():
        series[tuple(item)].append((math.log(value / units), math.log(units)))
    got = {r.brand: r for r in drivers.price_elasticity(spark.createDataFrame(sales, SALES)).collect()}
    assert set(got) == {item[0] for item in series}
    for brand, r in got.items():
        own = [np.array(v) for item, v in series.items() if item[0] == brand]
        centred = np.concatenate([v - v.mean(0) for v in own])
        assert (r.observations, r.series) == (sum(len(v) for v in own if len(v) > 1), sum(len(v) > 1 for v in own))
        if brand == "Lone":
            assert r.elasticity is None
        else:
            assert r.elasticity == pytest.approx(np.linalg.lstsq(centred[:, :1], centred[:, 1], rcond=None)[0][0])


def test_drivers_add_up_to_the_change(spark, sales):
    items = defaultdict(lambda: [0.0, 0.0])
    for brand, _, _, upc, week, units, value in sales:
        if math.isfinite(units) and math.isfinite(value):
            items[brand, upc, int(week[:4])][0] += units
            items[brand, upc, int(week[:4])][1] += value
    got = {(r.brand, r.year): r for r in drivers.sales_change_drivers(spark.createDataFrame(sales, SALES)).collect()}
    years = range(2021, 2025)
    assert set(got) == {(b, y) for b, _, seen in items for y in (seen, seen + 1) if y in years}
    for (brand, year), r in got.items():
        parts = [0.0] * 4
        for upc in {u for b, u, _ in items if b == brand}:
            (u1, s1), (u0, s0) = (items.get((brand, upc, y), (0.0, 0.0)) for y in (year, year - 1))
            if u1 > 0 and u0 > 0:
                parts[0] += s1 - u1 * s0 / u0
                parts[1] += u1 * s0 / u0 - s0
            else:
                parts[2] += s1
                parts[3] -= s0
        assert [r.price_effect, r.volume_effect, r.new_items, r.lost_items] == pytest.approx(parts, abs=1e-6)
        assert sum(parts) == pytest.approx(r.net_sales - r.prior_net_sales, abs=1e-6)
