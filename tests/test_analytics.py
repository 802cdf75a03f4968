"""Analyses checked against brute-force Python on small made-up curated rows.

Every row below is invented for the test: a few retailers, brands and UPCs over
weeks that cross an ISO year boundary with a 53-week year, plus odd rows (null
brand, null promo flag, zero units, a missing week in a series).
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest


from shelfsense.functions import week_index
from shelfsense.operators import analytics as an
from shelfsense.operators import forecast as fc
from shelfsense.operators import sketches as sk

WEEKS = ["202050", "202051", "202052", "202053", "202101", "202102", "202104", "202105", "202150",
         "202151", "202152", "202201", "202202"]
CURATED_SCHEMA = (
    "fiscal_week string, retailer string, brand string, upc string, category string, units double, "
    "net_sales double, promo_flag boolean, __source string, avg_price_per_unit double"
)


def week_number(label: str) -> int:
    y, w = int(label[:4]), int(label[4:])
    return dt.date.fromisocalendar(y, w, 1).toordinal() // 7


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for week in WEEKS:
        for retailer in ["North Mart", "South Mart", "East Co"]:
            for brand in ["Red", "Blue", None]:
                for upc in ["000000000011", "000000000012", "000000000013"]:
                    if rnd.random() < 0.25:
                        continue
                    units = float(rnd.choice([0, 1, 2, 3, 5, 8, 13]))
                    sales = round(units * rnd.uniform(1.5, 4.0), 2) if units else 0.0
                    promo = rnd.choice([True, False, None])
                    src = rnd.choice(["internal", "circana", "nielsen"])
                    price = sales / units if units else None
                    out.append((week, retailer, brand, upc, "Cheese" if upc != "000000000013" else "Spreads",
                                units, sales, promo, src, price))
    return out


@pytest.fixture(scope="module")
def curated(spark, rows):
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def test_rolling_windows(curated, rows):
    got = {(r.retailer, r.brand, r.fiscal_week): r for r in an.rolling_sales(curated).collect()}
    weekly = defaultdict(float)
    for w, ret, br, *_rest in rows:
        weekly[(ret, br, w)] += _rest[3]
    for (ret, br, w), r in got.items():
        n = week_number(w)
        for span in (4, 13, 52):
            want = sum(v for (a, b, x), v in weekly.items() if a == ret and b == br and 0 <= n - week_number(x) < span)
            assert getattr(r, f"net_sales_{span}w") == pytest.approx(want)
    assert len(got) == len(weekly)


def test_year_over_year(curated, rows):
    weekly = defaultdict(float)
    for w, _ret, br, _u, _c, _units, sales, *_ in rows:
        weekly[(br, w)] += sales
    for r in an.year_over_year(curated).collect():
        prior_label = f"{int(r.fiscal_week[:4]) - 1}{r.fiscal_week[4:]}"
        prior = weekly.get((r.brand, prior_label))
        assert r.prior_year_net_sales == (pytest.approx(prior) if prior is not None else None)
        if prior:
            assert r.yoy_change == pytest.approx(weekly[(r.brand, r.fiscal_week)] / prior - 1)


def test_year_to_date(curated, rows):
    weekly = defaultdict(float)
    for w, _ret, br, _u, _c, _units, sales, *_ in rows:
        weekly[(br, w)] += sales
    for r in an.year_to_date(curated).collect():
        want = sum(v for (b, w), v in weekly.items() if b == r.brand and w[:4] == r.fiscal_week[:4] and w <= r.fiscal_week)
        assert r.ytd_net_sales == pytest.approx(want)


def test_coverage_gaps(curated, rows):
    seen = defaultdict(set)
    for w, ret, _b, _u, _c, _units, _s, _p, src, _pr in rows:
        seen[(src, ret)].add(week_number(w))
    want = set()
    for key, weeks in seen.items():
        for n in range(min(weeks), max(weeks) + 1):
            if n not in weeks:
                d = dt.date.fromordinal(n * 7 + 1)
                y, wk, _ = d.isocalendar()
                want.add((*key, f"{y}{wk:02d}"))
    got = {(r["__source"], r.retailer, r.fiscal_week) for r in an.coverage_gaps(curated).collect()}
    assert got == want


def test_week_index_matches_calendar(spark):
    df = spark.createDataFrame([(w,) for w in WEEKS], "fiscal_week string")
    got = {r.fiscal_week: r.i for r in df.select("fiscal_week", week_index("fiscal_week").alias("i")).collect()}
    base = week_number(WEEKS[0]) - got[WEEKS[0]]
    assert all(week_number(w) - base == i for w, i in got.items())


def test_promo_discount(curated, rows):
    acc = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for w, _ret, br, _u, _c, units, sales, promo, *_ in rows:
        if promo is None:
            continue
        a = acc[(br, w)]
        if promo:
            a[0] += sales; a[1] += units
        else:
            a[2] += sales; a[3] += units
    for r in an.promo_discount(curated).collect():
        a = acc.get((r.brand, r.fiscal_week), [0.0, 0.0, 0.0, 0.0])
        pp = a[0] / a[1] if a[1] > 0 else None
        rp = a[2] / a[3] if a[3] > 0 else None
        assert r.promo_price == (pytest.approx(pp) if pp is not None else None)
        assert r.regular_price == (pytest.approx(rp) if rp is not None else None)


def plain_forecast(rows, last, horizon, fit_weeks):
    """Forecast net sales by (retailer, brand, week) with numpy's line fit."""
    weekly = defaultdict(float)
    for w, ret, br, _u, _c, _units, sales, *_ in rows:
        if last - fit_weeks < week_number(w) <= last and math.isfinite(sales):
            weekly[ret, br, week_number(w)] += sales
    found = {}
    for ret, br in {k[:2] for k in weekly}:
        xs = [n - last for n in range(min(n for a, b, n in weekly if (a, b) == (ret, br)), last + 1)]
        ys = [weekly.get((ret, br, last + x), 0.0) for x in xs]
        slope, intercept = np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys[0])
        found |= {(ret, br, last + h): max(0.0, intercept + slope * h) for h in range(1, horizon + 1)}
    return found


# Made-up rows: a series that ended long ago, one that has just begun, and sales that aren't finite.
SERIES_ENDS = [("202050", "Old Shop", "Red", "1", "Cheese", 1.0, 9.0, None, "internal", 9.0),
               ("202202", "New Shop", "Red", "1", "Cheese", 1.0, 5.0, None, "internal", 5.0),
               ("202310", "New Shop", "Red", "1", "Cheese", 1.0, math.inf, None, "internal", None)]


def test_forecast_starts_after_the_latest_week_of_all(spark, rows):
    rows = rows + SERIES_ENDS
    got = fc.trend_forecast(spark.createDataFrame(rows, CURATED_SCHEMA), ["retailer", "brand"], horizon=2, fit_weeks=5).collect()
    assert {r.last_week for r in got} == {"202202"} and {r.fiscal_week for r in got} == {"202203", "202204"}
    expected = plain_forecast(rows, week_number("202202"), 2, 5)
    assert {(r.retailer, r.brand, week_number(r.fiscal_week)): pytest.approx(r.forecast_net_sales, abs=1e-6) for r in got} == expected


def test_backtest_matches_a_plain_one_and_ignores_held_out_sales(spark, rows):
    rows = rows + SERIES_ENDS
    cut = week_number("202202") - 8

    def run(table):
        return {(r.retailer, r.brand): r for r in fc.backtest(spark.createDataFrame(table, CURATED_SCHEMA), ["retailer", "brand"], fit_weeks=70).collect()}

    got, forecast = run(rows), plain_forecast(rows, cut, 8, 70)
    actual = defaultdict(float)
    for w, ret, br, _u, _c, _units, sales, *_ in rows:
        if math.isfinite(sales):
            actual[ret, br, week_number(w)] += sales
    assert set(got) == {(a, b) for a, b, n in actual if n <= cut}
    for (ret, br), r in got.items():
        pairs = [(actual.get((ret, br, cut + h), 0.0), forecast.get((ret, br, cut + h), 0.0)) for h in range(1, 9)]
        error = sum(abs(a - f) for a, f in pairs)
        assert r.actual_net_sales == pytest.approx(sum(a for a, _ in pairs))
        assert r.forecast_net_sales == pytest.approx(sum(f for _, f in pairs), abs=1e-6)
        assert r.abs_error == pytest.approx(error, abs=1e-6)
        assert r.wape == (pytest.approx(error / r.actual_net_sales) if r.actual_net_sales > 0 else None)
    doubled = run([(*r[:6], r[6] * 2, *r[7:]) if week_number(r[0]) > cut else r for r in rows])
    assert all(doubled[k].forecast_net_sales == pytest.approx(r.forecast_net_sales) for k, r in got.items())


def test_promo_lift(curated, rows):
    pairs = defaultdict(lambda: ([], []))
    for _w, ret, br, upc, _c, units, _s, promo, *_ in rows:
        if promo is None or units <= 0:
            continue
        pairs[(br, ret, upc)][0 if promo else 1].append(units)
    per_brand = defaultdict(lambda: [0.0, 0.0])
    for (br, _r, _u), (p, q) in pairs.items():
        if p and q:
            w = min(len(p), len(q))
            per_brand[br][0] += w * math.log(np.mean(p) / np.mean(q))
            per_brand[br][1] += w
    got = {r.brand: r.unit_lift for r in fc.promo_lift(curated).collect()}
    assert set(got) == set(per_brand)
    for br, (s, w) in per_brand.items():
        assert got[br] == pytest.approx(math.exp(s / w) - 1)


def test_approx_distinct_is_close(spark):
    data = [("w1", f"r{i % 3}", f"u{i}") for i in range(3000)] + [("w2", "r0", f"u{i % 40}") for i in range(500)]
    df = spark.createDataFrame(data, "fiscal_week string, retailer string, upc string")
    got = {(r.fiscal_week, r.retailer): r.estimate for r in sk.approx_distinct(df, ["fiscal_week", "retailer"], "upc").collect()}
    assert got[("w2", "r0")] == 40
    for key in [("w1", "r0"), ("w1", "r1"), ("w1", "r2")]:
        assert abs(got[key] - 1000) <= 50


def test_approx_quantiles_rank_error(spark):
    values = [float(v) for v in range(1, 2001)] + [None]
    df = spark.createDataFrame([("c", v) for v in values], "category string, p double")
    r = sk.approx_quantiles(df, ["category"], "p", (0.5, 0.9)).first()
    assert r.rows == 2000
    assert abs(r.q[0] - 1000) <= 20 and abs(r.q[1] - 1800) <= 20


def test_top_by_sum_is_exact(curated, rows):
    totals = defaultdict(float)
    for _w, _ret, _b, upc, cat, _units, sales, *_ in rows:
        totals[(cat, upc)] += sales
    got = {(r.category, r.upc): r.total for r in sk.top_by_sum(curated, ["category"], "upc", "net_sales", 2).collect()}
    for cat in {"Cheese", "Spreads"}:
        ranked = sorted(((v, u) for (c, u), v in totals.items() if c == cat), reverse=True)[:2]
        assert {u for _v, u in ranked} == {u for (c, u) in got if c == cat}


def test_anomalies_population_sd(spark):
    data = [("R", "B", f"2021{w:02d}", 10.0) for w in range(1, 12)] + [("R", "B", "202112", 500.0)]
    df = spark.createDataFrame(data, "retailer string, brand string, fiscal_week string, net_sales double")
    got = an.anomalies(df).collect()
    vals = np.array([d[3] for d in data])
    z = (500.0 - vals.mean()) / vals.std()
    assert len(got) == 1 and got[0].fiscal_week == "202112" and got[0].z == pytest.approx(z)


def test_distribution(curated, rows):
    per = defaultdict(set)
    active = defaultdict(set)
    for w, ret, _b, upc, _c, units, *_ in rows:
        if units > 0:
            per[(w, upc)].add(ret)
            active[w].add(ret)
    for r in an.distribution(curated).collect():
        assert r.retailers == len(per[(r.fiscal_week, r.upc)])
        assert r.distribution == pytest.approx(len(per[(r.fiscal_week, r.upc)]) / len(active[r.fiscal_week]))


def test_price_outliers_use_exact_median(spark):
    rows = [("w", "u1", "r", None, None, None, "f", p) for p in [1.0, 2.0, 3.0, 4.0, 40.0, 0.2]]
    df = spark.createDataFrame(rows, "fiscal_week string, upc string, retailer string, banner string, region string, "
                                     "channel string, __source_file string, avg_price_per_unit double")
    got = sorted((r.avg_price_per_unit, r.upc_median_price) for r in an.price_outliers(df).collect())
    assert got == [(0.2, 2.5), (40.0, 2.5)]


def test_top_brands_ties(spark):
    agg = spark.createDataFrame(
        [("w", "r", "c", None, b, s, 0.0) for b, s in [("A", 5.0), ("B", 5.0), ("C", 3.0), ("D", 3.0), ("E", 1.0)]]
        + [("w", "r", "c", None, None, 9.0, 0.0)],
        "fiscal_week string, retailer string, channel string, region string, brand string, net_sales double, "
        "market_share double",
    )
    got = sorted((r.brand, r.rank) for r in an.top_brands(agg).collect())
    assert got == [("A", 1), ("B", 1), ("C", 3), ("D", 3)]


def test_share_change_uses_calendar_weeks(spark):
    agg = spark.createDataFrame(
        [(w, "r", "c", None, "A", s) for w, s in [("202052", 0.2), ("202053", 0.3), ("202101", 0.5), ("202103", 0.1)]],
        "fiscal_week string, retailer string, channel string, region string, brand string, market_share double",
    )
    got = {r.fiscal_week: r.prev_market_share for r in an.share_change_wow(agg).collect()}
    assert got == {"202052": None, "202053": 0.2, "202101": 0.3, "202103": None}


def test_reconcile_flags_consistent_weeks(spark):
    cur = spark.createDataFrame([("w", 2.0, 10.0)], "fiscal_week string, units double, net_sales double")
    agg = spark.createDataFrame([("w", "r", "c", None, 2.0, 10.0, 10.0, 1.0)],
                                "fiscal_week string, retailer string, channel string, region string, units double, "
                                "net_sales double, bucket_total_sales double, market_share double")
    assert an.reconcile(cur, agg).first().consistent is True

