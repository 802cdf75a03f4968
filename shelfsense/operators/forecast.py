"""Forecasts and promotion effects from curated history.

Both are plain aggregates over each series' rows: no model object is collected and
no group is ever gathered in one task beyond one row per series and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.functions import week_index, week_label_from_index
from shelfsense.functions.metrics import ratio_when_positive
from shelfsense.operators.drivers import finite
from shelfsense.operators.joins import null_safe_join


def weekly_series(curated: DataFrame, keys: list[str], last: Column, weeks: int) -> DataFrame:
    """Finite net sales of the ``weeks`` ISO weeks up to ``last``, per series that sold in one of them.

    Weeks without rows count as 0 from the series' first of these weeks on.
    """
    week = week_index("fiscal_week")
    sums = curated.filter(finite("net_sales") & (week <= last) & (week > last - weeks)).groupBy(*keys, week.alias("week")).agg(
        F.sum("net_sales").cast("double").alias("net_sales"))
    spans = sums.groupBy(*keys).agg(F.min("week").alias("lo"))
    every = spans.select(*keys, F.explode(F.sequence("lo", last)).alias("week"))
    return null_safe_join(every, sums, [*keys, "week"], "left").fillna({"net_sales": 0.0})


def last_week_of(curated: DataFrame) -> Column:
    """The index of the latest week with finite sales, found while the query runs."""
    return curated.filter(finite("net_sales")).agg(F.max(week_index("fiscal_week"))).scalar()


def trend_forecast(
    curated: DataFrame, keys: list[str], horizon: int = 4, fit_weeks: int = 13, last: Column | None = None,
) -> DataFrame:
    """Net sales of the ``horizon`` weeks after week ``last`` (by default the latest in the data), never below zero.

    A least-squares line goes through each series' ``fit_weeks`` weeks up to then; series that
    sold nothing in them are over and get no forecast. Slope and intercept come from
    sums (n, sum x, sum y, sum x^2, sum xy) with x measured from ``last``; a series with
    a single week has slope 0 and forecasts its last value. Sales that aren't finite are left out.
    """
    last = last_week_of(curated) if last is None else last
    recent = weekly_series(curated, keys, last, fit_weeks).withColumn("x", F.col("week") - last)
    fit = recent.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("net_sales").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("net_sales")).alias("sxy"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return ahead.select(
        *keys,
        week_label_from_index(last + F.col("horizon")).alias("fiscal_week"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("horizon")).alias("forecast_net_sales"),
        F.col("slope").alias("weekly_trend"),
        F.col("n").alias("fitted_weeks"),
        week_label_from_index(last).alias("last_week"),
    )


def backtest(curated: DataFrame, keys: list[str], weeks: int = 8, fit_weeks: int = 13) -> DataFrame:
    """How far :func:`trend_forecast` would have been off in the last ``weeks`` weeks, per series.

    The forecast sees earlier weeks only. Every series with rows in them is judged; weeks without
    sales, or without a forecast, count as 0. ``wape`` is the absolute error over the actual sales.
    """
    known = curated.filter(finite("net_sales"))
    cut = last_week_of(curated) - weeks
    week = week_index("fiscal_week")
    earlier = known.filter(week <= cut)
    forecast = trend_forecast(earlier, keys, weeks, fit_weeks, cut).select(
        *keys, week.alias("week"), F.lit(0.0).alias("actual"), F.col("forecast_net_sales").alias("forecast"), F.lit(False).alias("known"))
    actual = known.select(
        *keys, F.greatest(week, cut).alias("week"), F.when(week > cut, F.col("net_sales").cast("double")).otherwise(0.0).alias("actual"),
        F.lit(0.0).alias("forecast"), (week <= cut).alias("known"))
    by_week = actual.unionByName(forecast).groupBy(*keys, "week").agg(
        F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"), F.bool_or("known").alias("known"))
    series = by_week.groupBy(*keys).agg(
        F.sum("actual").alias("actual_net_sales"), F.sum("forecast").alias("forecast_net_sales"),
        F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("abs_error"), F.bool_or("known").alias("known"))
    return series.filter("known").drop("known").withColumn("wape", ratio_when_positive("abs_error", "actual_net_sales"))


def promo_lift(curated: DataFrame) -> DataFrame:
    """Units lift of promotion per brand.

    Promotion and regular rows are compared within the same retailer and UPC, which
    controls for store size and product: each pair with both kinds of rows gives the
    ratio of mean units; a brand's lift is the weighted geometric mean of its ratios
    (weight: the smaller of the two row counts) minus one. Rows with an unknown flag
    or without positive units are left out.
    """
    rows = curated.filter(F.col("promo_flag").isNotNull() & (F.col("units") > 0))
    pairs = rows.groupBy("brand", "retailer", "upc").agg(
        F.avg(F.when(F.col("promo_flag"), F.col("units"))).alias("promo_units"),
        F.avg(F.when(~F.col("promo_flag"), F.col("units"))).alias("regular_units"),
        F.sum(F.col("promo_flag").cast("int")).alias("promo_rows"),
        F.sum((~F.col("promo_flag")).cast("int")).alias("regular_rows"),
    )
    both = pairs.filter(F.col("promo_units").isNotNull() & F.col("regular_units").isNotNull())
    w = F.least("promo_rows", "regular_rows").cast("double")
    log_ratio = F.log(F.col("promo_units") / F.col("regular_units"))
    per_brand = both.groupBy("brand").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("promo_rows").cast("bigint").alias("promo_rows"),
        F.sum("regular_rows").cast("bigint").alias("regular_rows"),
        (F.sum(w * log_ratio) / F.sum(w)).alias("mean_log_ratio"),
    )
    return per_brand.select(
        "brand", "pairs", "promo_rows", "regular_rows",
        (F.exp("mean_log_ratio") - 1).alias("unit_lift"),
    )


def promo_lift_by_retailer(curated: DataFrame) -> DataFrame:
    """Units lift of promotion per retailer and brand, over the weeks that can be compared.

    A UPC's week is promoted when any of its rows is. Its baseline is the mean of the same
    retailer's weeks of that UPC without promotion; promoted weeks of a UPC without such
    weeks are left out, and so are rows with an unknown flag or without finite units.
    """
    item = ["retailer", "brand", "upc"]
    finite = F.abs("units") < F.lit(float("inf"))  # false for NaN too, which Spark sorts last
    weeks = curated.filter(F.col("promo_flag").isNotNull() & finite).groupBy(*item, "fiscal_week").agg(
        F.sum("units").alias("units"), F.bool_or("promo_flag").alias("promoted"))
    items = weeks.groupBy(*item).agg(
        F.avg(F.when(~F.col("promoted"), F.col("units"))).alias("baseline"),
        F.count_if("promoted").alias("upc_weeks"),
        F.sum(F.when(F.col("promoted"), F.col("units"))).alias("promo_units"),
    )
    compared = items.filter(F.col("baseline").isNotNull() & (F.col("upc_weeks") > 0))
    totals = compared.groupBy("retailer", "brand").agg(
        F.sum("upc_weeks").alias("upc_weeks"),
        F.sum("promo_units").alias("promo_units"),
        F.sum(F.col("baseline") * F.col("upc_weeks")).alias("expected_units"),
    )
    lift = F.when(F.col("expected_units") != 0, F.col("promo_units") / F.col("expected_units") - 1)
    return totals.withColumn("lift", lift)
