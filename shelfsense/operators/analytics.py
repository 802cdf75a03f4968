"""Sales analyses over curated rows and the weekly brand-share aggregate.

Time series are keyed by a consecutive ISO week index (202053 is followed by
202101), so trailing windows, week-over-week and gap checks are range frames or
equi-joins on integers. Windows partition by a series (retailer and brand, brand
and year, ...), whose size is bounded by the number of weeks, never by row volume;
row-level inputs are first summed per series and week with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions import (
    nan_to_null,
    ratio_when_positive,
    sum_or_zero,
    week_index,
    week_label_from_index,
)
from shelfsense.operators.joins import null_safe_join

BUCKET = ("fiscal_week", "retailer", "channel", "region")
SERIES = ("retailer", "channel", "region", "brand")


def weekly_sums(df: DataFrame, keys: list[str], cols: tuple[str, ...] = ("net_sales",)) -> DataFrame:
    """Sum measures per ``keys`` (0 when all null) and add the week index."""
    out = df.groupBy(*keys).agg(*[sum_or_zero(c).alias(c) for c in cols])
    return out.withColumn("__week", week_index("fiscal_week"))


def share_change_wow(agg: DataFrame) -> DataFrame:
    """Each brand's share next to its share in the calendar-previous week."""
    w = Window.partitionBy(*SERIES).orderBy("__week")
    prev_week = F.lag("__week").over(w)
    prev_share = F.lag("market_share").over(w)
    out = agg.withColumn("__week", week_index("fiscal_week")).withColumn(
        "prev_market_share", F.when(prev_week == F.col("__week") - 1, prev_share)
    )
    return out.select(
        "fiscal_week", *SERIES, "market_share", "prev_market_share",
        nan_to_null(F.col("market_share") - F.col("prev_market_share")).alias("share_change"),
    )


def top_brands(agg: DataFrame, n: int = 3) -> DataFrame:
    """Brands ranked by net sales within each bucket; ties share a rank, so >n rows can return."""
    w = Window.partitionBy(*BUCKET).orderBy(F.col("net_sales").desc_nulls_last())
    return (
        agg.filter(F.col("brand").isNotNull())
        .withColumn("rank", F.rank().over(w))
        .filter(F.col("rank") <= n)
        .select(*BUCKET, "brand", "net_sales", "market_share", F.col("rank").cast("int"))
    )


def rolling_sales(curated: DataFrame, spans: tuple[int, ...] = (4, 13, 52)) -> DataFrame:
    """Trailing ``n``-week net sales per retailer and brand (missing weeks add 0)."""
    weekly = weekly_sums(curated, ["retailer", "brand", "fiscal_week"])
    base = Window.partitionBy("retailer", "brand").orderBy("__week")
    cols = [F.col("net_sales").alias("net_sales_1w")]
    for n in spans:
        cols.append(
            nan_to_null(F.sum("net_sales").over(base.rangeBetween(-(n - 1), 0))).alias(f"net_sales_{n}w")
        )
    return weekly.select("retailer", "brand", "fiscal_week", *cols)


def year_over_year(curated: DataFrame) -> DataFrame:
    """Weekly net sales per brand next to the same ISO week number a year earlier."""
    weekly = weekly_sums(curated, ["brand", "fiscal_week"]).drop("__week")
    prior = weekly.select(
        "brand",
        (F.col("fiscal_week").cast("int") + 100).cast("string").alias("fiscal_week"),
        F.col("net_sales").alias("prior_year_net_sales"),
    )
    out = null_safe_join(weekly, prior, ["brand", "fiscal_week"], "left")
    change = ratio_when_positive("net_sales", "prior_year_net_sales") - 1
    return out.select(
        "brand", "fiscal_week", "net_sales", "prior_year_net_sales", nan_to_null(change).alias("yoy_change")
    )


def year_to_date(curated: DataFrame) -> DataFrame:
    """Running units and net sales per brand within each ISO year."""
    weekly = weekly_sums(curated, ["brand", "fiscal_week"], ("units", "net_sales"))
    w = (
        Window.partitionBy("brand", F.substring("fiscal_week", 1, 4))
        .orderBy("fiscal_week")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weekly.select(
        "brand", "fiscal_week",
        nan_to_null(F.sum("units").over(w)).alias("ytd_units"),
        nan_to_null(F.sum("net_sales").over(w)).alias("ytd_net_sales"),
    )


def promo_discount(curated: DataFrame) -> DataFrame:
    """Price on and off promotion per brand and week, and the implied discount."""
    def part(flag: bool, col: str):
        return F.sum(F.when(F.col("promo_flag") == flag, F.col(col)))

    agg = curated.groupBy("brand", "fiscal_week").agg(
        part(True, "net_sales").alias("p_sales"), part(True, "units").alias("p_units"),
        part(False, "net_sales").alias("r_sales"), part(False, "units").alias("r_units"),
    )
    promo = ratio_when_positive("p_sales", "p_units")
    regular = ratio_when_positive("r_sales", "r_units")
    return agg.select(
        "brand", "fiscal_week",
        promo.alias("promo_price"), regular.alias("regular_price"),
        nan_to_null(1 - ratio_when_positive(promo, regular)).alias("discount"),
    )


def price_index(curated: DataFrame) -> DataFrame:
    """Brand unit price relative to its category's (100 = category average) per week."""
    by_brand = curated.groupBy("fiscal_week", "category", "brand").agg(
        sum_or_zero("net_sales").alias("net_sales"), sum_or_zero("units").alias("units")
    )
    w = Window.partitionBy("fiscal_week", "category")
    out = by_brand.select(
        "fiscal_week", "category", "brand",
        ratio_when_positive("net_sales", "units").alias("brand_price"),
        ratio_when_positive(F.sum("net_sales").over(w), F.sum("units").over(w)).alias("category_price"),
    )
    return out.withColumn(
        "price_index", nan_to_null(100 * ratio_when_positive("brand_price", "category_price"))
    )


def distribution(curated: DataFrame) -> DataFrame:
    """How many retailers sold each UPC per week, out of the retailers active that week."""
    sold = curated.filter(F.col("units") > 0).select("fiscal_week", "upc", "retailer").distinct()
    per_upc = sold.groupBy("fiscal_week", "upc").agg(F.count("retailer").alias("retailers"))
    active = (
        sold.select("fiscal_week", "retailer").distinct()
        .groupBy("fiscal_week").agg(F.count("retailer").alias("active_retailers"))
    )
    out = null_safe_join(per_upc, active, ["fiscal_week"], "left")
    return out.withColumn("distribution", ratio_when_positive("retailers", "active_retailers"))


def launches(curated: DataFrame) -> DataFrame:
    """First selling week of each UPC with launch-week reach and sales, and weeks sold."""
    per_week = curated.filter(F.col("units") > 0).groupBy("upc", "fiscal_week").agg(
        F.count_distinct("retailer").alias("retailers"), sum_or_zero("net_sales").alias("net_sales")
    )
    first = F.min_by(F.struct("fiscal_week", "retailers", "net_sales"), F.col("fiscal_week"))
    return per_week.groupBy("upc").agg(first.alias("f"), F.count(F.lit(1)).alias("weeks_sold")).select(
        "upc",
        F.col("f.fiscal_week").alias("first_week"),
        F.col("f.retailers").alias("launch_retailers"),
        F.col("f.net_sales").alias("launch_net_sales"),
        "weeks_sold",
    )


def anomalies(curated: DataFrame, min_weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Retailer-brand weeks more than ``threshold`` population SDs from the pair's mean."""
    weekly = weekly_sums(curated, ["retailer", "brand", "fiscal_week"]).drop("__week")
    w = Window.partitionBy("retailer", "brand")
    stats = weekly.select(
        "*",
        F.count(F.lit(1)).over(w).alias("weeks"),
        F.avg("net_sales").over(w).alias("mean"),
        F.stddev_pop("net_sales").over(w).alias("sd"),
    )
    z = (F.col("net_sales") - F.col("mean")) / F.col("sd")
    return (
        stats.filter((F.col("weeks") >= min_weeks) & (F.col("sd") > 0))
        .withColumn("z", nan_to_null(z))
        .filter(F.abs("z") > threshold)
        .select("retailer", "brand", "fiscal_week", "net_sales", "mean", "sd", "z")
    )


def price_outliers(curated: DataFrame, factor: float = 3.0) -> DataFrame:
    """Rows priced above ``factor`` times or below 1/``factor`` of their UPC's median price.

    The median is exact (``median`` keeps a value-to-count map per UPC, merged across
    partial aggregates), so it is the midpoint of the two middle prices for even counts.
    """
    priced = curated.filter(F.col("avg_price_per_unit").isNotNull())
    med = priced.groupBy("upc").agg(F.median("avg_price_per_unit").alias("upc_median_price"))
    out = null_safe_join(priced, med, ["upc"], "inner").filter(F.col("upc_median_price") != 0)
    ratio = F.col("avg_price_per_unit") / F.col("upc_median_price")
    return (
        out.withColumn("ratio", nan_to_null(ratio))
        .filter((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))
        .select(
            "fiscal_week", "upc", "retailer", "banner", "region", "channel", "__source_file",
            "avg_price_per_unit", "upc_median_price", "ratio",
        )
    )


def coverage_gaps(curated: DataFrame) -> DataFrame:
    """Weeks with no curated row between a provider-retailer series' first and last week."""
    present = curated.select("__source", "retailer", week_index("fiscal_week").alias("__week")).distinct()
    spans = present.groupBy("__source", "retailer").agg(F.min("__week").alias("lo"), F.max("__week").alias("hi"))
    every = spans.select("__source", "retailer", F.explode(F.sequence("lo", "hi")).alias("__week"))
    gaps = null_safe_join(every, present, ["__source", "retailer", "__week"], "left_anti")
    return gaps.select("__source", "retailer", week_label_from_index("__week").alias("fiscal_week"))


def weekday_profile(harmonized: DataFrame) -> DataFrame:
    """Rows per provider and ISO weekday (1 Monday .. 7 Sunday) of their week start."""
    lines = harmonized.filter(F.col("retail_week_start").isNotNull()).dropDuplicates(["delivery_id", "line_no"])
    iso_dow = (F.pmod(F.dayofweek("retail_week_start") + 5, F.lit(7)) + 1).cast("int")
    return lines.groupBy("__source", iso_dow.alias("day_of_week")).agg(F.count(F.lit(1)).alias("rows"))


def provider_sums(curated: DataFrame, keys: list[str], providers: tuple[str, ...]) -> DataFrame:
    """Net sales per key for each provider (null where a provider has no row)."""
    cols = [
        F.sum(F.when(F.col("__source") == p, F.col("net_sales"))).alias(f"{p}_sales") for p in providers
    ]
    # A provider's sum is null only when it has no row: rows with null sales still count as present.
    present = [F.max(F.col("__source") == p).alias(f"__has_{p}") for p in providers]
    agg = curated.groupBy(*keys).agg(
        *cols, *present, F.count_distinct("__source").alias("providers")
    )
    return agg.select(
        *keys, "providers",
        *[
            F.when(F.col(f"__has_{p}"), F.coalesce(F.col(f"{p}_sales"), F.lit(0.0))).alias(f"{p}_sales")
            for p in providers
        ],
    )


def overlap(curated: DataFrame, providers: tuple[str, ...]) -> DataFrame:
    """Week/UPC/retailer lines reported by two or more providers."""
    sums = provider_sums(curated, ["fiscal_week", "upc", "retailer"], providers)
    return sums.filter(F.col("providers") >= 2).select(
        "fiscal_week", "upc", "retailer", "providers", *[f"{p}_sales" for p in providers]
    )


def reconciliation(curated: DataFrame, providers: tuple[str, ...]) -> DataFrame:
    """Provider net sales per week and retailer and their relative spread."""
    sums = provider_sums(curated, ["fiscal_week", "retailer"], providers)
    vals = [F.col(f"{p}_sales") for p in providers]
    hi = F.greatest(*vals)
    lo = F.least(*vals)
    n = sum((v.isNotNull().cast("int") for v in vals), F.lit(0))
    spread = F.when((hi > 0) & (n >= 2), nan_to_null((hi - lo) / hi))
    return sums.select("fiscal_week", "retailer", *[f"{p}_sales" for p in providers], spread.alias("spread"))


def reconcile(curated: DataFrame, aggregate: DataFrame, rel_tol: float = 1e-6, share_tol: float = 1e-9) -> DataFrame:
    """Per week: curated vs aggregate totals, and whether shares sum to 1 per positive bucket."""
    c = curated.groupBy("fiscal_week").agg(
        sum_or_zero("units").alias("curated_units"), sum_or_zero("net_sales").alias("curated_net_sales")
    )
    shares = aggregate.groupBy(*BUCKET).agg(
        F.first("bucket_total_sales").alias("total"), F.sum("market_share").alias("share_sum")
    )
    bad_buckets = shares.filter(
        (F.col("total") > 0) & (F.col("total") != float("inf"))
        & (F.col("share_sum").isNull() | (F.abs(F.col("share_sum") - 1) > share_tol))
    ).groupBy("fiscal_week").agg(F.count(F.lit(1)).alias("bad_buckets"))
    a = aggregate.groupBy("fiscal_week").agg(
        sum_or_zero("units").alias("aggregate_units"), sum_or_zero("net_sales").alias("aggregate_net_sales")
    )
    out = null_safe_join(c, a, ["fiscal_week"], "full_outer")
    out = null_safe_join(out, bad_buckets, ["fiscal_week"], "left")

    def close(x: str, y: str):
        a_, b_ = F.coalesce(F.col(x), F.lit(0.0)), F.coalesce(F.col(y), F.lit(0.0))
        return (a_ == b_) | (F.abs(a_ - b_) <= rel_tol * F.greatest(F.abs(a_), F.abs(b_)))

    consistent = (
        close("curated_units", "aggregate_units")
        & close("curated_net_sales", "aggregate_net_sales")
        & F.col("bad_buckets").isNull()
    )
    return out.select(
        "fiscal_week",
        *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in (
            "curated_units", "aggregate_units", "curated_net_sales", "aggregate_net_sales")],
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )
