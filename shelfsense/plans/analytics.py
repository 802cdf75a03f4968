"""Analysis queries over a run's curated and aggregate outputs and the delivery log.

Each function takes ``(spark, base)`` with ``base`` the folder of feed, master and
delivery-log tables, and returns a lazily planned DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsense.functions.metrics import unit_price
from shelfsense.operators import analytics as an
from shelfsense.operators import deliveries as dl
from shelfsense.operators import matching as mt
from shelfsense.operators import sketches as sk
from shelfsense.operators.harmonize import CANONICAL
from shelfsense.operators.masters import CUSTOMER_FILL, PRODUCT_FILL
from shelfsense.plans import tables
from shelfsense.plans.pipeline import select_curated
from shelfsense.sources.tables import PROVIDERS

PROVIDER_LABELS = tuple(PROVIDERS)


def _curated(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Valid rows with their unit price; no analysis reads the row share, so none is computed.

    With ``columns``, the rows are prepared first, with these besides the keys, dates and measures.
    """
    st = tables.stages(spark, base)
    st = st.prepared(*columns) if columns else st
    return select_curated(st.good.withColumn("avg_price_per_unit", unit_price()))


def brand_share_change_wow(spark: SparkSession, base: str) -> DataFrame:
    return an.share_change_wow(tables.stages(spark, base).prepared("brand").aggregate)


def top_brands_per_bucket(spark: SparkSession, base: str) -> DataFrame:
    return an.top_brands(tables.stages(spark, base).prepared("brand").aggregate, 3)


def rolling_sales_windows(spark: SparkSession, base: str) -> DataFrame:
    return an.rolling_sales(_curated(spark, base, "brand"))


def year_over_year_sales(spark: SparkSession, base: str) -> DataFrame:
    return an.year_over_year(_curated(spark, base, "brand"))


def ytd_sales(spark: SparkSession, base: str) -> DataFrame:
    return an.year_to_date(_curated(spark, base, "brand"))


def promo_price_discount(spark: SparkSession, base: str) -> DataFrame:
    return an.promo_discount(_curated(spark, base, "brand", "promo_flag"))


def price_index_vs_category(spark: SparkSession, base: str) -> DataFrame:
    return an.price_index(_curated(spark, base, "brand", "category"))


def upc_retailer_distribution(spark: SparkSession, base: str) -> DataFrame:
    return an.distribution(_curated(spark, base)).select(
        "fiscal_week", "upc", "retailers", "active_retailers", "distribution"
    )


def new_items(spark: SparkSession, base: str) -> DataFrame:
    return an.launches(_curated(spark, base))


def weekly_sales_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return an.anomalies(_curated(spark, base, "brand"))


def price_outliers(spark: SparkSession, base: str) -> DataFrame:
    return an.price_outliers(_curated(spark, base))


def approx_distinct_upcs(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_distinct(_curated(spark, base), ["fiscal_week", "retailer"], "upc").withColumnRenamed(
        "estimate", "est_distinct_upcs"
    )


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    q = sk.approx_quantiles(_curated(spark, base), ["category"], "avg_price_per_unit", (0.5, 0.9))
    return q.select("category", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_upcs(spark: SparkSession, base: str) -> DataFrame:
    top = sk.top_by_sum(_curated(spark, base), ["category"], "upc", "net_sales", 20)
    return top.select("category", "upc", F.col("total").alias("est_net_sales"))


def data_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Latest curated week and latest readable delivery per provider."""
    curated = _curated(spark, base)
    weeks = curated.groupBy(F.col("__source").alias("provider")).agg(
        F.max("fiscal_week").alias("latest_week"), F.count_distinct("fiscal_week").alias("weeks")
    )
    log = dl.readable_deliveries(tables.feed_files(spark, base), warn=False).join(
        tables.feed_files(spark, base).select("delivery_id", "delivered_at"), "delivery_id"
    )
    deliveries = log.groupBy("provider").agg(
        F.max("delivered_at").alias("latest_delivery"), F.count(F.lit(1)).alias("deliveries")
    )
    providers = spark.createDataFrame([(p,) for p in PROVIDER_LABELS], "provider string")
    out = providers.join(weeks, "provider", "left").join(deliveries, "provider", "left")
    return out.select(
        "provider", "latest_week", F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks"),
        "latest_delivery", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
    )


def week_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    return an.coverage_gaps(_curated(spark, base))


def off_monday_dates(spark: SparkSession, base: str) -> DataFrame:
    return an.weekday_profile(tables.stages(spark, base).harmonized)


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return dl.late(tables.stages(spark, base).harmonized, tables.feed_files(spark, base))


def restated_rows(spark: SparkSession, base: str) -> DataFrame:
    harmonized = tables.stages(spark, base).harmonized
    compare = [c for c in (*CANONICAL, "sales_org", "__source") if c in harmonized.columns]
    return dl.restated(harmonized, tables.feed_files(spark, base), compare)


def double_loaded_deliveries(spark: SparkSession, base: str) -> DataFrame:
    frames = [spark.read.parquet(f"{base}/{p}_feed.parquet").select("delivery_id", "line_no", "source_file")
              for p in PROVIDER_LABELS]
    stacked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return dl.double_loaded(stacked)


def curated_aggregate_reconcile(spark: SparkSession, base: str) -> DataFrame:
    st = tables.stages(spark, base)
    compared = st.validated.select("fiscal_week", *st.spec.aggregate_dims, "units", "net_sales", "valid")
    st = replace(st, validated=compared).materialized()
    return an.reconcile(st.curated, st.aggregate)


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    outcomes = tables.stages(spark, base).validated.groupBy("__source", "rejection_reason").agg(F.count(F.lit(1)).alias("rows"))
    deduped = F.sum("rows").over(Window.partitionBy("__source"))
    return outcomes.select(
        "__source", "rejection_reason", "rows", (F.col("rows") / deduped).alias("rejected_fraction")
    ).filter("rejection_reason is not null")


def file_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    st = tables.stages(spark, base)
    loaded = st.loaded.groupBy("__source_file").agg(
        F.first("__source").alias("__source"), F.count(F.lit(1)).alias("rows_loaded")
    )
    outcome = st.validated.groupBy("__source_file").agg(
        F.sum(F.col("valid").cast("int")).alias("rows_curated"),
        F.sum((~F.col("valid")).cast("int")).alias("rows_rejected"),
    )
    out = loaded.join(outcome, "__source_file", "left")
    cur = F.coalesce("rows_curated", F.lit(0)).cast("bigint")
    rej = F.coalesce("rows_rejected", F.lit(0)).cast("bigint")
    return out.select(
        "__source_file", "__source", "rows_loaded", cur.alias("rows_curated"), rej.alias("rows_rejected"),
        F.when(cur + rej > 0, rej / (cur + rej)).alias("rejected_fraction"),
    )


def unmatched_upcs(spark: SparkSession, base: str) -> DataFrame:
    pm, _ = tables.canonical_masters(spark, base)
    return mt.unmatched_upcs(_curated(spark, base), pm)


def unmatched_retailers(spark: SparkSession, base: str) -> DataFrame:
    _, cm = tables.canonical_masters(spark, base)
    return mt.unmatched_retailers(_curated(spark, base), cm)


def master_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    pm, cm = tables.canonical_masters(spark, base)
    return mt.duplicate_keys(pm, "product", "upc", PRODUCT_FILL).unionByName(
        mt.duplicate_keys(cm, "customer", "retailer", CUSTOMER_FILL)
    )


def master_attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    pm, _ = tables.canonical_masters(spark, base)
    return mt.attribute_conflicts(tables.stages(spark, base).harmonized, pm)


def provider_overlap(spark: SparkSession, base: str) -> DataFrame:
    return an.overlap(_curated(spark, base), PROVIDER_LABELS)


def provider_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return an.reconciliation(_curated(spark, base), PROVIDER_LABELS)


def retailer_name_matches(spark: SparkSession, base: str) -> DataFrame:
    _, cm = tables.canonical_masters(spark, base)
    return mt.name_fold_matches(tables.stages(spark, base).harmonized, cm)


def gtin_upc_groups(spark: SparkSession, base: str) -> DataFrame:
    h = tables.stages(spark, base).harmonized
    edges = h.filter(
        (F.col("__source") == "internal") & F.col("upc").isNotNull() & F.col("gtin").isNotNull()
    )
    return mt.connected_codes(edges)


def promo_lift_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Units lift of promotion per brand, comparing rows of the same retailer and UPC."""
    from shelfsense.operators.forecast import promo_lift

    return promo_lift(_curated(spark, base, "brand", "promo_flag"))


def promo_lift_by_retailer(spark: SparkSession, base: str) -> DataFrame:
    """Units lift of promotion per retailer and brand, with the number of UPC-weeks behind it."""
    from shelfsense.operators import forecast

    return forecast.promo_lift_by_retailer(_curated(spark, base, "brand", "promo_flag"))
