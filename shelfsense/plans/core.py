"""Queries over one run's stages: ingest, cleaning, enrichment, dedupe, outputs.

Every function takes ``(spark, base)`` where ``base`` is the folder holding the feed,
master and delivery-log tables, and returns a lazily planned DataFrame (queries
that write files do so and return what they read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.functions import (
    clean_text as clean_text_expr,
    coerce_date as coerce_date_expr,
    coerce_flag as coerce_flag_expr,
    coerce_number as coerce_number_expr,
    fiscal_week_offset as offset_expr,
    iso_fiscal_week as iso_week_expr,
)
from shelfsense.operators.harmonize import PROVIDERS, harmonize_columns as rename_feed
from shelfsense.operators.masters import dedupe_candidates
from shelfsense.operators.quality import (
    DEDUPE_KEYS,
    INPUT_ORDER,
    count_copies,
    dedupe_stored,
    evicted,
    rejected_winners,
    with_validation,
)
from shelfsense.plans import tables
from shelfsense.plans.pipeline import (
    RunPaths,
    RunSpec,
    count_stages,
    write_outputs,
)
from shelfsense.session import stored, work_dir
from shelfsense.sources.sinks import read_partitioned, write_dead_letters, write_partitioned
from shelfsense.sources.tables import PROVIDERS as PROVIDER_NAMES

KEY = list(DEDUPE_KEYS)
# Raw feed columns per provider that hold canonical text attributes.
RAW_TEXT = {
    p: [a for a, c in PROVIDERS[p].aliases.items() if c in (
        "upc", "gtin", "retailer", "banner", "region", "channel",
        "category", "segment", "brand", "packsize")]
    for p in PROVIDER_NAMES
}
RAW_DATES = {"internal": ["week_start_date"], "circana": ["week_start"]}
RAW_NUMBERS = {"internal": ["quantity_units", "net_revenue"], "circana": ["units", "dollar_sales"]}
RAW_FLAGS = {"internal": ["on_promo"], "circana": ["promo"]}


def _raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {p: spark.read.parquet(f"{base}/{p}_feed.parquet") for p in PROVIDER_NAMES}


def _distinct_raw(spark: SparkSession, base: str, columns: dict[str, list[str]]) -> DataFrame:
    """Distinct non-null texts of the given raw columns across feeds, as ``raw``."""
    frames = []
    for p, df in _raw_tables(spark, base).items():
        cols = [c for c in columns.get(p, []) if c in df.columns]
        if cols:
            frames.append(df.select(F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias("raw")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("raw").isNotNull()).distinct()


def _one_per_line(df: DataFrame) -> DataFrame:
    """One row per (delivery_id, line_no); rows sharing both are copies of each other."""
    return df.dropDuplicates(["delivery_id", "line_no"])


def load_raw_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Every row of a supported file, repeats kept, tagged with provider and file."""
    st = tables.feeds(spark, base)
    out = None
    for df in st.values():
        part = df.select("__source", "__source_file", "delivery_id", "line_no")
        out = part if out is None else out.unionByName(part)
    return out


def harmonize_columns(spark: SparkSession, base: str) -> DataFrame:
    """Provider columns renamed to canonical names, values untouched (text columns)."""
    out = None
    for name, df in tables.feeds(spark, base).items():
        part = rename_feed(df, PROVIDERS[name]).select(
            "delivery_id", "line_no", "__source",
            *[F.col(c).cast("string").alias(c) for c in (
                "upc", "gtin", "retailer", "banner", "region", "channel",
                "category", "segment", "brand", "packsize")],
        )
        out = part if out is None else out.unionByName(part)
    return _one_per_line(out)


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw attribute text and its cleaned form."""
    return _distinct_raw(spark, base, RAW_TEXT).select("raw", clean_text_expr("raw").alias("cleaned"))


def coerce_date(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw week-start text and the date it parses to."""
    return _distinct_raw(spark, base, RAW_DATES).select("raw", coerce_date_expr("raw").alias("parsed"))


def coerce_number(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw unit or sales text and the double it parses to."""
    return _distinct_raw(spark, base, RAW_NUMBERS).select("raw", coerce_number_expr("raw").alias("value"))


def coerce_flag(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw promotion flag and its boolean."""
    return _distinct_raw(spark, base, RAW_FLAGS).select("raw", coerce_flag_expr("raw").alias("flag"))


HARMONIZED_COLUMNS = (
    "delivery_id", "line_no", "retail_week_start", "upc", "gtin", "retailer", "banner",
    "region", "channel", "category", "segment", "brand", "packsize", "units", "net_sales",
    "promo_flag", "sales_org", "__source", "__source_file",
)


def harmonized_union(spark: SparkSession, base: str) -> DataFrame:
    """The three feeds stacked under the canonical schema, cleaned and typed."""
    return _one_per_line(tables.stages(spark, base).harmonized.select(*HARMONIZED_COLUMNS))


def product_master_canonical(spark: SparkSession, base: str) -> DataFrame:
    pm, _ = tables.canonical_masters(spark, base)
    return pm.select("upc", "brand", "segment", "category", "packsize")


def customer_master_canonical(spark: SparkSession, base: str) -> DataFrame:
    _, cm = tables.canonical_masters(spark, base)
    return cm.select("retailer", "banner", "region", "channel")


def _harmonized_dates(spark: SparkSession, base: str) -> DataFrame:
    return (
        tables.stages(spark, base).harmonized.select("retail_week_start")
        .filter(F.col("retail_week_start").isNotNull()).distinct()
    )


def iso_fiscal_week(spark: SparkSession, base: str) -> DataFrame:
    """ISO ``YYYYWW`` label of every distinct harmonized week-start date."""
    return _harmonized_dates(spark, base).select(
        "retail_week_start", iso_week_expr("retail_week_start").alias("fiscal_week")
    )


# Offsets (in weeks) shown by the week-offset comparison.
DEMO_OFFSETS = (-60, -1, 0, 1, 2)


def fiscal_week_offset(spark: SparkSession, base: str) -> DataFrame:
    """Week labels shifted by each demo offset, in label and calendar rollover."""
    dates = _harmonized_dates(spark, base).select(
        "retail_week_start", F.explode(F.array(*[F.lit(o) for o in DEMO_OFFSETS])).alias("offset")
    )
    return dates.select(
        "retail_week_start",
        "offset",
        offset_expr("retail_week_start", F.col("offset"), "label").alias("label"),
        offset_expr("retail_week_start", F.col("offset"), "calendar").alias("calendar"),
    )


def fill_fiscal_week(spark: SparkSession, base: str) -> DataFrame:
    return _one_per_line(
        tables.stages(spark, base).weeks.select("delivery_id", "line_no", "retail_week_start", "fiscal_week")
    )


def enrich_product(spark: SparkSession, base: str) -> DataFrame:
    return tables.stages(spark, base).product_enriched.select(
        "delivery_id", "line_no", "upc", "brand", "segment", "category", "packsize"
    )


def enrich_customer(spark: SparkSession, base: str) -> DataFrame:
    return tables.stages(spark, base).enriched.select(
        "delivery_id", "line_no", "retailer", "banner", "region", "channel"
    )


def dedupe_max_units(spark: SparkSession, base: str) -> DataFrame:
    """Dedupe winners: most units per key, first in input order on ties."""
    columns = ("delivery_id", "line_no", "units", "net_sales", "promo_flag", "brand")
    return tables.stages(spark, base).prepared(*columns).deduped.select(*KEY, *columns)


def dedupe_keep_last(spark: SparkSession, base: str) -> DataFrame:
    """Dedupe for inputs without units: the last row per key in input order."""
    st = tables.stages(spark, base)
    columns = (*KEY, "delivery_id", "line_no", "net_sales", "promo_flag")
    candidates = dedupe_candidates(st.weeks, st.product, st.customer, prefer=None)
    order = [c for c in INPUT_ORDER if c in candidates.columns]
    return dedupe_stored(stored(candidates.select(*columns, *order), "candidates"), prefer=None).select(*columns)


def check_required(spark: SparkSession, base: str) -> DataFrame:
    return tables.stages(spark, base).prepared(*KEY).validated.select(*KEY, "required_ok")


def rejection_reason(spark: SparkSession, base: str) -> DataFrame:
    return tables.stages(spark, base).prepared(*KEY).validated.select(*KEY, "non_negative_ok", "valid", "rejection_reason")


def curated_sales(spark: SparkSession, base: str) -> DataFrame:
    """Full run: writes curated, aggregate and dead letters, returns curated as read back."""
    st = tables.stages(spark, base)
    out = work_dir(spark, "curated-sales")
    paths = RunPaths(f"{out}/curated", f"{out}/badrows")
    write_outputs(st, paths)
    return read_partitioned(spark, paths.output_prefix, st.curated.schema)


def curated_rows(spark: SparkSession, base: str, spec: RunSpec = RunSpec()) -> DataFrame:
    """The curated rows of a run (validated rows materialized once, outputs not written)."""
    return tables.stages(spark, base, spec).materialized().curated


def weekly_brand_share(spark: SparkSession, base: str) -> DataFrame:
    """The run's aggregate, weekly brand share within retailer, channel and region,
    written under ``<prefix>_agg/fiscal_week=<label>/`` and read back."""
    aggregate = tables.stages(spark, base).prepared("brand").aggregate
    prefix = f"{work_dir(spark, 'weekly-share')}/curated_agg"
    write_partitioned(aggregate, prefix, "fiscal_week", "snappy", "overwrite_partitions")
    return read_partitioned(spark, prefix, aggregate.schema)


REJECTED_COLUMNS = (
    "fiscal_week", "retail_week_start", "upc", "gtin", "retailer", "banner", "region",
    "channel", "category", "segment", "brand", "packsize", "units", "net_sales",
    "promo_flag", "__source", "__source_file", "delivery_id", "line_no", "sales_org",
    "rejection_reason",
)


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """The run's dead letters, written as JSON Lines (explicit nulls) under
    ``bad-<run date>/`` and read back with their typed schema."""
    st = tables.stages(spark, base)
    rejected = rejected_winners(st.candidates, st.spec.dedupe_keys, st.spec.required_fields).select(*REJECTED_COLUMNS)
    prefix = f"{work_dir(spark, 'dead-letters')}/badrows"
    path = write_dead_letters(rejected, prefix)
    return spark.read.schema(rejected.schema).json(path).select(*REJECTED_COLUMNS)


def bucket_totals(spark: SparkSession, base: str) -> DataFrame:
    from shelfsense.operators.share import bucket_totals as totals

    return totals(tables.stages(spark, base).prepared(*KEY).good).select(
        "fiscal_week", "retailer", "channel", "region", "bucket_total_sales", "rows"
    )


def run_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = count_stages(tables.stages(spark, base))
    return spark.createDataFrame(counts.as_rows(), "metric string, value bigint")


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored feed rows with how often each occurs."""
    out = None
    for p, df in _raw_tables(spark, base).items():
        part = count_copies(df, df.columns).select(
            F.lit(p).alias("provider"), "delivery_id", "line_no", "source_file", "copies"
        )
        out = part if out is None else out.unionByName(part)
    return out


def feed_file_listing(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries a run reads, by supported suffix; other deliveries are left out."""
    from shelfsense.operators.deliveries import readable_deliveries

    return readable_deliveries(tables.feed_files(spark, base))


def evicted_rows(spark: SparkSession, base: str) -> DataFrame:
    """Enriched rows that lost the dedupe, with loser and winner validity."""
    st = tables.stages(spark, base)
    return evicted(with_validation(st.candidates, st.spec.required_fields), st.spec.dedupe_keys).select(
        *KEY, "delivery_id", "line_no", "units", F.col("valid").alias("loser_valid"), "winner_valid"
    )


SHARE_COLUMNS = (
    "fiscal_week", "retailer", "channel", "region", "brand", "units", "net_sales",
    "avg_price_per_unit", "bucket_total_sales", "market_share",
)


def _share_with_extra(spark: SparkSession, base: str, extra: str, dims: tuple[str, ...]) -> DataFrame:
    spec = RunSpec(aggregate_dims=dims)
    return tables.stages(spark, base, spec).prepared(*dims).aggregate.select(*SHARE_COLUMNS, extra)


def promo_split_share(spark: SparkSession, base: str) -> DataFrame:
    """Brand share with promo, non-promo and unknown rows as separate groups and buckets."""
    return _share_with_extra(spark, base, "promo_flag", ("retailer", "channel", "region", "brand", "promo_flag"))


def provider_brand_share(spark: SparkSession, base: str) -> DataFrame:
    """Brand share computed per provider, so feeds are never added together."""
    return _share_with_extra(spark, base, "__source", ("retailer", "channel", "region", "brand", "__source"))


def brand_share_within_category(spark: SparkSession, base: str) -> DataFrame:
    """Brand share within its category per retailer, channel and region."""
    return _share_with_extra(spark, base, "category", ("retailer", "channel", "region", "category", "brand"))


def banner_share(spark: SparkSession, base: str) -> DataFrame:
    """Weekly brand share within banner, channel and region; retailers under one banner are added together."""
    spec = RunSpec(aggregate_dims=("banner", "channel", "region", "brand"))
    return tables.stages(spark, base, spec).prepared("brand").aggregate.select(
        *["banner" if c == "retailer" else c for c in SHARE_COLUMNS])


def sink_partitioned_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Write curated rows partitioned by fiscal week (snappy), read back rows per partition."""
    curated = curated_rows(spark, base)
    prefix = f"{work_dir(spark, 'sink')}/curated"
    write_partitioned(curated, prefix, "fiscal_week", "snappy", "overwrite_partitions")
    back = read_partitioned(spark, prefix, curated.schema)
    return back.groupBy("fiscal_week").agg(F.count(F.lit(1)).alias("rows"))

