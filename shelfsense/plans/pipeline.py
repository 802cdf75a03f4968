"""The harmonization run: feeds in, curated / aggregate / dead-letter outputs out.

::

    feeds -> load (+lineage) -> harmonize + coerce -> union by name -> fiscal week
          -> product master -> customer master -> dedupe -> validate
                good -> unit price -> row share -> curated Parquet
                good -> weekly rollup -> brand share -> aggregate Parquet
                bad  -> rejection reason -> dead-letter JSON Lines

:func:`build` returns every stage as a lazy DataFrame, so analyses can start from
any of them and Catalyst prunes what they do not use. :func:`run` writes the
three outputs from one materialized validation table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfsense.operators.harmonize import (
    PROVIDERS,
    Provider,
    canonical_order,
    coerce_columns,
    harmonize,
    union_feeds,
    with_fiscal_week,
)
from shelfsense.operators.masters import (
    BROADCAST_MAX_ROWS,
    customer_master,
    dedupe_candidates,
    enrich_customer,
    enrich_product,
    product_master,
)
from shelfsense.operators.quality import (
    COPIES,
    DEDUPE_KEYS,
    HELPER_COLUMNS,
    INPUT_ORDER,
    NON_NEGATIVE,
    REQUIRED_FIELDS,
    dedupe,
    dedupe_stored,
    split_valid,
    with_validation,
)
from shelfsense.operators.share import DEFAULT_DIMS, resolve_dims, weekly_rollup, with_row_share
from shelfsense.session import stored
from shelfsense.sources.files import read_files, union_by_name
from shelfsense.sources.sinks import check_partition_column, write_dead_letters, write_partitioned

log = logging.getLogger(__name__)

# Curated output columns, in order.
CURATED_COLUMNS = (
    "fiscal_week", "retail_week_start", "upc", "gtin", "brand", "segment", "category",
    "packsize", "retailer", "banner", "region", "channel", "units", "net_sales",
    "avg_price_per_unit", "promo_flag", "market_share", "__source", "__source_file",
)
AGGREGATE_METRICS = ("units", "net_sales", "avg_price_per_unit", "bucket_total_sales", "market_share")


@dataclass(frozen=True)
class RunSpec:
    """Parameters of one run. Defaults reproduce the standard weekly harmonization."""

    aggregate_dims: tuple[str, ...] = DEFAULT_DIMS
    required_fields: tuple[str, ...] = REQUIRED_FIELDS
    dedupe_keys: tuple[str, ...] = DEDUPE_KEYS
    week_offset: int = 0
    week_rollover: str = "label"
    fiscal_fill: str = "row"
    partition_col: str = "fiscal_week"
    compression: str = "snappy"
    write_mode: str = "append"
    broadcast_max_rows: int = BROADCAST_MAX_ROWS
    providers: dict[str, Provider] = field(default_factory=lambda: dict(PROVIDERS))


@dataclass
class Stages:
    """Every intermediate table of a run, lazily planned.

    ``candidates`` are the enriched rows that the dedupe can keep; ``enriched`` has all of them,
    also the copies that repeated or missing master keys make.
    """

    loaded: DataFrame
    harmonized: DataFrame
    weeks: DataFrame
    product: DataFrame | None
    customer: DataFrame | None
    candidates: DataFrame
    deduped: DataFrame
    validated: DataFrame
    good: DataFrame
    bad: DataFrame
    scored: DataFrame
    spec: RunSpec

    @cached_property
    def product_enriched(self) -> DataFrame:
        return enrich_product(self.weeks, self.product, broadcast_max_rows=self.spec.broadcast_max_rows)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_customer(self.product_enriched, self.customer, broadcast_max_rows=self.spec.broadcast_max_rows)

    @property
    def curated(self) -> DataFrame:
        return select_curated(self.scored)

    def prepared(self, *columns: str) -> "Stages":
        """These stages with the candidates written once to the shared folder, cleaned and enriched.

        The dedupe then shuffles only rows whose key may occur again. With ``columns``, only
        these are kept, besides those that the dedupe and the validation read.
        """
        spec = self.spec
        kept = {*(columns or self.candidates.columns), *spec.dedupe_keys, *spec.required_fields, *NON_NEGATIVE, *INPUT_ORDER, COPIES}
        candidates = stored(self.candidates.select(*[c for c in self.candidates.columns if c in kept]), "candidates")
        deduped = dedupe_stored(candidates.drop(COPIES), spec.dedupe_keys)
        validated = with_validation(deduped, spec.required_fields)
        good, bad = split_valid(validated)
        return replace(
            self, candidates=candidates, deduped=deduped, validated=validated, good=good, bad=bad,
            scored=with_row_share(good, spec.aggregate_dims),
        )

    def materialized(self) -> "Stages":
        """These stages with the validated table written once to the shared folder.

        Row shares join each row to its bucket total, and both sides come from the
        validated rows; planned lazily, Spark computes that lineage once per side
        (the two sides prune different columns, so no shuffle is reused). Reading
        both from one materialized table halves the work, survives executor loss
        without replaying the dedupe, and makes counting the totals cheap enough to
        broadcast them when they are provably small.
        """
        validated = stored(self.prepared().validated.drop(*HELPER_COLUMNS), "validated")
        good, bad = split_valid(validated)
        scored = with_row_share(good, self.spec.aggregate_dims, broadcast_max_rows=self.spec.broadcast_max_rows)
        return replace(self, validated=validated, good=good, bad=bad, scored=scored)

    @property
    def aggregate(self) -> DataFrame:
        return aggregate_output(self.good, self.spec)

    @property
    def rejected(self) -> DataFrame:
        return select_rejected(self.bad)


def select_curated(scored: DataFrame) -> DataFrame:
    return scored.select(*[c for c in CURATED_COLUMNS if c in scored.columns])


def aggregate_output(good: DataFrame, spec: RunSpec) -> DataFrame:
    rolled = weekly_rollup(good, spec.aggregate_dims)
    dims = [c for c in rolled.columns if c not in ("fiscal_week", *AGGREGATE_METRICS)]
    return rolled.select("fiscal_week", *dims, *AGGREGATE_METRICS)


def select_rejected(bad: DataFrame) -> DataFrame:
    """Dead letters: every column of the row except ordering helpers, then the reason."""
    cols = [c for c in bad.columns if c not in HELPER_COLUMNS and c != "rejection_reason"]
    return bad.select(*cols, "rejection_reason")


def harmonize_feeds(feeds: dict[str, DataFrame | None], spec: RunSpec) -> DataFrame | None:
    frames = [
        harmonize(df, spec.providers[name]) for name, df in feeds.items() if df is not None
    ]
    return union_feeds(frames) if frames else None


def build(
    feeds: dict[str, DataFrame | None],
    product: DataFrame | None,
    customer: DataFrame | None,
    spec: RunSpec = RunSpec(),
) -> Stages:
    """Plan every stage from raw feeds (provider -> raw rows) and raw masters."""
    loaded = [df for df in feeds.values() if df is not None]
    if not loaded:
        raise ValueError("no feed rows to process")
    harmonized = harmonize_feeds(feeds, spec)
    lineage = union_by_name([df.select("__source", "__source_file") for df in loaded])
    return build_from_harmonized(harmonized, product, customer, spec, lineage)


def build_canonical(
    fact: DataFrame,
    product: DataFrame | None,
    customer: DataFrame | None,
    spec: RunSpec = RunSpec(),
) -> Stages:
    """Plan a run over a fact that already uses canonical column names.

    Text is still cleaned and values typed (decimal measures stay decimal so sums
    are exact). The fact needs ``__source`` and ``__source_file``; an input order
    column ``__row_order`` (any orderable type) makes dedupe ties reproducible.
    """
    harmonized = canonical_order(coerce_columns(fact))
    return build_from_harmonized(harmonized, product, customer, spec, harmonized.select("__source", "__source_file"))


def build_from_harmonized(
    harmonized: DataFrame,
    product: DataFrame | None,
    customer: DataFrame | None,
    spec: RunSpec,
    loaded: DataFrame,
) -> Stages:
    weeks = with_fiscal_week(harmonized, spec.week_offset, spec.week_rollover, spec.fiscal_fill)
    pm = product_master(product) if product is not None else None
    cm = customer_master(customer) if customer is not None else None
    candidates = dedupe_candidates(weeks, pm, cm, spec.dedupe_keys, broadcast_max_rows=spec.broadcast_max_rows)
    deduped = dedupe(candidates.drop(COPIES), spec.dedupe_keys)
    validated = with_validation(deduped, spec.required_fields)
    good, bad = split_valid(validated)
    scored = with_row_share(good, spec.aggregate_dims)
    return Stages(
        loaded=loaded, harmonized=harmonized, weeks=weeks, product=pm, customer=cm,
        candidates=candidates, deduped=deduped, validated=validated, good=good, bad=bad,
        scored=scored, spec=spec,
    )


@dataclass
class RunCounts:
    files_loaded: int
    rows_loaded: int
    rows_enriched: int
    rows_deduplicated: int
    rows_evicted: int
    rows_curated: int
    rows_aggregate: int
    rows_rejected: int

    def as_rows(self) -> list[tuple[str, int]]:
        return list(self.__dict__.items())


def enriched_count(stages: Stages) -> int:
    """How many enriched rows the candidates stand for."""
    return stages.candidates.agg(F.sum(COPIES)).first()[0] or 0


def count_stages(stages: Stages) -> RunCounts:
    """Row counts of a run, each an aggregate job (no data reaches the driver).

    Only what the counts need of the validated rows is kept, so none replays the dedupe.
    """
    spec = stages.spec
    loaded = stages.loaded.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("__source_file").alias("files")
    ).collect()[0]
    ready = stages.prepared(*spec.aggregate_dims)
    dims = resolve_dims(ready.validated, spec.aggregate_dims)
    groups = stored(ready.validated.groupBy("valid", "fiscal_week", *dims).count(), "groups")
    v = groups.agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("valid"), F.col("count"))).alias("good"), F.count_if("valid").alias("aggregate"),
    ).collect()[0]
    enriched_rows = enriched_count(ready)
    deduplicated = v["rows"] or 0
    good = v["good"] or 0
    return RunCounts(
        files_loaded=loaded["files"],
        rows_loaded=loaded["rows"],
        rows_enriched=enriched_rows,
        rows_deduplicated=deduplicated,
        rows_evicted=enriched_rows - deduplicated,
        rows_curated=good,
        rows_aggregate=v["aggregate"],
        rows_rejected=deduplicated - good,
    )


@dataclass
class RunPaths:
    output_prefix: str
    badrows_prefix: str
    run_date: dt.date | None = None

    @property
    def aggregate_prefix(self) -> str:
        return f"{self.output_prefix.rstrip('/')}_agg"


def write_outputs(stages: Stages, paths: RunPaths, materialize: bool = True) -> dict[str, int]:
    """Write curated, aggregate and dead letters; returns the written row counts and the
    number of enriched rows the dedupe evicted.

    Both partitioned outputs are checked for the partition column before anything
    is written. The validated table feeds all three writes, so it is materialized
    once in the shared folder (surviving executor loss without replaying the dedupe) unless ``materialize`` is False.
    """
    spec = stages.spec
    check_partition_column(stages.curated, spec.partition_col, "curated output")
    check_partition_column(stages.aggregate, spec.partition_col, "aggregate output")
    ready = stages.prepared()
    deduplicated = Observation("deduplicated")
    validated = ready.validated.drop(*HELPER_COLUMNS).observe(deduplicated, F.count(F.lit(1)).alias("rows"))
    validated = stored(validated, "validated") if materialize else validated
    good, bad = split_valid(validated)
    scored = with_row_share(good, spec.aggregate_dims, broadcast_max_rows=spec.broadcast_max_rows if materialize else None)
    obs = {k: Observation(k) for k in ("curated", "aggregate", "rejected")}
    curated = select_curated(scored).observe(obs["curated"], F.count(F.lit(1)).alias("rows"))
    aggregate = aggregate_output(good, spec).observe(obs["aggregate"], F.count(F.lit(1)).alias("rows"))
    rejected = select_rejected(bad).observe(obs["rejected"], F.count(F.lit(1)).alias("rows"))
    write_partitioned(curated, paths.output_prefix, spec.partition_col, spec.compression, spec.write_mode)
    write_partitioned(aggregate, paths.aggregate_prefix, spec.partition_col, spec.compression, spec.write_mode)
    write_dead_letters(rejected, paths.badrows_prefix, paths.run_date)
    counts = {k: o.get["rows"] for k, o in obs.items()}
    evicted = enriched_count(ready) - deduplicated.get["rows"]
    log.info(
        "%s holds %d curated rows; %d weekly shares and %d rejected rows were written beside it",
        paths.output_prefix, counts["curated"], counts["aggregate"], counts["rejected"],
    )
    return {**counts, "evicted": evicted}


@dataclass
class JobSpec:
    """A run over files: feed locations (path, glob or list), master paths and outputs."""

    feeds: dict[str, str | list[str] | None]
    product_master: str | None
    customer_master: str | None
    paths: RunPaths
    spec: RunSpec = field(default_factory=RunSpec)


def run(spark: SparkSession, job: JobSpec) -> dict[str, int] | None:
    """Read feeds and masters from files, build the run and write its three outputs.

    Returns written row counts, or None (with a warning, writing nothing) when every
    feed is empty.
    """
    feeds = {name: read_files(spark, loc) for name, loc in job.feeds.items()}
    feeds = {k: v.withColumn("__source", F.lit(k)) for k, v in feeds.items() if v is not None}
    if not feeds or all(df.isEmpty() for df in feeds.values()):
        log.warning("No input rows found in any feed; nothing written.")
        return None
    product = read_files(spark, job.product_master)
    customer = read_files(spark, job.customer_master)
    stages = build(feeds, product, customer, job.spec)
    return write_outputs(stages, job.paths)
