"""Sales rollups and market share.

A market bucket is a fiscal week plus every aggregation dimension except ``brand``.
Share is net sales over the bucket total, defined only when the total is above zero;
null dimension values form buckets of their own.

Totals are a plain group-by (partial aggregation before the shuffle, so a hot bucket
is pre-combined on every map task) joined back null-safely. The totals table has one
row per bucket, so adaptive execution broadcasts it when small and otherwise splits
skewed buckets of the large side; the detail rows are never shuffled by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions import nan_to_null, ratio_when_positive, sum_or_zero, unit_price
from shelfsense.operators.joins import null_safe_join

DEFAULT_DIMS = ("retailer", "channel", "region", "brand")
WITHIN = "brand"


def resolve_dims(df: DataFrame, dims: tuple[str, ...]) -> list[str]:
    """Dimensions present in ``df``, repeats removed, order kept; unknown ones ignored."""
    out: list[str] = []
    for d in dims:
        if d in df.columns and d not in out and d != "fiscal_week":
            out.append(d)
    return out


def bucket_columns(df: DataFrame, dims: tuple[str, ...], within: str = WITHIN) -> list[str]:
    return ["fiscal_week", *[d for d in resolve_dims(df, dims) if d != within]]


def bucket_totals(df: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS, within: str = WITHIN) -> DataFrame:
    """Net sales per market bucket (0 when all null) and the number of rows in it."""
    bucket = bucket_columns(df, dims, within)
    return df.groupBy(*bucket).agg(
        sum_or_zero("net_sales").alias("bucket_total_sales"), F.count(F.lit(1)).alias("rows")
    )


def with_row_share(
    df: DataFrame,
    dims: tuple[str, ...] = DEFAULT_DIMS,
    within: str = WITHIN,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Add ``avg_price_per_unit``, ``bucket_total_sales`` and each row's ``market_share``.

    With ``broadcast_max_rows`` set (use it when ``df`` is materialized, so counting
    is cheap), the totals are broadcast after a bounded count proves them small and
    the detail rows are never shuffled; otherwise the join is left to the planner,
    which shuffles both sides on the bucket and splits skewed buckets adaptively.
    """
    if "net_sales" not in df.columns:
        return df
    bucket = bucket_columns(df, dims, within)
    totals = bucket_totals(df, dims, within).drop("rows")
    if broadcast_max_rows is not None and totals.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows:
        totals = F.broadcast(totals)
    out = null_safe_join(df, totals, bucket, "left")
    return out.withColumn("avg_price_per_unit", unit_price()).withColumn(
        "market_share", ratio_when_positive("net_sales", "bucket_total_sales")
    )


def weekly_rollup(df: DataFrame, dims: tuple[str, ...] = DEFAULT_DIMS, within: str = WITHIN) -> DataFrame:
    """Units and net sales per fiscal week and dimensions, with price and share.

    Columns: ``fiscal_week``, the dimensions, ``units``, ``net_sales``,
    ``avg_price_per_unit`` (ratio of sums), ``bucket_total_sales``, ``market_share``.
    The share window runs over already aggregated rows: a bucket holds one row per
    brand, so its size is bounded by the brand count, not by the data volume.
    """
    group = ["fiscal_week", *resolve_dims(df, dims)]
    bucket = [c for c in group if c != within]
    agg = df.groupBy(*group).agg(
        sum_or_zero("units").alias("units"), sum_or_zero("net_sales").alias("net_sales")
    )
    total = F.sum("net_sales").over(Window.partitionBy(*bucket))
    return (
        agg.withColumn("avg_price_per_unit", unit_price())
        .withColumn("bucket_total_sales", nan_to_null(F.coalesce(total, F.lit(0.0))))
        .withColumn("market_share", ratio_when_positive("net_sales", "bucket_total_sales"))
    )
