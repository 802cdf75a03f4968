"""Approximate summaries that stay cheap at any volume.

Each uses a mergeable aggregate, so partial results combine across map tasks
before the shuffle and no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.functions import sum_or_zero

# HyperLogLog sketch size (log2 of buckets); 2^14 buckets keep the relative error ~0.8%.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, keys: list[str], col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``col`` values per ``keys`` from a mergeable HLL sketch.

    Small sets are held exactly in the sketch's list mode, so counts in the hundreds
    come back exact; large ones carry a relative error of about ``1.04 / sqrt(2^lg_k)``.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double").alias("estimate")
    )


def approx_quantiles(
    df: DataFrame, keys: list[str], col: str, probs: tuple[float, ...], accuracy: int = 10_000
) -> DataFrame:
    """Count plus approximate quantiles (rank error ``1/accuracy`` of the count) per key.

    Each quantile is one of the observed values, as ``percentile_approx`` returns.
    """
    valid = df.filter(F.col(col).isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf")))
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(col, list(probs), accuracy).alias("q"),
    )


def top_by_sum(df: DataFrame, group: list[str], item: str, measure: str, n: int = 20) -> DataFrame:
    """The ``n`` items with the largest summed ``measure`` per group.

    Items are summed first (partial aggregation), so the ranking window sees one row
    per item, bounded by the catalog, and a group limit trims each task to ``n`` rows
    before the shuffle. The sums are exact, so the result is within any error bound.
    """
    sums = df.groupBy(*group, item).agg(sum_or_zero(measure).alias("total"))
    w = Window.partitionBy(*group).orderBy(F.col("total").desc_nulls_last(), F.col(item).asc_nulls_first())
    return (
        sums.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") <= n)
        .drop("__rank")
    )
