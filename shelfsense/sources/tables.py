"""Feeds and masters held as tables.

When raw feed rows are already stored as a table (one row per delivered line with
its ``source_file``, ``delivery_id`` and ``line_no``), these loaders give them the same
shape the file readers produce: ``__source_file`` lineage and a ``__row_order`` that
orders rows by delivery, then line. Masters get ``__row_order`` from their storage
order: file path, then row position in the file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.sources.files import ORDER_TYPE, file_format

log = logging.getLogger(__name__)

# Provider labels of the three weekly sales feeds.
PROVIDERS = ("internal", "circana", "nielsen")


def feed_table_path(base: str, provider: str) -> str:
    return f"{base}/{provider}_feed.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has task slots.

    A small or single-row-group file scans as one or two tasks, leaving the
    per-row cleaning on one core. Large inputs already have many more splits than
    slots, so they are returned untouched and pay no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def supported_rows(feed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Rows whose file has a supported suffix (``.csv``, ``.csv.gz``, ``.parquet``)."""
    return feed.filter(file_format(path_col).isNotNull())


def load_feed_table(feed: DataFrame, provider: str) -> DataFrame:
    """Raw rows of one provider's feed table, as a run loads them.

    Rows of unsupported files are dropped; values are left as stored. Adds
    ``__source`` (provider), ``__source_file`` (the delivered path, unchanged) and
    ``__row_order`` (delivery, then line).
    """
    rows = ensure_parallelism(supported_rows(feed))
    return rows.select(
        *[F.col(c) for c in feed.columns if c != "source_file"],
        F.lit(provider).alias("__source"),
        F.col("source_file").alias("__source_file"),
        F.struct(
            F.col("delivery_id").alias("block"), F.col("line_no").alias("pos")
        ).cast(ORDER_TYPE).alias("__row_order"),
    )


def load_feed_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three provider feeds stored as ``<base>/<provider>_feed.parquet``."""
    return {p: load_feed_table(spark.read.parquet(feed_table_path(base, p)), p) for p in PROVIDERS}


def read_master_table(spark: SparkSession, path: str) -> DataFrame:
    """A master table with ``__row_order`` = (file, row position) from Parquet metadata."""
    df = spark.read.parquet(path)
    return df.select(
        *df.columns,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.lit(0).cast("bigint").alias("block"),
            F.col("_metadata.row_index").alias("pos"),
        ).alias("__row_order"),
    )
