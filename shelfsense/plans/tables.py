"""Plan a run over feeds and masters stored as Parquet tables in one folder.

The folder holds ``internal_feed``, ``circana_feed``, ``nielsen_feed`` (raw lines with
their delivered ``source_file``, ``delivery_id`` and ``line_no``), ``product_master``,
``customer_master`` and ``feed_files`` (the delivery log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsense.operators.masters import customer_master, product_master
from shelfsense.plans.pipeline import RunSpec, Stages, build
from shelfsense.sources.tables import load_feed_tables, read_master_table


def feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return load_feed_tables(spark, base)


def masters(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_master_table(spark, f"{base}/product_master.parquet"),
        read_master_table(spark, f"{base}/customer_master.parquet"),
    )


def canonical_masters(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    pm, cm = masters(spark, base)
    return product_master(pm), customer_master(cm)


def feed_files(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/feed_files.parquet")


def stages(spark: SparkSession, base: str, spec: RunSpec = RunSpec(), raw: dict | None = None) -> Stages:
    """All stages of a run over the tables in ``base``."""
    pm, cm = masters(spark, base)
    return build(raw if raw is not None else feeds(spark, base), pm, cm, spec)
