"""Turn raw documents into a training mix.

Low-quality documents go first, then repeated lines, near copies of other documents and
documents that contain benchmark items; what is left is put in an order that evens out the
sources. Each stage reads what the one before it has written to the shared folder, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsense.llm.decontamination import without_leaks
from shelfsense.llm.line_dedup import drop_repeated_lines
from shelfsense.llm.mixing import in_mix_order, mix_sources
from shelfsense.llm.quality import keep_good
from shelfsense.llm.shingle_join import keep_one_per_group
from shelfsense.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return in_mix_order(mix_sources(docs))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("similar documents", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made of ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
