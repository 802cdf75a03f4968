"""Shared working folders.

Intermediate tables, streaming checkpoints and lineage cuts go under the folder the
cluster configures as ``spark.checkpoint.dir`` (shared storage visible to every
executor). Only when a session has no such setting, as in local runs and tests, is a
local temporary folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local temporary one only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shelfsense-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (local mode only)", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so recovery does not replay its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def compiled_plans(spark: SparkSession) -> Iterator[None]:
    """Run wide projections in pieces that the JVM compiles.

    It only interprets methods of more than 8,000 bytes, and cleaning all columns of a feed in one takes more.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written once as Parquet to the shared folder and read from there.

    Unlike a checkpoint it is compressed, small parts are read together, and the planner
    knows its size.
    """
    path = work_dir(table.sparkSession, name)
    with compiled_plans(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
