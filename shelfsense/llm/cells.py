"""Find links between similar items without comparing all pairs.

Items that share a key may be similar. Keys tie them into cells such that similar items
always meet in one cell; the exact comparison then runs inside cells only. A cell too
large for one task is cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.operators.components import connected_components


def candidate_cells(keys: DataFrame) -> DataFrame:
    """``id`` and ``cell`` of every id that shares a key, directly or by others, with another.

    ``keys`` has ``key`` and ``id``. Each id of a key is tied to the key's first id while
    the sorted rows stream by, so a key with many ids gives as many ties, not pairs.
    """
    first = F.first("id").over(Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    ties = keys.select("id", first.alias("first")).filter("id != first")
    return connected_components(ties.select(F.col("id").alias("src"), F.col("first").alias("dst")).distinct()).withColumnRenamed(
        "component", "cell")


def pair_blocks(cells: DataFrame, rows: Column, block_rows: int = 10_000) -> DataFrame:
    """``cells`` (``cell``, ``id`` and more) plus ``a`` and ``b``, the blocks that are compared.

    ``rows`` is the size of the row's cell. A cell of one block keeps its rows. In a larger
    one, each row goes to every pair of its own block with another, so that any two ids meet.
    """
    met = cells.withColumn("blocks", F.ceil(rows / block_rows).cast("int"))
    met = met.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    met = met.withColumn("other", F.explode(others))
    return met.select(*cells.columns, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))


def in_blocks(cells: DataFrame) -> DataFrame:
    """``pair_blocks`` of cells whose sizes are not known yet."""
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"))
    return pair_blocks(cells.join(sizes, "cell"), F.col("rows")).drop("rows")


def links_in_cells(items: DataFrame, link: Callable[[list], list[tuple[int, int]]]) -> DataFrame:
    """Links (``src``, ``dst``) between the ids of ``items`` (``cell``, ``a``, ``b``, ``id``, ``value``).

    ``link`` gets the values that meet and returns pairs of positions that connect all
    similar values among them.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, values = None, [], []
        src, dst = [], []

        def compare_group() -> None:
            for i, j in link(values) if len(ids) > 1 else []:
                src.append(ids[i])
                dst.append(ids[j])

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

        for batch in batches:
            for cell, a, b, i, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (cell, a, b) != group:
                    compare_group()
                    group, ids, values = (cell, a, b), [], []
                ids.append(i)
                values.append(value)
            yield found()
            src, dst = [], []
        compare_group()
        yield found()

    items = items.select("cell", "a", "b", "id", "value")
    return items.repartition("cell", "a", "b").sortWithinPartitions("cell", "a", "b", "id").mapInArrow(compare, "src long, dst long")
