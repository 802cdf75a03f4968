"""Connected components of a graph of any shape, in a number of steps that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsense.session import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For (node, other) pairs, each pair plus the smallest node among ``node`` and its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "least"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, which itself links to none."""
    ends = F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                   F.struct(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = links.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return nodes.filter("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id in reach) of every node of ``edges`` (src, dst).

    Alternates two steps until only stars are left: link every larger neighbour of a node to
    the node's smallest neighbour, then every node and its smaller neighbours to the
    smallest of them. A chain shrinks by a constant factor each time, and a hub's links
    are never multiplied. Each step's links are kept in the shared checkpoint folder.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.filter("node != least").select(F.col("node").alias("src"), F.col("least").alias("dst")).distinct()

    smaller = F.least("src", "dst")
    larger = F.greatest("src", "dst")
    edges = stored(edges.filter("src is not null and dst is not null").select(larger.alias("src"), smaller.alias("dst")).distinct(), "edges")
    links = edges.filter("src != dst")
    while not _all_stars(links):
        both = links.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
                                              F.struct(F.col("dst").alias("node"), F.col("src").alias("other")))).alias("pair")).select("pair.*")
        large = linked(_to_smallest(both).filter("other > node").select(F.col("other").alias("node"), "least"))
        small = _to_smallest(large.select(F.col("src").alias("node"), F.col("dst").alias("other")))
        links = stored(linked(small.select(F.explode(F.array("node", "other")).alias("node"), "least")), "links")
    found = links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
