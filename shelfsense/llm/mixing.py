"""Order documents so that every stretch of the result holds the sources' target weights.

Documents of a source are cut into blocks of about equal length. Block k of a source with
weight w is released at slot k/w and due by slot (k+1)/w; the released block with the
earliest deadline goes next (Pfair scheduling). At any slot, the number of blocks each
source has had differs from its target by less than one. The schedule repeats after one
period, so only one period is computed, from the weights alone; every document finds its
slot by arithmetic, in parallel.

When a source runs out, the others go on in proportion to their weights, so no document
is dropped or repeated. Sources without a weight follow once all weighted ones are used up.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm.ordering import with_total_before
from shelfsense.llm.text import new_name

# Slots in one period; weights are rounded to this many parts.
PERIOD = 1000
SCHEDULE = "array<struct<source:string,first:bigint,end:bigint,start:bigint,period:bigint,slots:array<bigint>>>"


def whole_shares(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """``weights`` as whole numbers of slots, at least one each, that add up to the period."""
    period = max(period, 10 * len(weights))
    total = sum(weights.values())
    exact = {s: max(1.0, period * w / total) for s, w in weights.items()}
    shares = {s: int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (shares[s] - exact[s], s))[: max(0, period - sum(shares.values()))]:
        shares[s] += 1
    return shares


def pfair_slots(shares: dict[str, int]) -> dict[str, list[int]]:
    """Slots that each source gets in one period of ``sum(shares)`` slots."""
    period = sum(shares.values())
    slots: dict[str, list[int]] = {s: [] for s in shares}
    waiting = [(0, s) for s in sorted(shares)]  # (release, source)
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []  # (deadline, source)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * period // shares[s]), s))
        _, s = heapq.heappop(ready)
        slots[s].append(slot)
        if len(slots[s]) < shares[s]:
            heapq.heappush(waiting, (len(slots[s]) * period // shares[s], s))
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> list[dict]:
    """Where the blocks of each source go: one entry per source and phase.

    A phase ends when a source runs out. Within it, block ``first + j`` takes slot
    ``start + (j // n) * period + slots[j % n]``, with n the number of slots.
    """
    done = dict.fromkeys(blocks, 0)
    plan, start = [], 0
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        active = {s: weights[s] for s in left if weights.get(s, 0) > 0} or dict.fromkeys(left, 1.0)
        slots = pfair_slots(whole_shares(active))
        period = sum(map(len, slots.values()))
        last = {s: (left[s] - 1) // len(x) * period + x[(left[s] - 1) % len(x)] for s, x in slots.items()}
        length = min(last.values()) + 1
        for s, x in slots.items():
            whole, rest = divmod(length, period)
            n = whole * len(x) + sum(slot < rest for slot in x)
            if n:
                plan.append({"source": s, "first": done[s], "end": done[s] + n, "start": start, "period": period, "slots": x})
                done[s] += n
        start += length
    return plan


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, *, evenness: float = 0.5, block_chars: int = 100_000,
) -> DataFrame:
    """``docs`` plus ``block``, ``slot`` and ``place``; sorting by (slot, place) gives the mix.

    Without ``weights``, a source weighs its number of characters to the power ``evenness``
    (1: as it is, 0: all sources alike). Null and empty sources are one source. Rows of one
    ``doc_id`` (null included) stay together. Columns named like the new ones are replaced.
    Only one total per source reaches the Spark driver.
    """
    spark = docs.sparkSession
    size = (F.length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    sized = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), size.alias("size"))
    sized = sized.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    # A fixed shuffle of each source, so that blocks do not follow the order of collection.
    sized = sized.withColumn("order", F.struct(F.xxhash64("doc_id"), "doc_id"))
    placed = with_total_before(sized, ["source"], "order", "size")
    placed = placed.withColumn("block", F.floor(F.col("before") / block_chars))

    totals = placed.groupBy("source").agg(F.sum("size").alias("size"), F.max("block").alias("last")).collect()
    weights = weights or {r.source: r.size**evenness for r in totals}
    plan = schedule({r.source: r.last + 1 for r in totals}, weights)
    slots = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), SCHEDULE)))

    placed_id = new_name("placed_id", docs)
    nth = F.col("block") - F.col("first")
    n = F.size("slots")
    slot = F.col("start") + F.floor(nth / n) * F.col("period") + F.get("slots", (nth % n).cast("int"))
    planned = placed.join(
        F.broadcast(slots.withColumnRenamed("source", "of")),  # one period per phase: set by the sources, not the rows
        (F.col("source") == F.col("of")) & (F.col("block") >= F.col("first")) & (F.col("block") < F.col("end")),
    ).select(F.col("doc_id").alias(placed_id), "block", slot.alias("slot"), F.col("before").alias("place"))
    return docs.drop("block", "slot", "place").join(planned, F.col("doc_id").eqNullSafe(F.col(placed_id))).drop(placed_id)


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The mix as consecutive sorted partitions, ready to be written as training shards."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that evens out the sources' sizes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return in_mix_order(mix_sources(docs).drop("text"))
