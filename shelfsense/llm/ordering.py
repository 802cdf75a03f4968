"""Running totals over an ordered table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsense.session import cut_lineage


def with_total_before(rows: DataFrame, groups: list[str], order: str, size: str) -> DataFrame:
    """``rows`` plus ``before``: the total ``size`` of earlier rows of the same group.

    Rows are dealt to tasks by ranges of (group, order), so a group that holds a third of
    all rows spans many tasks; a task sums its own rows and adds the totals of the ranges
    before it. The ranges are sampled, the totals are exact and the same in every run.
    ``order`` should not repeat within a group. Null groups count as one group.
    """
    ranged = rows.repartitionByRange(*groups, order).withColumn("range", F.spark_partition_id())
    ranged = cut_lineage(ranged)  # both uses below must see the same ranges
    keys = [*groups, "range"]
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys).agg(F.sum(size).alias("total")).select(
        *[F.col(k).alias(f"offset_{k}") for k in keys],
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"offset_{k}")) for k in keys]
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("within", F.coalesce(F.sum(size).over(within), F.lit(0)))
        .join(offsets, same, "left")
        .select(*rows.columns, (F.col("within") + F.col("offset")).alias("before"))
    )
