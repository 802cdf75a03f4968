"""Laws a run must satisfy on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfsense.operators.joins import null_safe_join
from shelfsense.operators.quality import DEDUPE_KEYS, dedupe
from shelfsense.plans import tables

KEY = list(DEDUPE_KEYS)


@pytest.fixture(scope="module", params=["small", "odd"])
def stages(request, spark):
    return tables.stages(spark, request.getfixturevalue(request.param))


def test_good_plus_bad_is_deduplicated(stages):
    n = stages.deduped.count()
    assert stages.curated.count() + stages.rejected.count() == n
    assert stages.deduped.select(*KEY).distinct().count() == n


def test_dedupe_is_idempotent(stages):
    once = stages.deduped
    assert dedupe(once).exceptAll(once).count() == 0


def test_enrichment_never_overwrites(stages):
    cols = ["brand", "segment", "category", "packsize", "banner", "region", "channel"]
    before = stages.harmonized.select("delivery_id", "line_no", *[F.col(c).alias(f"b_{c}") for c in cols]).distinct()
    after = stages.enriched.select("delivery_id", "line_no", *cols)
    joined = after.join(before, ["delivery_id", "line_no"])
    changed = joined.filter(
        F.greatest(*[(F.col(f"b_{c}").isNotNull() & ~F.col(f"b_{c}").eqNullSafe(F.col(c))).cast("int") for c in cols]) == 1
    )
    assert changed.count() == 0


def test_enrichment_keeps_every_row(stages):
    assert stages.enriched.count() >= stages.harmonized.count()


def test_shares_sum_to_one_per_positive_bucket(stages):
    sums = stages.curated.groupBy("fiscal_week", "retailer", "channel", "region").agg(
        F.sum("net_sales").alias("t"), F.sum("market_share").alias("s")
    ).filter((F.col("t") > 0) & (F.col("t") < float("inf")))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    agg = stages.aggregate.groupBy("fiscal_week", "retailer", "channel", "region").agg(
        F.first("bucket_total_sales").alias("t"), F.sum("market_share").alias("s")
    ).filter((F.col("t") > 0) & (F.col("t") < float("inf")))
    assert agg.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_curated_and_aggregate_totals_agree(stages):
    c = stages.curated.groupBy("fiscal_week").agg(F.sum("units").alias("cu"), F.sum("net_sales").alias("cn"))
    a = stages.aggregate.groupBy("fiscal_week").agg(F.sum("units").alias("au"), F.sum("net_sales").alias("an"))
    j = null_safe_join(c, a, ["fiscal_week"], "full_outer")
    def differ(x, y):
        # Equal infinite sums agree; otherwise compare with a relative tolerance.
        return ~((F.col(x) == F.col(y)) | (F.abs(F.col(x) - F.col(y)) <= 1e-6 * F.greatest(F.lit(1.0), F.abs(x))))

    bad = j.filter(differ("cu", "au") | differ("cn", "an") | F.col("cu").isNull() | F.col("au").isNull())
    assert bad.count() == 0


def test_repartitioning_changes_nothing(spark, small):
    from shelfsense.sources.tables import PROVIDERS, load_feed_table

    st = tables.stages(spark, small)
    shuffled = {
        p: load_feed_table(spark.read.parquet(f"{small}/{p}_feed.parquet").repartition(7, "line_no"), p)
        for p in PROVIDERS
    }
    other = tables.stages(spark, small, raw=shuffled)
    assert st.curated.exceptAll(other.curated).count() == 0
    assert other.curated.exceptAll(st.curated).count() == 0
