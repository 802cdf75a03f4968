"""Rows without a key match every master row without one; only copies that can win are made before the dedupe."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsense.operators.quality import dedupe, evicted, rejected_winners, with_validation
from shelfsense.plans.pipeline import build, count_stages

N = 40


def stages(spark):
    """Made-up lines without a UPC, beside as many master rows without one and a retailer listed under two banners."""
    sales = spark.range(N).select(
        F.lit("2025-01-06").alias("week_start"), F.lit(None).cast("string").alias("upc"), F.lit("Shop").alias("retailer"),
        (F.col("id") % 7).cast("string").alias("units"), F.lit("2").alias("dollar_sales"), F.lit("Club").alias("channel"),
        F.lit("circana").alias("__source"), F.concat(F.lit("f"), F.col("id") % 5).alias("__source_file"), F.col("id").alias("line_no"),
        F.struct(F.lit(1).cast("bigint").alias("block"), F.col("id").alias("pos")).alias("__row_order"))
    order = F.struct(F.lit("m").alias("file"), F.lit(0).cast("bigint").alias("block"), F.col("id").alias("pos")).alias("__row_order")
    product = spark.range(N).select(F.lit(None).cast("string").alias("upc_code"), F.concat(F.lit("B"), "id").alias("prod_brand"), order)
    customer = spark.range(4).select(F.lit("Shop").alias("customer_name"), F.concat(F.lit("Banner "), F.col("id") % 2).alias("retailer_banner"), order)
    return build({"circana": sales}, product, customer)


def test_no_more_rows_reach_the_dedupe_than_can_win(spark):
    st = stages(spark)
    assert st.enriched.count() == N * N * 4
    assert st.candidates.count() == N * 2
    assert st.candidates.agg(F.sum("__copies")).first()[0] == N * N * 4


def test_the_same_rows_win_and_lose(spark):
    st = stages(spark)
    columns = [c for c in st.deduped.columns if c != "__row_order"]
    winners = dedupe(st.enriched)
    assert sorted(map(str, st.deduped.select(columns).collect())) == sorted(map(str, winners.select(columns).collect()))
    seen = ["__source_file", "banner", "line_no", "units"]
    losers = evicted(with_validation(st.candidates))
    expected = st.enriched.select(seen).exceptAll(winners.select(seen))
    assert sorted(map(str, losers.select(seen).collect())) == sorted(map(str, expected.collect()))
    assert losers.filter("winner_valid").isEmpty()  # no row has a UPC
    counts = count_stages(st)
    assert (counts.rows_enriched, counts.rows_deduplicated, counts.rows_evicted) == (N * N * 4, 10, N * N * 4 - 10)


def test_the_last_row_wins_without_units(spark):
    from shelfsense.operators.masters import dedupe_candidates

    st = stages(spark)
    columns = ["__source_file", "banner", "line_no", "brand"]
    few = dedupe(dedupe_candidates(st.weeks, st.product, st.customer, prefer=None), prefer=None)
    assert sorted(few.select(columns).collect()) == sorted(dedupe(st.enriched, prefer=None).select(columns).collect())


def test_only_repeated_keys_carry_the_order_of_their_master_rows(spark):
    st = stages(spark)
    assert "__pm_order" not in st.candidates.columns
    assert st.candidates.filter("__cm_order is null").isEmpty()  # the shop has two banners
    plain = build({"circana": st.loaded.sparkSession.createDataFrame(
        [("2025-01-06", "1", "Shop", "2", "2", "circana", "f")], "week_start string, upc string, retailer string, units string, dollar_sales string, __source string, __source_file string")},
        None, spark.createDataFrame([("Shop", "Banner")], "customer_name string, retailer_banner string"))
    assert plain.candidates.select("banner", "__cm_order").collect() == [("Banner", None)]


def test_a_valid_row_keeps_a_rejected_one_out(spark):
    """Made-up rows: of shop A the valid row has most units, of shop B the one without sales."""
    rows = spark.createDataFrame(
        [("A", 5.0, 1.0, "x"), ("A", 4.0, None, "y"), ("B", 5.0, None, "z"), ("B", 4.0, 1.0, "w")],
        "retailer string, units double, net_sales double, brand string")
    required = ("retailer", "units", "net_sales")
    found = rejected_winners(rows, ("retailer",), required)
    assert found.select("retailer", "brand", "rejection_reason").collect() == [("B", "z", "missing_required")]
    st = stages(spark)
    columns = [c for c in st.rejected.columns if c != "__copies"]
    assert sorted(map(str, rejected_winners(st.candidates).select(columns).collect())) == sorted(map(str, st.rejected.select(columns).collect()))
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert "CASE WHEN isnotnull(rejection_reason" in plan  # what a valid row holds stays behind
