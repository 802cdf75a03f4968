"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from shelfsense.plans import analytics, core, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_has_no_python_udf_or_cartesian_product(spark, small):
    st = tables.stages(spark, small)
    for df in (st.curated, st.aggregate, st.rejected):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_dedupe_limits_each_key_before_the_shuffle(spark, small):
    text = plan(core.dedupe_max_units(spark, small))
    assert "WindowGroupLimit" in text
    assert text.count("WindowGroupLimit") >= 2, "expected a partial limit below the exchange and a final one above"


def test_aggregate_windows_run_on_aggregated_rows(spark, small):
    text = plan(tables.stages(spark, small).aggregate)
    window_at = text.find("Window [")
    assert window_at >= 0
    assert "HashAggregate" in text[window_at:], "the share window must sit above the rollup"


def test_scan_reads_only_needed_columns(spark, small):
    df = analytics.data_freshness(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    feed_scans = [line for line in text.splitlines() if "FileScan" in line and "week_start_date" in line]
    assert feed_scans
    for line in feed_scans:
        assert "gtin_code" not in line, "unused columns must be pruned at the scan"
