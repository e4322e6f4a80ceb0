"""Physical plans of the main jobs: no Python in the hot path, broadcast
catalog joins, pruned scans and no more shuffles than the grouping needs."""

from __future__ import annotations

import re

import pytest

from millstream.plans import conform, ingest, quality, stats, trends, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", plan))


def test_flagship_is_one_partial_aggregate_and_one_shuffle(spark, tiny):
    plan = _plan(ingest.sensor_average(spark, tiny))
    assert not any(n in plan for n in PYTHON_NODES)
    assert _shuffles(plan) == 1
    assert "partial_avg" in plan
    assert "ReadSchema: struct<key:binary,value:binary>" in ingest.sensor_average(spark, tiny)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize(
    "job",
    [stats.zscore_outliers, conform.catalog_enrich, conform.pairs_valid, conform.filter_known],
    ids=lambda j: j.__name__,
)
def test_catalog_joins_broadcast_and_leave_readings_unshuffled(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert _shuffles(plan) == 0
    assert not any(n in plan for n in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [
        windows.sliding_average,
        windows.plant_daily_average,
        quality.deduplicated_average,
        stats.sensor_spread,
        stats.catalog_drift,
        stats.ewma_per_sensor,
        stats.reporting_gaps,
        trends.forecast_window_mean,
        trends.changepoint_detection,
    ],
    ids=lambda j: j.__name__,
)
def test_batch_jobs_stay_on_the_jvm(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ewma_joins_only_the_catalog(spark, tiny):
    plan = _plan(stats.ewma_per_sensor(spark, tiny))
    assert len(re.findall(r"\w+Join ", plan)) == 1
    assert "BroadcastHashJoin" in plan


def test_filters_on_parsed_fields_stay_in_the_scan_stage(spark, tiny):
    plan = _plan(conform.filter_machine(spark, tiny))
    assert _shuffles(plan) == 0
