"""Physical plans stay on the JVM: no Python evaluation, no Cartesian or nested-loop joins."""

from __future__ import annotations

import os

import pytest

from roadstar import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    [
        "fact_traffic_nearest_weather",
        "fact_traffic_road_matched",
        "vehicles_by_weather",
        "vehicles_by_weather_corrected",
        "trucks_by_road_category_month",
        "vehicles_by_direction_hour",
        "weather_match_fanout",
        "fact_totals_reconciliation",
        "parameterised_crosstab",
        "counts_measure_quality",
    ],
)
def test_plan_has_no_slow_operators(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, f"{name} uses {op}"


def test_month_slice_of_partitioned_fact_reads_one_month(spark, data_dir):
    from pyspark.sql import functions as F

    fact = jobs.fact_traffic_partitioned(spark, os.path.join(data_dir, "sf0.001"))
    plan = fact.where(F.col("year_month") == "1997-04")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan


def test_month_slice_prunes_fact_folders_at_run_time(spark, data_dir):
    df = jobs.trucks_by_road_category_month(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    assert "dynamicpruningexpression(year_month" in df._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_rows_leave_their_task(spark, capsys):
    """However large the repeated hashes, whole rows are not shuffled to find them."""
    from roadstar.plans.diagnostics import counts_duplicate_rows

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated = counts_duplicate_rows(spark.createDataFrame([(n % 90, None) for n in range(100)], "a int, b string"))
        repeated.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(map(tuple, repeated.collect())) == [(n, None, 2) for n in range(10)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
