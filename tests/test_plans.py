"""Tests for physical plan properties that determine how jobs scale."""

import re

import pytest

from spikesieve.operators.dashboard import select_facts
from spikesieve.queries.catalogue import get_all_queries
from spikesieve.queries.inputs import get_stored_facts, get_flagged_readings
from spikesieve.scratch import materialize, temporary_folder
from spikesieve.sources.files import Location

QUERIES = get_all_queries()


def explain_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_flagging_uses_single_scan_shuffle_sort_and_window(
    spark, floor_dir, either_layout
):
    plan = explain_plan(QUERIES["reading_flags"](spark, floor_dir))
    for name in ("Scan", "Exchange", "Sort", "Window"):
        assert operators(plan).count(name) == 1, name
    assert plan.count("RLIKE") == 1
    assert "error_code" not in plan
    assert "Python" not in plan


def test_recurrence_computes_flags_once(spark, odd_dir, either_layout, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(explain_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(
        "spikesieve.operators.recurrence.materialize", capture_plan_and_materialize
    )
    plans.append(explain_plan(QUERIES["cusum_shifts"](spark, odd_dir)))
    operator_names = [name for plan in plans for name in operators(plan)]
    assert operator_names.count("Window") == 1
    assert not any("Groups" in name for name in operator_names)


def test_series_filter_is_pushed_down_through_windows(spark, floor_dir):
    plan = explain_plan(
        get_flagged_readings(spark, floor_dir).filter("machine_id = 'M1'")
    )
    assert "EqualTo(machine_id,M1)" in plan


def test_dashboard_filters_are_pushed_down_to_scan(spark, floor_dir):
    plan = explain_plan(select_facts(get_stored_facts(spark, floor_dir), "M1", "L1"))
    assert "EqualTo(machine_id,M1), EqualTo(lot_id,L1)" in plan
    alerts_plan = explain_plan(QUERIES["true_anomaly_alerts"](spark, floor_dir))
    assert "GreaterThan(is_true_anomaly_triggered,0)" in alerts_plan


@pytest.mark.parametrize(
    "name",
    [
        "fact_filtered",
        "kpi_all_filters",
        "alert_context",
        "repeat_suspects",
        "control_chart",
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, floor_dir, name):
    operator_names = set(operators(explain_plan(QUERIES[name](spark, floor_dir))))
    assert not operator_names & {"CartesianProduct", "BroadcastNestedLoopJoin"}


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(
        Location(spark, checkpoint_dir).holds(Location(spark, path)) for path in files
    )

    with temporary_folder(spark, "numbers") as temp_dir:
        assert Location(spark, temp_dir).exists()
    assert not Location(spark, temp_dir).exists()
