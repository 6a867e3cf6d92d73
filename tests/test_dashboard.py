"""Tests for the dashboard refresh job and its parameters."""

import pytest

from spikesieve.analysis.rollups import score_daily_health
from spikesieve.operators.dashboard import compute_machine_kpis
from spikesieve.plans.refresh import UnreadableFactsError, refresh_dashboard
from spikesieve.queries.catalogue import get_equivalent_sql
from spikesieve.queries.inputs import get_dashboard_views
from spikesieve.rules import CostModel
from spikesieve.sources.tables import FACTS, VIEWS, table_path
from tests.builders import make_fact, make_facts_df
from tests.comparison import assert_same_rows, run_sql


def test_refresh_writes_all_datasets(spark, odd_dir, tmp_path):
    refresh_dashboard(
        spark,
        table_path(odd_dir, FACTS),
        get_dashboard_views(spark, odd_dir),
        str(tmp_path),
    )
    queries = {
        "key_figures": "dashboard_refresh",
        "filter_options": "filter_options",
        "voltage_trend": "voltage_trend",
        "alerts": "true_anomaly_alerts",
        "suspects": "suspect_review",
    }
    for dataset, query_name in queries.items():
        actual_df = spark.read.parquet(f"{tmp_path}/{dataset}")
        assert_same_rows(actual_df, run_sql(get_equivalent_sql(query_name), odd_dir))


def test_empty_fact_table_is_logged_and_yields_zero_kpis(
    spark, empty_dir, odd_dir, tmp_path, caplog
):
    views_df = get_dashboard_views(spark, odd_dir)
    datasets = refresh_dashboard(
        spark, table_path(empty_dir, FACTS), views_df, str(tmp_path)
    )

    assert "is empty" in caplog.text
    assert_same_rows(
        datasets["key_figures"], [(row.view_id, *[0] * 8) for row in views_df.collect()]
    )


def test_unreadable_fact_table_fails_before_writing(spark, odd_dir, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged.parquet").write_text("no Parquet")
    for path in (
        f"{tmp_path}/absent",
        f"{tmp_path}/damaged.parquet",
        table_path(odd_dir, VIEWS),
    ):
        with pytest.raises(UnreadableFactsError):
            refresh_dashboard(
                spark, path, get_dashboard_views(spark, odd_dir), f"{tmp_path}/out"
            )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("costs", "savings"),
    [(CostModel(), 100_000), (CostModel(0.29, 1), 29), (CostModel(0.0299, 10), 29)],
)
def test_savings_are_exact_and_rounded_down(spark, costs, savings):
    kpis = compute_machine_kpis(
        make_facts_df(spark, [make_fact(is_noise_intercepted=100)]), costs
    ).first()
    assert (kpis.estimated_savings, kpis.noise_rate_pct) == (savings, 10_000)


def test_health_score_decreases_with_flag_severity(spark):
    rows = [
        make_fact(machine_id="1 clean"),
        make_fact(machine_id="2 noisy", is_noise_intercepted=1),
        make_fact(machine_id="3 doubtful", is_fn_suspect_flagged=1),
        make_fact(machine_id="4 faulty", is_true_anomaly_triggered=1),
        make_fact(machine_id="5 broken", is_true_anomaly_triggered=10),
    ]
    health_rows = (
        score_daily_health(make_facts_df(spark, rows)).orderBy("machine_id").collect()
    )
    scores = [row.health_score for row in health_rows]
    assert 100 == scores[0] > scores[1] > scores[2] > scores[3] > scores[4] > 0
