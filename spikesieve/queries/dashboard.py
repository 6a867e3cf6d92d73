"""Queries that feed the dashboard."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from spikesieve.analysis import rollups
from spikesieve.operators import dashboard
from spikesieve.plans.refresh import build_dashboard_page, open_facts, refresh_dashboard
from spikesieve.queries.inputs import get_stored_facts, get_dashboard_views
from spikesieve.scratch import create_scratch_folder
from spikesieve.sources.tables import FACTS, table_path


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard datasets and return the KPIs for each saved view."""
    target_dir = create_scratch_folder(spark, "dashboard")
    views = get_dashboard_views(spark, data_dir)
    return refresh_dashboard(spark, table_path(data_dir, FACTS), views, target_dir)[
        "key_figures"
    ]


def dashboard_unsaved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pages filtered by machine, by lot and by both, using the latest alert with a lot ID."""
    facts = open_facts(spark, table_path(data_dir, FACTS))
    alerts = facts.filter(
        (col("is_true_anomaly_triggered") > 0) & col("lot_id").isNotNull()
    )
    sorted_alerts = alerts.orderBy(desc("window_timestamp"), "metric_pk").select(
        *dashboard.FILTERS
    )
    machine_id, lot_id = sorted_alerts.first() or (None, None)
    if lot_id is None:
        facts = facts.limit(0)
    filters_by_page = {
        "machine": (machine_id, None),
        "lot": (None, lot_id),
        "both": (machine_id, lot_id),
    }
    sections = (
        df.select(lit(page).alias("page"), lit(section).alias("section"), "*")
        for page, filters in filters_by_page.items()
        for section, df in build_dashboard_page(facts, *filters).items()
        if section != "key_figures"
    )
    return reduce(DataFrame.union, sections)


def fact_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact columns shown on the dashboard, newest first."""
    sorted_facts = get_stored_facts(spark, data_dir).orderBy(
        desc("window_timestamp"), "metric_pk"
    )
    return sorted_facts.select(*dashboard.DISPLAY_COLUMNS)


def fact_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the facts matching each saved view."""
    view_facts = dashboard.explode_by_view(
        get_stored_facts(spark, data_dir), get_dashboard_views(spark, data_dir)
    )
    return view_facts.select("view_id", "metric_pk", *dashboard.DISPLAY_COLUMNS)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machines and lots available as filter values."""
    return dashboard.list_filter_options(get_stored_facts(spark, data_dir))


def kpi_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute KPIs for every combination of machine and lot filters, including "all"."""
    return dashboard.compute_kpi_cube(get_stored_facts(spark, data_dir))


def voltage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered mean and raw peak voltage trends for each view."""
    return dashboard.get_trend_points(
        get_stored_facts(spark, data_dir), get_dashboard_views(spark, data_dir)
    )


def voltage_trend_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each view's trend for charting, preserving peaks."""
    return dashboard.compute_trend_envelope(
        get_stored_facts(spark, data_dir), get_dashboard_views(spark, data_dir)
    )


def true_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the true-anomaly alerts for each saved view."""
    return dashboard.list_alerts(
        get_stored_facts(spark, data_dir), get_dashboard_views(spark, data_dir)
    )


def suspect_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suspected false negatives for each saved view."""
    return dashboard.list_suspects(
        get_stored_facts(spark, data_dir), get_dashboard_views(spark, data_dir)
    )


def channel_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from machine to channel to station, ranking each level by anomalies."""
    return rollups.drill_down(get_stored_facts(spark, data_dir))


def machine_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily health score for each machine from its flag rates."""
    return rollups.score_daily_health(get_stored_facts(spark, data_dir))
