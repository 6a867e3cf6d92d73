"""Job that precomputes all dashboard datasets."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from spikesieve.operators import dashboard
from spikesieve.rules import DEFAULT_COSTS, CostModel
from spikesieve.session import run_concurrently
from spikesieve.sources.fact_table import read_facts
from spikesieve.sources.files import MissingSourceError
from spikesieve.sources.tables import replace_table

logger = logging.getLogger(__name__)


class UnreadableFactsError(OSError):
    """The fact table is missing, corrupt or has an unexpected schema."""


def refresh_dashboard(
    spark: SparkSession,
    fact_path: str,
    views: DataFrame,
    target_dir: str,
    costs: CostModel = DEFAULT_COSTS,
) -> dict[str, DataFrame]:
    """Write the dashboard datasets under ``target_dir`` and return the written tables by name.

    An empty fact table logs a warning and produces zeros and empty lists.

    Raises:
        UnreadableFactsError: If the fact table cannot be read. Raised before any write, so the
            previous refresh remains available.
    """
    facts = open_facts(spark, fact_path)
    datasets = {
        "key_figures": dashboard.compute_view_kpis(facts, views, costs),
        "filter_options": dashboard.list_filter_options(facts),
        "voltage_trend": dashboard.get_trend_points(facts, views),
        "alerts": dashboard.list_alerts(facts, views),
        "suspects": dashboard.list_suspects(facts, views),
    }
    return write_datasets(spark, datasets, target_dir)


def build_dashboard_page(
    facts: DataFrame,
    machine_id: str | None = None,
    lot_id: str | None = None,
    costs: CostModel = DEFAULT_COSTS,
) -> dict[str, DataFrame]:
    """Return the KPIs, trend, alerts and suspects for ad hoc machine and lot filters.

    Filters are pushed down to the scan. If no facts match, KPIs are zero and sections are empty.
    """
    filtered_facts = dashboard.select_facts(facts, machine_id, lot_id)
    kpis = dashboard.with_kpis(dashboard.aggregate_metrics(filtered_facts), costs)
    return {"key_figures": kpis, **dashboard.build_page_sections(filtered_facts)}


def open_facts(spark: SparkSession, fact_path: str) -> DataFrame:
    """Read the fact table, logging a warning if it is empty.

    Raises:
        UnreadableFactsError: If the table cannot be read.
    """
    try:
        facts = read_facts(spark, fact_path)
        if facts.isEmpty():
            logger.warning("the fact table %s is empty; has a load run yet?", fact_path)
    except (MissingSourceError, PySparkException, Py4JJavaError) as error:
        raise UnreadableFactsError(f"cannot read the fact table {fact_path}") from error
    return facts


def write_datasets(
    spark: SparkSession, datasets: dict[str, DataFrame], target_dir: str
) -> dict[str, DataFrame]:
    """Write datasets concurrently under ``target_dir`` and return the written tables by name."""
    write_tasks = (
        partial(replace_table, df, f"{target_dir}/{name}")
        for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(spark, *write_tasks)))
