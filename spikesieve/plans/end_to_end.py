"""End-to-end pipeline from delivered CSV files to KPIs."""

from pyspark.sql import DataFrame, SparkSession

from spikesieve.operators.dashboard import compute_machine_kpis
from spikesieve.plans.fact_load import load_facts
from spikesieve.plans.landing import load_landing
from spikesieve.rules import DEFAULT_COSTS, DEFAULT_RULES, CostModel, FlagRules
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.files import require_disjoint_paths
from spikesieve.sources.landing_table import read_landed_lines


def process_delivery(
    spark: SparkSession,
    source_path: str,
    landing_path: str,
    fact_table: FactTable,
    quarantine_path: str,
    rules: FlagRules = DEFAULT_RULES,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Ingest CSV files, upsert their facts and return per-machine KPIs for the whole fact table.

    A missing source fails the run before any write. Every stage is idempotent, so an interrupted
    run can safely be retried.
    """
    require_disjoint_paths(
        spark, source_path, landing_path, fact_table.path, quarantine_path
    )
    load_landing(spark, source_path, landing_path, f"{quarantine_path}/lines")
    load_facts(
        read_landed_lines(spark, landing_path), fact_table, quarantine_path, rules
    )
    return compute_machine_kpis(fact_table.read(), costs)
