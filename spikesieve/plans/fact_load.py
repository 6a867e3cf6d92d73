"""Jobs that compute minute facts from a whole landing table."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spikesieve.functions.times import timestamp_ntz_lit
from spikesieve.operators.cleaning import clean_logs, get_rejected_logs
from spikesieve.operators.facts import (
    select_valid_facts,
    build_minute_groups,
    select_rejected_groups,
    recompute_minute_groups,
)
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.scratch import temporary_folder
from spikesieve.session import run_concurrently
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.tables import replace_table


@contextmanager
def screened(
    logs: DataFrame, groups: DataFrame, quarantine: str
) -> Iterator[DataFrame]:
    """Materialise the validated groups once, quarantine rejected records and yield all groups.

    Invalid log rows are written to ``{quarantine}/rows``, and groups that failed validation to
    ``{quarantine}/groups``.
    """
    spark = logs.sparkSession
    with temporary_folder(spark, "groups") as temp_dir:
        materialised_groups, _ = run_concurrently(
            spark,
            lambda: replace_table(groups, temp_dir),
            lambda: replace_table(get_rejected_logs(logs), f"{quarantine}/rows"),
        )
        replace_table(
            select_rejected_groups(materialised_groups), f"{quarantine}/groups"
        )
        yield materialised_groups


def load_facts(
    logs: DataFrame,
    fact_table: FactTable,
    quarantine: str,
    rules: FlagRules = DEFAULT_RULES,
    since: datetime | None = None,
) -> None:
    """Clean, flag and downsample logs, and upsert the facts into a table, creating it if absent.

    The load is idempotent apart from ``updated_at``, even after an interrupted run. Readings
    before ``since``, such as archived context rows, feed the rolling windows but produce no facts.
    """
    minute_groups = build_minute_groups(clean_logs(logs), rules)
    if since is not None:
        minute_groups = minute_groups.filter(
            col("window_timestamp") >= timestamp_ntz_lit(since)
        )
    with screened(logs, minute_groups, quarantine) as groups:
        fact_table.upsert(select_valid_facts(groups), unique=True)


def recompute_facts(
    logs: DataFrame,
    target_path: str,
    quarantine: str,
    new_rules: FlagRules,
    old_rules: FlagRules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return facts computed with the new rules, including the old rules' flag counts.

    The result goes to a separate table so it can be reviewed before the live table is modified.
    """
    with screened(
        logs,
        recompute_minute_groups(clean_logs(logs), new_rules, old_rules),
        quarantine,
    ) as groups:
        return replace_table(select_valid_facts(groups), target_path)
