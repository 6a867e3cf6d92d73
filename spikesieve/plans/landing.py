"""Jobs that write a landing table, which stores raw logs so that facts can be recomputed."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from spikesieve.operators.lines import (
    audit_delivery,
    select_valid_lines,
    parse_lines,
    select_rejected_lines,
)
from spikesieve.operators.repeats import deduplicate_measurements, find_new_logs
from spikesieve.session import cached, run_concurrently
from spikesieve.sources.csv_files import read_lines
from spikesieve.sources.files import require_disjoint_paths
from spikesieve.sources.landing_table import LandingTable
from spikesieve.sources.tables import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts and duration of a landing load."""

    loaded_rows: int
    rejected_rows: int
    seconds: float

    @property
    def rows_per_second(self) -> float:
        """The throughput of the load."""
        return self.loaded_rows / self.seconds

    def __str__(self) -> str:
        return (
            f"loaded {self.loaded_rows} rows and rejected {self.rejected_rows} lines "
            f"in {self.seconds:.2f} s ({self.rows_per_second:.0f} rows/s)"
        )


def load_landing(
    spark: SparkSession, source_path: str, target_path: str, quarantine_path: str
) -> LoadReport:
    """Load CSV files into a landing table, overwriting its contents.

    Malformed lines go to ``quarantine_path`` with their file, text and rejection reason. The input
    is read and parsed once, then cached for both writes.

    Raises:
        MissingSourceError: If the source is missing. Raised before any write.
        ValueError: If the table has late batches or an archive, which an overwrite would lose.
    """
    start_time = time.perf_counter()
    require_disjoint_paths(spark, source_path, target_path, quarantine_path)
    if LandingTable(spark, target_path).exists():
        raise ValueError(
            f"{target_path} holds late batches or an archive and will not be replaced"
        )
    parsed_df = parse_lines(read_lines(spark, source_path))
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    with cached(parsed_df.withColumn("line_text", rejected_text)) as parsed_df:
        loaded_count, rejected_count = run_concurrently(
            spark,
            lambda: _overwrite_and_count(select_valid_lines(parsed_df), target_path),
            lambda: _overwrite_and_count(
                select_rejected_lines(parsed_df), quarantine_path
            ),
        )
    report = LoadReport(loaded_count, rejected_count, time.perf_counter() - start_time)
    logger.info("%s: %s", target_path, report)
    return report


def _overwrite_and_count(df: DataFrame, path: str) -> int:
    observation = Observation()
    replace_table(df.observe(observation, count("*").alias("rows")), path)
    return observation.get["rows"]


def write_delivery_audit(
    lines: DataFrame, manifest: DataFrame, target_path: str
) -> DataFrame:
    """Write and return a delivery audit. Missing files log a warning but do not fail the job."""
    observation = Observation()
    missing_count = count_if(col("status") == "missing").alias("missing")
    audit_df = replace_table(
        audit_delivery(lines, manifest).observe(observation, missing_count), target_path
    )
    if observation.get["missing"]:
        logger.warning(
            "%d announced files never arrived; see %s",
            observation.get["missing"],
            target_path,
        )
    return audit_df


def merge_resent_logs(
    existing_logs: DataFrame, batch: DataFrame, target_path: str
) -> DataFrame:
    """Write and return the union of the existing logs and a batch, deduplicated by measurement.

    The existing logs are left unchanged as a record of what was received, so the job is idempotent.
    """
    combined_logs = existing_logs.unionByName(find_new_logs(batch, existing_logs))
    return replace_table(deduplicate_measurements(combined_logs), target_path)
