"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from spikesieve.operators.cleaning import clean_logs
from spikesieve.operators.repeats import find_new_logs
from spikesieve.operators.scoring import flag_readings
from spikesieve.scratch import create_scratch_folder
from spikesieve.sources.csv_files import unpack_delivery
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.landing_table import LandingTable
from spikesieve.sources.tables import (
    FACTS,
    FILE_LINES,
    LATE_LOGS,
    RAW_LOGS,
    VIEWS,
    read_table,
)


def logs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw logs from the landing table."""
    return read_table(spark, data_dir, RAW_LOGS)


def enlarged_logs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw logs and the new rows from the late batch."""
    logs = logs_of(spark, data_dir)
    return logs.unionByName(find_new_logs(read_table(spark, data_dir, LATE_LOGS), logs))


def get_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings from the landing table."""
    return clean_logs(logs_of(spark, data_dir))


def get_flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings, flagged using the default rules."""
    return flag_readings(get_clean_readings(spark, data_dir))


def get_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored fact table."""
    return read_table(spark, data_dir, FACTS)


def copy_fact_table(spark: SparkSession, data_dir: str) -> FactTable:
    """Create a writable scratch copy of the stored fact table."""
    fact_table = FactTable(spark, create_scratch_folder(spark, "facts"))
    fact_table.adopt(get_stored_facts(spark, data_dir))
    return fact_table


def copy_landing_table(spark: SparkSession, data_dir: str) -> LandingTable:
    """Create a writable scratch copy of the landing table."""
    landing = LandingTable(spark, create_scratch_folder(spark, "landing"))
    landing.add_stream_batch(logs_of(spark, data_dir), 0)
    return landing


def get_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's saved views (filter selections)."""
    return read_table(spark, data_dir, VIEWS)


def prepare_delivery(spark: SparkSession, data_dir: str) -> str:
    """Unpack the next delivery's archived lines into CSV files and return their directory."""
    delivery_dir = f"{create_scratch_folder(spark, 'delivery')}/files"
    unpack_delivery(read_table(spark, data_dir, FILE_LINES), delivery_dir)
    return delivery_dir
