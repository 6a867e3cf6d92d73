"""Named Parquet tables in a data directory, and helpers for tables with a fixed schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spikesieve.schemas import FACT_SCHEMA, LOG_SCHEMA
from spikesieve.sources.files import require_safe_overwrite

RAW_LOGS = "raw_machine_logs"
LATE_LOGS = "late_machine_logs"
FILE_LINES = "log_file_lines"
ANNOUNCED_FILES = "log_files"
FACTS = "fct_machine_metrics"
VIEWS = "dashboard_views"

# Maximum total file size per micro-batch. A batch always includes at least one file.
BATCH_BYTES = 1 << 30

_SCHEMAS = {
    RAW_LOGS: LOG_SCHEMA,
    LATE_LOGS: LOG_SCHEMA,
    FILE_LINES: "file_id bigint, line_no bigint, line_text string",
    ANNOUNCED_FILES: "file_id bigint, file_name string, announced_rows bigint",
    FACTS: FACT_SCHEMA,
    VIEWS: "view_id bigint, machine_id string, lot_id string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table, which is a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its fixed schema, widening 32-bit counts to ``bigint``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return rows.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_folders(
    spark: SparkSession, schema: StructType, folders: Collection[str], **options: str
) -> DataFrame:
    """Read Parquet folders as one DataFrame, which is empty if no folders are given."""
    return spark.read.schema(schema).options(**options).parquet(*folders)


def stream_table(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(schema).parquet(folder)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    require_safe_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return read_folders(rows.sparkSession, rows.schema, [path])
