"""CSV readers and writers for tester deliveries and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spikesieve.functions.columns import integer_divide
from spikesieve.functions.csv_fields import QUOTE_OPTIONS
from spikesieve.sources.files import (
    MissingSourceError,
    require_safe_overwrite,
    require_source,
)
from spikesieve.sources.tables import BATCH_BYTES

# Use LF as the only line separator, so that a stray carriage return cannot split a line.
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    **QUOTE_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Limit file size: each file is written by one task, and multiline CSV is not splittable on read.
_ROWS_PER_FILE = 200_000


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read a file, folder or glob of CSV files as ``file_id``, ``file_path`` and ``line_text``.

    Raises:
        MissingSourceError: If the source does not exist or is empty.
    """
    require_source(spark, source)
    text_df = spark.read.options(**_LINE_OPTIONS).text(source)
    if text_df.isEmpty():
        raise MissingSourceError(f"the source {source} holds no lines")
    return _with_source_file(text_df)


def stream_lines(
    spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving in a folder, with the same schema as ``read_lines``."""
    reader = spark.readStream.options(**_LINE_OPTIONS, maxBytesPerTrigger=batch_bytes)
    return _with_source_file(reader.text(source))


def _with_source_file(text_df: DataFrame) -> DataFrame:
    """Add the source file's ID and path to each line, and strip a trailing carriage return.

    The ID comes from a ``file_id=N`` partition folder, falling back to a hash of the path.
    """
    path = col("_metadata.file_path")
    partition_value = substring_index(substring_index(path, "/file_id=", -1), "/", 1)
    file_id = when(path.contains("/file_id="), partition_value.try_cast("long"))
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return text_df.select(
        coalesce(file_id, xxhash64(path)).alias("file_id"),
        path.alias("file_path"),
        stripped_line.alias("line_text"),
    )


def unpack_delivery(lines: DataFrame, target: str) -> None:
    """Write archived lines back out as CSV files, partitioned by ``file_id``.

    Lines archived more than once are deduplicated. Very large files are split into parts.
    """
    (
        lines.withColumn("part", integer_divide(col("line_no"), _ROWS_PER_FILE))
        .repartition("file_id", "part")
        .distinct()
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line_text")
        .write.partitionBy("file_id")
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
        .text(target)
    )


def write_export(rows: DataFrame, target: str, *folder_columns: str) -> None:
    """Write CSV files with a header in place of an earlier export. Null is an empty field."""
    require_safe_overwrite(rows.sparkSession, target)
    writer = rows.write.mode("overwrite").partitionBy(*folder_columns)
    writer.options(
        **_EXPORT_OPTIONS,
        emptyValue="",
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(target)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_export``, failing on any record that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)
