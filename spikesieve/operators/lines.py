"""Parse raw CSV lines into log rows and run delivery-level checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    sha2,
    substring,
    when,
    zeroifnull,
)

from spikesieve.functions.columns import with_pushdown_barrier, integer_divide
from spikesieve.functions.csv_fields import line_reject_reason, split_line, cast_field
from spikesieve.operators.chunks import with_running_sums
from spikesieve.schemas import LANDED_LINE_SCHEMA, LOG_FIELD_SCHEMA, LOG_FIELDS
from spikesieve.scratch import materialize_if_large

HEADER_PREFIX = "timestamp,"

# The audit reports load size in chunks of this many rows.
CHUNK_ROWS = 20_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into log fields, adding a rejection ``reason`` for invalid lines.

    Empty lines and header lines are skipped at any position. Values are cast but not cleaned.
    """
    line = col("line_text")
    fields = {
        f.name: cast_field(col("texts")[f.name], f.dataType) for f in LOG_FIELD_SCHEMA
    }
    return (
        lines.filter(_is_data_line(line))
        .withColumn("reason", line_reject_reason(line, LOG_FIELD_SCHEMA))
        .withColumn("texts", split_line(line, LOG_FIELD_SCHEMA))
        .withColumns(fields)
        .drop("texts")
    )


def _is_data_line(line: Column) -> Column:
    return (line != "") & ~line.startswith(HEADER_PREFIX)


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines in the landing table schema."""
    return parsed.filter(col("reason").isNull()).select(*LANDED_LINE_SCHEMA.names)


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source, raw text and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop(*LOG_FIELDS)


def audit_delivery(
    lines: DataFrame, manifest: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Reconcile each file's loaded and rejected row counts with the sender's manifest."""
    line = col("line_text")
    is_valid = when(
        _is_data_line(line), line_reject_reason(line, LOG_FIELD_SCHEMA).isNull()
    )
    counts = (
        lines.select("file_id", "line_no", is_valid.alias("lands"))
        .distinct()
        .groupBy("file_id")
        .agg(
            count_if(col("lands")).alias("loaded_rows"),
            count_if(~col("lands")).alias("rejected_rows"),
        )
    )
    received = col("loaded_rows") + col("rejected_rows")
    expected = col("announced_rows")
    status = (
        when(received.isNull(), "missing")
        .when(expected.isNull(), "uncounted")
        .when(received < expected, "short")
        .when(received > expected, "long")
        .otherwise("complete")
    )
    loaded = zeroifnull("loaded_rows")
    return manifest.join(counts, "file_id", "full").select(
        "file_id",
        "file_name",
        "announced_rows",
        loaded.alias("loaded_rows"),
        zeroifnull("rejected_rows").alias("rejected_rows"),
        integer_divide(loaded + chunk_rows - 1, chunk_rows).alias("chunks"),
        status.alias("status"),
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Detect duplicates by mapping each file to the first with the same lines in the same order.

    A file's fingerprint is the XOR of the SHA-256 digests of its numbered lines. XOR supports
    partial aggregation, so no file has to be processed by a single task.
    """
    deduplicated = materialize_if_large(lines.distinct(), "lines")
    numbered = with_running_sums(
        deduplicated, ["file_id"], ["line_no"], position=lit(1)
    )
    digest = sha2(concat_ws(":", "position", "line_text"), 256)
    words = [
        conv(substring("digest", pos, 15), 16, 10).cast("long")
        for pos in (1, 16, 31, 46)
    ]
    files = (
        numbered.select("file_id", with_pushdown_barrier(digest).alias("digest"))
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            array(*map(bit_xor, words)).alias("fingerprint"),
        )
    )
    files = materialize_if_large(files, "fingerprints")
    content_keys = ["line_count", "fingerprint"]
    originals = files.groupBy(*content_keys).agg(
        F.min("file_id").alias("original_file_id")
    )
    return files.join(originals, content_keys).select(
        "file_id",
        "line_count",
        "original_file_id",
        (col("file_id") != col("original_file_id")).alias("is_resend"),
    )
