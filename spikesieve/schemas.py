"""Table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from keyword arguments, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of a schema with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


# The fields that a tester logs with every measurement, in CSV column order.
LOG_FIELD_SCHEMA = build_schema(
    timestamp_text=StringType(),
    machine_id=StringType(),
    test_station=StringType(),
    channel_id=StringType(),
    lot_id=StringType(),
    wafer_id_unit_id=StringType(),
    voltage=DoubleType(),
    current_amps=DoubleType(),
    temperature=DoubleType(),
    test_duration_ms=LongType(),
    pass_fail=StringType(),
    error_code=StringType(),
    anomaly_type=StringType(),
)
LOG_FIELDS = tuple(LOG_FIELD_SCHEMA.names)

# Logs as stored by the data server, with a record ID and an arrival timestamp.
LOG_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        *LOG_FIELD_SCHEMA,
        StructField("received_at", TimestampNTZType()),
    ]
)

# Logs as ingested from CSV files.
LANDED_LINE_SCHEMA = StructType([StructField("file_id", LongType()), *LOG_FIELD_SCHEMA])

FACT_SCHEMA = build_schema(
    metric_pk=StringType(),
    window_timestamp=TimestampNTZType(),
    machine_id=StringType(),
    test_station=StringType(),
    channel_id=StringType(),
    lot_id=StringType(),
    avg_voltage=DecimalType(8, 3),
    max_voltage=DecimalType(8, 3),
    avg_current=DecimalType(8, 3),
    avg_temperature=DecimalType(5, 2),
    total_raw_points=LongType(),
    is_noise_intercepted=LongType(),
    is_true_anomaly_triggered=LongType(),
    is_fn_suspect_flagged=LongType(),
    data_version=StringType(),
    updated_at=TimestampNTZType(),
)

# Maximum length, in characters, of each ID column in the fact table.
FACT_TEXT_LIMITS = {
    "machine_id": 50,
    "test_station": 50,
    "channel_id": 20,
    "lot_id": 50,
}

SERIES_KEYS = ("machine_id", "channel_id")
SERIES_MINUTE_KEYS = (*SERIES_KEYS, "window_timestamp")
MEASURES = ("voltage", "current_amps", "temperature")
READING_KEYS = ("log_id", *SERIES_KEYS, "measured_at")
FLAG_INPUTS = (*READING_KEYS, "voltage", "temperature", "test_duration_ms")
FLAGS = ("is_noise", "is_true_anomaly", "is_suspect")

FACT_GRAIN = ("window_timestamp", "machine_id", "test_station", "channel_id", "lot_id")
FACT_MEASURES = ("avg_voltage", "max_voltage", "avg_current", "avg_temperature")
FACT_FLAG_COUNTS = (
    "is_noise_intercepted",
    "is_true_anomaly_triggered",
    "is_fn_suspect_flagged",
)
FACT_COUNTS = ("total_raw_points", *FACT_FLAG_COUNTS)
FACT_ORDER = ("window_timestamp", "metric_pk")
