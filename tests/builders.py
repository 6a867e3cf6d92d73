"""Builders for small log and fact test datasets. All ids and values are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import md5
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikesieve.operators.cleaning import clean_logs
from spikesieve.schemas import FACT_MEASURES, FACT_SCHEMA, LOG_SCHEMA

START = datetime(2026, 3, 28, 10, 0)
HEADER = (
    "timestamp,machine_id,test_station,channel_id,lot_id,wafer_id_unit_id,voltage,current,"
    "temperature,test_duration_ms,pass_fail,error_code,anomaly_type"
)

_log_ids = count(1)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_log(seconds: float = 0, **overrides) -> dict:
    """Build a normal log row measured ``seconds`` after ``START``, with the next sequential id."""
    row = {
        "log_id": next(_log_ids),
        "timestamp_text": str(at(seconds)),
        "machine_id": "M1",
        "test_station": "S1",
        "channel_id": "C1",
        "lot_id": "L1",
        "wafer_id_unit_id": "U1",
        "voltage": 5.0,
        "current_amps": 1.2,
        "temperature": 45.0,
        "test_duration_ms": 150,
        "pass_fail": "PASS",
        "error_code": "E000",
        "anomaly_type": "normal",
        "received_at": at(seconds),
    }
    return row | overrides


def make_series(
    voltages: Iterable, start: float = 0, step: float = 1, **overrides
) -> list[dict]:
    """Build evenly spaced log rows with the given voltages."""
    return [
        make_log(start + n * step, voltage=v, **overrides)
        for n, v in enumerate(voltages)
    ]


def make_suspect_log(seconds: float = 0, **overrides) -> dict:
    """Build a log row with high voltage, temperature and duration, but within the voltage limit."""
    return (
        make_log(seconds, voltage=6.8, temperature=60.0, test_duration_ms=400)
        | overrides
    )


def make_fact(minutes: int = 0, **overrides) -> dict:
    """Build a normal fact row ``minutes`` after ``START``, with a production-style primary key."""
    row = {
        "window_timestamp": at(minutes * 60),
        "machine_id": "M1",
        "test_station": "S1",
        "channel_id": "C1",
        "lot_id": "L1",
        "avg_voltage": 5.0,
        "max_voltage": 5.0,
        "avg_current": 1.2,
        "avg_temperature": 45.0,
        "total_raw_points": 10,
        "is_noise_intercepted": 0,
        "is_true_anomaly_triggered": 0,
        "is_fn_suspect_flagged": 0,
        "data_version": "v0",
        "updated_at": at(minutes * 60 + 60),
    } | overrides
    key_cols = (
        "machine_id",
        "channel_id",
        "test_station",
        "lot_id",
        "window_timestamp",
    )
    key_text = "".join(
        "NA" if row[name] is None else str(row[name]) for name in key_cols
    )
    decimals = {
        name: Decimal(str(row[name])) for name in FACT_MEASURES if row[name] is not None
    }
    return {"metric_pk": md5(key_text.encode()).hexdigest()} | row | decimals


def make_csv_line(seconds: float = 0, **overrides) -> str:
    """Build a log row as a CSV line. Values are joined as is, without quoting."""
    row = make_log(seconds, **overrides)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in LOG_SCHEMA.names[1:-1]
    )


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table matching a Spark schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_logs_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of log rows with the landing table schema."""
    return spark.createDataFrame(make_arrow_table(rows, LOG_SCHEMA), LOG_SCHEMA)


def make_readings_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of cleaned readings from log rows."""
    return clean_logs(make_logs_df(spark, rows))


def make_facts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of fact rows with the fact table schema."""
    return spark.createDataFrame(make_arrow_table(rows, FACT_SCHEMA), FACT_SCHEMA)
