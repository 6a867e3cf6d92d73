"""A small synthetic test-floor dataset of edge cases and malformed records.

The dates span the start of daylight-saving time in Europe, and a third of the rows share one timestamp.
"""

import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType

from spikesieve.schemas import FACT_SCHEMA, LOG_SCHEMA, build_schema
from spikesieve.sources import tables
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_csv_line,
    make_fact,
    make_log,
    make_series,
    make_suspect_log,
)

HOUR = 3600
_SCHEMAS = {
    tables.RAW_LOGS: LOG_SCHEMA,
    tables.LATE_LOGS: LOG_SCHEMA,
    tables.FILE_LINES: build_schema(
        file_id=LongType(), line_no=LongType(), line_text=StringType()
    ),
    tables.ANNOUNCED_FILES: build_schema(
        file_id=LongType(), file_name=StringType(), announced_rows=LongType()
    ),
    tables.FACTS: FACT_SCHEMA,
    tables.VIEWS: build_schema(
        view_id=LongType(), machine_id=StringType(), lot_id=StringType()
    ),
}
_ERROR_CODES = [
    "",
    "NA",
    " E1 ",
    'E2; "a", b\\',
    '"',
    "E3;\nb\r\nc\rd",
    "#",
    ";",
    "E4;" + "x," * 9000,
]
_CHANNELS = [("M1", "C1"), ("M1", "C2"), ("m1 ", "C1"), ("TST-00007", "通道")]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the edge-case tables and return the output directory."""
    rng = random.Random(7)
    raw_logs = generate_edge_case_logs(rng)
    rows_by_table = {
        tables.RAW_LOGS: raw_logs,
        tables.LATE_LOGS: _generate_late_logs(rng, raw_logs),
        tables.FILE_LINES: _generate_file_lines(rng),
        tables.ANNOUNCED_FILES: [
            {
                "file_id": file_id,
                "file_name": f"{file_id}.csv",
                "announced_rows": row_count,
            }
            for file_id, row_count in {1: 60, 2: 3, 3: None, 4: 0, 5: 99, 9: 5}.items()
        ],
        tables.FACTS: generate_edge_case_facts(rng),
        tables.VIEWS: [
            {"view_id": view_id, "machine_id": machine, "lot_id": lot}
            for view_id, (machine, lot) in enumerate(
                [
                    (None, None),
                    ("M1", None),
                    ("M1", None),
                    (None, "L1"),
                    ("m1 ", "L2"),
                    ("", ""),
                ]
            )
        ],
    }
    return _write(output_dir, rows_by_table)


def write_empty_tables(output_dir: Path) -> str:
    """Write every table with zero rows and return the output directory."""
    return _write(output_dir, {name: [] for name in _SCHEMAS})


def _write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, _SCHEMAS[name]),
            tables.table_path(str(output_dir), name),
        )
    return str(output_dir)


def generate_edge_case_logs(rng: random.Random) -> list[dict]:
    """Generate runs with spikes, bursts, level shifts and disconnects, plus duplicate and invalid rows."""
    rows = []
    for machine, channel in _CHANNELS:
        for start in (0, 14 * HOUR - 40, 16.5 * HOUR, 40 * HOUR, 64 * HOUR):
            rows += _generate_run(rng, start, machine_id=machine, channel_id=channel)
    rows += [row | {"log_id": make_log()["log_id"]} for row in rng.sample(rows, 25)]

    stuck_clock_voltages = (
        [5.0] * 12 + [9.0] + [5.0] * 12 + [9.0, 8.5] + [5.4] * 80 + [-99.0] * 30
    )
    rows += make_series(
        stuck_clock_voltages * 5 + [8.5] * 60, step=0, machine_id="STUCK"
    )
    for text in (
        None,
        "",
        "soon",
        "2026-02-30 10:00:00",
        "2026-03-28 24:00:00",
        "2026-03-28",
    ):
        rows.append(make_log(timestamp_text=text))
    rows += [
        make_log(machine_id=None),
        make_log(channel_id=None),
        make_log(machine_id="", channel_id=""),
    ]
    rows += [
        make_log(machine_id="A", channel_id="BC"),
        make_log(machine_id="AB", channel_id="C"),
    ]
    rows += [
        make_log(machine_id="K", test_station=None),
        make_log(machine_id="K", test_station="NA"),
    ]
    rows[-1]["received_at"] += timedelta(hours=60)
    rows[-3]["received_at"] += timedelta(hours=30)
    rows += [
        make_log(machine_id="LONG", lot_id="😀" * 50),
        make_log(machine_id="LONG", lot_id="L" * 51),
    ]
    rows += [
        make_log(machine_id="HOT", temperature=999.995),
        make_log(60, machine_id="HOT", voltage=1e5),
    ]
    rows += make_series(
        [nan, inf, -inf, None, -0.0, 0.0], machine_id="VOID", current_amps=0.0
    )
    rows += make_series(
        [5.0004, 5.0006, 5.0005], machine_id="FINE", current_amps=-1.0005
    )
    rows += [
        make_log(machine_id="TEXT", pass_fail="FAIL", error_code=code)
        for code in _ERROR_CODES
    ]
    rng.shuffle(rows)
    return rows


def _generate_run(rng: random.Random, start: float, **ids: str) -> list[dict]:
    noise = {
        "voltage": 9.0,
        "pass_fail": "FAIL",
        "error_code": "E1;x",
        "anomaly_type": "noise",
    }
    failure = noise | {
        "current_amps": 2.5,
        "temperature": 80.0,
        "test_duration_ms": 500,
    }
    failure |= {"voltage": round(rng.uniform(8.1, 9), 3), "anomaly_type": "true_fail"}
    warning = {
        name: make_suspect_log()[name]
        for name in ("voltage", "temperature", "test_duration_ms")
    }
    disconnect = {
        "voltage": -99.0,
        "pass_fail": "ERROR",
        "error_code": None,
        "anomaly_type": "missing",
    }
    optional_events = [
        [warning] * 4 + [failure] * 2,
        [disconnect] * 3 + [noise],
        [
            {"temperature": -99.0},
            {"voltage": None},
            {"anomaly_type": None, "pass_fail": None},
        ],
        [{"voltage": 3.9}] * 15,
    ]
    row_overrides = []
    for event in [
        [noise],
        *rng.sample(optional_events, 2),
        [failure] * rng.randint(2, 9),
    ]:
        row_overrides += [{}] * 12 + event

    rows = []
    for index, overrides in enumerate(row_overrides + [{}] * rng.randint(0, 6)):
        row = make_log(
            start + index * 1.5 + rng.choice([0, 0.05, 0.051]),
            voltage=round(rng.gauss(5, 0.02), 3),
            current_amps=round(rng.gauss(1.2, 0.02), 3),
            temperature=round(rng.gauss(45, 1), 2),
            test_station=rng.choice(["S1", "S1", "S1", None]),
            lot_id=rng.choice(["L1", "L1", "L2", None]),
            wafer_id_unit_id=rng.choice([f"U{index // 3}", f"U{index // 3}", "", None]),
            **ids,
        )
        row["received_at"] += timedelta(
            seconds=rng.choice([0] * 40 + [-2, 600, 601, 30 * HOUR])
        )
        rows.append(row | overrides)
    return rows


def _generate_late_logs(rng: random.Random, raw_logs: list[dict]) -> list[dict]:
    late_logs = [
        make_log(18.2, voltage=9.0),
        make_log(14 * HOUR - 1),
        make_log(-HOUR, voltage=None),
    ]
    late_logs.append(make_log(machine_id=None))
    late_logs += make_series([5.0] * 11 + [9.0, 5.0], machine_id="OFFLINE")
    late_logs += [
        make_log(machine_id="FIN", channel_id="EC1"),
        raw_logs[0] | {"log_id": make_log()["log_id"]},
    ]
    return (
        late_logs
        + late_logs[:3]
        + rng.sample(raw_logs, 5)
        + [raw_logs[1] | {"voltage": 9.9}]
    )


def _generate_file_lines(rng: random.Random) -> list[dict]:
    voltages = ([5.0] * 12 + [9.0] + [5.01] * 15 + [9.0, 8.5]) * 2
    valid_lines = [
        make_csv_line(
            index // 2 + (v == 5.01), voltage=v, lot_id=rng.choice(["L1", '"L2"', "NA"])
        )
        for index, v in enumerate(voltages)
    ]
    voltage_texts = [
        "OVLD",
        '"4,98"',
        "1d",
        " 5",
        "Infinity",
        ".5",
        "+5.",
        "5e-1",
        '"nan"',
        "-99.0",
    ]
    duration_texts = ["1.0", "9223372036854775807", "9223372036854775808", "N/A", "-3"]
    error_codes = ['"a ""b"", c"', '"open', '""', " x ", '"' + 'r=1,""' * 5000 + '"']
    dirty_lines = [
        make_csv_line(machine_id="CSV", voltage=text) for text in voltage_texts
    ]
    dirty_lines += [
        make_csv_line(machine_id="CSV", test_duration_ms=text)
        for text in duration_texts
    ]
    dirty_lines += [
        make_csv_line(machine_id="CSV", error_code=text) for text in error_codes
    ]
    dirty_lines += [
        "",
        " ",
        HEADER,
        "," * 12,
        valid_lines[0][:30],
        valid_lines[0] + valid_lines[1],
        valid_lines[0] + ",",
    ]
    lines_by_file = {
        1: valid_lines,
        2: dirty_lines,
        3: dirty_lines,
        4: [],
        5: dirty_lines[::-1],
        6: [],
    }
    rows = [
        {"file_id": file_id, "line_no": index * file_id + 1, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for index, text in enumerate([HEADER, *lines])
    ]
    return rows + rng.sample(rows, 20)


def generate_edge_case_facts(rng: random.Random) -> list[dict]:
    """Generate facts with level shifts, clustered alerts and nulls in the nullable columns."""
    rows = [
        make_fact(machine_id="LONE"),
        make_fact(machine_id="IDLE", total_raw_points=0, avg_voltage=None),
    ]
    rows += [
        make_fact(minute, machine_id="FLAT", avg_voltage=4.999) for minute in range(12)
    ]
    for machine, channel in _CHANNELS:
        for start in (-12 * 24 * 60 - 615, -5 * 24 * 60 - 615, 0, 15 * 60 + 45):
            mean_voltage = rng.choice([4.6, 5.0, 5.0, 5.5])
            for minute in rng.sample(range(start, start + 40), 25):
                voltage = round(rng.gauss(mean_voltage, 0.03), 3)
                row = make_fact(
                    minute,
                    machine_id=machine,
                    channel_id=channel,
                    test_station=rng.choice(["S1", "S1", 'S "2",\n', None]),
                    lot_id=rng.choice(["L1", "L2", "l1", None]),
                    avg_voltage=rng.choice([voltage] * 20 + [None]),
                    max_voltage=rng.choice([voltage, voltage, 9.1]),
                    avg_temperature=rng.choice([45.0, 45.5, 60.25, None]),
                    is_noise_intercepted=rng.choice([0, 0, 1, 7]),
                    is_true_anomaly_triggered=rng.choice([0] * 6 + [1, 2]),
                    is_fn_suspect_flagged=rng.choice([0] * 4 + [3]),
                )
                rows.append(row)
    rng.shuffle(rows)
    return rows
