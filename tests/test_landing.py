"""Tests for CSV ingestion and export. The malformed lines are synthetic."""

import csv
import gzip
import io
import random
from math import inf, nan

import pytest

from spikesieve.operators.lines import audit_delivery, parse_lines
from spikesieve.plans.exports import export_logs
from spikesieve.plans.landing import load_landing
from spikesieve.schemas import LOG_FIELDS
from spikesieve.sources.files import MissingSourceError
from spikesieve.sources.landing_table import read_landed_lines
from spikesieve.sources.tables import replace_table
from tests.builders import HEADER, make_csv_line, make_log, make_logs_df, make_series
from tests.comparison import assert_same_rows


def make_lines_df(spark, lines):
    rows = [(1, line_no, text) for line_no, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line_text string")


def parse(spark, lines):
    return parse_lines(make_lines_df(spark, lines)).orderBy("line_no").collect()


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "in").mkdir()
    return [str(tmp_path / name) for name in ("in", "landing", "quarantine")]


def test_numeric_field_parsing(spark):
    valid = {
        "5": 5,
        "-.5": -0.5,
        "+5.": 5,
        '"1E2"': 100,
        "NaN": None,
        '"N/A"': None,
        '""': None,
    }
    invalid = [
        "OVLD",
        '"4,98"',
        "5.0?",
        "1d",
        " 5",
        "0x1p3",
        "Infinity",
        ".",
        "----",
        "NAN",
    ]
    rows = parse(spark, [make_csv_line(voltage=text) for text in [*valid, *invalid]])

    assert [row.voltage for row in rows[: len(valid)]] == list(valid.values())
    assert [row.reason for row in rows] == [None] * len(valid) + ["bad_number"] * len(
        invalid
    )


def test_durations_must_fit_64_bits(spark):
    durations = [str(2**63 - 1), str(-(2**63)), "0" * 30 + "7", str(2**63), "150.0"]
    rows = parse(spark, [make_csv_line(test_duration_ms=text) for text in durations])
    actual = [row.reason or row.test_duration_ms for row in rows]
    assert actual == [2**63 - 1, -(2**63), 7, "bad_number", "bad_number"]


def test_bad_fields_takes_precedence_over_bad_number(spark):
    bad_line = make_csv_line(voltage="OVLD")
    lines = [
        bad_line + ",",
        bad_line[:40],
        make_csv_line(anomaly_type='"open'),
        make_csv_line(lot_id='"a""'),
        " ",
    ]
    assert [row.reason for row in parse(spark, [HEADER, "", *lines, HEADER])] == [
        "bad_fields"
    ] * 5


def test_special_characters_round_trip_with_csv_quoting(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices(' ,"\\#\t\0;é😀a', k=rng.randint(1, 6)))
            for _ in LOG_FIELDS
        ]
        for _ in range(500)
    ]
    for record in records:
        record[6:10] = [5.0, 1.25, -99.0, 150]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)

    rows = parse(spark, buffer.getvalue().split("\n"))
    assert {row.reason for row in rows} == {None}
    assert [[row[name] for name in LOG_FIELDS] for row in rows] == records


def test_load_overwrites_table_and_reports_metrics(spark, tmp_path, paths):
    windows_text = (
        "\ufeff"
        + "\r\n".join([HEADER, make_csv_line(), make_csv_line(), "cut,off"])
        + "\r\n"
    )
    (tmp_path / "in" / "a.csv").write_bytes(windows_text.encode())
    (tmp_path / "in" / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_line()}".encode())
    )

    load_landing(spark, *paths)
    report = load_landing(spark, *paths)

    assert (report.loaded_rows, report.rejected_rows) == (3, 1)
    assert report.rows_per_second == 3 / report.seconds
    landed_rows = read_landed_lines(spark, paths[1]).collect()
    assert [row.anomaly_type for row in landed_rows] == ["normal"] * 3
    assert len({row.file_id for row in landed_rows}) == 2
    assert len({row.line_id for row in landed_rows}) == 3
    (rejected_row,) = spark.read.parquet(paths[2]).collect()
    assert (rejected_row.line_text, rejected_row.reason) == ("cut,off", "bad_fields")
    assert rejected_row.file_path.endswith("a.csv")


@pytest.mark.parametrize("source", ["in", "nowhere", "in/*.csv"])
def test_missing_source_leaves_landing_table_unchanged(spark, tmp_path, paths, source):
    existing_dir = tmp_path / "landing" / "earlier"
    existing_dir.mkdir(parents=True)
    with pytest.raises(MissingSourceError):
        load_landing(spark, str(tmp_path / source), *paths[1:])
    assert existing_dir.exists()
    assert not (tmp_path / "quarantine").exists()


def test_rejects_target_containing_source(spark, tmp_path, paths):
    (tmp_path / "in" / "a.csv").write_text(make_csv_line())
    with pytest.raises(ValueError, match="must not lie within"):
        load_landing(spark, f"{paths[0]}/a.csv", paths[0], paths[2])
    assert (tmp_path / "in" / "a.csv").exists()


@pytest.mark.parametrize("target", ["in", "in/notes.txt"])
def test_does_not_overwrite_unmanaged_files(spark, tmp_path, paths, target):
    (tmp_path / "in" / "notes.txt").write_text("keep me")
    for write in (export_logs, replace_table):
        with pytest.raises(ValueError, match="will not be replaced"):
            write(make_logs_df(spark, [make_log()]), str(tmp_path / target))
    assert (tmp_path / "in" / "notes.txt").read_text() == "keep me"


def test_export_preserves_float_precision(spark, tmp_path):
    voltages = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, -0.0, inf, -inf, nan, None]
    exported_df = export_logs(
        make_logs_df(spark, make_series(voltages)), str(tmp_path / "out")
    )
    actual = [row.voltage for row in exported_df.orderBy("timestamp_text").collect()]
    assert list(map(repr, actual)) == list(map(repr, voltages))


def test_export_preserves_special_characters(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        make_log(
            **{
                name: "".join(rng.choices(' ,"\\#\r\n\0é', k=4))
                for name in LOG_FIELDS[::12]
            }
        )
        for _ in range(500)
    ]
    logs_df = make_logs_df(spark, rows)
    assert_same_rows(
        export_logs(logs_df, str(tmp_path / "out")), logs_df.select(*LOG_FIELDS)
    )


def test_export_and_load_round_trip(spark, tmp_path, paths):
    export_logs(make_logs_df(spark, [make_log(machine_id="earlier export")]), paths[0])
    rows = [
        make_log(error_code='E1; "a", b', lot_id=" L ", voltage=1e-5),
        make_log(test_station=None),
    ]
    logs_df = make_logs_df(spark, rows)

    export_logs(logs_df, paths[0])
    load_landing(spark, *paths)

    headers = {
        path.read_text().splitlines()[0] for path in (tmp_path / "in").glob("*.csv")
    }
    assert headers == {HEADER}
    landed_df = read_landed_lines(spark, paths[1])
    assert_same_rows(landed_df.select(*LOG_FIELDS), logs_df.select(*LOG_FIELDS))


def test_audit_rounds_chunk_count_up(spark):
    schema = "file_id long, file_name string, announced_rows long"
    manifest_df = spark.createDataFrame([(1, "a.csv", 6), (2, "b.csv", 1)], schema)
    lines_df = make_lines_df(spark, [HEADER, "cut", *[make_csv_line()] * 5])
    assert_same_rows(
        audit_delivery(lines_df, manifest_df, chunk_rows=2),
        [(1, "a.csv", 6, 5, 1, 3, "complete"), (2, "b.csv", 1, 0, 0, 0, "missing")],
    )
