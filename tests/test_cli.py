"""End-to-end CLI tests, from CSV ingestion to exports."""

import pyarrow.parquet as pq
import pytest

from spikesieve.cli import main
from spikesieve.operators.dashboard import compute_view_kpis
from spikesieve.schemas import FACT_SCHEMA, LOG_SCHEMA
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.landing_table import read_landing
from spikesieve.sources.tables import FACTS, RAW_LOGS, VIEWS, table_path
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_csv_line,
    make_fact,
    make_facts_df,
    make_log,
    make_series,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


@pytest.fixture
def delivery(tmp_path):
    lines = [make_csv_line(n, voltage=v) for n, v in enumerate([5.0] * 10 + [9.0, 5.0])]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "logs.csv").write_text("\n".join([HEADER, *lines]))


def test_full_pipeline_succeeds_after_partial_run(command, delivery, capsys):
    path_args = "--source @in --landing @landing --quarantine"
    assert command(f"land {path_args} @bad/lines") == 0
    assert command(f"run {path_args} @bad --facts @facts --stop-cost 100") == 0
    assert "|M1|12|1|1|0|0|100.0|2|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_rule_options(spark, command, delivery, tmp_path):
    command("land --source @in/logs.csv --landing @landing --quarantine @lines")
    command(
        "load-facts --landing @landing --facts @facts --quarantine @bad --sigma 4 --version v2"
    )
    stored = FactTable(spark, f"{tmp_path}/facts").read().first()
    assert (stored.is_noise_intercepted, stored.data_version) == (0, "v2")

    command(
        "recompute --landing @landing --target @trial --quarantine @bad --preceding-rows 5"
    )
    recomputed = spark.read.parquet(f"{tmp_path}/trial").first()
    assert (recomputed.is_noise_intercepted, recomputed.old_noise) == (0, 1)


def test_missing_source_fails_before_writing(command, tmp_path, caplog):
    assert (
        command("run --source @in --landing @landing --facts @facts --quarantine @bad")
        == 1
    )
    assert "does not exist" in caplog.text
    assert not list(tmp_path.iterdir())


def test_commands_on_adopted_fact_table(command, odd_dir, capsys):
    assert command(f"adopt --source {table_path(odd_dir, FACTS)} --facts @facts") == 0
    command("figures --facts @facts --machine FLAT")
    assert "|12|0|0|0|0.0|0|0|0|" in capsys.readouterr().out.replace(" ", "")
    command(
        "lookup --facts @facts --machine FLAT --start 2026-03-28 --end 2026-03-28T10:03"
    )
    assert capsys.readouterr().out.count("FLAT") == 3
    command(
        f"refresh --facts @facts --views {table_path(odd_dir, VIEWS)} --target @dashboard"
    )
    assert "noise_rate_pct" in capsys.readouterr().out
    command("snapshot --facts @facts --target @snapshot")
    assert "2026-03-28" in capsys.readouterr().out


def test_streams_process_available_data(spark, command, delivery, odd_dir, tmp_path):
    pq.write_to_dataset(
        make_arrow_table(make_series([5.0, 9.0]), LOG_SCHEMA), tmp_path / "logs"
    )
    alert = make_fact(is_true_anomaly_triggered=1)
    pq.write_to_dataset(make_arrow_table([alert], FACT_SCHEMA), tmp_path / "facts")

    command("stream-csv --source @in --target @a")
    command("stream-logs --job sessions --source @logs --target @b")
    command("stream-result --job sessions --target @b --output @sessions")
    command(
        f"stream-facts --source @facts --views {table_path(odd_dir, VIEWS)} --target @c"
    )

    expected_counts = {
        "a/landing": 12,
        "sessions": 1,
        "c/outbox/alert": 1,
        "c/dashboard/key_figures": 6,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_backfill_export_and_replay_on_logs_with_ids(spark, command, tmp_path, capsys):
    pq.write_to_dataset(
        make_arrow_table(make_series([5.0, 7.0]), LOG_SCHEMA), tmp_path / "logs"
    )

    command(
        "backfill --batch @logs --landing @landing --facts @facts --quarantine @bad"
    )
    command("export-logs --landing @landing --target @export")
    command(
        "replay-logs --job signals --landing @landing --target @live --voltage-limit 6"
    )

    assert (
        "|M1|C1|2026-03-2810:00:00|2|0|1|0|6.0|7.0|"
        in capsys.readouterr().out.replace(" ", "")
    )
    assert FactTable(spark, f"{tmp_path}/facts").read().first().avg_voltage == 6
    assert spark.read.csv(f"{tmp_path}/export", header=True).count() == 2


def test_runs_query_by_name(spark, command, odd_dir, tmp_path):
    assert command(f"query --name raw_head --data {odd_dir} --output @head") == 0
    assert spark.read.parquet(f"{tmp_path}/head").count() == 10


def write_logs(path, rows):
    pq.write_to_dataset(make_arrow_table(rows, LOG_SCHEMA), path)


def test_backfill_matches_upsert_of_full_rebuild(spark, command, tmp_path, caplog):
    landed_rows = make_series([5.0] * 10 + [9.0, 9.0] + [5.0] * 8)
    late_rows = [make_log(19.5, voltage=4.0)]
    for name, rows in {
        "logs": landed_rows,
        "late": late_rows,
        "all": landed_rows + late_rows,
    }.items():
        write_logs(tmp_path / name, rows)
    for landing_dir, facts_dir in (
        ("logs", "facts"),
        ("logs", "full"),
        ("all", "full"),
    ):
        command(
            f"load-facts --landing @{landing_dir} --facts @{facts_dir} --quarantine @bad"
        )

    assert (
        command(
            "backfill --batch @late --landing @other --facts @facts --quarantine @new"
        )
        == 1
    )
    assert "lacks readings of 1 facts" in caplog.text
    assert not (tmp_path / "other").exists() and not (tmp_path / "new").exists()

    assert (
        command(
            "backfill --batch @late --landing @logs --facts @facts --quarantine @bad"
        )
        == 0
    )
    actual_df, expected_df = (
        FactTable(spark, f"{tmp_path}/{name}").read() for name in ("facts", "full")
    )
    assert_same_rows(actual_df.drop("updated_at"), expected_df.drop("updated_at"))
    assert read_landing(spark, f"{tmp_path}/logs").count() == 21
    write_logs(tmp_path / "logs", [make_log(30)])
    assert read_landing(spark, f"{tmp_path}/logs").count() == 22


def test_csv_landing_table_supports_backfill_and_archive(
    command, delivery, tmp_path, capsys
):
    write_logs(tmp_path / "late", [make_log(10.5, voltage=7.0)])
    path_args = "--landing @landing --facts @facts --quarantine @bad"
    assert (
        command(f"run --source @in {path_args}")
        == command(f"backfill --batch @late {path_args}")
        == 0
    )
    assert command(f"run --source @in {path_args}") == 1

    query = "SELECT (SELECT count(*) FROM landing), sum(is_true_anomaly_triggered) FROM facts"
    sql_args = [
        "sql",
        "--text",
        query,
        f"--facts={tmp_path}/facts",
        f"--landing={tmp_path}/landing",
    ]
    main(sql_args)
    command("archive --landing @landing --cutoff 2026-03-29")
    command(f"load-facts {path_args}")
    main(sql_args)
    command("unused --table @facts")
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|13|1|" in output
        and "|0|1|" in output
        and output.count("period=2026-03-28") == 1
    )


def test_streaming_kpis_and_alerts_track_fact_table_changes(
    spark, command, odd_dir, tmp_path
):
    table = FactTable(spark, f"{tmp_path}/facts")
    views_path = table_path(odd_dir, VIEWS)
    for rows in (
        [make_fact(0, is_true_anomaly_triggered=1)],
        [make_fact(1)],
        [make_fact(1)],
    ):
        table.upsert(make_facts_df(spark, rows))
        assert (
            command(f"stream-facts --source @facts --views {views_path} --target @live")
            == 0
        )

    assert spark.read.parquet(f"{tmp_path}/live/outbox/alert").count() == 1
    expected_df = compute_view_kpis(table.read(), spark.read.parquet(views_path))
    actual_df = spark.read.parquet(f"{tmp_path}/live/dashboard/key_figures").filter(
        "batch_id = 2"
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_writes_complete_results_for_any_filter(spark, command, tmp_path, capsys):
    rows = [
        make_fact(minute, is_fn_suspect_flagged=minute % 2) for minute in range(120)
    ]
    FactTable(spark, f"{tmp_path}/facts").adopt(
        make_facts_df(spark, [*rows, make_fact(machine_id="M2")])
    )
    command(
        "lookup --facts @facts --machine M1 --start 2026-03-28 --end 2026-03-29 --output @week"
    )
    command("page --facts @facts --machine M1 --lot L1 --target @page")
    command("page --facts @facts --lot unknown --target @none")

    expected_counts = {
        "week": 120,
        "page/trend": 120,
        "page/suspect": 60,
        "page/alert": 0,
        "none/trend": 0,
    }
    assert {
        name: pq.read_table(tmp_path / name).num_rows for name in expected_counts
    } == expected_counts
    timestamps = pq.read_table(tmp_path / "page" / "trend")[
        "window_timestamp"
    ].to_pylist()
    assert timestamps == sorted(timestamps)
    assert "|0|0|0|0|0.0|0|0|0|" in capsys.readouterr().out.replace(" ", "")
    assert command("page --facts @nothing --target @page") == 1


def test_training_saves_model_predictions_and_report(command, odd_dir, tmp_path):
    logs_path = table_path(odd_dir, RAW_LOGS)
    assert command(f"train --model labels --source {logs_path} --target @kept") == 0
    artifacts = {path.name for path in (tmp_path / "kept").iterdir()}
    assert artifacts == {"model", "predictions", "report"}
