"""Test versioned datasets: isolation, single-writer locking, compaction and lookups by time."""

import os
import time
from contextlib import nullcontext
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from spikesieve.schemas import LOG_SCHEMA
from spikesieve.sources import claims, versions
from spikesieve.sources.claims import ConcurrentLoadError
from spikesieve.sources.versions import DataSet, VersionedFolder, collect_time_slices
from tests.builders import make_log, make_logs_df

LOGS = DataSet("logs", LOG_SCHEMA, "received_at")


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


def write_load_notes(folder, **notes):
    with folder.load() as load:
        load.notes.update(notes)


def test_version_increments_only_on_change(folder):
    for version in range(11):
        write_load_notes(folder, step=version)
        write_load_notes(folder, step=version)
        assert (folder.current().number, folder.current().notes) == (
            version,
            {"step": version},
        )


def test_load_waits_for_killed_writer_lease_to_expire(folder, tmp_path):
    lease_file = tmp_path / "_writers" / "killed" / "alive"
    lease_file.parent.mkdir(parents=True)
    lease_file.touch()
    renewed_at = time.time() - claims.EXPIRY_SECONDS + 1
    os.utime(lease_file, (renewed_at, renewed_at))
    write_load_notes(folder, step=1)
    assert time.time() >= renewed_at + claims.EXPIRY_SECONDS - 0.01


def test_writer_with_lost_lease_cannot_overwrite_concurrent_commit(folder, monkeypatch):
    monkeypatch.setattr(versions, "sole_writer", lambda *_: nullcontext())
    with pytest.raises(ConcurrentLoadError), folder.load() as stale_load:
        write_load_notes(folder, writer="second")
        stale_load.notes["writer"] = "first"
    assert folder.current().notes == {"writer": "second"}


def test_compacts_fragmented_partitions_and_removes_unused_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FOLDERS_PER_CLASS", 2)
    folder = VersionedFolder(spark, str(tmp_path), history=1)
    rows = []
    folder_counts = []
    for seconds in range(5):
        rows.append(make_log(seconds))
        with folder.load() as load:
            load.append(LOGS, make_logs_df(spark, rows[-1:]))
        folder_counts.append(len(load.folders()))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert folder.unused_folders() == []
    for version in (3, 4):
        actual_ids = sorted(
            row.log_id for row in folder.version(version).read(LOGS).collect()
        )
        assert actual_ids == [row["log_id"] for row in rows[: version + 1]]


@pytest.mark.parametrize("hourly", [False, True])
def test_read_slices_prunes_partitions_for_boundary_and_null_timestamps(
    spark, folder, hourly
):
    dataset = DataSet("logs", LOG_SCHEMA, "received_at", hourly)
    rows = [make_log(599.999999), make_log(600)]
    rows += [make_log(received_at=ts) for ts in (datetime.min, datetime.max, None)]
    with folder.load() as load:
        load.append(dataset, make_logs_df(spark, rows))
    for row in rows:
        slices = collect_time_slices(make_logs_df(spark, [row]), col("received_at"))
        result_df = folder.current().read_slices(dataset, slices).select("log_id")
        assert [log_id for (log_id,) in result_df.collect()] == [row["log_id"]]
        assert len(result_df.inputFiles()) == 1
