"""Tests for fact table upserts, interrupted writes, lookups and snapshots."""

import pytest

from spikesieve.plans import exports
from spikesieve.schemas import FACT_SCHEMA
from spikesieve.sources.claims import ConcurrentLoadError
from spikesieve.sources.fact_table import FactTable, InvalidKeysError
from spikesieve.sources.files import Location, MissingSourceError
from tests.builders import at, make_fact, make_facts_df
from tests.comparison import assert_same_rows

DAY = 1440


@pytest.fixture
def table(spark, tmp_path):
    return FactTable(spark, f"{tmp_path}/facts")


def assert_table_equals(spark, table, expected_rows):
    assert_same_rows(
        table.read().drop("updated_at"),
        make_facts_df(spark, expected_rows).drop("updated_at"),
    )


def test_upsert_updates_measures_but_not_raw_count_or_version(spark, table):
    untouched, matched = make_fact(0), make_fact(1)
    table.adopt(make_facts_df(spark, [untouched, matched]))
    updatable_fields = {
        "avg_voltage": None,
        "max_voltage": 9.5,
        "is_noise_intercepted": 2,
    }
    insert_only_fields = {"total_raw_points": 99, "data_version": "v1"}
    inserted = make_fact(2, **updatable_fields, **insert_only_fields)

    table.upsert(
        make_facts_df(
            spark, [make_fact(1, **updatable_fields, **insert_only_fields), inserted]
        )
    )

    assert_table_equals(
        spark, table, [untouched, make_fact(1, **updatable_fields), inserted]
    )
    timestamps = [
        row.updated_at for row in table.read().orderBy("window_timestamp").collect()
    ]
    assert timestamps[0] == untouched["updated_at"]
    assert timestamps[1] == timestamps[2] != matched["updated_at"]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.adopt(make_facts_df(spark, [make_fact(0), make_fact(DAY)]))
    files_before = set(table.read().inputFiles())
    table.upsert(make_facts_df(spark, [make_fact(DAY + 1)]))

    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "2026-03-28" in unchanged_file


@pytest.mark.parametrize(
    "rows",
    [[make_fact(), make_fact()], [make_fact(metric_pk=None)]],
    ids=["twice", "null"],
)
def test_invalid_keys_fail_before_writing(spark, table, rows):
    with pytest.raises(InvalidKeysError):
        table.upsert(make_facts_df(spark, rows))
    with pytest.raises(MissingSourceError):
        table.read()


@pytest.mark.parametrize("missing", ["metric_pk", "window_timestamp"])
def test_unique_upsert_still_rejects_null_key_or_timestamp(spark, table, missing):
    with pytest.raises(InvalidKeysError):
        table.upsert(
            make_facts_df(spark, [make_fact(0), make_fact(1) | {missing: None}]),
            unique=True,
        )
    assert not table.exists()


def test_deletes_last_fact_in_partition(spark, table):
    table.adopt(make_facts_df(spark, [make_fact(0), make_fact(DAY)]))
    table.upsert(
        make_facts_df(spark, []), withdrawn=make_facts_df(spark, [make_fact(0)])
    )
    assert_table_equals(spark, table, [make_fact(DAY)])


def test_new_table_is_empty_with_fact_schema(table):
    table.create_if_absent()
    assert table.read().schema == FACT_SCHEMA
    assert table.read().isEmpty()


def test_upsert_rejects_directory_with_unmanaged_data(spark, table):
    make_facts_df(spark, [make_fact()]).write.parquet(table.path)
    with pytest.raises(ValueError, match="no fact table"):
        table.upsert(make_facts_df(spark, [make_fact(1)]))


STORED_FACTS = [make_fact(0), make_fact(1), make_fact(DAY)]
INCOMING_FACTS = [make_fact(1, max_voltage=9.0), make_fact(2 * DAY)]
MERGED_FACTS = [make_fact(0), make_fact(DAY), *INCOMING_FACTS]


@pytest.mark.parametrize("step", [(FactTable, "_publish"), (Location, "move")])
def test_load_interrupted_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch, step
):
    table.adopt(make_facts_df(spark, STORED_FACTS))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, interrupt)
        table.upsert(make_facts_df(spark, INCOMING_FACTS))
    assert len(table.unused_folders()) == 2
    assert_table_equals(spark, table, STORED_FACTS)

    table.upsert(make_facts_df(spark, INCOMING_FACTS))
    assert_table_equals(spark, table, MERGED_FACTS)


def test_upsert_isolates_readers_and_rejects_concurrent_writer(
    spark, table, monkeypatch
):
    table.adopt(make_facts_df(spark, STORED_FACTS))
    snapshots = [table.read()]
    original_publish = table._publish

    def publish_with_concurrent_access(load):
        concurrent_table = FactTable(spark, table.path)
        snapshots.append(concurrent_table.read())
        with pytest.raises(ConcurrentLoadError):
            concurrent_table.upsert(make_facts_df(spark, [make_fact(5)]))
        original_publish(load)

    monkeypatch.setattr(table, "_publish", publish_with_concurrent_access)
    table.upsert(make_facts_df(spark, INCOMING_FACTS))

    assert_table_equals(spark, table, MERGED_FACTS)
    assert len(snapshots) == 2
    for snapshot_df in snapshots:
        assert_same_rows(snapshot_df, make_facts_df(spark, STORED_FACTS))


def test_registered_view_reflects_later_upserts(spark, table):
    table.adopt(make_facts_df(spark, STORED_FACTS))
    table.register("minutes")
    table.register("minutes")
    FactTable(spark, table.path).upsert(make_facts_df(spark, INCOMING_FACTS))
    assert tuple(
        spark.sql("SELECT count(*), max(max_voltage) FROM minutes").first()
    ) == (4, 9)


def test_change_feed_lists_changes_per_version(spark, table):
    table.adopt(make_facts_df(spark, STORED_FACTS))
    table.upsert(
        make_facts_df(spark, INCOMING_FACTS),
        withdrawn=make_facts_df(spark, [make_fact(DAY)]),
    )
    table.upsert(make_facts_df(spark, INCOMING_FACTS[:1]))
    expected = [[(None, 5)] * 3, [(5, 9), (None, 5), (5, None)], [(9, 9)]]
    for version, max_voltages in enumerate(expected):
        changes_df = table.changes(version).select("old.max_voltage", "new.max_voltage")
        assert_same_rows(changes_df.toDF("old", "new"), max_voltages)


def test_lookup_prunes_date_partitions(spark, table):
    matching_rows = [make_fact(DAY - 600), make_fact(2 * DAY - 601)]
    excluded_rows = [
        make_fact(DAY - 601),
        make_fact(2 * DAY - 600),
        make_fact(DAY, machine_id="m1"),
    ]
    table.adopt(make_facts_df(spark, matching_rows + excluded_rows))

    actual_df = table.lookup("M1", at((DAY - 600) * 60), at((2 * DAY - 600) * 60))

    assert_same_rows(actual_df, make_facts_df(spark, matching_rows))
    assert all("2026-03-29" in path for path in actual_df.inputFiles())


def test_snapshot_layout(spark, tmp_path):
    exports.export_snapshot(make_facts_df(spark, [make_fact(DAY)]), str(tmp_path))
    row = make_fact(lot_id=None)
    exports.export_snapshot(make_facts_df(spark, [row]), str(tmp_path))

    (csv_path,) = (tmp_path / "facts").glob("*/*.csv")
    assert csv_path.parent.name == "work_date=2026-03-28"
    assert csv_path.read_text().splitlines() == [
        ",".join(FACT_SCHEMA.names),
        f"{row['metric_pk']},2026-03-28 10:00:00,M1,S1,C1,,5.000,5.000,1.200,45.00,10,0,0,0,v0,"
        "2026-03-28 10:01:00",
    ]


def test_snapshot_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_write = exports.write_export
    monkeypatch.setattr(
        exports, "write_export", lambda df, *args: original_write(df.limit(1), *args)
    )
    with pytest.raises(exports.SnapshotMismatchError, match="2026-03-28"):
        exports.export_snapshot(
            make_facts_df(spark, [make_fact(0), make_fact(1)]), str(tmp_path)
        )
    assert not (tmp_path / "control_totals").exists()
