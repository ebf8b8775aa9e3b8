"""Tests for table replace and upsert operations, including recovery from interrupted writes."""

import pytest

from daytally.files import Location
from daytally.sinks import table as table_module
from daytally.sinks.keyed_table import KeyedTable
from daytally.sinks.partitions import write_empty_partition
from daytally.sinks.table import Table
from tests.comparing import assert_same_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, failing_midway, stopping_at

TABLE_SCHEMA = "month int, name string, amount bigint"
EXISTING_ROWS = [(1, "a", 10), (1, None, 11), (2, "a", 20)]


@pytest.fixture
def table(spark, frame, tmp_path):
    table = Table(Location(spark, str(tmp_path)), TABLE_SCHEMA, ("month",))
    table.overwrite(frame(TABLE_SCHEMA, EXISTING_ROWS))
    return table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(Location(spark, str(tmp_path / "none")), TABLE_SCHEMA, ("month",)).read()
    assert (df.columns, df.collect()) == (["month", "name", "amount"], [])


def test_upsert_replaces_matching_keys_and_preserves_other_partitions(
    table, frame, tmp_path
):
    files_before = set((tmp_path / "month=2").iterdir())
    for _ in range(2):
        table.upsert(
            frame(TABLE_SCHEMA, [(1, None, 12), (3, "a", 30)]), ["month", "name"]
        )
        assert_same_rows(
            table.read(), [(1, "a", 10), (1, None, 12), (2, "a", 20), (3, "a", 30)]
        )
    assert set((tmp_path / "month=2").iterdir()) == files_before
    assert not list((tmp_path / "_changes").iterdir())


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_where_with_empty_input_deletes_matching_rows(
    table, frame, settings, session_mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": session_mode})
    table.replace_where(frame(TABLE_SCHEMA, []), month=1, name="a")
    table.replace_where(frame(TABLE_SCHEMA, []), month=2)
    assert_same_rows(table.read(), [(1, None, 11)])


def test_failed_write_leaves_table_unchanged(table, frame):
    failing_df = failing_midway(frame(TABLE_SCHEMA, [(1, "a", 99)]))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.overwrite(failing_df)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace_where(failing_df, month=1, name="a")
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_interrupted_partition_overwrite_loses_no_rows(table, frame):
    updates_df = frame(TABLE_SCHEMA, [(1, "a", 99)])
    with stopping_at(table_module, "overwrite_partitions"):
        table.upsert(updates_df, ["month", "name"])
    # Simulate the worst case: the old partition is deleted but its replacement is not yet in place.
    write_empty_partition(table.location / "month=1", updates_df.drop("month").schema)

    assert_same_rows(table.read(), [(1, "a", 99), (1, None, 11), (2, "a", 20)])
    assert_same_rows(table.read(["month=1"]), [(1, "a", 99), (1, None, 11)])
    assert_same_rows(table.read(["month=2", "month=3"]), [(2, "a", 20)])
    table.upsert(frame(TABLE_SCHEMA, [(1, "b", 5)]), ["month", "name"])
    assert_same_rows(
        table.read(), [(1, "a", 99), (1, None, 11), (1, "b", 5), (2, "a", 20)]
    )


def test_keyed_table_keeps_highest_version_regardless_of_load_order(
    spark, frame, tmp_path
):
    schema = "id int, version int, note string"
    table = KeyedTable(
        Location(spark, str(tmp_path)), schema, ["id"], ["version"], loose_files=4
    )
    newer_batch = [(1, 5, None), (2, 1, "only")]
    older_batch = [(1, 4, "stale"), (3, 1, "late")]
    expected = [(1, 5, None), (2, 1, "only"), (3, 1, "late")]
    for batch in (older_batch, newer_batch, older_batch, older_batch):
        table.upsert(frame(schema, batch).coalesce(1))
    assert_same_rows(table.read(), expected)
    assert spark.read.parquet(str(tmp_path)).count() == 8

    # The fifth file exceeds the `loose_files` threshold and triggers compaction.
    table.upsert(frame(schema, older_batch).coalesce(1))
    assert_same_rows(table.read(), expected)
    assert spark.read.parquet(str(tmp_path)).count() == 3
