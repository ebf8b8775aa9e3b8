"""Test copying tables to the data root as text exports and typed snapshots."""

from datetime import datetime
from pathlib import Path

import pytest

from daytally.files import Location
from daytally.jobs.transfer import copy_tables
from daytally.sources.data_root import Exports, Snapshots
from daytally.sources.layouts import ITEM_BUYER_NOTE, ORDER_ITEMS, USERS
from daytally.sources.records import get_valid_records
from daytally.sources.tables import Database, ParquetFolder
from tests.comparing import assert_same_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, failing_midway, stopping_at

NOTES_SCHEMA = "id bigint, note string"


def read_part_files(folder: str) -> str:
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(Path(folder).glob("part-*"))
    )


def test_export_writes_escaped_text_without_header(spark, frame, tmp_path):
    df = frame(NOTES_SCHEMA, [(1, "a,\\\n禾"), (2, None), (3, "")])
    assert (
        read_part_files(Exports(spark, tmp_path).write("notes", df))
        == "1,a\\,\\\\\\\n禾\n2,\\N\n3,\n"
    )


def test_export_overwrites_only_target_table_even_with_empty_input(
    spark, frame, tmp_path
):
    root = Exports(spark, tmp_path)
    other_table_path = root.write("others", frame(NOTES_SCHEMA, [(9, "stays")]))
    root.write("notes", frame(NOTES_SCHEMA, [(1, "old"), (2, "old")]))
    assert (
        read_part_files(root.write("notes", frame(NOTES_SCHEMA, [(3, "new")])))
        == "3,new\n"
    )
    assert read_part_files(root.write("notes", frame(NOTES_SCHEMA, []))) == ""
    assert read_part_files(other_table_path) == "9,stays\n"


def test_failed_export_preserves_previous_export(spark, frame, tmp_path):
    root = Exports(spark, tmp_path)
    path = root.write("notes", frame(NOTES_SCHEMA, [(1, "old")]))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        root.write("notes", failing_midway(frame(NOTES_SCHEMA, [(2, "new")])))
    assert read_part_files(path) == "1,old\n"


def test_rejoined_multiline_export_matches_snapshot(spark, awkward_tables, tmp_path):
    layout = ORDER_ITEMS.plus(ITEM_BUYER_NOTE)
    records = []
    for root in (Exports(spark, tmp_path, rejoin=True), Snapshots(spark, tmp_path)):
        copy_tables(ParquetFolder(spark, awkward_tables), ["order_items"], root)
        records.append(
            get_valid_records(root.records(layout)).drop("line_no").collect()
        )
    assert any("\n" in (record.buyer_note or "") for record in records[0])
    assert_same_rows(*records)


def test_export_supports_custom_file_names(spark, tmp_path):
    (tmp_path / "accounts.txt").write_text("7,,,,,,1,2015-03-10 10:00:00\n")
    with pytest.raises(FileNotFoundError, match="shop_users.csv"):
        Exports(spark, tmp_path).lines(USERS)
    root = Exports(spark, tmp_path, file_names={"shop_users": "accounts.txt"})
    assert [record.id for record in root.good_records(USERS).collect()] == [7]


@pytest.mark.parametrize("kind", [Exports, Snapshots])
@pytest.mark.parametrize("name", ["..", "../elsewhere", "a/b", ""])
def test_table_name_validation_prevents_path_traversal(
    spark, frame, tmp_path, kind, name
):
    with pytest.raises(ValueError, match="cannot be used"):
        kind(spark, tmp_path).write(name, frame(NOTES_SCHEMA, []))


def test_snapshot_overwrite_is_atomic(spark, frame, tmp_path):
    root = Snapshots(spark, tmp_path)
    old_rows = [(1, ""), (1, ""), (2, None)]
    new_rows = [(3, "new")]
    root.write("notes", frame(NOTES_SCHEMA, [(0, "oldest")]))
    root.write("notes", frame(NOTES_SCHEMA, old_rows))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        root.write("notes", failing_midway(frame(NOTES_SCHEMA, new_rows)))
    assert_same_rows(root.table("notes"), old_rows)
    with stopping_at(Location, "create"):
        root.write("notes", frame(NOTES_SCHEMA, new_rows))
    assert_same_rows(root.table("notes"), old_rows)
    root.write("notes", frame(NOTES_SCHEMA, new_rows))
    assert_same_rows(root.table("notes"), new_rows)
    assert root.names() == ["notes"]


def test_copies_database_table_with_partitioned_jdbc_read(spark, frame, tmp_path):
    # Derby ships with Spark and runs embedded in the test JVM. The credentials are fake.
    url = "jdbc:derby:memory:shop;create=true"
    credentials = {"user": "app", "password": "made-up-secret"}
    timestamp = datetime(2015, 3, 10, 23, 59, 59, 5)
    rows = [
        (note_id, f"note {note_id}", timestamp) for note_id in [*range(-5, 95), None]
    ]
    notes = frame(f"{NOTES_SCHEMA}, written_at timestamp_ntz", rows)
    notes.coalesce(1).write.jdbc(url, "notes", properties=credentials)
    database = Database(spark, url, credentials, connections=4)

    assert database.table("notes").rdd.getNumPartitions() == 4
    root = Snapshots(spark, tmp_path)
    copy_tables(database, ["notes"], root)
    assert_same_rows(root.table("notes"), rows)
    stored_bytes = b"".join(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert b"made-up-secret" not in stored_bytes + repr(database).encode()
