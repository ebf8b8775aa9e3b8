"""Tests for exporting the source tables and reading their records back."""

from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from daytally.functions.delimited import encode_record
from daytally.plans.exports import runs
from daytally.sources.lines import read_text
from tests.comparing import assert_same_rows, track_row_reads

NOTES_SCHEMA = "id bigint, title string, note string"


@pytest.fixture
def exported(spark, tmp_path):
    """Return a function that writes a DataFrame to every source table and runs the export job."""

    def run_export(df):
        for table in runs.SOURCE_TABLES:
            df.write.parquet(str(tmp_path / f"{table}.parquet"))
        return runs.table_export_job(spark, str(tmp_path))

    return run_export


@pytest.mark.parametrize("columns", ["id title note", "title id note"])
def test_round_trip_preserves_special_characters_and_duplicates(
    frame, settings, exported, columns
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # Synthetic data: every sequence of three special characters, plus values that resemble records.
    texts = [
        None,
        "",
        *map("".join, product("\\,\nN", repeat=3)),
        "a\n1,b,c",
        "\r\n1,b,c\n",
    ]
    notes = [
        row
        for text in texts
        for row in [(1, text, text), (1, "", text), (None, text, None)]
    ]
    notes_df = frame(NOTES_SCHEMA, notes * 2).select(columns.split()).coalesce(1)
    records = [
        record
        for (record,) in notes_df.select(encode_record(notes_df.schema)).collect()
    ]
    assert_same_rows(exported(notes_df), product(runs.SOURCE_TABLES, records))


def test_numbered_lines_are_read_only_twice(spark, frame, monkeypatch, exported):
    read_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        runs,
        "read_text",
        lambda *args, **kwargs: track_row_reads(
            read_text(*args, **kwargs), read_counter
        ),
    )
    records_df = exported(
        frame(NOTES_SCHEMA, [(1, "whole", ""), (2, "cut", "in\ntwo")])
    )
    assert len(records_df.collect()) == 2 * len(runs.SOURCE_TABLES)
    line_count = 3 * len(runs.SOURCE_TABLES)
    assert read_counter.value == 2 * line_count


@pytest.mark.parametrize(("limit", "portions"), [(10, [10]), (9, [2] * 5)])
def test_multiline_records_are_reassembled_per_table_above_limit(
    frame, monkeypatch, exported, limit, portions
):
    rejoin_spy = Mock(wraps=runs.rejoin_records)
    monkeypatch.setattr(runs, "rejoin_records", rejoin_spy)
    monkeypatch.setattr(runs, "_LINES_TO_REJOIN_TOGETHER", limit)
    records_df = exported(
        frame(NOTES_SCHEMA, [(1, "whole", ""), (2, "cut", "in\ntwo")])
    )
    assert_same_rows(
        records_df, product(runs.SOURCE_TABLES, ["1,whole,", "2,cut,in\\\ntwo"])
    )
    assert [call.args[0].count() for call in rejoin_spy.call_args_list] == portions
