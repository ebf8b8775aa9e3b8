"""Tests for numbering text file lines and rejoining multiline records."""

import random

import pytest

from daytally.operators import rejoin
from daytally.sources.lines import LINE_SCHEMA, read_text
from tests.comparing import assert_same_rows, track_row_reads, get_physical_plan


def merge_continuation_lines(lines: dict[int, str]) -> list[tuple[int, int, str]]:
    records, expected_next = [], None
    for line_no, line in sorted(lines.items()):
        if line_no == expected_next:
            records[-1][1].append(line)
        else:
            records.append((line_no, [line]))
        has_continuation = (len(line) - len(line.rstrip("\\"))) % 2
        expected_next = line_no + 1 if has_continuation else None
    return [
        (start, len(fragments), "\n".join(fragments)) for start, fragments in records
    ]


def generate_random_lines() -> dict[int, str]:
    rng = random.Random(3)
    line_numbers = [line_no for line_no in range(-50, 350) if rng.random() < 0.9]
    lines = {
        line_no: f"{line_no}" + "\\" * rng.choice([0, 1, 1, 1, 2, 3])
        for line_no in line_numbers
    }
    return lines | dict.fromkeys(range(400, 450), "\\")


@pytest.mark.parametrize("block_size", [1, 4, 65536])
def test_records_are_rejoined_across_blocks_but_not_across_gaps(frame, block_size):
    lines = generate_random_lines()
    records = rejoin.rejoin_records(frame(LINE_SCHEMA, lines.items()), block_size)
    assert_same_rows(records, merge_continuation_lines(lines))


def test_null_and_duplicate_lines_are_preserved(frame):
    edge_cases = [
        (None, "open\\"),
        (None, None),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
    ]
    fragments = [(5, "a\\"), (6, "b"), (6, "b"), (8, "last\\")]
    records = rejoin.rejoin_records(frame(LINE_SCHEMA, edge_cases + fragments))
    unchanged = [(line_no, 1, line) for line_no, line in edge_cases]
    assert_same_rows(records, [*unchanged, (5, 3, "a\\\nb\nb"), (8, 1, "last\\")])


def test_fragments_are_found_in_single_scan(spark, tmp_path):
    (tmp_path / "a.txt").write_text("cut\\\nend\nwhole\n" * 100)
    rows_read = spark.sparkContext.accumulator(0)
    rejoin.rejoin_records(
        track_row_reads(read_text(spark, str(tmp_path), numbered=True), rows_read), 4
    )
    assert rows_read.value == 300


@pytest.mark.parametrize("order", [sorted, reversed])
def test_fragments_are_not_broadcast_above_threshold(
    frame, settings, monkeypatch, order
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(rejoin, "_PIECES_TO_BROADCAST", 10)
    lines = generate_random_lines()
    records = rejoin.rejoin_records(frame(LINE_SCHEMA, order(lines.items())))
    assert_same_rows(records, merge_continuation_lines(lines))
    assert "Broadcast" not in get_physical_plan(records)


def test_large_export_shuffles_only_fragments_at_split_boundaries(
    spark, settings, monkeypatch, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    original_saved, tables = rejoin.saved, {}
    monkeypatch.setattr(rejoin, "_PIECES_TO_BROADCAST", 10)
    monkeypatch.setattr(
        rejoin,
        "saved",
        lambda df, name: tables.setdefault(name, original_saved(df, name)),
    )
    input_records = [f"{i}\\\nmiddle\\\nend" for i in range(2000)]
    (tmp_path / "a.txt").write_text("\n".join(input_records))

    records = rejoin.rejoin_records(read_text(spark, str(tmp_path), numbered=True))
    expected = [(3 * i + 1, text) for i, text in enumerate(input_records)]
    assert_same_rows(records.select("origin.line_no", "line"), expected)
    assert tables["edges"].count() < 0.1 * len(input_records)


def test_line_numbering_is_independent_of_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    first_file_lines = [f"line {i}\rof the first" for i in range(100)] + [
        "x" * 1000,
        "",
        "last",
    ]
    (tmp_path / "a.txt").write_bytes("\n".join(first_file_lines).encode())
    (tmp_path / "b.txt").write_text("the second\n")
    expected = [
        *enumerate(first_file_lines, 1),
        (len(first_file_lines) + 2, "the second"),
    ]
    lines = read_text(spark, str(tmp_path), numbered=True)
    settings({"spark.sql.files.maxPartitionBytes": "170"})
    assert_same_rows(lines.drop("origin"), expected)
    assert lines.filter("line = 'the second'").first().origin == (
        f"file:{tmp_path}/b.txt",
        1,
    )
