"""Tests for validating text lines and typed rows. The corrupt lines are synthetic."""

from datetime import date, datetime

from pyspark.sql.functions import col

from daytally.sources.data_root import Exports
from daytally.sources.layouts import ORDER_ITEMS, Field, Layout
from daytally.sources.lines import LINE_SCHEMA
from daytally.sources.records import (
    get_valid_records,
    validate_rows,
    parse_lines,
    get_rejected_records,
)
from daytally.sources.tables import ParquetFolder
from tests.comparing import assert_same_rows, get_physical_plan

DAY = date(2015, 3, 10)
NOTES_LAYOUT = Layout(
    "notes",
    "note_lines",
    (
        Field("day", 0, "date"),
        Field("text", 1, "string"),
        Field("id", 2, "int"),
        Field("stars", 3, "int", required=False),
    ),
)


def test_rejected_line_reports_first_applicable_reason(frame):
    reasons = {
        "": "short_line",
        "soon,a\\,1": "short_line",
        "soon,\\N,x": "bad_number",
        "2015-03-10,a,": "bad_number",
        "soon,\\N,1": "bad_date",
        "2015-03-10,\\N,1": "missing_text",
    }
    records = parse_lines(frame(LINE_SCHEMA, enumerate(reasons)), NOTES_LAYOUT)
    assert (
        dict(get_rejected_records(records).select("value", "reason").collect())
        == reasons
    )


def test_optional_and_extra_fields_do_not_cause_rejection(frame):
    lines = ["2015-03-10,a\\,b,1", "2015-03-10,,2,x", "2015-03-10,c,3,5,surplus"]
    records = parse_lines(frame(LINE_SCHEMA, enumerate(lines)), NOTES_LAYOUT)
    expected = [(0, DAY, "a,b", 1, None), (1, DAY, "", 2, None), (2, DAY, "c", 3, 5)]
    assert_same_rows(get_valid_records(records), expected)


def test_line_is_split_once_when_filtering_on_multiple_fields(spark, awkward_tables):
    items = (
        Exports(spark, awkward_tables)
        .good_records(ORDER_ITEMS)
        .filter("fee > quantity")
    )
    assert get_physical_plan(items).count("split(") == 1


def test_typed_rows_are_rejected_only_for_missing_or_invalid_required_fields(frame):
    noon = datetime(2015, 3, 10, 12)
    df = frame(
        "a timestamp_ntz, b string, c string, d int",
        [(noon, "x,\n", "1", None), (None, "x,y", "2", 5), (noon, "x", "two", 5)],
    )
    records = validate_rows(df, NOTES_LAYOUT)
    assert_same_rows(get_valid_records(records), [(None, DAY, "x,\n", 1, None)])
    assert dict(get_rejected_records(records).select("value", "reason").collect()) == {
        "\\N,x\\,y,2,5": "bad_date",
        "2015-03-10 12:00:00,x,two,5": "bad_number",
    }


def test_date_filter_on_typed_rows_uses_column_pruning_and_predicate_pushdown(
    spark, awkward_tables
):
    records = validate_rows(
        ParquetFolder(spark, awkward_tables).table("order_items"), ORDER_ITEMS
    )
    plan = get_physical_plan(
        get_valid_records(records).filter(col("created_on") == DAY)
    )
    assert "GreaterThanOrEqual(created_at,2015-03-10T00:00)" in plan
    assert "buyer_note" not in plan
    assert "IsNull(created_at)" in get_physical_plan(get_rejected_records(records))
