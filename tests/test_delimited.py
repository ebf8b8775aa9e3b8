"""Tests for the delimited export format, checked against a character-by-character parser."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from daytally.functions.delimited import (
    EscapeMode,
    encode_record,
    ends_in_escape,
    split_fields,
    cast_field,
)
from tests.marketplace import EDGE_CASE_TEXTS

SHORT_LINES = [
    "".join(line) for length in range(6) for line in product("\\,N🎁\n", repeat=length)
]


def parse_line_by_character(line: str) -> list[str | None]:
    fields, raw, decoded = [], "", ""
    characters = iter(line)
    for character in characters:
        if character == ",":
            fields.append(None if raw == "\\N" else decoded)
            raw, decoded = "", ""
        else:
            escaped = next(characters, "") if character == "\\" else ""
            raw += character + escaped
            decoded += escaped or character
    return [*fields, None if raw == "\\N" else decoded]


@pytest.fixture
def apply(frame):
    def evaluate_expression(expression, texts):
        df = frame("text string", [(text,) for text in texts])
        return dict(df.select("text", expression(col("text"))).collect())

    return evaluate_expression


def test_split_fields_matches_reference_parser_on_short_lines(apply):
    expected = {line: parse_line_by_character(line) for line in SHORT_LINES}
    assert apply(split_fields, SHORT_LINES) == expected


def test_split_fields_handles_many_escapes(apply):
    lines = ["\\" * 200_001 + ",x", "\\" * 200_000 + ",x", "a\\," * 100_000 + ",x"]
    assert apply(split_fields, lines) == {
        line: parse_line_by_character(line) for line in lines
    }


@pytest.mark.parametrize(
    ("escapes", "expected"),
    [
        (EscapeMode.DECODE, ["a,b", "d\\", "e", None, "", ""]),
        (EscapeMode.DROP, ["ab", "d\\e", "\\N", "", ""]),
        (EscapeMode.IGNORE, ["a\\", "b", "d\\\\", "e", "\\N", "", ""]),
    ],
)
def test_split_fields_escape_modes(apply, escapes, expected):
    line = r"a\,b,d\\,e,\N,,"
    assert apply(lambda text: split_fields(text, escapes), [line]) == {line: expected}


def test_ends_in_escape_detects_odd_number_of_trailing_backslashes(apply):
    expected = {
        line: (len(line) - len(line.rstrip("\\"))) % 2 == 1 for line in SHORT_LINES
    }
    assert apply(ends_in_escape, SHORT_LINES) == expected


def test_int_cast_accepts_only_sign_digits_and_surrounding_spaces(apply):
    valid = {"7": 7, " +7 ": 7, "007": 7, "-0": 0, "-2147483648": -(2**31)}
    invalid = [
        None,
        "",
        " ",
        "-",
        "- 7",
        "7.0",
        "1e2",
        "\t7",
        "7\r",
        "7\n",
        "７",
        "2147483648",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(lambda text: cast_field(text, "int"), expected) == expected


def test_date_cast_strictly_parses_text_before_first_space(apply):
    valid = ["2015-03-10", "2015-03-10 23:59:59", "2015-03-10 anything"]
    invalid = [
        None,
        "",
        "2015-3-10",
        "2015-02-30",
        "0000-01-01",
        " 2015-03-10",
        "2015-03-10T00",
    ]
    expected = dict.fromkeys(valid, date(2015, 3, 10)) | dict.fromkeys(invalid)
    assert apply(lambda text: cast_field(text, "date"), expected) == expected


def test_encode_decode_round_trip(frame):
    dst_gap_timestamp = datetime(2015, 3, 8, 2, 30, 15, 999_999)
    texts = [*EDGE_CASE_TEXTS, None]
    df = frame(
        "`odd.name` string, number bigint, moment timestamp_ntz",
        [(text, -5, dst_gap_timestamp) for text in texts],
    )
    decoded = df.select(split_fields(encode_record(df.schema))).collect()
    assert [row[0] for row in decoded] == [
        [text, "-5", "2015-03-08 02:30:15"] for text in texts
    ]
