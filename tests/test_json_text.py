"""Tests for JSON serialisation and parsing. The malformed JSON is synthetic."""

from daytally.functions.json_text import (
    INTEGER,
    TEXT,
    TEXT_ARRAY,
    parse_json_fields,
    row_as_json,
)


def test_row_as_json_is_compact_and_omits_null_fields(frame):
    df = frame("b string, a bigint", [('"é\n', 2**62), (None, None)])
    texts = [text for (text,) in df.select(row_as_json()).collect()]
    assert texts == ['{"b":"\\"é\\n","a":4611686018427387904}', "{}"]


def test_parsing_requires_exactly_one_json_object(frame):
    valid_texts = ["{}", ' {"a":1} ', '{"b":1,"b":2}']
    invalid_texts = [
        "",
        "null",
        "[{}]",
        '{"a":1',
        '{"a":1} x',
        "{},{}",
        "{'a':1}",
        '{"a":NaN}',
        "{}]}",
    ]
    df = frame("text string", [(text,) for text in valid_texts + invalid_texts])
    valid_df = df.filter(parse_json_fields("text", a=TEXT).isNotNull())
    assert [text for (text,) in valid_df.collect()] == valid_texts


def test_fields_are_not_coerced_between_types(frame):
    expected = {
        '{"a":7}': (None, 7),
        '{"a":"7"}': ("7", None),
        '{"a":"\\u0041"}': ("A", None),
        '{"a":7.0}': (None, None),
        '{"a":9223372036854775808}': (None, None),
        '{"A":7}': (None, None),
    }
    df = frame("text string", [(text,) for text in expected])
    parsed = df.select(
        "text", *(parse_json_fields("text", a=t)["a"] for t in (TEXT, INTEGER))
    ).collect()
    assert {text: tuple(values) for text, *values in parsed} == expected


def test_nested_duplicate_keys_do_not_break_parsing(frame):
    text = '{"a":"\\"s","n":1,"fee":{"x":1,"x":2},"tags":["a",{"x":1,"x":2},7,null,["b"],""]}'
    fields = parse_json_fields("text", a=TEXT, n=INTEGER, fee=INTEGER, tags=TEXT_ARRAY)
    assert frame("text string", [(text,)]).select(fields).first()[0] == (
        '"s',
        1,
        None,
        ["a", ""],
    )
