r"""The export format: comma-separated fields, backslash escapes, no quotes, ``\N`` for null.

Spark's CSV reader only handles escapes inside quotes, so it cannot read this format.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    find_in_set,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from daytally.functions.dates import try_parse_date

NULL_MARKER = r"\N"

# Matches a comma and the following field. Possessive quantifiers let a field with any number of
# escapes match in a single pass without recursion.
_NEXT_FIELD = r"(?s),([^,\\]*+(?:\\.?[^,\\]*+)*+)"


class EscapeMode(StrEnum):
    """How a reader handles backslash escapes."""

    DECODE = "decode"
    """Decode escapes to recover the original values."""
    DROP = "drop"
    """Remove each backslash-comma pair without decoding any escapes."""
    IGNORE = "ignore"
    """Split on every comma, so an embedded comma shifts all subsequent fields."""


def cut(line: Column, escapes: EscapeMode = EscapeMode.DECODE) -> Column:
    """Split a line into raw fields, to be decoded with :func:`decode_field`.

    Splitting and decoding are separate so readers decode only the fields they need. Most lines have
    no backslash-comma pair and use a plain split, which is several times faster than the regex.
    """
    if escapes == EscapeMode.DECODE:
        raw_fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD))
        return when(line.contains(r"\,"), raw_fields).otherwise(split(line, ","))
    if escapes == EscapeMode.DROP:
        line = _replace(line, r"\,", "")
    return split(line, ",")


def decode_field(raw_field: Column, escapes: EscapeMode = EscapeMode.DECODE) -> Column:
    """Decode a raw field produced by :func:`cut`."""
    if escapes != EscapeMode.DECODE:
        return raw_field
    decoded = regexp_replace(raw_field, r"(?s)\\(.)", "$1")
    return when(~raw_field.contains("\\"), raw_field).when(
        raw_field != NULL_MARKER, decoded
    )


def split_fields(line: Column, escapes: EscapeMode = EscapeMode.DECODE) -> Column:
    """Split a line into field values, preserving empty fields, including trailing ones."""
    raw_fields = cut(line, escapes)
    if escapes != EscapeMode.DECODE:
        return raw_fields
    return transform(raw_fields, lambda raw_field: decode_field(raw_field))


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is invalid.

    Integers are an optional sign and ASCII digits, with optional surrounding spaces. Dates are
    parsed from the text before the first space, so a timestamp field can be read as a date.
    """
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast(data_type))
    if data_type == "date":
        return try_parse_date(substring_index(text, " ", 1))
    return text.try_cast(data_type)


def ends_in_escape(line: Column) -> Column:
    """Return whether the line's newline was escaped, so the record continues on the next line."""
    return line.endswith("\\") & _replace(line, r"\\", "").endswith("\\")


def encode_record(schema: StructType) -> Column:
    """Encode a row of ``schema`` in the export format, without the trailing newline."""
    return concat_ws(
        ",", *(coalesce(_encode_field(field), lit(NULL_MARKER)) for field in schema)
    )


def is_complete_record(line: Column, schema: StructType) -> Column:
    """Return whether a line of :func:`encode_record` output is guaranteed to be a complete record.

    Each line of a multiline record either ends in an escape or is the last and has too few fields.
    This does not hold if the first field can contain a newline, so the result is then always false.
    """
    if not isinstance(schema[0].dataType, NumericType):
        return lit(False)
    stripped_line = _replace(_replace(line, r"\\", ""), r"\,", "")
    fields = when(line.contains(r"\,"), stripped_line).otherwise(line)
    # Lines contain no newlines, so a sentinel newline's position counts fields without a split.
    field_count = find_in_set(lit("\n"), concat(fields, lit(",\n"))) - 1
    return (field_count == len(schema)) & ~ends_in_escape(line)


def _encode_field(field: StructField) -> Column:
    text = col("`" + field.name.replace("`", "``") + "`").cast("string")
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return substring_index(text, ".", 1)
    if not isinstance(field.dataType, NumericType):
        for special_char in ("\\", ",", "\n"):
            text = _replace(text, special_char, "\\" + special_char)
    return text


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
