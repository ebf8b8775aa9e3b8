"""Parse and validate export lines or table rows into typed records.

A records DataFrame has the layout's fields and four more columns: ``line_no``, ``origin`` (the
source file and line number, if known), ``value`` (the record as export text) and ``reason`` (the
reject reason, or null for a valid record).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from daytally.functions.delimited import (
    EscapeMode,
    cut,
    encode_record,
    decode_field,
    cast_field,
)
from daytally.sources.layouts import Field, Layout
from daytally.sources.lines import SPLIT_KEY

# Reject reasons in order of precedence. Only the first that applies is reported.
SHORT_LINE = "short_line"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
MISSING_TEXT = "missing_text"


def parse_lines(
    lines: DataFrame, layout: Layout, escape_mode: EscapeMode = EscapeMode.DECODE
) -> DataFrame:
    """Parse and validate each ``(line_no, line)`` row independently. Works on batches and streams.

    Any source location columns in the input are preserved.
    """
    raw_fields = col("pieces")
    if "origin" not in lines.columns:
        lines = lines.withColumn("origin", _null_origin())
    location_columns = [
        "line_no",
        "origin",
        *(name for name in SPLIT_KEY if name in lines.columns),
    ]
    passthrough_columns = [*location_columns, "line"]
    decoded_df = lines.select(
        *passthrough_columns, cut(col("line"), escape_mode).alias("pieces")
    ).select(
        *passthrough_columns,
        size(raw_fields).alias("width"),
        *(
            decode_field(get(raw_fields, field.position), escape_mode).alias(field.name)
            for field in layout.fields
        ),
    )
    typed_columns = (
        cast_field(col(f.name), f.data_type).alias(f.name) for f in layout.fields
    )
    # This one-row generator blocks predicate pushdown. Without it, Spark would inline the whole
    # split expression into a downstream filter once for every field that the filter references.
    typed_df = decoded_df.select(
        *passthrough_columns, inline(array(struct("width", *typed_columns)))
    )
    short_line_reason = when(col("width") < layout.width, SHORT_LINE)
    return typed_df.select(
        *location_columns,
        *(field.name for field in layout.fields),
        col("line").alias("value"),
        coalesce(short_line_reason, _parse_failure_reason(layout)).alias("reason"),
    )


def validate_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Convert typed rows to records, marking only those missing a required field as invalid.

    Valid and invalid rows are scanned separately. The first scan can then prune unused columns,
    and the second, which needs every column for ``value``, skips row groups that have no nulls.
    """
    columns = [
        lit(None).cast("bigint").alias("line_no"),
        _null_origin().alias("origin"),
        *(_cast_field(df, field).alias(field.name) for field in layout.fields),
        encode_record(df.schema).alias("value"),
    ]
    null_checks = (
        _is_field_missing(df, field) for field in layout.fields if field.required
    )
    has_missing_field = reduce(or_, null_checks, lit(False))
    valid_records = df.filter(~has_missing_field).select(
        *columns, lit(None).cast("string").alias("reason")
    )
    return valid_records.union(
        df.filter(has_missing_field).select(*columns, _parse_failure_reason(layout))
    )


def is_invalid() -> Column:
    return col("reason").isNotNull()


def prune_for_cache(records: DataFrame, keep_text: Column | None = None) -> DataFrame:
    """Null out ``value`` and ``origin`` on valid records to reduce cache size.

    Records that match ``keep_text`` are left unchanged.
    """
    needs_text = is_invalid() if keep_text is None else is_invalid() | keep_text
    return records.withColumns(
        {n: when(needs_text, col(n)) for n in ("value", "origin")}
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records with ``line_no`` and the layout's fields."""
    return records.filter(~is_invalid()).drop("origin", "value", "reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with ``line_no``, ``value``, ``reason`` and ``file``."""
    return add_source_location(records.filter(is_invalid())).select(
        "line_no", "value", "reason", "file"
    )


def add_source_location(records: DataFrame) -> DataFrame:
    """Add the source ``file`` and make ``line_no`` relative to it, for records read from text."""
    location_columns = {
        "file": col("origin.file"),
        "line_no": coalesce("origin.line_no", "line_no"),
    }
    return records.withColumns(location_columns)


def _null_origin() -> Column:
    return lit(None).cast("struct<file: string, line_no: bigint>")


def _cast_field(df: DataFrame, field: Field) -> Column:
    return df[field.position].try_cast(field.data_type)


def _is_field_missing(df: DataFrame, field: Field) -> Column:
    """Return a predicate that is true where the field is null after casting.

    A timestamp-to-date cast cannot fail, so it is skipped to allow predicate pushdown.
    """
    _, source_type = df.dtypes[field.position]
    if field.data_type == "date" and source_type.startswith("timestamp"):
        return df[field.position].isNull()
    return _cast_field(df, field).isNull()


def _parse_failure_reason(layout: Layout) -> Column:
    checks = [
        when(col(field.name).isNull(), reason)
        for reason in (BAD_NUMBER, BAD_DATE, MISSING_TEXT)
        for field in layout.fields
        if field.required and _get_reject_reason(field) == reason
    ]
    return coalesce(*checks) if checks else lit(None).cast("string")


def _get_reject_reason(field: Field) -> str:
    if field.data_type == "string":
        return MISSING_TEXT
    return BAD_DATE if field.data_type.startswith(("date", "timestamp")) else BAD_NUMBER
