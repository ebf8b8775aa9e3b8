"""JSON encoding of rows and strict JSON parsing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

# For a string field, Spark's parser returns non-string values as raw JSON, so 7 and "7" are
# indistinguishable. Prefix every string, including keys, with "s", which no other JSON value starts
# with. Unlike parsing to VARIANT, this accepts duplicate keys regardless of session config.
_MARK_STRINGS = r"""regexp_replace({text}, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1')"""

# The parser also ignores trailing content after the first value. To detect it, parse the input as
# the first element of a two-element array. The second is a sentinel holding the input's hash, and
# is only in second position if there is no trailing content. Binding the result to a lambda
# variable makes Spark parse once for all references to it.
_STRICT_OBJECT = """
    transform(
        array(from_json(
            concat('{{"pair":[', {marked}, ',{{"seal":', xxhash64({text}), '}}]}}'),
            'pair array<struct<{members}, seal: bigint>>, malformed string',
            map(
                'allowSingleQuotes', 'false',
                'allowNonNumericNumbers', 'false',
                'columnNameOfCorruptRecord', 'malformed'
            )
        )),
        parsed -> CASE
            WHEN parsed.malformed IS NULL
                AND get(parsed.pair, 0) IS NOT NULL
                AND get(parsed.pair, 1).seal = xxhash64({text})
            THEN named_struct({values})
        END
    )[0]
"""

# SQL templates that extract a field by type. Missing fields and type mismatches yield null.
TEXT = "if(startswith({member}, 's'), substr({member}, 2), NULL)"
INTEGER = "if({member} RLIKE '^-?[0-9]+$', try_cast({member} AS BIGINT), NULL)"
TEXT_ARRAY = """
    transform(
        filter(
            if(startswith({member}, '['), from_json({member}, 'array<string>'), NULL),
            element -> startswith(element, 's')
        ),
        element -> substr(element, 2)
    )
"""


def row_as_json() -> Column:
    """Encode the row as a compact JSON object in column order, omitting null fields."""
    return to_json(struct("*"), {"ignoreNullFields": "true"})


def json_array(documents: Iterable[str]) -> str:
    """Join JSON strings into a JSON array, the format used for job responses."""
    return f"[{','.join(documents)}]"


def parse_json_fields(column: str, **field_types: str) -> Column:
    """Parse the named fields into a struct, or null unless the input is exactly one JSON object.

    Field types are ``TEXT``, ``INTEGER`` (64-bit) or ``TEXT_ARRAY`` (an array's string elements).
    """
    return expr(parse_json_fields_sql(column, **field_types))


def parse_json_fields_sql(column: str, **field_types: str) -> str:
    """Build the SQL expression for :func:`parse_json_fields`."""
    field_exprs = (
        f"'{name}', " + template.format(member=f"get(parsed.pair, 0).`s{name}`")
        for name, template in field_types.items()
    )
    return _STRICT_OBJECT.format(
        text=column,
        marked=_MARK_STRINGS.format(text=column),
        members=", ".join(f"`s{name}`: string" for name in field_types),
        values=", ".join(field_exprs),
    )
