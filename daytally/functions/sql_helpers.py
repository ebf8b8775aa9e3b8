"""Helper functions available to every ad-hoc SQL statement.

- ``day_offset(n)``: today plus n days, as a ``yyyy-MM-dd`` string;
- ``month_offset(n)``: this month plus n months, as a ``yyyy-MM`` string;
- ``is_paid(status)``: whether an order or item with this status was paid for;
- ``order_extra(extra_json)``: an order's ``source`` and ``tags``; null if the JSON is malformed.

All expand to built-in expressions, so a filter on ``day_offset(-1)`` is constant-folded and
pushed down to the file scan.

With an integer argument, ``date`` and ``month`` are aliases for the offsets. Spark's built-ins of
the same names do not accept numbers, and are unchanged for dates, timestamps and strings.
"""

import re
import threading
from collections.abc import Callable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException, QueryContextType
from pyspark.sql import SparkSession

from daytally.functions.codes import UNPAID_STATUSES
from daytally.functions.json_text import TEXT, TEXT_ARRAY, parse_json_fields_sql

# Matches whitespace and comments before a statement's first keyword.
PREAMBLE = r"(?:\s|--[^\n]*|/\*(?s:.*?)\*/)*+"

_DAY_OFFSET_SQL = "string(date_add({today}, int({n})))"
_MONTH_OFFSET_SQL = "date_format(add_months({today}, int({n})), 'yyyy-MM')"
_OFFSET_MACROS = {"day_offset": _DAY_OFFSET_SQL, "month_offset": _MONTH_OFFSET_SQL}
_DATE_MACROS = _OFFSET_MACROS | {"date": _DAY_OFFSET_SQL, "month": _MONTH_OFFSET_SQL}
_INTEGER_TYPES = {'"TINYINT"', '"SMALLINT"', '"INT"', '"BIGINT"'}
_NUMBER = re.compile(r"\s*[+-]?\s*[0-9]+\s*")

# Quoted text and comments are matched only to skip any parentheses inside them.
_BRACKETS = re.compile(
    r"""
    \br'[^']*' | \br"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*`
    | --[^\n]* | /\*.*?\*/
    | (?: (?<![\w.]) (?P<name>date|month|day_offset|month_offset) \s* )? (?P<open>\()
    | (?P<close>\))
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

_FUNCTIONS = {
    "is_paid": ("status INT", f"status NOT IN {UNPAID_STATUSES}"),
    "order_extra": (
        "extra STRING",
        parse_json_fields_sql("extra", source=TEXT, tags=TEXT_ARRAY),
    ),
}
_registration_lock = threading.Lock()


def register_sql_helpers(spark: SparkSession, statement: str) -> None:
    """Register the date-independent helper functions that ``statement`` references."""
    with _registration_lock:
        for name, (parameter, body) in _FUNCTIONS.items():
            if name in statement.lower():
                spark.sql(
                    f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameter}) RETURN {body}"
                )


class _MacroCall(NamedTuple):
    name: str
    argument: str
    start: int
    end: int

    @property
    def wording(self) -> tuple[str, str]:
        return self.name, "".join(self.argument.lower().split())


class DatedStatement:
    """A SQL statement whose ``text`` has its date macros expanded relative to ``today``.

    The date is inlined in the statement rather than held in session state, so statements for
    different dates can run concurrently. ``today`` defaults to the current date.
    """

    def __init__(self, statement: str, today: date | None = None):
        self.text = statement
        self._today = (
            "current_date()" if today is None else f"DATE '{today.isoformat()}'"
        )
        self._written_out: set[tuple[str, str]] = set()
        while self._write_out(
            lambda c: c.name in _OFFSET_MACROS or _NUMBER.fullmatch(c.argument)
        ):
            pass

    def mend(self, error: AnalysisException) -> bool:
        """Expand the ``date`` or ``month`` call that caused ``error``; return False if none did.

        Argument types are only known to Spark's analyzer, whose error gives the call's position.
        It can also fail on a duplicate of an already expanded call, for example in ``ORDER BY``.
        """
        contexts = (
            c
            for c in error.getQueryContext()
            if c.contextType() == QueryContextType.SQL
        )
        pos = next(
            (context.startIndex() for context in contexts if not context.objectName()),
            -1,
        )
        error_params = error.getMessageParameters() or {}
        if error_params.get("srcType", error_params.get("inputType")) in _INTEGER_TYPES:
            return self._write_out(lambda call: call.start == pos)
        return self._write_out(
            lambda c: c.start <= pos < c.end and c.wording in self._written_out
        )

    def undated(self, column: str) -> str:
        """Replace the inlined date in a result column name so the name is stable across dates."""
        return re.sub(
            rf"(date_add|add_months)\({self._today},", r"\1(current_date(),", column
        )

    def _write_out(self, predicate: Callable[[_MacroCall], object]) -> bool:
        call = next(filter(predicate, _find_macro_calls(self.text)), None)
        if call:
            expression = _DATE_MACROS[call.name].format(
                today=self._today, n=call.argument
            )
            self.text = self.text[: call.start] + expression + self.text[call.end :]
            self._written_out.add(call.wording)
        return call is not None


def _find_macro_calls(text: str) -> Iterator[_MacroCall]:
    stack = []
    for token in _BRACKETS.finditer(text):
        if token["open"]:
            stack.append(token)
        elif token["close"] and stack and (open_token := stack.pop())["name"]:
            argument = text[open_token.end() : token.start()]
            yield _MacroCall(
                open_token["name"].lower(), argument, open_token.start(), token.end()
            )
