"""Summary dates, calendar keys and time arithmetic.

Marketplace timestamps have no time zone. These helpers avoid applying ``date_format``,
``date_trunc`` and ``timestampdiff`` to them, because those functions convert through the session
time zone and shift timestamps that fall in a daylight saving time gap.
"""

import re
from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    add_months,
    call_function,
    current_date,
    date_add,
    date_format,
    dayofmonth,
    expr,
    hour,
    make_dt_interval,
    month,
    to_date,
    when,
    year,
)

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: date | str) -> date:
    """Parse a date or strict ``yyyy-MM-dd`` string, raising ValueError for anything else."""
    if re.fullmatch(_ISO_DATE, str(value)):
        with suppress(ValueError):
            return date.fromisoformat(str(value))
    raise ValueError(f"{value!r} is not a calendar date written yyyy-MM-dd")


def session_now(spark: SparkSession) -> datetime:
    """Return the current local time in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def summary_date(spark: SparkSession, sum_for: date | str | None) -> date:
    """Return the date to summarise, defaulting to yesterday."""
    if sum_for is None:
        return session_now(spark).date() - timedelta(days=1)
    return parse_date(sum_for)


def date_literal(day: date) -> Column:
    return expr(f"DATE'{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ'{timestamp.isoformat(sep=' ')}'")


def try_parse_date(text: Column) -> Column:
    """Parse a column with the same rules as :func:`parse_date`, returning null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def year_month(day: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer, such as 201503."""
    return (year(day) * 100 + month(day)).alias("year_month")


def day_key_columns(day: Column | str) -> list[Column]:
    """Return the ``year_month`` and ``day`` key columns shared by all summary tables."""
    return [year_month(day), dayofmonth(day).alias("day")]


def date_from_keys() -> Column:
    """Build a date from a summary row's ``year_month`` and ``day`` columns."""
    return expr("make_date(year_month DIV 100, year_month % 100, day)")


def day_key_values(day: date) -> dict[str, int]:
    """Return the values of :func:`day_key_columns` for a single date."""
    return {"year_month": day.year * 100 + day.month, "day": day.day}


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp + seconds * expr("INTERVAL 1 SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", end - start, expr("INTERVAL 1 SECOND"))


def day_offset(days: Column | int, today: date | None = None) -> Column:
    """Return today plus ``days`` as a ``yyyy-MM-dd`` string."""
    return date_add(_today(today), days).cast("string")


def month_offset(months: Column | int, today: date | None = None) -> Column:
    """Return this month plus ``months`` as a ``yyyy-MM`` string, never skipping short months."""
    return date_format(add_months(_today(today), months), "yyyy-MM")


def _today(today: date | None) -> Column:
    return current_date() if today is None else date_literal(today)
