"""Ad-hoc SQL job: run a statement and either return its results directly or store them."""

import json
import logging
import re
import threading
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from daytally.functions.dates import session_now, timestamp_literal
from daytally.functions.json_text import json_array, row_as_json
from daytally.functions.sql_helpers import (
    PREAMBLE,
    DatedStatement,
    register_sql_helpers,
)
from daytally.operators.job_log import (
    DEFAULT_TTL,
    ERROR_ROWID,
    STATUS_FAILED,
    STATUS_SUCCEEDED,
    is_unexpired,
)
from daytally.sinks.run_log import format_error
from daytally.sinks.warehouse import Warehouse

# Default maximum number of rows returned directly to the caller.
DEFAULT_ROW_LIMIT = 200

_SCRIPT = re.compile(rf"{PREAMBLE}BEGIN\b", re.IGNORECASE)


class ResultOrder(StrEnum):
    """Which rows a synchronous query returns, and in what order."""

    TEXT = "text"
    """The top rows by JSON string, descending. Deterministic, but ignores any ``ORDER BY``."""
    STATEMENT = "statement"
    """The first rows, in the order the statement returns them."""


def run_sql(
    spark: SparkSession,
    statement: str,
    today: date | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement against the session's catalog. Commands execute eagerly.

    The statement may call the functions in :mod:`daytally.functions.sql_helpers`, such as
    ``day_offset(n)`` and ``month_offset(n)``, and use ``:name`` parameters bound from ``args``.
    """
    register_sql_helpers(spark, statement)
    dated_statement = DatedStatement(statement, today)
    while True:
        try:
            with _suppress_sql_error_logs():
                df = spark.sql(dated_statement.text, dict(args) if args else None)
        except AnalysisException as error:
            # A script may have partially executed, so it is not safe to retry.
            if _SCRIPT.match(statement) or not dated_statement.mend(error):
                raise
        else:
            column_names = [dated_statement.undated(name) for name in df.columns]
            return df if column_names == df.columns else df.toDF(*column_names)


def query_result_rows(
    spark: SparkSession,
    statement: str,
    size: int = DEFAULT_ROW_LIMIT,
    order: ResultOrder = ResultOrder.TEXT,
    today: date | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return up to ``size`` result rows, each with a 1-based ``position`` and a JSON ``result``."""
    limited_df = _limit_rows(run_sql(spark, statement, today, args), size, order)
    position = row_number().over(Window.orderBy("arrival")).alias("position")
    return limited_df.withColumn("arrival", monotonically_increasing_id()).select(
        position, "result"
    )


def answer(
    spark: SparkSession,
    statement: str,
    size: int = DEFAULT_ROW_LIMIT,
    order: ResultOrder = ResultOrder.TEXT,
    today: date | None = None,
    args: Mapping[str, object] | None = None,
) -> str:
    """Return the results of :func:`query_result_rows` as a JSON array string. Errors propagate."""
    limited_df = _limit_rows(run_sql(spark, statement, today, args), size, order)
    return json_array(row.result for row in limited_df.collect())


def store_results(
    warehouse: Warehouse,
    statement: str,
    job_id: str,
    ttl: int = DEFAULT_TTL,
    now: datetime | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Store every result row as JSON for ``ttl`` seconds, and record the job's status.

    The rows overwrite those of the same job and date, and become visible only once all are
    written. If the statement fails, a single error row is stored instead, the job is marked as
    failed, and the error is re-raised. ``now`` sets the run date and the start of the TTL. Jobs
    with different ids may run concurrently. Returns the stored rows.
    """
    if ttl < 0:
        raise ValueError(f"ttl must not be negative, but is {ttl}")
    spark = warehouse.spark
    now = now or session_now(spark)
    run_id = time.time_ns()
    start_time = time.monotonic()
    single_row_df = spark.range(1, numPartitions=1)
    metadata_cols = {
        "run_id": lit(run_id),
        "written_at": timestamp_literal(now),
        "expires_at": timestamp_literal(now + timedelta(seconds=ttl)),
    }

    def write_results(df: DataFrame) -> None:
        results_df = df.toDF("rowid", "result").withColumns(metadata_cols)
        warehouse.job_results.replace(job_id, now.date(), results_df)

    def write_status(status: int) -> None:
        elapsed_seconds = time.monotonic() - start_time
        status_cols = {
            "job_id": lit(job_id),
            "run_id": lit(run_id),
            "last_time_cost": lit(int(elapsed_seconds)),
            "last_exec_stat": lit(status),
            "finished_at": timestamp_literal(now + timedelta(seconds=elapsed_seconds)),
        }
        warehouse.job_status.put(job_id, single_row_df.withColumns(status_cols))

    try:
        write_results(
            run_sql(spark, statement, now.date(), args).select(
                expr("uuid()"), row_as_json()
            )
        )
    except Exception as error:
        write_results(single_row_df.select(lit(ERROR_ROWID), lit(_error_json(error))))
        write_status(STATUS_FAILED)
        raise
    write_status(STATUS_SUCCEEDED)
    return warehouse.job_results.read_job(job_id, now.date())


def read_results(
    warehouse: Warehouse,
    job_id: str,
    day: date | None = None,
    size: int = DEFAULT_ROW_LIMIT,
    now: datetime | None = None,
) -> str:
    """Return a job's unexpired rows for ``day`` (default today), formatted like :func:`answer`."""
    now = now or session_now(warehouse.spark)
    unexpired_df = warehouse.job_results.read_job(job_id, day or now.date()).filter(
        is_unexpired(now)
    )
    rows = unexpired_df.select("result").orderBy(desc("result")).take(size)
    return json_array(row.result for row in rows)


@contextmanager
def _suppress_sql_error_logs() -> Iterator[None]:
    """Suppress this thread's SQL error logs, which PySpark emits even for errors a retry fixes."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    thread_id = threading.get_ident()

    def is_from_other_thread(record: logging.LogRecord) -> bool:
        return record.thread != thread_id

    logger.addFilter(is_from_other_thread)
    try:
        yield
    finally:
        logger.removeFilter(is_from_other_thread)


def _limit_rows(df: DataFrame, size: int, order: ResultOrder) -> DataFrame:
    """Return up to ``size`` rows as JSON. Each task keeps only its top N, avoiding a full sort."""
    result_col = row_as_json().alias("result")
    if ResultOrder(order) == ResultOrder.TEXT:
        return df.select(result_col).orderBy(desc("result")).limit(size)
    return df.limit(size).select(result_col)


def _error_json(error: Exception) -> str:
    return json.dumps({"error": format_error(error)}, separators=(",", ":"))
