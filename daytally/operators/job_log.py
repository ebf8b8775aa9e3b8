"""Queries over the job run log and the result log.

Both logs are append-only and may contain duplicate rows. Duplicates are counted once throughout.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lag,
    least,
    lit,
    localtimestamp,
    sequence,
    struct,
    substring_index,
    to_date,
    unix_date,
    when,
)

from daytally.functions.dates import (
    try_parse_date,
    add_seconds,
    timestamp_literal,
    seconds_between,
)
from daytally.functions.json_text import INTEGER, TEXT, parse_json_fields
from daytally.functions.numbers import sum_or_zero
from daytally.operators.latest import latest_per_key
from daytally.operators.skew import salted_join

# Result row TTL in seconds (30 days), unless the job overrides it.
DEFAULT_TTL = 2_592_000

# Row id of the single error row stored by a failed run.
ERROR_ROWID = "1"

# Values of last_exec_stat in the status table.
STATUS_SUCCEEDED = 1
STATUS_FAILED = -1

# Request paths in the run log for SQL queries and the deal, reference and user summaries.
SQL_PATH = "/sql"
DEAL_SUMMARY_PATH = "/job/dealsummary"
SUMMARY_PATHS = (DEAL_SUMMARY_PATH, "/job/refsummary", "/job/usersummary")


def build_status_rows(runs: DataFrame) -> DataFrame:
    """Build a status row for each finished run of a stored job."""
    return _filter_finished_stored_runs(runs).select(
        "job_id",
        "run_id",
        seconds_between(col("started_at"), col("finished_at")).alias("last_time_cost"),
        when(col("error_text").isNull(), STATUS_SUCCEEDED)
        .otherwise(STATUS_FAILED)
        .alias("last_exec_stat"),
        "finished_at",
    )


def get_latest_status(runs: DataFrame) -> DataFrame:
    """Return the status row of each job's most recently finished run."""
    return latest_per_key(
        build_status_rows(runs), ["job_id"], ["finished_at", "run_id"]
    )


def get_summary_requests(runs: DataFrame, job_path: str) -> DataFrame:
    """Return a summary job's requests with the requested ``day`` (null if malformed)."""
    requests = runs.filter(col("job_path") == job_path)
    return requests.select(
        "run_id", "sum_for", _requested_day().alias("day")
    ).distinct()


def find_summary_gaps(runs: DataFrame) -> DataFrame:
    """Find each summary job's dates with no successful run, with failed and stopped run counts.

    A summary is expected for the day before each date in the log's range. That range includes
    runs of every kind, so jobs that stopped running or never ran are also reported.
    """
    stopped = col("stopped")
    failed = col("failed")
    requests = runs.filter(col("job_path").isin(*SUMMARY_PATHS))
    expected = (
        runs.agg(
            sequence(
                F.min(unix_date(_day_before_run())), F.max(unix_date(_day_before_run()))
            ).alias("days")
        )
        .select(explode("days").alias("day"))
        .select(explode(lit(list(SUMMARY_PATHS))), date_from_unix_date("day"))
        .toDF("job_path", "sum_for")
    )
    attempts = (
        requests.select(
            "run_id",
            "job_path",
            _requested_day().alias("sum_for"),
            col("finished_at").isNull().alias("stopped"),
            col("error_text").isNotNull().alias("failed"),
        )
        .distinct()
        .groupBy("job_path", "sum_for")
        .agg(
            count_if(~stopped & ~failed).alias("successes"),
            count_if(~stopped & failed).alias("failed_runs"),
            count_if(stopped).alias("stopped_runs"),
        )
    )
    return (
        expected.join(attempts, ["job_path", "sum_for"], "left")
        .fillna(0)
        .filter(col("successes") == 0)
        .drop("successes")
    )


def to_stored_results(results: DataFrame) -> DataFrame:
    """Deduplicate logged results and replace ``ttl`` with ``expires_at`` for the result store."""
    ttl_seconds = coalesce("ttl", lit(DEFAULT_TTL))
    with_expiry = results.withColumn(
        "expires_at", add_seconds(col("written_at"), ttl_seconds)
    )
    return with_expiry.drop("ttl").distinct()


def is_unexpired(now: datetime | None = None) -> Column:
    """Return whether a result row expires after ``now``, which defaults to the query start time."""
    return col("expires_at") > (
        localtimestamp() if now is None else timestamp_literal(now)
    )


def get_latest_run_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest finished run's results per job and date, or just its error if it failed."""
    joined = salted_join(
        results, _get_latest_runs(runs).select("run_id", "succeeded"), "run_id"
    )
    return to_stored_results(
        joined.filter(col("succeeded") | is_error_row()).drop("succeeded")
    )


def is_error_row() -> Column:
    return col("rowid") == ERROR_ROWID


def error_message() -> Column:
    """Extract the message from an error row. Returns null for non-error or malformed rows."""
    return when(is_error_row(), parse_json_fields("result", error=TEXT)["error"])


def aggregate_by_label(results: DataFrame) -> DataFrame:
    """Parse JSON results, then count rows and sum ``n`` and ``fee`` per run and label."""
    deduplicated = (
        results.filter(~is_error_row()).select("run_id", "rowid", "result").distinct()
    )
    json_fields = parse_json_fields("result", label=TEXT, n=INTEGER, fee=INTEGER)
    parsed = deduplicated.select("run_id", inline(array_compact(array(json_fields))))
    return parsed.groupBy("run_id", "label").agg(
        count("*").alias("row_count"),
        *(sum_or_zero(name).alias(name) for name in ("n", "fee")),
    )


def diff_results_between_dates(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Count rows kept, added and removed since each job's previous result, compared as multisets.

    A job has a result on every date whose latest run succeeded, even if it returned no rows.

    Each result value is compared with its own previous occurrence, and only the aggregated counts
    are partitioned by job, so a very large job is never processed by a single task.
    """
    row_count = col("rows")
    prev_date = col("previous_datetime")
    result_window = Window.partitionBy("job_id", "result").orderBy("datetime")
    successful_runs = (
        _get_latest_runs(runs)
        .filter("succeeded")
        .select("run_id", "job_id", "datetime")
    )
    result_rows = results.filter(~is_error_row()).select("run_id", "rowid", "result")
    daily_counts = (
        salted_join(result_rows, successful_runs, "run_id")
        .distinct()
        .groupBy("job_id", "result", "datetime")
        .agg(count("*").alias("rows"))
        .withColumn("seen_on", lag("datetime").over(result_window))
        .withColumn(
            "again", least(row_count, lag(row_count, default=0).over(result_window))
        )
        .groupBy("job_id", "datetime", "seen_on")
        .agg(F.sum(row_count).alias("rows"), F.sum("again").alias("again"))
        .unionByName(successful_runs, allowMissingColumns=True)
        .groupBy("job_id", "datetime")
        .agg(
            sum_or_zero(row_count).alias("rows"),
            F.max(struct("seen_on", "again")).alias("nearest"),
        )
    )
    job_window = Window.partitionBy("job_id").orderBy("datetime")
    unchanged_count = when(
        col("nearest.seen_on") == prev_date, col("nearest.again")
    ).otherwise(0)
    return (
        daily_counts.withColumn("previous_datetime", lag("datetime").over(job_window))
        .withColumn("previous_rows", lag(row_count).over(job_window))
        .filter(prev_date.isNotNull())
        .select(
            "job_id",
            "datetime",
            prev_date,
            unchanged_count.alias("kept_rows"),
            (row_count - unchanged_count).alias("added_rows"),
            (col("previous_rows") - unchanged_count).alias("removed_rows"),
        )
    )


def summarise_failures_by_type(results: DataFrame) -> DataFrame:
    """Summarise failures and their partial output by error type (the text before the colon)."""
    error_type = substring_index(error_message(), ":", 1).alias("kind")
    error = when(is_error_row(), struct(error_type, "job_id", "written_at")).alias(
        "error"
    )
    runs = (
        results.select("run_id", "rowid", error)
        .distinct()
        .groupBy("run_id")
        .agg(
            F.max("error").alias("error"), count_if(~is_error_row()).alias("other_rows")
        )
    )
    return (
        runs.filter(col("error").isNotNull())
        .select("error.*", "other_rows")
        .groupBy("kind")
        .agg(
            count("*").alias("failures"),
            count_distinct("job_id").alias("jobs"),
            F.sum("other_rows").alias("partial_rows"),
            F.max("written_at").alias("last_failure"),
        )
    )


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest finished run per stored job and ``datetime``, with a ``succeeded`` flag."""
    candidates = _filter_finished_stored_runs(runs).select(
        "job_id",
        to_date("started_at").cast("string").alias("datetime"),
        "started_at",
        "run_id",
        col("error_text").isNull().alias("succeeded"),
    )
    return latest_per_key(candidates, ["job_id", "datetime"], ["started_at", "run_id"])


def _day_before_run() -> Column:
    return to_date("started_at") - 1


def _requested_day() -> Column:
    raw_date = col("sum_for")
    return when(raw_date.isNull(), _day_before_run()).otherwise(
        try_parse_date(raw_date)
    )


def _filter_finished_stored_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("job_id").isNotNull() & col("finished_at").isNotNull())
