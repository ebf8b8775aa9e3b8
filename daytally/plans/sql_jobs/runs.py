"""Run the ad-hoc SQL job from request to stored results, and maintain its tables."""

from contextlib import suppress
from datetime import date, datetime, time, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from daytally import reports
from daytally.jobs import housekeeping
from daytally.jobs.dispatch import run_job
from daytally.jobs.parameters import RequestError
from daytally.jobs.sql import ResultOrder, query_result_rows, store_results
from daytally.operators import job_log
from daytally.parallel import run_in_parallel
from daytally.plans import CLOSED_DAY, DAY_AFTER_SALE, SALE_MONTH_CLOSE
from daytally.sinks.run_log import DEAL_METRICS
from daytally.sinks.warehouse import Warehouse
from daytally.sources.tables import ParquetFolder, register_tables

DATABASE_TABLES = (
    "order_items",
    "shop_orders",
    "order_pays",
    "shop_users",
    "user_profiles",
    "register_refs",
)

ORDER_LISTING_SQL = """
    SELECT id, fee, substring_index(cast(created_at AS STRING), '.', 1) AS created_at, buyer_id
    FROM shop_orders
"""
ORDER_FEES_SQL = "SELECT id, fee FROM shop_orders"

_MISSING_TABLE_SQL = "SELECT id, fee FROM table_that_does_not_exist"
_RESULT_COLUMNS = ("run_id", "rowid", "job_id", "datetime", "result")


def sql_sync_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Run the order listing synchronously and return the 200 lexicographically greatest JSON rows."""
    register_tables(ParquetFolder(spark, data_root), ["shop_orders"])
    return query_result_rows(spark, f"{ORDER_LISTING_SQL} ORDER BY id")


def sql_sync_query_order(
    spark: SparkSession, data_root: str, size: int = 20
) -> DataFrame:
    """Return the latest orders synchronously as JSON rows, preserving the statement's sort order."""
    register_tables(ParquetFolder(spark, data_root), ["shop_orders"])
    latest_orders_sql = (
        f"{ORDER_LISTING_SQL} ORDER BY shop_orders.created_at DESC NULLS LAST, id DESC"
    )
    return query_result_rows(spark, latest_orders_sql, size, ResultOrder.STATEMENT)


def sql_any_statement(
    spark: SparkSession,
    data_root: str,
    statement: str | None = None,
    job_id: str | None = "adhoc",
) -> DataFrame:
    """Run any statement over the six database tables, by default the monthly activity report.

    Its rows are stored under ``job_id``, or returned synchronously if that is None.
    """
    register_tables(ParquetFolder(spark, data_root), DATABASE_TABLES)
    statement = statement or reports.statement("monthly_activity")
    if job_id is None:
        return query_result_rows(spark, statement)
    stored_results = store_results(Warehouse.in_scratch(spark), statement, job_id)
    return stored_results.select("job_id", "datetime", "result")


def sql_async_job(
    spark: SparkSession, data_root: str, now: datetime = SALE_MONTH_CLOSE
) -> DataFrame:
    """Store all paid order items as job results with a two-minute TTL, and return the stored rows."""
    register_tables(ParquetFolder(spark, data_root), ["order_items"])
    paid_items_sql = "SELECT order_id, product_id, fee, quantity FROM order_items WHERE is_paid(status)"
    stored_results = store_results(
        Warehouse.in_scratch(spark), paid_items_sql, "1", ttl=120, now=now
    )
    return stored_results.select("job_id", "datetime", "rowid", "result", "expires_at")


def sql_async_failure(
    spark: SparkSession, data_root: str, now: datetime = SALE_MONTH_CLOSE
) -> DataFrame:
    """Simulate two of three jobs failing on their second run, and summarise the result store.

    One fails when its statement is analysed, the other while its rows are being written.
    """
    register_tables(ParquetFolder(spark, data_root), ["shop_orders"])
    warehouse = Warehouse.in_scratch(spark)
    run_in_parallel(
        spark,
        partial(store_results, warehouse, ORDER_FEES_SQL, now=now),
        ["1", "2", "3"],
    )
    failing_statements = {
        "1": _MISSING_TABLE_SQL,
        "2": f"{ORDER_FEES_SQL} UNION ALL SELECT count(*), raise_error('drill') FROM shop_orders",
    }
    for job_id, statement in failing_statements.items():
        with suppress(PySparkException, Py4JJavaError):
            store_results(warehouse, statement, job_id, now=now)
    return housekeeping.job_overview(warehouse)


def sql_async_rerun(
    spark: SparkSession, data_root: str, now: datetime = SALE_MONTH_CLOSE
) -> DataFrame:
    """Simulate reruns of two jobs over the previous two days, and return the unexpired results."""
    register_tables(ParquetFolder(spark, data_root), ["shop_orders"])
    warehouse = Warehouse.in_scratch(spark)
    for job_id, days_ago, statement in (
        ("1", 2, ORDER_FEES_SQL),
        ("1", 1, ORDER_FEES_SQL),
        ("01", 1, ORDER_FEES_SQL),
        ("1", 1, f"{ORDER_FEES_SQL} WHERE is_paid(status)"),
        ("01", 1, f"{ORDER_FEES_SQL} WHERE false"),
    ):
        store_results(warehouse, statement, job_id, now=now - timedelta(days=days_ago))
    return warehouse.job_results.live(now).select("job_id", "datetime", "result")


def job_run_log(
    spark: SparkSession, data_root: str, today: date = DAY_AFTER_SALE
) -> DataFrame:
    """Submit eight requests, of which one is rejected and one fails, and return the run log."""
    warehouse = Warehouse.in_scratch(spark)
    yesterday = today - timedelta(days=1)
    deals_path, references_path, users_path = job_log.SUMMARY_PATHS
    requests = (
        (deals_path, {}),
        (references_path, {"sum_for": str(yesterday)}),
        (users_path, {"sum_for": str(yesterday)}),
        (deals_path, {"sum_for": "2015-3-10"}),
        (job_log.SQL_PATH, {"sql": "SELECT count(*) AS orders FROM shop_orders"}),
        (job_log.SQL_PATH, {"sql": _MISSING_TABLE_SQL, "job_id": "1"}),
        (job_log.SQL_PATH, {"sql": ORDER_FEES_SQL, "job_id": "1"}),
        (deals_path, {"sum_for": str(CLOSED_DAY)}),
    )
    location_params = {
        "data_root": str(data_root),
        "warehouse": warehouse.location.path,
    }
    for hour, (path, params) in enumerate(requests):
        with suppress(RequestError, AnalysisException):
            run_job(
                spark,
                path,
                location_params | params,
                now=datetime.combine(today, time(hour)),
            )
    position = row_number().over(Window.partitionBy("logged_on").orderBy("started_at"))
    columns = ("job_path", "job_id", "sum_for", "outcome", "elapsed_ms", *DEAL_METRICS)
    return warehouse.job_runs.read().select(position.alias("position"), *columns)


def job_results_replace(spark: SparkSession, data_root: str) -> DataFrame:
    """Rebuild the results table from the logs, keeping the latest run's rows per job and date."""
    logs = ParquetFolder(spark, data_root)
    runs = logs.table("job_runs")
    results = logs.table("job_results")
    stored_results = housekeeping.rebuild_results(
        runs, results, Warehouse.in_scratch(spark)
    )
    return stored_results.select(*_RESULT_COLUMNS)


def job_results_live(
    spark: SparkSession, data_root: str, now: datetime = SALE_MONTH_CLOSE
) -> DataFrame:
    """Return the logged result rows that have not expired."""
    results = job_log.to_stored_results(_read_result_log(spark, data_root))
    return results.filter(job_log.is_unexpired(now)).select(
        *_RESULT_COLUMNS, "expires_at"
    )


def job_results_purge(
    spark: SparkSession, data_root: str, now: datetime = SALE_MONTH_CLOSE
) -> DataFrame:
    """Load all logged result rows into a store, purge it, and report what is deleted and retained."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.job_results.load(
        job_log.to_stored_results(_read_result_log(spark, data_root))
    )
    return housekeeping.purge_results(warehouse, now)


def job_results_read_back(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute totals per run and label from the logged JSON results."""
    return job_log.aggregate_by_label(_read_result_log(spark, data_root))


def job_results_changes(spark: SparkSession, data_root: str) -> DataFrame:
    """Diff each job's stored results between successive run dates: unchanged, added, removed."""
    logs = ParquetFolder(spark, data_root)
    return job_log.diff_results_between_dates(
        logs.table("job_runs"), logs.table("job_results")
    )


def job_error_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise the logged failures by type, with the partial results they left behind."""
    return job_log.summarise_failures_by_type(_read_result_log(spark, data_root))


def job_status_latest(spark: SparkSession, data_root: str) -> DataFrame:
    """Rebuild the status table from the run log, with each job's latest duration and outcome."""
    runs = ParquetFolder(spark, data_root).table("job_runs")
    return housekeeping.rebuild_status(runs, Warehouse.in_scratch(spark)).drop(
        "finished_at"
    )


def _read_result_log(spark: SparkSession, data_root: str) -> DataFrame:
    return ParquetFolder(spark, data_root).table("job_results")
