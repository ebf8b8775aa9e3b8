"""Maintenance jobs that rebuild, purge and report on the SQL job results and status tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from daytally.functions.dates import session_now
from daytally.operators import job_log
from daytally.sinks.warehouse import Warehouse


def rebuild_results(
    runs: DataFrame, results: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the results table from the latest run for each job and date."""
    warehouse.job_results.load(job_log.get_latest_run_results(runs, results))
    return warehouse.job_results.read()


def rebuild_status(runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each job's latest duration and outcome, unless the stored status is newer."""
    warehouse.job_status.upsert(job_log.get_latest_status(runs))
    return warehouse.job_status.read()


def purge_results(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Delete expired result rows and report what was purged and retained per job and date.

    Also compacts the status rows written by individual jobs since the last purge.
    """
    warehouse.job_status.compact()
    return warehouse.job_results.purge(now or session_now(warehouse.spark))


def job_overview(warehouse: Warehouse) -> DataFrame:
    """Return each job's stored row count, error row count and latest status."""
    error_count = count(job_log.error_message())
    counts_df = (
        warehouse.job_results.read()
        .groupBy("job_id")
        .agg(count("*").alias("stored_rows"), error_count.alias("error_rows"))
    )
    status_df = warehouse.job_status.read().select(
        "job_id", "last_exec_stat", "last_time_cost"
    )
    return counts_df.join(status_df, "job_id", "full").fillna(
        0, ["stored_rows", "error_rows"]
    )
