"""Nightly pipeline: snapshot the source tables, then write the three daily summaries."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from daytally.files import Location
from daytally.functions.dates import day_key_values, summary_date
from daytally.jobs.intake import BadInputError, Mode
from daytally.jobs.summaries import (
    summarise_deals,
    summarise_references,
    summarise_users,
)
from daytally.jobs.transfer import copy_tables
from daytally.parallel import run_in_parallel
from daytally.sinks.table import having
from daytally.sinks.warehouse import DAY_KEY, SUMMARY_GROUPS, Warehouse
from daytally.sources.data_root import Snapshots
from daytally.sources.layouts import SUMMARY_INPUTS
from daytally.sources.tables import TableSource

_log = logging.getLogger(__name__)

_CLOSED_MARKER = "closed"


def run_night(
    source: TableSource,
    root: Snapshots,
    warehouse: Warehouse,
    sum_for: date | str | None = None,
    mode: Mode = Mode.QUARANTINE,
) -> DataFrame:
    """Run the nightly pipeline and return the result of :func:`read_daily_metrics`.

    Each completed step writes a marker to the warehouse, so a restart runs only the pending steps
    and does not copy the database again. If the previous attempt completed, or its snapshots
    failed strict-mode validation, the pipeline starts from the beginning.
    """
    day = summary_date(root.spark, sum_for)
    snapshot_steps = {
        f"snapshot_{layout.table}": partial(copy_tables, source, [layout.table], root)
        for layout in SUMMARY_INPUTS
    }
    summary_steps = {
        job.__name__: partial(job, root, warehouse, day, mode)
        for job in (summarise_deals, summarise_references, summarise_users)
    }
    attempt_dir = _get_or_create_attempt(
        warehouse.location / "_nights" / day.isoformat()
    )
    try:
        _run_pending_steps(snapshot_steps, attempt_dir)
        _run_pending_steps(summary_steps, attempt_dir)
    except BadInputError:
        (attempt_dir / _CLOSED_MARKER).create()
        raise
    (attempt_dir / _CLOSED_MARKER).create()
    return read_daily_metrics(warehouse, day)


def read_daily_metrics(warehouse: Warehouse, day: date) -> DataFrame:
    """Return all summaries for ``day``, unpivoted to ``summary, group_code, measure, amount``."""
    metric_dfs = []
    for table_name, group_cols in SUMMARY_GROUPS.items():
        day_df = warehouse.table(table_name).filter(having(**day_key_values(day)))
        id_cols = {
            "summary": lit(table_name.removesuffix("_summary")),
            "group_code": coalesce(*group_cols, lit(0)),
        }
        measure_cols = day_df.drop(*DAY_KEY, *group_cols).columns
        metric_dfs.append(
            day_df.withColumns(id_cols).unpivot(
                [*id_cols], measure_cols, "measure", "amount"
            )
        )
    return reduce(DataFrame.union, metric_dfs)


def _run_pending_steps(
    steps: Mapping[str, Callable[[], object]], attempt_dir: Location
) -> None:
    def run_step(name: str) -> None:
        marker = attempt_dir / name
        if marker.exists():
            _log.info("%s was done before the restart", marker.path)
        else:
            steps[name]()
            marker.create()

    run_in_parallel(attempt_dir.spark, run_step, steps)


def _get_or_create_attempt(run_dir: Location) -> Location:
    """Return the marker directory of the interrupted attempt, if any, or of a new attempt."""
    latest = max(map(int, run_dir.children()), default=1)
    return run_dir / str(
        latest + 1 if (run_dir / str(latest) / _CLOSED_MARKER).exists() else latest
    )
