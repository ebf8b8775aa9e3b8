"""Registry of predefined runs, and an adapter that wraps analyses as jobs that write their result."""

import inspect
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from daytally.functions.dates import parse_date
from daytally.jobs.dispatch import Job, JobCallable
from daytally.jobs.parameters import Parameters
from daytally.plans.exports import runs as exports
from daytally.plans.insights import runs as insights
from daytally.plans.reports import runs as reports
from daytally.plans.sql_jobs import runs as sql_jobs
from daytally.plans.summaries import runs as summaries

RUNS: dict[str, Callable[..., DataFrame]] = {
    name: run
    for module in (summaries, exports, sql_jobs, reports, insights)
    for name, run in inspect.getmembers(module, inspect.isfunction)
    if run.__module__ == module.__name__ and not name.startswith("_")
}

# The read-only runs. The others either exercise a production job against a scratch warehouse
# or are predefined reports, which are run through the SQL job.
ANALYSES = (
    summaries.active_user_channels,
    summaries.daily_overview,
    summaries.deal_summary_anomalies,
    summaries.deal_summary_bridge,
    summaries.deal_summary_by_channel,
    summaries.deal_summary_by_shop,
    summaries.deal_summary_monthly,
    summaries.deal_summary_trailing_week,
    summaries.summary_run_gaps,
    summaries.user_summary_match_audit,
    exports.export_fields_commas_dropped,
    exports.export_fields_unescaped,
    exports.export_late_lines,
    exports.export_plain_split_audit,
    exports.export_rejoin_records,
    exports.export_resent_changes,
    sql_jobs.job_error_report,
    sql_jobs.job_results_changes,
    sql_jobs.job_results_live,
    sql_jobs.job_results_read_back,
    *(run for run in RUNS.values() if run.__module__ == insights.__name__),
)

_TEMPORAL_PARSERS = {date: parse_date, datetime: datetime.fromisoformat}


def as_job(run: Callable[..., DataFrame]) -> Job:
    """Build a job that writes the result of ``run`` over ``data_root`` to the new folder ``output``.

    The run's remaining arguments become job parameters. Date and datetime parameters are required.
    """
    _, _, *extra_params = inspect.signature(run).parameters.values()
    param_types = {param.name: param.annotation for param in extra_params}
    parsers = {
        name: _TEMPORAL_PARSERS[type_]
        for name, type_ in param_types.items()
        if type_ in _TEMPORAL_PARSERS
    }
    optional_types = {
        name: type_ for name, type_ in param_types.items() if name not in parsers
    }

    def prepare(params: Parameters) -> JobCallable:
        data_root = params.required("data_root")
        output = params.required("output")
        options = {
            name: params.required(name, parse) for name, parse in parsers.items()
        }
        options |= params.optional(**optional_types)
        return lambda: run(params.spark, data_root, **options).write.parquet(output)

    return Job(inspect.getdoc(run).splitlines()[0], prepare)
