"""Dispatch jobs by name with string parameters, as passed by a scheduler or shell."""

import json
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daytally import reports
from daytally.functions.dates import parse_date, session_now
from daytally.functions.json_text import json_array, row_as_json
from daytally.jobs import housekeeping, loading, nightly, sql, summaries, transfer
from daytally.jobs.intake import Mode
from daytally.jobs.parameters import (
    Parameters,
    RequestError,
    boolean,
    count,
    names,
    pairs,
)
from daytally.jobs.requests import StatementContext, list_table_folders
from daytally.operators.job_log import SQL_PATH, SUMMARY_PATHS
from daytally.operators.users import ProfileJoinKey
from daytally.sinks.run_log import DEAL_METRICS
from daytally.sinks.warehouse import SUMMARY_GROUPS, Warehouse
from daytally.sources.lines import stream_files, stream_text
from daytally.sources.tables import register_referenced_tables
from daytally.streaming import ingest, payments
from daytally.streaming import summaries as summary_streams
from daytally.streaming.runner import await_all

JobCallable = Callable[[], object]

# Paths that identify the main jobs in the run log. They are also accepted as job name aliases.
_PATHS = dict(zip([*SUMMARY_GROUPS, "sql"], [*SUMMARY_PATHS, SQL_PATH]))


@dataclass(frozen=True)
class Job:
    """A job definition. ``prepare`` only parses parameters and returns the callable to run."""

    purpose: str
    prepare: Callable[[Parameters], JobCallable]


def run_job(
    spark: SparkSession,
    name: str,
    parameters: Mapping[str, str],
    jobs: Mapping[str, Job] | None = None,
    now: datetime | None = None,
) -> str:
    """Run a job to completion and return a JSON array of rows or a short status message.

    ``name`` is looked up in ``jobs``, which defaults to :data:`JOBS`. Unknown job names and
    parameters are rejected before the job runs. ``now`` is the request start time, used to resolve
    "yesterday"; it defaults to the current session time.

    Any request for a known job that specifies a ``warehouse`` is recorded in that warehouse's run
    log, whether it succeeds, fails or is rejected.
    """
    jobs = jobs or JOBS
    name = next((job for job, path in _PATHS.items() if path == name), name)
    if name not in jobs:
        raise RequestError(f"unknown job {name!r}; there are: {', '.join(jobs)}")
    given = Parameters(spark, parameters, now or session_now(spark))
    run_log_context = nullcontext({})
    if "warehouse" in parameters:
        run_log_context = Warehouse(spark, parameters["warehouse"]).job_runs.recording(
            given.now,
            job_path=_PATHS.get(name, f"/job/{name}"),
            job_id=parameters.get("job_id") if name == "sql" else None,
            sum_for=parameters.get("sum_for"),
            sql_text=parameters.get("sql", parameters.get("report")),
        )
    with run_log_context as log_record:
        run = jobs[name].prepare(given)
        given.refuse_unread()
        response = run()
        if name == "deal_summary":
            (summary,) = json.loads(response)
            log_record.update((metric, summary[metric]) for metric in DEAL_METRICS)
    return response if isinstance(response, str) else f"{name} finished"


def _with_json_response(run: Callable[[], DataFrame]) -> JobCallable:
    """Wrap a job to collect its rows as JSON. Only for jobs with a few rows per day or export."""
    return lambda: json_array(
        row_json for (row_json,) in run().select(row_as_json()).collect()
    )


def _options_with_date(given: Parameters, **more: Callable) -> dict:
    """Parse a job's options, defaulting ``sum_for`` to the day before the request."""
    yesterday = given.now.date() - timedelta(days=1)
    return {"sum_for": yesterday} | given.optional(sum_for=parse_date, **more)


def _summary(job: Callable, given: Parameters, **more: Callable) -> JobCallable:
    options = _options_with_date(given, mode=Mode, **more)
    return _with_json_response(
        partial(job, given.data_root(), given.warehouse(), **options)
    )


def _prepare_backfill(
    job: Callable, given: Parameters, **more: Callable
) -> JobCallable:
    return partial(
        job, given.data_root(), given.warehouse(), **given.optional(mode=Mode, **more)
    )


def _prepare_nightly(given: Parameters) -> JobCallable:
    locations = given.source(), given.snapshots(), given.warehouse()
    return _with_json_response(
        partial(nightly.run_night, *locations, **_options_with_date(given, mode=Mode))
    )


def _prepare_deal_requests(given: Parameters) -> JobCallable:
    source = given.source()
    root = given.data_root()
    warehouse = given.warehouse()
    return lambda: summaries.process_deal_requests(
        source.table("job_runs"), root, warehouse
    )


def _prepare_month_read(given: Parameters) -> JobCallable:
    read_args = given.required("summary"), given.required("year_month", int)
    return _with_json_response(partial(given.warehouse().read_month, *read_args))


def _prepare_copy(root: Callable, given: Parameters) -> JobCallable:
    tables = given.required("tables", names)
    return partial(transfer.copy_tables, given.source(), tables, root(given))


def _prepare_export_job(
    job: Callable, given: Parameters, **options: Callable
) -> JobCallable:
    return partial(job, given.exports(), given.warehouse(), **given.optional(**options))


def _prepare_load(given: Parameters) -> JobCallable:
    layout = given.layout()
    return partial(
        _prepare_export_job(loading.load_catalog_table, given, mode=Mode),
        layout,
        layout.table,
    )


def _prepare_export_check(given: Parameters) -> JobCallable:
    return _with_json_response(
        partial(loading.check_exports, given.exports(), **_options_with_date(given))
    )


def _prepare_sql(given: Parameters) -> JobCallable:
    statement = given.optional(report=reports.statement).get(
        "report"
    ) or given.required("sql")
    data_root = given.optional(data_root=str).get("data_root")
    options = given.optional(job_id=str, args=pairs)
    if should_store := "job_id" in options:
        options |= {"now": given.now} | given.optional(
            ttl=count, now=datetime.fromisoformat
        )
        today = options["now"].date()
    else:
        options |= given.optional(size=count, order=sql.ResultOrder, today=parse_date)
        today = options.setdefault("today", given.now.date())

    def run_in_warehouse(warehouse: Warehouse) -> object:
        context = StatementContext(warehouse, data_root)
        with context.running(statement, today, options.get("args")) as sql_text:
            if should_store:
                return sql.store_results(context.warehouse, sql_text, **options)
            return sql.answer(context.spark, sql_text, **options)

    def run_in_session() -> str:
        for folder in list_table_folders(given.spark, data_root):
            register_referenced_tables(folder, statement)
        return sql.answer(given.spark, statement, **options)

    if should_store or given.optional(warehouse=str):
        return partial(run_in_warehouse, given.warehouse())
    return run_in_session


def _prepare_results_read(given: Parameters) -> JobCallable:
    options = given.optional(day=parse_date, size=count, now=datetime.fromisoformat)
    return partial(
        sql.read_results, given.warehouse(), given.required("job_id"), **options
    )


def _prepare_purge(given: Parameters) -> JobCallable:
    options = given.optional(now=datetime.fromisoformat)
    return partial(housekeeping.purge_results, given.warehouse(), **options)


def _prepare_rebuild(job: Callable, logs: list[str], given: Parameters) -> JobCallable:
    source = given.source()
    warehouse = given.warehouse()
    return lambda: job(*map(source.table, logs), warehouse)


def _prepare_text_stream(
    job: Callable, given: Parameters, **more: Callable
) -> JobCallable:
    landing_path = given.required("landing")
    warehouse = given.warehouse()
    read_options = given.optional(files_per_batch=count)
    options = given.optional(every=str, **more)
    return lambda: await_all(
        job(
            stream_text(given.spark, landing_path, **read_options),
            warehouse=warehouse,
            **options,
        )
    )


def _prepare_user_stream(given: Parameters) -> JobCallable:
    job = partial(summary_streams.start_user_summary, root=given.exports())
    return _prepare_text_stream(job, given, take_over=boolean)


def _prepare_revenue_stream(given: Parameters) -> JobCallable:
    job = partial(payments.start_payment_totals, **given.optional(take_over=boolean))
    return _prepare_table_stream(job, given, landing=payments.PAYMENT_SCHEMA)


def _prepare_table_stream(
    job: Callable, given: Parameters, **schemas: str
) -> JobCallable:
    """Prepare a Parquet streaming job. ``schemas`` is keyed by landing path parameter name."""
    sources = [(given.required(name), schema) for name, schema in schemas.items()]
    read_options = given.optional(files_per_batch=count)
    options = given.optional(every=str)
    warehouse = given.warehouse()

    def run() -> None:
        streams = (
            stream_files(given.spark, path, schema, **read_options)
            for path, schema in sources
        )
        await_all(job(*streams, warehouse, **options))

    return run


JOBS = {
    "deal_summary": Job(
        "store one day's gross and paid business",
        partial(_summary, summaries.summarise_deals),
    ),
    "reference_summary": Job(
        "store one day's invitations per type",
        partial(_summary, summaries.summarise_references),
    ),
    "user_summary": Job(
        "store one day's active and new users per channel",
        partial(_summary, summaries.summarise_users, match=ProfileJoinKey),
    ),
    "nightly": Job(
        "snapshot the source tables and store all three summaries", _prepare_nightly
    ),
    "deal_backfill": Job(
        "store the deal summary of every day",
        partial(_prepare_backfill, summaries.backfill_deals),
    ),
    "reference_backfill": Job(
        "store the reference summary of every day",
        partial(_prepare_backfill, summaries.backfill_references),
    ),
    "user_backfill": Job(
        "store the user summary of every day",
        partial(_prepare_backfill, summaries.backfill_users, match=ProfileJoinKey),
    ),
    "deal_requests": Job(
        "store the deal summaries that the run log asks for", _prepare_deal_requests
    ),
    "deal_restate": Job(
        "bring stored deal summaries up to date with re-sent items",
        partial(_prepare_export_job, summaries.restate_deals, mode=Mode),
    ),
    "read_month": Job(
        "show one month of a summary table, newest day first", _prepare_month_read
    ),
    "export": Job(
        "write source tables as delimited text",
        partial(_prepare_copy, Parameters.exports),
    ),
    "snapshot": Job(
        "copy source tables as typed Parquet",
        partial(_prepare_copy, Parameters.snapshots),
    ),
    "load_table": Job("load an export into a catalog table", _prepare_load),
    "upsert_order_items": Job(
        "apply the order item export to the keyed table",
        partial(
            _prepare_export_job,
            loading.upsert_order_items,
            loads=count,
            mode=Mode,
            export_no=int,
        ),
    ),
    "quarantine": Job(
        "store the malformed lines of the four exports",
        partial(_prepare_export_job, loading.quarantine_exports),
    ),
    "strict_check": Job(
        "say which exports would stop a strict summary", _prepare_export_check
    ),
    "sql": Job("run a statement or report; with job_id, store its rows", _prepare_sql),
    "read_results": Job(
        "show the live rows that a SQL job stored on one day", _prepare_results_read
    ),
    "purge_results": Job("take expired rows out of the results table", _prepare_purge),
    "rebuild_results": Job(
        "rebuild the results table from the logs",
        partial(
            _prepare_rebuild, housekeeping.rebuild_results, ["job_runs", "job_results"]
        ),
    ),
    "rebuild_status": Job(
        "rebuild the status table from the run log",
        partial(_prepare_rebuild, housekeeping.rebuild_status, ["job_runs"]),
    ),
    "deal_stream": Job(
        "keep the deal summary current",
        partial(
            _prepare_text_stream, summary_streams.start_deal_summary, take_over=boolean
        ),
    ),
    "reference_stream": Job(
        "keep the reference summary current",
        partial(
            _prepare_text_stream,
            summary_streams.start_reference_summary,
            take_over=boolean,
        ),
    ),
    "user_stream": Job("keep the user summary current", _prepare_user_stream),
    "ingest_stream": Job(
        "load arriving order item exports",
        partial(_prepare_text_stream, ingest.start_order_item_ingest),
    ),
    "status_stream": Job(
        "keep the job status table current",
        partial(
            _prepare_table_stream, ingest.start_job_status, landing=ingest.RUN_SCHEMA
        ),
    ),
    "takings_stream": Job(
        "keep the hourly takings per gateway current", _prepare_revenue_stream
    ),
    "match_stream": Job(
        "match arriving orders with arriving payments",
        partial(
            _prepare_table_stream,
            payments.start_payment_matches,
            orders=payments.ORDER_SCHEMA,
            payments=payments.PAYMENT_SCHEMA,
        ),
    ),
}
