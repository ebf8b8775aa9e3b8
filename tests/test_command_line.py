"""Test running jobs by name. The corrupted line is synthetic test data."""

import json
import shutil
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from daytally.cli import main
from daytally.jobs.dispatch import JOBS, run_job
from daytally.jobs.parameters import RequestError
from daytally.operators.job_log import find_summary_gaps
from daytally.plans.listing import ANALYSES
from daytally.sinks.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.marketplace import invitation_line, item_line, user_line, write_lines

ROOT = Path(__file__).parents[1]


@pytest.fixture
def command(spark, capsys, tmp_path, awkward_tables):
    """Run a CLI command and return stdout. ``~`` expands to a temp dir, ``@`` to the tables dir."""

    def run_command(line: str, *extra_args: str) -> str:
        args = line.replace("~", str(tmp_path)).replace("@", awkward_tables).split()
        main([*args, *extra_args])
        return capsys.readouterr().out.strip()

    return run_command


@pytest.mark.parametrize(
    ("job", "parameters", "complaint"),
    [
        ("deal_sumary", {}, "unknown job"),
        ("deal_summary", {"sumfor": "2015-03-10"}, "unknown parameters: sumfor"),
        ("deal_summary", {"sum_for": "10.3.2015"}, "sum_for"),
        ("deal_summary", {"mode": "lenient"}, "mode"),
        ("export", {"source": "catalog"}, "tables is missing"),
        ("sql", {"report": "nothing"}, "unknown report"),
        ("sql", {"sql": "SELECT 1", "size": "-1"}, "negative"),
    ],
)
def test_rejects_invalid_request_before_execution(
    spark, tmp_path, job, parameters, complaint
):
    path_params = {"data_root": str(tmp_path), "warehouse": str(tmp_path)}
    with pytest.raises(RequestError, match=complaint):
        run_job(spark, job, path_params | parameters)
    assert {entry.name for entry in tmp_path.iterdir()} <= {"job_runs"}


def test_exit_codes_distinguish_invalid_request_from_invalid_input(command, tmp_path):
    write_lines(tmp_path / "order_items.csv", "cut off")
    for line, expected_code in (
        ("no_such_job", 2),
        ("deal_summary data_root=~", 2),
        ("deal_summary data_root=~ warehouse=~/w mode=strict", 1),
        ("user_summary data_root=~ warehouse=~/w", 1),
        ("sql sql=SELEKT", 1),
    ):
        with pytest.raises(SystemExit) as exc_info:
            command(line)
        assert exc_info.value.code == expected_code


def test_end_to_end_from_source_tables_to_summary_query(command):
    command("export source=@ tables=order_items data_root=~/root")
    command("snapshot source=@ tables=order_items data_root=~/root")
    summary_command = "deal_summary data_root=~/root warehouse=~/w sum_for=2015-03-10"
    (export_summary,) = json.loads(command(summary_command, "rejoin=true"))

    assert export_summary["gross_order"] > 0
    assert json.loads(command(summary_command, "typed=true")) == [export_summary]
    month_output = command(
        "read_month warehouse=~/w summary=deal_summary year_month=201503"
    )
    assert json.loads(month_output) == [{"position": 1, **export_summary}]
    statement = "sql=SELECT gmv FROM deal_summary WHERE day = :day"
    assert (
        command("sql warehouse=~/w args=day:10", statement)
        == f'[{{"gmv":{export_summary["gmv"]}}}]'
    )


def test_stored_report_is_readable_until_ttl_expires(spark, command, tmp_path):
    command(
        "sql report=reference_cube data_root=@ warehouse=~ job_id=7 ttl=60 now=2015-04-01"
    )
    read_command = "read_results warehouse=~ job_id=7 day=2015-04-01 size=2"
    rows = json.loads(command(read_command, "now=2015-04-01T00:00:59"))
    assert len(rows) == 2 and all("activation_rate" in row for row in rows)
    assert command(read_command, "now=2015-04-01T00:01:00") == "[]"

    store = Warehouse(spark, tmp_path).job_results
    assert store.read().count() > 2
    command("purge_results warehouse=~")
    assert store.read().count() == 0


def test_loads_export_using_field_list(command, tmp_path):
    write_lines(tmp_path / "sold.csv", item_line(4, order=1, fee=250, status=1, day=10))
    command(
        "load_table data_root=~ warehouse=~/w table=sold fields=fee:7:bigint,name:5:string?"
    )
    output = command("sql", "sql=SELECT fee, name FROM sold")
    assert json.loads(output) == [{"fee": 250, "name": "cup, large"}]


def test_tables_and_views_are_shared_across_processes(command, tmp_path):
    write_lines(tmp_path / "sold.csv", item_line(4, order=1, fee=250, status=1, day=10))
    command("load_table data_root=~ warehouse=~/w table=sold fields=fee:7:bigint")
    command(
        "sql warehouse=~/w",
        "sql=CREATE VIEW doubled AS SELECT 2 * fee AS fee FROM sold",
    )
    command("sql warehouse=~/w", "sql=CREATE TABLE kept AS SELECT fee FROM sold")
    insert_args = [
        "sql",
        f"warehouse={tmp_path}/w",
        "sql=INSERT INTO kept SELECT fee FROM doubled",
    ]
    subprocess.run(
        [sys.executable, "-m", "daytally", *insert_args],
        check=True,
        timeout=300,
        cwd=ROOT,
    )
    assert command("sql warehouse=~/w", "sql=TABLE kept") == '[{"fee":500},{"fee":250}]'


def test_all_requests_are_logged_and_visible_to_run_reports(spark, tmp_path):
    write_lines(
        tmp_path / "order_items.csv", item_line(4, order=1, fee=250, status=0, day=10)
    )
    path_params = {"data_root": str(tmp_path), "warehouse": str(tmp_path / "w")}
    for job in ("deal_summary", "/job/dealsummary"):
        run_job(spark, job, path_params, now=datetime(2015, 3, 11, 1))
    with pytest.raises(RequestError):
        run_job(
            spark,
            "user_summary",
            path_params | {"sum_for": "soon"},
            now=datetime(2015, 3, 11, 2),
        )

    log = Warehouse(spark, tmp_path / "w").table("job_runs")
    assert_same_rows(
        log.selectExpr(
            "job_path", "sum_for", "outcome", "left(error_text, 12)", "gmv", "deal"
        ),
        [("/job/dealsummary", None, "succeeded", None, 250, 0)] * 2
        + [("/job/usersummary", "soon", "failed", "RequestError", None, None)],
    )
    assert (
        log.filter(
            "finished_at - started_at = elapsed_ms * INTERVAL 1 MILLISECOND"
        ).count()
        == 3
    )
    gaps = find_summary_gaps(log).select("job_path")
    assert_same_rows(gaps, [("/job/refsummary",), ("/job/usersummary",)])
    health = json.loads(
        run_job(spark, "sql", path_params | {"report": "job_run_health"})
    )
    assert [(job["runs"], job["failed_runs"]) for job in health] == [(1, 1), (2, 0)]


def test_streams_process_available_text_and_parquet_files(
    command, awkward_tables, tmp_path
):
    write_lines(
        tmp_path / "invitations" / "first.csv", invitation_line(3, status=2, day=10)
    )
    command("reference_stream landing=~/invitations warehouse=~/w")
    output = command(
        "sql warehouse=~/w", "sql=SELECT type, activated FROM reference_summary"
    )
    assert json.loads(output) == [{"type": 3, "activated": 1}]

    (tmp_path / "runs").mkdir()
    shutil.copy(Path(awkward_tables) / "job_runs.parquet", tmp_path / "runs")
    command("status_stream landing=~/runs warehouse=~/w")
    command("rebuild_status source=@ warehouse=~/rebuilt")
    status_query = "sql=SELECT * FROM job_status"
    assert command("sql warehouse=~/w", status_query) == command(
        "sql warehouse=~/rebuilt", status_query
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        (
            "reference_summary data_root=@ sum_for=2015-03-10 mode=drop",
            "reference_summary",
        ),
        ("user_summary data_root=@ match=id escapes=drop mode=drop", "user_summary"),
        ("deal_backfill data_root=@ escapes=ignore mode=drop", "deal_summary"),
        ("reference_backfill data_root=@ mode=drop", "reference_summary"),
        ("user_backfill data_root=@ match=user_id mode=drop", "user_summary"),
        ("deal_requests source=@ data_root=@", "deal_summary"),
        ("deal_restate data_root=~ file_names=order_items:items", "deal_summary"),
        ("upsert_order_items data_root=@ loads=2 export_no=7", "current_order_items"),
        ("quarantine data_root=@", "rejects"),
        ("rebuild_results source=@", "job_results"),
        ("deal_stream landing=~/items", "deal_summary"),
        ("ingest_stream landing=~/items files_per_batch=5", "ingested_order_items"),
        ("user_stream landing=~/users data_root=@", "user_summary"),
        ("takings_stream landing=~/order_pays", "payment_totals"),
        ("match_stream orders=~/shop_orders payments=~/order_pays", "payment_matches"),
    ],
)
def test_job_populates_target_table(
    spark, command, awkward_tables, tmp_path, line, table
):
    write_lines(
        tmp_path / "items" / "1", item_line(1, order=1, fee=250, status=1, day=10)
    )
    write_lines(tmp_path / "users" / "1", user_line(4, status=1, day=10))
    for name in ("shop_orders", "order_pays"):
        (tmp_path / name).mkdir()
        shutil.copy(Path(awkward_tables) / f"{name}.parquet", tmp_path / name)
    command(f"{line} warehouse=~/w")
    assert not Warehouse(spark, tmp_path / "w").table(table).isEmpty()


def test_strict_check_returns_report_when_exports_fail_validation(command):
    report = json.loads(command("strict_check data_root=@ sum_for=2015-03-10"))
    assert [export["passed"] for export in report] == [False] * 4


def test_analysis_requires_date_parameters_and_writes_output(spark, command, tmp_path):
    assert not JOBS.keys() & {analysis.__name__ for analysis in ANALYSES}
    for rejected_job in (
        "deal_summary_anomalies",
        "sql_async_failure",
        "deal_summary_job",
    ):
        with pytest.raises(SystemExit):
            command(f"{rejected_job} data_root=@ output=~/days")
    command("deal_summary_anomalies data_root=@ output=~/days as_of=2015-01-01")
    daily_df = spark.read.parquet(str(tmp_path / "days"))
    assert str(max(row.sum_for for row in daily_df.collect())) == "2015-01-01"
