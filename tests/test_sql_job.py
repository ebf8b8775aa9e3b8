"""Tests for the ad-hoc SQL job: synchronous queries, stored results, and helper functions."""

import json
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from daytally import reports
from daytally.functions.sql_helpers import DatedStatement
from daytally.jobs.housekeeping import job_overview, rebuild_status
from daytally.jobs.requests import StatementContext
from daytally.jobs.sql import ResultOrder, answer, run_sql, store_results
from daytally.parallel import run_in_parallel
from daytally.plans.sql_jobs import runs
from daytally.sources.tables import ParquetFolder, register_referenced_tables
from daytally.streaming.ingest import RUN_SCHEMA
from tests.comparing import assert_same_rows, get_physical_plan, fetch_sql_rows

NOW = datetime(2015, 4, 1)
IDS_QUERY = "SELECT * FROM VALUES 99, 100, 7, 99 AS ids (id) ORDER BY id"

# One query per common pattern, in SQL that both Spark and DuckDB accept.
QUERY_CASES = {
    "limit": "SELECT id, fee, created_at, buyer_id FROM shop_orders ORDER BY id LIMIT 20",
    "having": "SELECT shop_id, sum(fee) FROM order_items GROUP BY shop_id HAVING count(*) > 40",
    "full_join": "SELECT o.id, u.id FROM shop_orders o FULL JOIN shop_users u ON u.id = buyer_id",
    "inequality_join": "SELECT count(*) FROM shop_users u JOIN user_profiles p ON u.id < p.points",
    "anti_join": "SELECT id FROM shop_users u "
    "WHERE NOT EXISTS (SELECT 1 FROM shop_orders WHERE buyer_id = u.id)",
    "cube": "SELECT status, device, count(*) FROM shop_orders GROUP BY CUBE (status, device)",
    "window": "SELECT id, sum(fee) OVER (PARTITION BY shop_id ORDER BY id) FROM shop_orders",
    "set_operations": "(SELECT id FROM shop_users INTERSECT SELECT buyer_id FROM shop_orders) "
    "EXCEPT SELECT user_id FROM user_profiles",
    "subquery": "SELECT id FROM shop_orders o "
    "WHERE fee > (SELECT min(fee) FROM shop_orders WHERE shop_id = o.shop_id)",
}


@pytest.mark.parametrize("shape", QUERY_CASES)
def test_queries_on_catalog_tables_match_duckdb(spark, awkward_tables, shape):
    register_referenced_tables(ParquetFolder(spark, awkward_tables), QUERY_CASES[shape])
    assert_same_rows(
        run_sql(spark, QUERY_CASES[shape]),
        fetch_sql_rows(QUERY_CASES[shape], awkward_tables),
    )


def test_answer_returns_json_array_in_requested_order(spark):
    assert answer(spark, IDS_QUERY, size=3) == '[{"id":99},{"id":99},{"id":7}]'
    assert (
        answer(spark, IDS_QUERY, size=2, order=ResultOrder.STATEMENT)
        == '[{"id":7},{"id":99}]'
    )
    assert answer(spark, "SELECT 1 WHERE false") == "[]"


def test_answer_limits_to_200_rows_by_default(spark):
    response = answer(
        spark, "SELECT id FROM range(1000) ORDER BY -id", order=ResultOrder.STATEMENT
    )
    assert json.loads(response) == [{"id": row_id} for row_id in range(999, 799, -1)]


def test_answer_propagates_query_errors(spark):
    with pytest.raises(AnalysisException, match="nowhere"):
        answer(spark, "SELECT * FROM nowhere")


def test_offsets_use_reference_date_or_default_to_today(spark):
    statement = (
        "SELECT day_offset(-1), month_offset(-1), date(1), MONTH( -13 ), month(date(0))"
    )
    row = run_sql(spark, statement, date(2015, 3, 31)).first()
    assert row == ("2015-03-30", "2015-02", "2015-04-01", "2014-02", 3)
    assert run_sql(spark, "SELECT day_offset(0) = current_date()").first()[0]


@pytest.mark.parametrize(
    "text",
    [
        "'it\\'s date(1)'",
        "`month(1)`",
        "-- date(1)",
        "/* date(1) */",
        "to_date(1)",
        "date(day)",
    ],
)
def test_offset_shorthand_rewrites_only_calls_with_numeric_arguments(text):
    expanded_sql = "string(date_add(current_date(), int(1)))"
    assert DatedStatement(f"{text}\n, date(1)").text == f"{text}\n, {expanded_sql}"


@pytest.mark.parametrize(
    ("selected", "clauses", "expected"),
    [
        (
            "date(-7*2), month(id - 4), date(int(NULL))",
            "",
            ("2015-02-25", "2014-12", None),
        ),
        ("month(date(id)), date('2015-01-02')", "", (3, date(2015, 1, 2))),
        ("'é)', date(id + :n /* ) */), month(:n)", "", ("é)", "2015-03-14", "2015-05")),
        (
            "transform(array(id), x -> date(x)), month(DATE'2015-01-02')",
            "",
            (["2015-03-12"], 1),
        ),
        ("date(id) AS d, length(d)", "", ("2015-03-12", 10)),
        ("(SELECT month(max(id)) FROM range(3))", "WHERE date(id) > '2'", ("2015-05",)),
        (
            "date(id), count(*)",
            "GROUP BY date(id) ORDER BY DATE( id )",
            ("2015-03-12", 1),
        ),
        ("month(id) AS m", "GROUP BY m HAVING date(max(id)) > '2'", ("2015-04",)),
    ],
)
def test_offset_shorthand_accepts_integer_expressions(
    spark, selected, clauses, expected
):
    statement = f"SELECT {selected} FROM range(1, 2) {clauses}"
    assert run_sql(spark, statement, date(2015, 3, 11), {"n": 2}).collect() == [
        expected
    ]


def test_offset_column_name_is_stable_across_dates(spark):
    names = {
        run_sql(spark, "SELECT date(-1)", day).columns[0]
        for day in (None, date(2015, 3, 1))
    }
    assert len(names) == 1


def test_slow_command_does_not_block_concurrent_query(spark):
    sleep_expr = "reflect('java.lang.Thread', 'sleep', 600000 + id)"
    slow_sql = f"CREATE TABLE slow AS SELECT date(0) AS day, {sleep_expr} AS x FROM range(0, 1, 1, 1)"
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with ThreadPoolExecutor(2) as pool:
        command_future = pool.submit(
            in_group, spark, "slow", lambda: run_sql(spark, slow_sql, NOW.date())
        )
        while not command_future.done() and not get_job_ids("slow"):
            time.sleep(0.1)
        try:
            query_future = pool.submit(
                answer, spark, "SELECT date(0) AS day", today=date(2015, 3, 11)
            )
            assert query_future.result(timeout=60) == '[{"day":"2015-03-11"}]'
            assert not command_future.done()
        finally:
            spark.sparkContext.cancelJobGroup("slow")


def test_offset_filter_is_pushed_down_to_scan(spark, awkward_tables):
    statement = "SELECT id FROM shop_orders WHERE created_at >= day_offset(-1)"
    register_referenced_tables(ParquetFolder(spark, awkward_tables), statement)
    plan = get_physical_plan(run_sql(spark, statement, date(2015, 3, 11)))
    assert "GreaterThanOrEqual(created_at,2015-03-10T00:00)" in plan


def test_table_persists_across_requests_and_refresh_is_idempotent(
    warehouse, awkward_tables
):
    def run_report(report_name: str, **params):
        statement = reports.statement(report_name)
        return StatementContext(warehouse, awkward_tables).run(
            statement, args={"name": "months", **params}
        )

    run_report("shop_months_create", before=date(2015, 3, 10))
    for _ in range(2):
        run_report("shop_months_refresh", year_month=201503)
    order_count_sql = (
        "SELECT count(*) FROM shop_orders WHERE created_at < DATE '2015-04-01'"
    )
    stored_df = StatementContext(warehouse).run("SELECT sum(order_count) FROM months")
    assert_same_rows(stored_df, fetch_sql_rows(order_count_sql, awkward_tables))


def test_result_ttl_defaults_to_thirty_days(warehouse):
    stored_df = store_results(warehouse, "SELECT date(-1) AS day", "report", now=NOW)
    expected = [("report", "2015-04-01", '{"day":"2015-03-31"}', datetime(2015, 5, 1))]
    assert_same_rows(
        stored_df.select("job_id", "datetime", "result", "expires_at"), expected
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM broken",
        "SELECT if(id < 99, id, raise_error('broken')) FROM range(100)",
    ],
)
def test_failure_is_recorded_raised_and_cleared_by_next_run(warehouse, statement):
    def read_status():
        return warehouse.job_status.read().select("job_id", "last_exec_stat")

    store_results(warehouse, IDS_QUERY, "1", now=NOW)
    with pytest.raises(Exception, match="broken"):
        store_results(warehouse, statement, "1", ttl=60, now=NOW)

    (row,) = warehouse.job_results.read().collect()
    assert (row.rowid, row.expires_at) == ("1", datetime(2015, 4, 1, 0, 1))
    assert list(json.loads(row.result)) == ["error"] and "broken" in row.result
    assert_same_rows(read_status(), [("1", -1)])

    assert_same_rows(store_results(warehouse, "SELECT 1 WHERE false", "1", now=NOW), [])
    assert_same_rows(read_status(), [("1", 1)])


def test_interrupted_run_preserves_results_and_status(warehouse, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    store_results(warehouse, IDS_QUERY, "1", now=NOW)
    monkeypatch.setattr("daytally.jobs.sql.run_sql", interrupt)
    with pytest.raises(KeyboardInterrupt):
        store_results(warehouse, IDS_QUERY, "1", now=NOW)
    assert_same_rows(job_overview(warehouse).drop("last_time_cost"), [("1", 4, 0, 1)])


def test_concurrent_jobs_have_isolated_dates_results_and_status(spark, warehouse):
    def run_job(day: int):
        return store_results(
            warehouse, "SELECT date(0) AS day", str(day), now=NOW.replace(day=day)
        )

    days = range(1, 7)
    for day, stored_df in zip(days, run_in_parallel(spark, run_job, days)):
        assert stored_df.first().result == f'{{"day":"2015-04-0{day}"}}'
    overview_df = job_overview(warehouse).select(
        "job_id", "stored_rows", "last_exec_stat"
    )
    assert_same_rows(overview_df, [(str(day), 1, 1) for day in days])


def test_rebuild_status_keeps_latest_status(warehouse, frame):
    for job_id in ("older in the log", "newer in the log"):
        store_results(warehouse, IDS_QUERY, job_id, now=NOW)
    earlier = datetime(2015, 3, 1)
    later = datetime(2015, 5, 1)
    log_rows = [
        (1, "older in the log", earlier, earlier, "x"),
        (2, "newer in the log", later, later, "x"),
    ]
    status_df = rebuild_status(frame(RUN_SCHEMA, log_rows), warehouse).select(
        "job_id", "last_exec_stat"
    )
    assert_same_rows(status_df, [("older in the log", 1), ("newer in the log", -1)])


def test_result_rows_are_stored_with_unique_ids(spark, tables):
    stored_rows = runs.sql_async_job(spark, tables).collect()
    columns = ("order_id", "product_id", "fee", "quantity")
    paid_items_sql = (
        f"SELECT {', '.join(columns)} FROM order_items WHERE status NOT IN (0, -6, -7)"
    )

    assert sorted(row.result for row in stored_rows) == sorted(
        to_json_lines(columns, fetch_sql_rows(paid_items_sql, tables))
    )
    assert len({uuid.UUID(row.rowid) for row in stored_rows}) == len(stored_rows)
    metadata = {(row.job_id, row.datetime, row.expires_at) for row in stored_rows}
    assert metadata <= {("1", "2015-04-01", datetime(2015, 4, 1, 0, 2))}


def test_failed_jobs_do_not_affect_other_jobs(spark, tables):
    overview_df = runs.sql_async_failure(spark, tables)
    [(order_count,)] = fetch_sql_rows("SELECT count(*) FROM shop_orders", tables)
    assert_same_rows(
        overview_df.filter("last_time_cost >= 0").drop("last_time_cost"),
        [("1", 1, 1, -1), ("2", 1, 1, -1), ("3", order_count, 0, 1)],
    )


def test_stored_and_synchronous_results_match_duckdb(spark, tables):
    activity_rows = fetch_sql_rows(reports.statement("monthly_activity"), tables)
    expected = sorted(
        to_json_lines(("source", "year_month", "row_count", "amount"), activity_rows)
    )
    for job_id in ("activity", None):
        result_df = runs.sql_any_statement(spark, tables, job_id=job_id)
        assert sorted(row.result for row in result_df.collect()) == expected


def test_every_report_starts_with_description_comment():
    assert all(
        re.match(r"-- \w", reports.statement(name))
        for name in reports.list_report_names()
    )


def in_group(spark, group: str, work):
    spark.sparkContext.setJobGroup(group, group, interruptOnCancel=True)
    return work()


def to_json_lines(columns, rows) -> list[str]:
    records = (
        {name: value for name, value in zip(columns, row) if value is not None}
        for row in rows
    )
    return [json.dumps(record, separators=(",", ":")) for record in records]
