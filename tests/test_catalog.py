"""Test table and view persistence across requests. Each request has a new session and database."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from daytally.jobs.requests import StatementContext
from daytally.sinks.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, failing_midway


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "o'clock 100% ä")


@pytest.fixture
def sql(warehouse):
    return (
        lambda statement, **options: StatementContext(warehouse)
        .run(statement, **options)
        .collect()
    )


def test_view_reflects_reload_and_failed_reload_preserves_data(warehouse, frame, sql):
    def load_fees(*fees: int, transform=lambda df: df) -> None:
        df = frame("fee bigint, status int", [(fee, 1) for fee in fees])
        warehouse.catalog.replace_table("Sold", transform(df))

    load_fees(1, 2)
    sql(
        "/* totals */ create view Paid (deal) AS SELECT sum(fee) FROM sold WHERE is_paid(status)"
    )
    sql("CREATE TABLE earlier AS SELECT * FROM paid")
    load_fees(10)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        load_fees(99, transform=failing_midway)
    assert sql("SELECT (TABLE paid), (TABLE earlier)") == [(10, 3)]
    load_fees(20)
    assert sql("TABLE paid") == [(20,)]


def test_view_resolves_relative_dates_at_query_time(sql):
    sql(
        "CREATE VIEW eve AS SELECT date(id - 1) AS day FROM range(1)",
        today=date(2015, 1, 1),
    )
    sql("CREATE VIEW on_top AS SELECT day FROM eve")
    assert sql("TABLE on_top", today=date(2015, 3, 11)) == [("2015-03-10",)]


def test_partitioned_table_supports_insert_alter_drop_and_recreate(sql):
    sql("CREATE TABLE notes (note STRING, day INT) USING json PARTITIONED BY (day)")
    sql("INSERT INTO notes VALUES ('a', 1), ('b', 2)")
    sql("INSERT OVERWRITE notes PARTITION (day = 2) VALUES ('c')")
    sql("ALTER TABLE notes ADD COLUMNS (author STRING)")
    sql("CREATE TABLE IF NOT EXISTS notes (other INT)")
    assert_same_rows(sql("TABLE notes"), [("a", None, 1), ("c", None, 2)])
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        sql("CREATE TABLE notes (other INT)")

    sql("ALTER TABLE notes RENAME TO memos")
    sql("CREATE TABLE notes AS SELECT 7")
    assert sql("SELECT (TABLE notes), (SELECT count(*) FROM memos)") == [(7, 2)]
    sql("DROP TABLE notes")
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        sql("TABLE notes")


def test_replacing_view_requires_or_replace_and_valid_query(sql):
    sql("CREATE VIEW one AS SELECT 1 AS n")
    sql("CREATE VIEW IF NOT EXISTS one AS SELECT 2 AS n")
    with pytest.raises(ValueError, match="exists"):
        sql("CREATE VIEW one AS SELECT 3 AS n")
    with pytest.raises(AnalysisException):
        sql("CREATE OR REPLACE VIEW one AS SELECT n FROM nowhere")
    assert sql("TABLE one") == [(1,)]
    sql("CREATE OR REPLACE VIEW one AS SELECT 4 AS n")
    assert sql("TABLE one") == [(4,)]


def test_view_with_missing_base_table_raises_and_can_be_dropped(sql):
    sql("CREATE TABLE base AS SELECT 1 AS n")
    sql("CREATE VIEW above AS SELECT n FROM base")
    sql("DROP TABLE base")
    with pytest.raises(Exception, match="view above is broken"):
        sql("TABLE above")
    sql("DROP VIEW above")
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        sql("TABLE above")


def test_request_inherits_config_without_modifying_caller_session(spark, settings, sql):
    settings({"spark.sql.session.timeZone": "Asia/Shanghai"})
    assert sql("SELECT current_timezone()") == [("Asia/Shanghai",)]
    sql("CREATE TABLE private AS SELECT 1 AS n")
    assert (
        spark.catalog.currentDatabase() == "default"
        and not spark.catalog.tableExists("private")
    )
