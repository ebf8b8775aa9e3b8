"""Tests for streaming jobs with late data, duplicates, and failures between write and commit.

The malformed lines are synthetic test data.
"""

import os
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from daytally.jobs import summaries as batch_jobs
from daytally.sinks.keyed_table import KeyedTable
from daytally.sinks.table import Table
from daytally.sources.data_root import Exports
from daytally.sources.lines import stream_files, stream_text
from daytally.streaming import ingest, payments, summaries
from daytally.streaming.runner import await_all
from daytally.streaming.totals import ForeignRowsError, RunningTotals
from tests.comparing import assert_same_rows
from tests.faults import stopping_at
from tests.marketplace import (
    invitation_line,
    item_line,
    profile_line,
    user_line,
    write_lines,
)

BASE_TIME = datetime(2015, 3, 10, 23, 50)


def stop_and_resume(start_job, target_class: type, method_name: str) -> None:
    with stopping_at(target_class, method_name, after_it=True):
        await_all(start_job())
    await_all(start_job())


def timestamp_after(**delay: float) -> datetime:
    return BASE_TIME + timedelta(**delay)


@pytest.mark.parametrize("stop", [(RunningTotals, "_changes"), (Table, "upsert")])
def test_order_spanning_micro_batches_is_counted_once(spark, warehouse, tmp_path, stop):
    landing_dir = tmp_path / "landing"
    write_lines(
        landing_dir / "1",
        item_line(1, 1, 100, 0, day=1),
        item_line(2, 2, 7, 1, day=30),
        "cut",
    )
    start_job = partial(
        summaries.start_deal_summary, stream_text(spark, str(landing_dir)), warehouse
    )
    await_all(start_job())
    write_lines(
        landing_dir / "2",
        item_line(3, 1, 50, 1, day=1),
        item_line(4, 1, 5, 1, day=1),
        "cut",
    )
    stop_and_resume(start_job, *stop)

    expected = [(201503, 1, 155, 1, 3, 55, 55, 1, 2), (201503, 30, 7, 1, 1, 7, 7, 1, 1)]
    assert_same_rows(warehouse.deal_summary.read(), expected)
    assert_same_rows(
        warehouse.stream_rejects.read().select("value"), [("cut",), ("cut",)]
    )


def test_job_with_trigger_interval_keeps_processing_new_files(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    queries = summaries.start_deal_summary(
        stream_text(spark, str(landing_dir)), warehouse, "1 second"
    )
    try:
        for order_id in (1, 2):
            write_lines(
                tmp_path / "draft", item_line(order_id, order_id, 100, 1, day=10)
            )
            (tmp_path / "draft").rename(landing_dir / str(order_id))
            for query in queries:
                query.processAllAvailable()
            assert warehouse.deal_summary.read().first().deal_order == order_id
    finally:
        for query in queries:
            query.stop()


def test_very_late_file_updates_only_affected_invitation_types(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_lines(
        landing_dir / "1", invitation_line(1, 1, day=10), invitation_line(2, 0, day=10)
    )
    start_job = partial(
        summaries.start_reference_summary,
        stream_text(spark, str(landing_dir)),
        warehouse,
    )
    await_all(start_job())
    write_lines(landing_dir / "2", invitation_line(1, 2, day=10))
    os.utime(landing_dir / "2", (BASE_TIME.timestamp(),) * 2)
    stop_and_resume(start_job, Table, "upsert")

    expected = [(201503, 10, 1, 2, 1, 1), (201503, 10, 2, 1, 0, 0)]
    assert_same_rows(warehouse.reference_summary.read(), expected)


def test_late_signup_updates_subsequent_running_totals(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    unknown_channel_line = profile_line(3, user=1, channel=9)
    profiles = [
        profile_line(1, user=1, channel=1),
        profile_line(2, user=2, channel=2),
        unknown_channel_line,
    ]
    write_lines(tmp_path / "user_profiles.csv", *profiles)
    write_lines(landing_dir / "1", user_line(1, 1, day=20))
    lines_df = stream_text(spark, str(landing_dir))
    root = Exports(spark, tmp_path)
    start_job = partial(summaries.start_user_summary, lines_df, root, warehouse)
    await_all(start_job())
    write_lines(
        landing_dir / "2", user_line(2, 1, day=5), user_line(1, 1, day=5), "cut"
    )
    stop_and_resume(start_job, Table, "upsert")

    assert_same_rows(
        warehouse.user_summary.read(), [(201503, 5, 0, 2, 2), (201503, 20, 0, 3, 1)]
    )
    rejects_df = warehouse.stream_rejects.read().select("value", "reason")
    assert_same_rows(
        rejects_df, [(unknown_channel_line, "unknown_channel"), ("cut", "short_line")]
    )


def test_each_line_is_ingested_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    for name in ("1", "2"):
        write_lines(landing_dir / name, item_line(1, 1, 100, 1, day=10), "cut")
    lines_df = stream_text(spark, str(landing_dir), files_per_batch=1)
    stop_and_resume(
        partial(ingest.start_order_item_ingest, lines_df, warehouse), Table, "overwrite"
    )

    items_df = warehouse.ingested_order_items.read()
    rejects_df = warehouse.stream_rejects.read()
    assert_same_rows(items_df.select("batch", "fee"), [(0, 100), (1, 100)])
    assert_same_rows(rejects_df.select("batch", "value"), [(0, "cut"), (1, "cut")])


def test_ingest_records_source_file_and_line_number(
    spark, warehouse, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    landing_dir = tmp_path / "landing"
    line_numbers = range(1, 41)
    for name in "ab":
        write_lines(
            landing_dir / name,
            *(item_line(n, 1, 1, 1, day=10) for n in line_numbers),
            "cut",
        )
    await_all(
        ingest.start_order_item_ingest(stream_text(spark, str(landing_dir)), warehouse)
    )

    files = [f"file:{landing_dir}/{name}" for name in "ab"]
    items_df = warehouse.ingested_order_items.read().select("file", "line_no", "id")
    assert_same_rows(
        items_df,
        [(file, line_no, line_no) for file in files for line_no in line_numbers],
    )
    rejects_df = warehouse.stream_rejects.read().select("file", "line_no")
    assert_same_rows(rejects_df, [(file, 41) for file in files])


@pytest.mark.parametrize(
    ("summary", "history", "late", "figure", "combined"),
    [
        (
            "deal",
            item_line(1, 1, 1500, 1, day=10),
            item_line(2, 1, 5, 1, day=10),
            "gmv",
            1505,
        ),
        (
            "reference",
            invitation_line(1, 1, day=10),
            invitation_line(1, 2, day=10),
            "total",
            2,
        ),
        ("user", user_line(1, 1, day=10), user_line(1, 1, day=9), "total", 2),
    ],
    ids=["deal", "reference", "user"],
)
def test_stream_requires_take_over_to_modify_backfilled_table(
    spark, warehouse, tmp_path, summary, history, late, figure, combined
):
    root = Exports(spark, tmp_path)
    landing_dir = tmp_path / "landing"
    source_table = {
        "deal": "order_items",
        "reference": "register_refs",
        "user": "shop_users",
    }[summary]
    write_lines(tmp_path / f"{source_table}.csv", history)
    write_lines(tmp_path / "user_profiles.csv", profile_line(1, user=1, channel=1))
    backfilled_rows = getattr(batch_jobs, f"backfill_{summary}s")(
        root, warehouse
    ).collect()
    write_lines(landing_dir / "late", late)
    job_args = [
        stream_text(spark, str(landing_dir)),
        *[root] * (summary == "user"),
        warehouse,
    ]
    start_job = partial(getattr(summaries, f"start_{summary}_summary"), *job_args)

    with pytest.raises(ForeignRowsError):
        start_job()
    assert_same_rows(warehouse.table(f"{summary}_summary"), backfilled_rows)
    write_lines(landing_dir / "history", history)
    await_all(start_job(take_over=True))
    assert (
        warehouse.table(f"{summary}_summary").filter("day = 10").first()[figure]
        == combined
    )


def test_stream_does_not_overwrite_days_written_by_batch_job(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_lines(landing_dir / "1", item_line(1, 1, 7, 1, day=9))
    start_job = partial(
        summaries.start_deal_summary, stream_text(spark, str(landing_dir)), warehouse
    )
    await_all(start_job())
    write_lines(tmp_path / "order_items.csv", item_line(2, 2, 1500, 1, day=10))
    batch_jobs.summarise_deals(Exports(spark, tmp_path), warehouse, "2015-03-10")
    write_lines(landing_dir / "2", item_line(3, 3, 5, 1, day=10))

    with pytest.raises(Exception, match="did not come from this stream"):
        await_all(start_job())
    assert_same_rows(
        warehouse.deal_summary.read().select("day", "gmv"), [(9, 7), (10, 1500)]
    )


def test_late_record_for_older_run_does_not_change_status(
    spark, warehouse, frame, tmp_path
):
    landing_dir = tmp_path / "landing"
    newer_run = (2, "a", timestamp_after(), timestamp_after(seconds=9.9), None)
    older_run = (1, "a", timestamp_after(), timestamp_after(), "Lost")
    frame(ingest.RUN_SCHEMA, [newer_run]).write.parquet(str(landing_dir / "1"))
    runs_df = stream_files(spark, str(landing_dir), ingest.RUN_SCHEMA)
    start_job = partial(ingest.start_job_status, runs_df, warehouse)
    await_all(start_job())
    frame(ingest.RUN_SCHEMA, [older_run]).write.parquet(str(landing_dir / "2"))
    stop_and_resume(start_job, KeyedTable, "upsert")

    assert_same_rows(warehouse.job_status.read().drop("finished_at"), [("a", 2, 9, 1)])


def test_payments_are_deduplicated_regardless_of_lateness(
    spark, warehouse, frame, tmp_path
):
    landing_dir = tmp_path / "landing"
    payment = (1, 1, None, 500, timestamp_after())
    refund = (2, 1, None, -200, timestamp_after(minutes=5))
    next_year_payment = (3, 2, "bank", 1, timestamp_after(days=365))
    frame(payments.PAYMENT_SCHEMA, [payment, next_year_payment]).write.parquet(
        str(landing_dir / "1")
    )
    payments_df = stream_files(spark, str(landing_dir), payments.PAYMENT_SCHEMA)
    start_job = partial(payments.start_payment_totals, payments_df, warehouse)
    await_all(start_job())
    frame(payments.PAYMENT_SCHEMA, [payment, refund]).write.parquet(
        str(landing_dir / "2")
    )
    stop_and_resume(start_job, Table, "upsert")

    totals_df = warehouse.payment_totals.read().select(
        "gateway", "payments", "taken", "refunded"
    )
    assert_same_rows(totals_df, [(None, 2, 500, 200), ("bank", 1, 1, 0)])


def test_duplicates_in_micro_batch_update_one_state_row(
    spark, warehouse, frame, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    frame(
        payments.PAYMENT_SCHEMA, [(1, 1, "bank", 500, timestamp_after())] * 1000
    ).write.parquet(landing_dir)
    payments_df = stream_files(spark, landing_dir, payments.PAYMENT_SCHEMA)
    (query,) = payments.start_payment_totals(payments_df, warehouse)
    await_all([query])
    progress = query.lastProgress
    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (
        1000,
        1,
    )


def test_payment_join_spreads_skewed_order_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    events_df = spark.range(60_001).selectExpr(
        "1L AS order_id",
        "7L AS buyer_id",
        "nullif(id, 0) AS pay_id",
        "5L AS amount",
        "TIMESTAMP_NTZ'1970-01-01 12:00:00' AS moment",
        "0 AS day",
    )
    matches_df = payments.match_payments(events_df, events_df, within_seconds=1800)
    rows_per_task = [
        n for _, n in matches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 60_000 and max(rows_per_task) < 20_000


def test_payments_match_across_midnight_in_either_arrival_order(
    spark, warehouse, frame, tmp_path
):
    def write_batch(name: str, order_rows: list, payment_rows: list) -> None:
        frame(payments.ORDER_SCHEMA, order_rows).write.parquet(
            str(tmp_path / "orders" / name)
        )
        frame(payments.PAYMENT_SCHEMA, payment_rows).write.parquet(
            str(tmp_path / "notices" / name)
        )

    early_arriving_payment = (1, 20, "bank", 5, timestamp_after(seconds=1800))
    write_batch("1", [(10, 7, timestamp_after())], [early_arriving_payment])
    orders_df = stream_files(spark, str(tmp_path / "orders"), payments.ORDER_SCHEMA)
    payments_df = stream_files(
        spark, str(tmp_path / "notices"), payments.PAYMENT_SCHEMA
    )
    start_job = partial(
        payments.start_payment_matches, orders_df, payments_df, warehouse
    )
    await_all(start_job())
    immediate_payment = (2, 10, "bank", 6, timestamp_after())
    out_of_window_payment = (3, 10, "bank", 6, timestamp_after(seconds=1800.001))
    write_batch(
        "2",
        [(20, 8, timestamp_after())],
        [early_arriving_payment, immediate_payment, out_of_window_payment],
    )
    stop_and_resume(start_job, Table, "overwrite")

    matches_df = warehouse.payment_matches.read().drop("batch")
    assert_same_rows(matches_df, [(1, 20, 8, 5, 1800), (2, 10, 7, 6, 0)])
