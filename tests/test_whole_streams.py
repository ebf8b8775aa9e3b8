"""Run each streaming job on full tables in two micro-batches and compare with the batch result."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from daytally.operators import deals, invitations, job_log, users
from daytally.sources.data_root import Exports
from daytally.sources.layouts import INVITATIONS, ORDER_ITEMS, PROFILES, USERS
from daytally.sources.lines import stream_files
from daytally.sources.records import get_rejected_records
from daytally.sources.tables import ParquetFolder
from daytally.streaming import ingest, payments, summaries
from daytally.streaming.runner import await_all
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture
def root(spark, awkward_tables) -> Exports:
    return Exports(spark, awkward_tables)


@pytest.fixture
def stream(spark, awkward_tables, warehouse, tmp_path):
    """Run a streaming job to completion, with each table's even and odd rows in separate files."""

    def create_input_stream(name: str):
        table = pq.read_table(f"{awkward_tables}/{name}.parquet")
        (tmp_path / name).mkdir()
        for parity in (1, 0):
            rows = table.take(list(range(parity, len(table), 2)))
            pq.write_table(rows, tmp_path / name / f"{parity}.parquet")
        schema = ParquetFolder(spark, awkward_tables).table(name).schema
        return stream_files(spark, str(tmp_path / name), schema, files_per_batch=1)

    return lambda job, *names: await_all(
        job(*map(create_input_stream, names), warehouse=warehouse)
    )


def test_deal_summary(stream, root, warehouse):
    stream(summaries.start_deal_summary, "order_item_lines")
    assert_same_rows(
        warehouse.deal_summary.read(),
        deals.summarise_by_day(root.good_records(ORDER_ITEMS)),
    )


def test_reference_summary(stream, root, warehouse):
    stream(summaries.start_reference_summary, "register_ref_lines")
    expected_df = invitations.for_every_day(root.good_records(INVITATIONS))
    assert_same_rows(warehouse.reference_summary.read(), expected_df)


def test_user_summary(stream, root, warehouse):
    stream(partial(summaries.start_user_summary, root=root), "user_lines")
    profile_counts_df = users.count_profiles_by_channel(root.good_records(PROFILES))
    expected_df = users.summarise_signup_days(
        users.count_signups(root.good_records(USERS), profile_counts_df)
    )
    assert_same_rows(warehouse.user_summary.read(), expected_df)


def test_ingest(stream, root, warehouse):
    stream(ingest.start_order_item_ingest, "order_item_lines")
    valid_df = root.good_records(ORDER_ITEMS)
    rejects_df = get_rejected_records(root.records(ORDER_ITEMS))
    assert_same_rows(
        warehouse.ingested_order_items.read().select(valid_df.columns), valid_df
    )
    assert_same_rows(
        warehouse.stream_rejects.read().select(rejects_df.columns), rejects_df
    )


def test_job_status(spark, stream, awkward_tables, warehouse):
    stream(ingest.start_job_status, "job_runs")
    expected_df = job_log.get_latest_status(
        ParquetFolder(spark, awkward_tables).table("job_runs")
    )
    assert_same_rows(warehouse.job_status.read(), expected_df)


def test_payment_totals(stream, awkward_tables, warehouse):
    stream(payments.start_payment_totals, "order_pays")
    amounts_by_key = {}
    payment_rows = fetch_sql_rows(
        "SELECT id, paid_at, gateway, amount FROM order_pays", awkward_tables
    )
    for _, paid_at, gateway, amount in set(payment_rows):
        if paid_at is not None:
            hour = paid_at.replace(minute=0, second=0, microsecond=0)
            amounts_by_key.setdefault((hour, gateway), []).append(amount or 0)
    assert_same_rows(
        warehouse.payment_totals.read().drop("year_month"),
        [
            (
                *key,
                len(amounts),
                sum(max(a, 0) for a in amounts),
                sum(max(-a, 0) for a in amounts),
            )
            for key, amounts in amounts_by_key.items()
        ],
    )


def test_payment_matches(stream, awkward_tables, warehouse):
    stream(payments.start_payment_matches, "shop_orders", "order_pays")
    order_rows = fetch_sql_rows(
        "SELECT id, buyer_id, created_at FROM shop_orders", awkward_tables
    )
    payment_rows = fetch_sql_rows(
        "SELECT id, order_id, amount, paid_at FROM order_pays", awkward_tables
    )
    expected = [
        (pay_id, order_id, buyer_id, amount, int(delay))
        for pay_id, payment_order_id, amount, paid_at in set(payment_rows)
        for order_id, buyer_id, created_at in order_rows
        if payment_order_id == order_id and (amount or 0) > 0 and paid_at and created_at
        if 0 <= (delay := (paid_at - created_at).total_seconds()) <= 1800
    ]
    assert expected
    assert_same_rows(warehouse.payment_matches.read().drop("batch"), expected)
