"""Incrementally update the three daily summaries from streams of ``(line_no, line)`` rows.

Lines can be weeks late and none may be dropped, so no watermark is set. For ``take_over``, see
:class:`daytally.streaming.totals.RunningTotals`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from daytally.functions.codes import channel_from_code, is_paid
from daytally.functions.dates import date_from_keys, day_key_columns
from daytally.jobs.intake import JobInputs, Mode
from daytally.operators import deals, invitations, users
from daytally.scratch import cached, saved
from daytally.sinks.table import having
from daytally.sinks.warehouse import DAY_KEY, Warehouse
from daytally.sources.data_root import Exports
from daytally.sources.layouts import INVITATIONS, ORDER_ITEMS, PROFILES, USERS
from daytally.sources.lines import number_batch_lines
from daytally.sources.records import (
    get_valid_records,
    parse_lines,
    get_rejected_records,
    prune_for_cache,
)
from daytally.streaming.runner import quarantine_batch, write_in_parallel, start
from daytally.streaming.sightings import flag_first_occurrences
from daytally.streaming.totals import RunningTotals


def start_deal_summary(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    take_over: bool = False,
) -> list[StreamingQuery]:
    """Upsert the deal summary for the days changed by incoming order item lines.

    Amounts are additive. To count distinct orders, the state has one row per day and order that
    records when it was first seen and first paid. This key also avoids skew on high-volume days.
    """
    stream_name = "deal_summary"
    metrics = deals.AMOUNT_COLUMNS + deals.ORDER_COUNT_COLUMNS
    totals = RunningTotals(
        warehouse, stream_name, DAY_KEY, "created_on date", metrics, take_over
    )
    order_items = prune_for_cache(parse_lines(lines, ORDER_ITEMS))
    flagged_orders = flag_first_occurrences(
        get_valid_records(order_items),
        ("created_on", "order_id"),
        gross_order=lit(True),
        deal_order=is_paid(),
    )

    def to_table_rows(sums: DataFrame) -> DataFrame:
        return sums.select(*day_key_columns("created_on"), *deals.deal_metric_columns())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            records = number_batch_lines(batch_df.filter("gross_order IS NULL"))
            rejects = {ORDER_ITEMS.export: get_rejected_records(records)}
            write_in_parallel(
                warehouse,
                lambda: quarantine_batch(warehouse, stream_name, batch_id, rejects),
                lambda: totals.add(
                    deals.add_item_amounts(get_valid_records(batch_df)),
                    batch_id,
                    to_table_rows,
                ),
            )

    orders_and_items = flagged_orders.unionByName(order_items, allowMissingColumns=True)
    return [
        start(orders_and_items, warehouse, stream_name, write_batch, every, "update")
    ]


def start_reference_summary(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    take_over: bool = False,
) -> list[StreamingQuery]:
    """Upsert the reference summary for the days and types changed by incoming invitation lines."""
    stream_name = "reference_summary"
    group_schema = "year_month int, day int, type int"
    metrics = ("total", "registered", "activated")
    totals = RunningTotals(
        warehouse, stream_name, (*DAY_KEY, "type"), group_schema, metrics, take_over
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            daily_counts = invitations.for_every_day(get_valid_records(batch_df))
            rejects = {
                INVITATIONS.export: get_rejected_records(number_batch_lines(batch_df))
            }
            write_in_parallel(
                warehouse,
                lambda: quarantine_batch(warehouse, stream_name, batch_id, rejects),
                lambda: totals.add(daily_counts, batch_id, lambda sums: sums),
            )

    return [
        start(
            prune_for_cache(parse_lines(lines, INVITATIONS)),
            warehouse,
            stream_name,
            write_batch,
            every,
        )
    ]


def start_user_summary(
    lines: DataFrame,
    root: Exports,
    warehouse: Warehouse,
    every: str | None = None,
    take_over: bool = False,
) -> list[StreamingQuery]:
    """Upsert the summary rows changed by incoming user lines, using the profile export in ``root``.

    A late-arriving user increases the cumulative total of every later day that has sign-ups or is
    already in the table.
    """
    stream_name = "user_summary"
    key = (*DAY_KEY, "channel")
    group_schema = "created_on date, channel int"
    totals = RunningTotals(
        warehouse, stream_name, key, group_schema, ["net_increase"], take_over
    )
    with JobInputs(root, warehouse, Mode.QUARANTINE) as inputs:
        profiles = inputs.read(PROFILES, keep_text=channel_from_code().isNull())
        inputs.quarantine()
        channel_counts = saved(users.count_profiles_by_channel(profiles), "channels")
        unknown_channel_profiles = saved(
            profiles.filter(channel_from_code().isNull()), "suspects"
        )

    def to_table_rows(signups: DataFrame) -> DataFrame:
        stored_days = warehouse.user_summary.read().select(
            date_from_keys(), "channel", lit(0)
        )
        grouped = signups.union(stored_days).groupBy("created_on", "channel")
        return users.summarise_signup_days(
            grouped.agg(F.sum("net_increase").alias("net_increase"))
        )

    def quarantine_rejects(records: DataFrame, batch_id: int) -> None:
        channel_rejects = users.find_unknown_channels(
            get_valid_records(records), unknown_channel_profiles
        )
        reported = warehouse.stream_rejects.read().filter(
            having(stream=stream_name, reason=users.UNKNOWN_CHANNEL)
            & (col("batch") < batch_id)
        )
        unreported = channel_rejects.subtract(reported.select(channel_rejects.columns))
        rejects = {
            USERS.export: get_rejected_records(number_batch_lines(records)),
            PROFILES.export: unreported,
        }
        quarantine_batch(warehouse, stream_name, batch_id, rejects)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_in_parallel(
                warehouse,
                lambda: quarantine_rejects(batch_df, batch_id),
                lambda: totals.add(
                    users.count_signups(get_valid_records(batch_df), channel_counts),
                    batch_id,
                    to_table_rows,
                ),
            )

    return [
        start(
            prune_for_cache(parse_lines(lines, USERS)),
            warehouse,
            stream_name,
            write_batch,
            every,
        )
    ]
