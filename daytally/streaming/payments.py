"""Compute payment totals and order matches from a stream with late and duplicate payment notices.

Notices and their duplicates can arrive arbitrarily late, so no watermark is set and every ID is
retained indefinitely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daytally.functions.dates import (
    hour_start,
    add_seconds,
    seconds_between,
    year_month,
)
from daytally.operators.skew import salted_join
from daytally.scratch import cached
from daytally.sinks.partitions import partition_name
from daytally.sinks.table import Table
from daytally.sinks.warehouse import Warehouse
from daytally.streaming.runner import start, store_batch, get_stream_state_folder
from daytally.streaming.sightings import flag_first_occurrences
from daytally.streaming.totals import RunningTotals

# Read schemas for incoming orders and payment notices.
ORDER_SCHEMA = "id bigint, buyer_id bigint, created_at timestamp_ntz"
PAYMENT_SCHEMA = (
    "id bigint, order_id bigint, gateway string, amount bigint, paid_at timestamp_ntz"
)

# State table schema for order and payment events; pay_id is null for orders.
_EVENT_SCHEMA = (
    "order_id bigint, buyer_id bigint, pay_id bigint, amount bigint, moment timestamp_ntz, "
    "day int, period int, batch bigint"
)
_DAYS_PER_PERIOD = 16


def start_payment_totals(
    notices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    take_over: bool = False,
) -> list[StreamingQuery]:
    """Upsert the payment count and amounts taken and refunded for each changed hour and gateway."""
    stream_name = "payment_totals"
    key = ("hour_start", "gateway")
    group_schema = "hour_start timestamp_ntz, gateway string"
    metrics = ("payments", "taken", "refunded")
    totals = RunningTotals(
        warehouse, stream_name, key, group_schema, metrics, take_over
    )
    amount = col("amount")
    notices_with_hour = notices.dropna(subset="paid_at").withColumn(
        "hour_start", hour_start("paid_at")
    )
    flagged_notices = flag_first_occurrences(
        notices_with_hour, ("id", *key, "amount"), payments=lit(True)
    )
    amount_columns = {
        "taken": when(amount > 0, amount),
        "refunded": when(amount < 0, -amount),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = batch_df.filter("payments = 1").withColumns(amount_columns)
        totals.add(
            new_payments,
            batch_id,
            lambda sums: sums.select("*", year_month("hour_start")),
        )

    return [
        start(flagged_notices, warehouse, stream_name, write_batch, every, "update")
    ]


def start_payment_matches(
    orders: DataFrame,
    notices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within_seconds: int = 1800,
) -> list[StreamingQuery]:
    """Store each payment made ``within_seconds`` of its order once, regardless of arrival order.

    Events are kept in a single state table: payments under their date, and orders under every date
    that their payment window overlaps. Each micro-batch reads back only the dates it contains.
    Unlike stream-stream join state, this lets a skewed order's notices be spread over many tasks.
    """
    stream_name = "payment_matches"
    event_time = col("moment")
    is_payment = col("pay_id").isNotNull()
    state_table = Table(
        get_stream_state_folder(warehouse, stream_name) / "arrived",
        _EVENT_SCHEMA,
        ("period", "batch"),
    )
    payment_window_days = sequence(
        _epoch_day(event_time), _epoch_day(add_seconds(event_time, lit(within_seconds)))
    )
    order_events = (
        orders.select("id", "buyer_id", "created_at")
        .toDF("order_id", "buyer_id", "moment")
        .withColumn("day", explode(payment_window_days))
    )
    payment_events = (
        notices.select("id", "order_id", "amount", "paid_at")
        .toDF("pay_id", "order_id", "amount", "moment")
        .dropna()
        .filter("amount > 0")
        .withColumn("day", _epoch_day(event_time))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            days = [day for (day,) in batch_df.select("day").distinct().collect()]
            partitions = {
                partition_name(period=abs(day) // _DAYS_PER_PERIOD) for day in days
            }
            is_prior_event = col("day").isin(days) & (col("batch") < batch_id)
            prior_events = state_table.read(partitions).filter(is_prior_event)
            period = floor(F.abs("day") / _DAYS_PER_PERIOD)
            new_payments = (
                batch_df.filter(is_payment)
                .distinct()
                .join(prior_events, "pay_id", "left_anti")
            )
            new_events = batch_df.filter(~is_payment).unionByName(new_payments)
            new_events = new_events.withColumns(
                {"period": period, "batch": lit(batch_id)}
            )
            state_table.overwrite(state_table.packed(new_events))
        stored_events = state_table.read(partitions)
        prior_events = stored_events.filter(is_prior_event)
        new_events = stored_events.filter(col("batch") == batch_id)
        matches = match_payments(
            new_events, new_events.union(prior_events), within_seconds
        ).union(match_payments(prior_events, new_events, within_seconds))
        store_batch(warehouse.payment_matches, matches, batch=batch_id)

    events = order_events.unionByName(payment_events, allowMissingColumns=True)
    return [start(events, warehouse, stream_name, write_batch, every)]


def match_payments(
    payments: DataFrame, orders: DataFrame, within_seconds: int
) -> DataFrame:
    """Join payments to their orders, keeping those made ``within_seconds`` of order creation.

    Both inputs may mix order and payment events; each is filtered to the relevant type.
    """
    created_at = col("created_at")
    event_time = col("moment")
    payment_events = payments.filter("pay_id IS NOT NULL").select(
        "order_id", "pay_id", "amount", event_time
    )
    order_events = orders.filter("pay_id IS NULL").select(
        "order_id", "buyer_id", "day", event_time.alias("created_at")
    )
    is_within_window = event_time.between(
        created_at, add_seconds(created_at, lit(within_seconds))
    )
    delay = seconds_between(created_at, event_time).alias("delay_seconds")
    return (
        salted_join(payment_events, order_events, "order_id")
        .filter(is_within_window & (col("day") == _epoch_day(event_time)))
        .select("pay_id", "order_id", "buyer_id", "amount", delay)
    )


def _epoch_day(timestamp: Column) -> Column:
    return unix_date(to_date(timestamp))
