"""Deal summaries: gross and paid sales metrics aggregated from order items.

Items have ``order_id``, ``fee``, ``quantity``, ``status`` and ``created_on``. The metrics are:

- ``gmv``, ``gross_item``, ``gross_order``: fee, quantity and distinct orders of all items;
- ``deal``, ``deal_item``, ``deal_order``: the same for paid items;
- ``per_order``: ``deal`` per paid order in whole cents, or null if there are no paid orders.

Aggregation has two stages: sum items per order, then count orders. This distributes a skewed day
or shop across the cluster and computes both distinct counts without expanding each input row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lead,
    least,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from daytally.functions.codes import channel_from_code, is_paid
from daytally.functions.dates import date_literal, day_key_columns, year_month
from daytally.functions.numbers import integer_divide, sum_or_zero
from daytally.operators.calendar import fill_missing_days
from daytally.operators.latest import latest_per_key
from daytally.operators.skew import salted_join

AMOUNT_COLUMNS = ("gmv", "gross_item", "deal", "deal_item")
ORDER_COUNT_COLUMNS = ("gross_order", "deal_order")

# Fallback channel for buyers with no profile or an unknown channel code.
NO_CHANNEL = -1


def add_item_amounts(items: DataFrame) -> DataFrame:
    """Add the four ``AMOUNT_COLUMNS`` and a ``paid`` flag to each item."""
    paid = is_paid()
    fee = col("fee")
    quantity = col("quantity")
    return items.withColumns(
        {
            "gmv": fee,
            "gross_item": quantity,
            "deal": when(paid, fee).otherwise(0),
            "deal_item": when(paid, quantity).otherwise(0),
            "paid": paid,
        }
    )


def aggregate_deal_totals(
    items: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``AMOUNT_COLUMNS`` and ``ORDER_COUNT_COLUMNS`` per group.

    Always returns exactly one row when ``group_cols`` is empty.
    """
    sum_exprs = [sum_or_zero(name).alias(name) for name in AMOUNT_COLUMNS]
    any_paid = bool_or("paid").alias("paid")
    orders = (
        add_item_amounts(items)
        .groupBy(*group_cols, "order_id")
        .agg(*sum_exprs, any_paid)
    )
    return orders.groupBy(*group_cols).agg(
        *sum_exprs,
        count("*").alias("gross_order"),
        count_if("paid").alias("deal_order")
    )


def deal_metric_columns() -> list[Column | str]:
    """Return the seven published metrics to select from :func:`aggregate_deal_totals`."""
    per_order = integer_divide(col("deal"), col("deal_order")).alias("per_order")
    return [
        "gmv",
        "gross_order",
        "gross_item",
        "deal",
        per_order,
        "deal_order",
        "deal_item",
    ]


def for_day(items: DataFrame, day: date) -> DataFrame:
    """Return a single summary row for ``day``, with zeros if there were no orders."""
    target_date = date_literal(day)
    totals = aggregate_deal_totals(items.filter(col("created_on") == target_date))
    return totals.select(*day_key_columns(target_date), *deal_metric_columns())


def summarise_all_days(items: DataFrame) -> DataFrame:
    """Summarise every calendar day from the earliest item to the latest."""
    daily = fill_missing_days(
        aggregate_deal_totals(items, ["created_on"]), "created_on"
    )
    return daily.select(*day_key_columns("created_on"), *deal_metric_columns())


def summarise_days(items: DataFrame, days: DataFrame) -> DataFrame:
    """Summarise each ``created_on`` in ``days``, placing its other columns before the metrics."""
    # Distinct dates are bounded by the calendar, so they are always small enough to broadcast.
    dates = broadcast(days.select("created_on").distinct())
    daily = aggregate_deal_totals(
        items.join(dates, "created_on", "left_semi"), ["created_on"]
    )
    return (
        days.join(daily, "created_on", "left")
        .fillna(0, [*AMOUNT_COLUMNS, *ORDER_COUNT_COLUMNS])
        .select(
            *day_key_columns("created_on"),
            *days.drop("created_on").columns,
            *deal_metric_columns()
        )
    )


def restate_summaries(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute summaries from ``items`` for every day present in ``items`` or ``stored``.

    ``restated`` flags new or changed days. A stored day with no items is reset to zeros, so only
    pass stored days within the period that ``items`` covers.
    """
    metric_cols = [*AMOUNT_COLUMNS, *ORDER_COUNT_COLUMNS]
    current = aggregate_deal_totals(items, ["created_on"]).select(
        *day_key_columns("created_on"), *metric_cols
    )
    previous = stored.select("year_month", "day", struct(*metric_cols).alias("before"))
    is_restated = ~struct(*metric_cols).eqNullSafe(col("before"))
    return (
        current.join(previous, ["year_month", "day"], "full")
        .fillna(0, metric_cols)
        .select(
            "year_month", "day", *deal_metric_columns(), is_restated.alias("restated")
        )
    )


def summarise_by_month(items: DataFrame) -> DataFrame:
    """Summarise each month, counting each order once, with the month-over-month deal change."""
    monthly = aggregate_deal_totals(
        items.withColumn("month", trunc("created_on", "month")), ["month"]
    )
    prev_month_window = Window.orderBy(
        year("month") * 12 + month("month")
    ).rangeBetween(-1, -1)
    change = col("deal") - first("deal").over(prev_month_window)
    return monthly.select(
        year_month("month"), *deal_metric_columns(), change.alias("deal_change")
    )


def summarise_by_day(items: DataFrame, *group_cols: str) -> DataFrame:
    """Summarise each day that has items, grouped by ``group_cols`` (for example, by shop)."""
    daily = aggregate_deal_totals(items, [*group_cols, "created_on"])
    return daily.select(
        *group_cols, *day_key_columns("created_on"), *deal_metric_columns()
    )


def summarise_by_channel(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarise by day and channel, using the latest exported profile for each ``buyer_id``."""
    latest_profiles = latest_per_key(
        profiles.select("user_id", "line_no", "channel_code"), ["user_id"], ["line_no"]
    )
    channels = latest_profiles.select(
        col("user_id").alias("buyer_id"), channel_from_code().alias("channel")
    )
    attributed = salted_join(items, channels, "buyer_id", "left").fillna(
        NO_CHANNEL, ["channel"]
    )
    daily = aggregate_deal_totals(attributed, ["created_on", "channel"])
    return daily.select(
        *day_key_columns("created_on"), "channel", *deal_metric_columns()
    )


def compute_rolling_metrics(items: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute paid fees, distinct paid orders and distinct buyers over each day's trailing window.

    Each occurrence of an order or buyer starts an interval that ends when it leaves the window or
    occurs again. An entity's intervals never overlap, so exact distinct counts reduce to sums.
    Only totals per day and interval length, not items, are exploded across the following days.
    """
    paid, day = is_paid(), col("created_on")
    entities = items.select(
        day,
        when(paid, col("fee")).alias("fee"),
        posexplode(
            array(*(when(paid, col(id_col)) for id_col in ("order_id", "buyer_id")))
        ),
    ).toDF("created_on", "fee", "kind", "party")
    occurrences = entities.groupBy("kind", "party", day).agg(F.sum("fee").alias("fee"))
    next_date = lead(day).over(Window.partitionBy("kind", "party").orderBy(day))
    intervals = (
        occurrences.withColumn(
            "length", least(datediff(next_date, day), lit(window_days))
        )
        .groupBy("kind", day, "length")
        .agg(count("party").alias("parties"), F.sum("fee").alias("fee"))
        .withColumn("days_left", datediff(F.max(day).over(Window.partitionBy()), day))
    )
    offsets = sequence(lit(0), least(lit(window_days - 1), "days_left"))
    is_order = col("kind") == 0
    active_count = when(col("offset") < col("length"), col("parties"))
    daily = (
        intervals.withColumn("offset", explode(offsets))
        .groupBy(date_add(day, "offset").alias("sum_for"))
        .agg(
            sum_or_zero(when(is_order, col("fee"))).alias("deal"),
            sum_or_zero(when(is_order, active_count)).alias("deal_order"),
            sum_or_zero(when(~is_order, active_count)).alias("buyers"),
        )
    )
    return fill_missing_days(daily, "sum_for")
