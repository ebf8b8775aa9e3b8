"""Reconciliation and data quality checks for the summaries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile,
    posexplode,
    sqrt,
    unix_date,
    weekday,
    when,
)

from daytally.functions.codes import (
    AWAITING_PAYMENT,
    CANCELLED,
    RETURN_STATUSES,
    TIMED_OUT,
    channel_from_code,
    is_paid,
)
from daytally.functions.dates import date_literal, day_key_columns
from daytally.functions.numbers import sum_or_zero
from daytally.operators.calendar import fill_missing_days, running_total
from daytally.operators.users import count_active_records

_BASELINE_WEEKS = 4


def reconcile_gmv_to_deal(items: DataFrame) -> DataFrame:
    """Reconcile each day's ``gmv`` to ``deal``, and to ``net_deal`` after returns.

    ``gmv`` is ``awaiting + cancelled + timed_out + deal``. Items in a return stage were paid for,
    so ``deal`` includes them; ``net_deal`` does not.
    """
    status, fee = col("status"), col("fee")
    conditions = {
        "awaiting": status == AWAITING_PAYMENT,
        "cancelled": status == CANCELLED,
        "timed_out": status == TIMED_OUT,
        "deal": is_paid(),
        "in_return": status.isin(*RETURN_STATUSES),
    }
    daily = items.groupBy("created_on").agg(
        sum_or_zero(fee).alias("gmv"),
        *(
            sum_or_zero(when(condition, fee)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    net_deal = (col("deal") - col("in_return")).alias("net_deal")
    return daily.select(*day_key_columns("created_on"), "gmv", *conditions, net_deal)


def detect_daily_anomalies(
    items: DataFrame, as_of: date, factor: float = 1.5, deviations: int = 3
) -> DataFrame:
    """Classify each day's item line count up to ``as_of``. ``verdict`` is the first match of:

    - ``missing``: the export ends before this day;
    - ``doubled``: there are at least ``factor`` times as many lines as distinct items;
    - ``spike`` or ``drop``: the count differs from the same weekday's median over the previous four
      weeks, by ``factor`` times and by more than ``deviations`` Poisson standard deviations;
    - ``usual``, or null if the day has less than four weeks of history.
    """
    day = col("sum_for")
    line_count = col("line_count")
    expected = col("expected_lines")
    zero_count = lit(0).cast("bigint")
    as_of_row = items.sparkSession.range(1).select(date_literal(as_of), zero_count)
    daily = (
        items.filter(col("created_on") <= date_literal(as_of))
        .groupBy(col("created_on").alias("sum_for"), "id")
        .count()
        .drop("id")
        .union(as_of_row)
        .groupBy(day)
        .agg(
            F.sum("count").alias("line_count"),
            count_if(col("count") > 0).alias("item_count"),
        )
    )
    baseline_window = (
        Window.partitionBy(weekday(day))
        .orderBy(unix_date(day))
        .rangeBetween(-7 * _BASELINE_WEEKS, -7)
    )
    has_history = count("*").over(baseline_window) == _BASELINE_WEEKS
    is_significant = F.abs(line_count - expected) > deviations * sqrt(
        greatest(expected, lit(1))
    )
    verdict = (
        when(F.sum(line_count).over(Window.orderBy(day.desc())) == 0, "missing")
        .when((line_count > 0) & (line_count >= col("item_count") * factor), "doubled")
        .when(is_significant & (line_count >= expected * factor), "spike")
        .when(is_significant & (line_count * factor <= expected), "drop")
        .when(expected.isNotNull(), "usual")
    )
    return (
        fill_missing_days(daily, "sum_for")
        .withColumn(
            "expected_lines",
            when(has_history, percentile(line_count, 0.5).over(baseline_window)),
        )
        .withColumn("verdict", verdict)
    )


def compare_profile_join_keys(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare the user summary's ``total`` under both profile join keys, on each day it changes.

    This shows how much a history joined on the profile's own id changes when it is recomputed
    by user id. Each profile is counted under both keys, so only one join is needed.
    """
    keyed_profiles = profiles.select(
        channel_from_code().alias("channel"),
        posexplode(array("user_id", "id")).alias("way", "key"),
    )
    profile_counts = (
        keyed_profiles.filter(col("channel").isNotNull())
        .groupBy(col("key").alias("user_id"), "channel")
        .agg(
            count_if(col("way") == 0).alias("by_user_id"),
            count_if(col("way") == 1).alias("by_profile_id"),
        )
    )
    count_columns = ("by_user_id", "by_profile_id")
    daily = (
        count_active_records(users)
        .join(profile_counts, "user_id")
        .groupBy("created_on", "channel")
        .agg(
            *(
                F.sum(col("records") * col(column)).alias(column)
                for column in count_columns
            )
        )
    )
    totals = (
        running_total(column, "created_on", ["channel"]).alias(column)
        for column in count_columns
    )
    return daily.select(*day_key_columns("created_on"), "channel", *totals).withColumn(
        "difference", col("by_user_id") - col("by_profile_id")
    )
