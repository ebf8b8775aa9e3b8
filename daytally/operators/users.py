"""User summaries: active users per sign-up channel.

The summaries count pairs of an active user record and a matching profile with a known channel
code; ``net_increase`` is the daily count and ``total`` the running total. Both sides are
aggregated before the join and their counts multiplied, so the pairs are never materialised.
"""

from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from daytally.functions.codes import ACTIVE, channel_from_code
from daytally.functions.dates import date_literal, day_key_columns
from daytally.functions.numbers import sum_or_zero
from daytally.operators.calendar import fill_missing_days, running_total
from daytally.operators.skew import salted_join, salted_join_both
from daytally.sources.records import add_source_location

UNKNOWN_CHANNEL = "unknown_channel"


class ProfileJoinKey(StrEnum):
    """The profile column that is joined to the user's id."""

    USER_ID = "user_id"
    """The user to whom the profile belongs."""
    PROFILE_ID = "id"
    """The profile's own id, for consistency with historical data computed on that key."""


def count_profiles_by_channel(
    profiles: DataFrame, match: ProfileJoinKey = ProfileJoinKey.USER_ID
) -> DataFrame:
    """Count ``profiles`` per ``user_id`` and known ``channel``."""
    return (
        profiles.select(
            col(ProfileJoinKey(match).value).alias("user_id"),
            channel_from_code().alias("channel"),
        )
        .filter(col("channel").isNotNull())
        .groupBy("user_id", "channel")
        .agg(count("*").alias("profiles"))
    )


def count_active_records(users: DataFrame) -> DataFrame:
    """Count ``records`` per active ``user_id`` and ``created_on``."""
    return (
        _filter_active_users(users)
        .groupBy("user_id", "created_on")
        .agg(count("*").alias("records"))
    )


def count_signups(users: DataFrame, profile_counts: DataFrame) -> DataFrame:
    """Compute daily ``net_increase`` per ``channel``, using :func:`count_profiles_by_channel` output."""
    return (
        count_active_records(users)
        .join(profile_counts, "user_id")
        .groupBy("created_on", "channel")
        .agg(F.sum(col("records") * col("profiles")).alias("net_increase"))
    )


def for_day(daily_signups: DataFrame, day: date) -> DataFrame:
    """Summarise ``day`` for each channel that has users, with zeros if they all signed up later."""
    target_day = date_literal(day)
    created_on = col("created_on")
    net_increase = col("net_increase")
    channel_totals = daily_signups.groupBy("channel").agg(
        sum_or_zero(when(created_on <= target_day, net_increase)).alias("total"),
        sum_or_zero(when(created_on == target_day, net_increase)).alias("net_increase"),
    )
    return channel_totals.select(
        *day_key_columns(target_day), "channel", "total", "net_increase"
    )


def summarise_signup_days(daily_signups: DataFrame) -> DataFrame:
    """Return one row per channel and day on which it gained users."""
    cumulative_total = running_total("net_increase", "created_on", ["channel"]).alias(
        "total"
    )
    return daily_signups.select(
        *day_key_columns("created_on"), "channel", cumulative_total, "net_increase"
    )


def for_every_day(daily_signups: DataFrame) -> DataFrame:
    """Return one row per channel and calendar day from the first sign-up to the last."""
    return summarise_signup_days(
        fill_missing_days(daily_signups, "created_on", ["channel"])
    )


def find_unknown_channels(
    users: DataFrame,
    profiles: DataFrame,
    match: ProfileJoinKey = ProfileJoinKey.USER_ID,
) -> DataFrame:
    """Return profiles with an unknown channel code as rejects. Only active users are checked."""
    unknown_profiles = add_source_location(
        profiles.filter(channel_from_code().isNull())
    ).select(
        col(ProfileJoinKey(match).value).alias("user_id"), "line_no", "value", "file"
    )
    active_ids = _filter_active_users(users).select("user_id").distinct()
    return salted_join(unknown_profiles, active_ids, "user_id", "left_semi").select(
        "line_no", "value", lit(UNKNOWN_CHANNEL).alias("reason"), "file"
    )


def join_user_channels(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each active user record to that user's profiles; ``channel`` is null if unknown."""
    joined = salted_join_both(
        _filter_active_users(users).select(
            col("line_no").alias("user_line_no"), "user_id", "created_on"
        ),
        profiles.select(
            col("line_no").alias("profile_line_no"), "user_id", "channel_code"
        ),
        "user_id",
    )
    columns = [
        "user_line_no",
        "profile_line_no",
        "user_id",
        "created_on",
        "channel_code",
    ]
    return joined.select(*columns, channel_from_code().alias("channel"))


def _filter_active_users(users: DataFrame) -> DataFrame:
    return users.filter(col("status") == ACTIVE).withColumnRenamed("id", "user_id")
