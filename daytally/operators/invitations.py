"""Reference summaries: conversion metrics for signup invitations ("references").

``total`` counts all invitations; ``registered`` and ``activated`` count those currently in that
status. An activated invitation is not also counted as registered.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from daytally.functions.codes import ACTIVATED, REGISTERED, is_accepted, is_paid
from daytally.functions.dates import date_literal, day_key_columns, year_month
from daytally.functions.numbers import sum_or_zero
from daytally.operators.skew import salted_join


def for_every_day(invitations: DataFrame) -> DataFrame:
    """Count invitations by ``created_on`` and ``ref_type``. Also supports streaming DataFrames."""
    status = col("status")
    daily = invitations.groupBy("created_on", col("ref_type").alias("type")).agg(
        count("*").alias("total"),
        count_if(status == REGISTERED).alias("registered"),
        count_if(status == ACTIVATED).alias("activated"),
    )
    return daily.select(
        *day_key_columns("created_on"), "type", "total", "registered", "activated"
    )


def for_day(invitations: DataFrame, day: date) -> DataFrame:
    """Return one summary row per invitation type present on ``day``."""
    return for_every_day(invitations.filter(col("created_on") == date_literal(day)))


def compute_funnel(invitations: DataFrame, orders: DataFrame) -> DataFrame:
    """Count invitations sent, accepted, activated and converted to a paid order by month and type.

    An activated invitation converts if the invitee's latest paid order is at or after it, so each
    invitation joins to one row per invitee instead of all their orders.
    """
    is_activated = col("status") == ACTIVATED
    group_cols = [year_month("created_at"), "ref_type"]
    sent = invitations.filter(col("created_at").isNotNull())
    stage_counts = sent.groupBy(*group_cols).agg(
        count("*").alias("sent"),
        count_if(is_accepted()).alias("accepted"),
        count_if(is_activated).alias("activated"),
    )
    latest_purchases = (
        orders.filter(is_paid())
        .groupBy(col("buyer_id").alias("invitee_id"))
        .agg(F.max("created_at").alias("last_bought_at"))
    )
    candidates = sent.filter(is_activated).select(
        "id", "invitee_id", "ref_type", "created_at"
    )
    conversions = (
        salted_join(candidates, latest_purchases, "invitee_id")
        .filter(col("last_bought_at") >= col("created_at"))
        .groupBy(*group_cols)
        .agg(count("*").alias("bought"))
    )
    return (
        stage_counts.unionByName(conversions, allowMissingColumns=True)
        .groupBy("year_month", "ref_type")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("sent", "accepted", "activated", "bought")
            )
        )
    )
