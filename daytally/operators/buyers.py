"""Buyer acquisition and retention. Orders are aggregated per buyer before any join or window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    months_between,
    to_date,
    trunc,
    when,
)

from daytally.functions.codes import is_paid
from daytally.functions.dates import year_month
from daytally.functions.numbers import sum_or_zero
from daytally.operators.calendar import running_total


def filter_valid_purchases(orders: DataFrame) -> DataFrame:
    """Return paid orders or order items with a non-null ``buyer_id`` and ``created_at``."""
    return orders.filter(
        is_paid() & col("buyer_id").isNotNull() & col("created_at").isNotNull()
    )


def summarise_new_and_returning(orders: DataFrame) -> DataFrame:
    """Aggregate daily buyer counts and fees, split into new (first purchase date) and returning."""
    daily_purchases = (
        filter_valid_purchases(orders)
        .groupBy("buyer_id", to_date("created_at").alias("sum_for"))
        .agg(F.sum("fee").alias("fee"))
    )
    first_purchase_date = F.min("sum_for").over(Window.partitionBy("buyer_id"))
    is_new, fee = col("new"), col("fee")
    return (
        daily_purchases.withColumn("new", col("sum_for") == first_purchase_date)
        .groupBy("sum_for")
        .agg(
            count_if(is_new).alias("new_buyers"),
            count_if(~is_new).alias("returning_buyers"),
            sum_or_zero(when(is_new, fee)).alias("new_fee"),
            sum_or_zero(when(~is_new, fee)).alias("returning_fee"),
        )
        .withColumn("total_buyers", running_total("new_buyers", "sum_for"))
    )


def compute_cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort with a paid order in each month from sign-up on."""
    cohort_members = users.filter(col("created_at").isNotNull()).select(
        col("id").alias("buyer_id"), trunc("created_at", "month").alias("joined")
    )
    cohort_sizes = cohort_members.groupBy("joined").agg(count("*").alias("cohort_size"))
    monthly_purchases = (
        filter_valid_purchases(orders)
        .groupBy("buyer_id", trunc("created_at", "month").alias("month"))
        .agg(F.sum("fee").alias("fee"))
    )
    cohort_activity = (
        monthly_purchases.join(cohort_members, "buyer_id")
        .filter(col("month") >= col("joined"))
        .groupBy("joined", "month")
        .agg(count("*").alias("buyers"), sum_or_zero("fee").alias("revenue"))
    )
    return cohort_activity.join(cohort_sizes, "joined").select(
        year_month("joined").alias("cohort"),
        months_between("month", "joined").cast("int").alias("months_after"),
        "cohort_size",
        "buyers",
        (col("buyers") / col("cohort_size")).alias("retention"),
        "revenue",
    )
