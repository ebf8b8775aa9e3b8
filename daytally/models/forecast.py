"""Forecast each shop's daily revenue from its linear trend and weekly seasonality."""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    to_date,
    when,
)

from daytally.functions.codes import is_paid
from daytally.functions.dates import date_literal
from daytally.functions.numbers import sum_or_zero
from daytally.scratch import saved

_DAYS_PER_WEEK = 7


def forecast_shop_revenue(items: DataFrame, horizon: int = _DAYS_PER_WEEK) -> DataFrame:
    """Return a daily ``deal_forecast`` per shop for the ``horizon`` days after the last paid item.

    The model is a least-squares fit with one intercept per weekday and a shared slope, over the
    date range of paid items across all shops. Returns no rows with under two weeks of history.

    All shops use the same date range, so the fit has a closed form in eight sums per shop: the fee
    per weekday, and the fee weighted by the day index centred on its weekday's mean index.
    Days without sales contribute nothing to these sums, so they need no zero-filling.
    """
    has_required_fields = col("shop_id").isNotNull() & col("created_at").isNotNull()
    daily_sales = saved(
        items.filter(is_paid() & has_required_fields)
        .groupBy("shop_id", to_date("created_at").alias("day"))
        .agg(sum_or_zero("fee").alias("fee")),
        "sales",
    )
    start_date, end_date = daily_sales.agg(F.min("day"), F.max("day")).first()
    num_days = (end_date - start_date).days + 1 if start_date else 0
    if num_days < 2 * _DAYS_PER_WEEK:
        empty_df = daily_sales.filter(lit(False)).withColumn(
            "fee", col("fee").cast("double")
        )
        return empty_df.toDF("shop_id", "forecast_on", "deal_forecast")

    days_by_weekday = [
        range(weekday, num_days, _DAYS_PER_WEEK) for weekday in range(_DAYS_PER_WEEK)
    ]
    mean_indices = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_indices[day % _DAYS_PER_WEEK]) ** 2 for day in range(num_days)
    )

    weekday = col("index") % _DAYS_PER_WEEK
    centred_index = col("index") - lit(mean_indices)[weekday]
    weekday_levels = (
        sum_or_zero(when(weekday == weekday_index, col("fee"))) / len(days)
        for weekday_index, days in enumerate(days_by_weekday)
    )
    coefficients = (
        daily_sales.withColumn("index", datediff("day", date_literal(start_date)))
        .groupBy("shop_id")
        .agg(
            array(*weekday_levels).alias("levels"),
            (F.sum(col("fee") * centred_index) / sum_of_squares).alias("slope"),
        )
    )
    return coefficients.withColumn(
        "index", explode(lit(list(range(num_days, num_days + horizon))))
    ).select(
        "shop_id",
        date_add(date_literal(start_date), "index").alias("forecast_on"),
        (col("levels")[weekday] + col("slope") * centred_index).alias("deal_forecast"),
    )
