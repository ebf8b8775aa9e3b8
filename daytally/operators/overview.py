"""Daily overview combining the deal, reference and user summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from daytally.functions.codes import ACTIVATED
from daytally.functions.numbers import sum_or_zero
from daytally.operators.calendar import running_total
from daytally.operators.deals import aggregate_deal_totals

_METRIC_COLUMNS = ("gmv", "deal", "deal_order", "invitations", "activated", "new_users")


def build_daily_overview(
    items: DataFrame, invitations: DataFrame, daily_signups: DataFrame
) -> DataFrame:
    """Combine deal, invitation and user growth metrics for each day present in any source.

    Missing metrics default to 0. Each source is aggregated by day first to avoid joining the
    large tables.
    """
    daily_invitations = invitations.groupBy("created_on").agg(
        count("*").alias("invitations"),
        count_if(col("status") == ACTIVATED).alias("activated"),
    )
    daily_new_users = daily_signups.select(
        "created_on", col("net_increase").alias("new_users")
    )
    return (
        aggregate_deal_totals(items, ["created_on"])
        .unionByName(daily_invitations, allowMissingColumns=True)
        .unionByName(daily_new_users, allowMissingColumns=True)
        .groupBy(col("created_on").alias("sum_for"))
        .agg(*(sum_or_zero(name).alias(name) for name in _METRIC_COLUMNS))
        .withColumn("total_users", running_total("new_users", "sum_for"))
    )
