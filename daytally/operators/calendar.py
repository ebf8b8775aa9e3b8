"""Operations on time series already aggregated to one row per day and group.

Windows span the whole series, whose length is bounded by the date range, not the source table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    sequence,
    when,
)


def fill_missing_days(
    df: DataFrame, date_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill each group's missing dates between the overall minimum and maximum date."""
    group_window = Window.partitionBy(*group_cols).orderBy(date_col)
    global_window = Window.partitionBy()
    is_first = lag(date_col).over(group_window).isNull()
    date_ranges = df.withColumns(
        {
            "_from": when(is_first, F.min(date_col).over(global_window)).otherwise(
                col(date_col)
            ),
            "_to": coalesce(
                lead(date_col).over(group_window) - 1,
                F.max(date_col).over(global_window),
            ),
        }
    )
    offsets = sequence(datediff("_from", date_col), datediff("_to", date_col))
    metric_cols = (
        when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name not in (date_col, *group_cols)
    )
    return date_ranges.withColumn("_offset", explode(offsets)).select(
        date_add(date_col, "_offset").alias(date_col), *group_cols, *metric_cols
    )


def running_total(
    metric_col: str, date_col: str, group_cols: Sequence[str] = ()
) -> Column:
    """Return the cumulative sum of ``metric_col`` per group, up to and including each date."""
    return F.sum(metric_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
