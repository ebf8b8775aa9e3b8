"""Deduplicate to one row per key, selected by version.

These functions use aggregates rather than windows: map-side partial aggregation reduces a hot key
to one row per task before the shuffle. Rows with the same key and version are assumed to be
duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key, comparing ``version_cols`` in order."""
    return _select_per_key(df, key_cols, version_cols, max_by)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest version per key, comparing ``version_cols`` in order."""
    return _select_per_key(df, key_cols, version_cols, min_by)


def _select_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate each column separately: Spark hash-aggregates numbers but must sort for structs."""
    ordering = col(*version_cols) if len(version_cols) == 1 else struct(*version_cols)
    agg_exprs = (
        agg_func(col(name), ordering).alias(name)
        for name in df.columns
        if name not in key_cols
    )
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)
