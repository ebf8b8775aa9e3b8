"""Deduplicate a skewed stream in which a single row may have many duplicates.

Spark's streaming deduplication shuffles every duplicate of a row to the same task. An aggregation
avoids this, because each task partially aggregates its rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when


def flag_first_occurrences(
    df: DataFrame, key: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return each micro-batch's keys with a 0/1 flag per condition. Requires update output mode.

    The flag is 1 in the first batch where a row with that key meets the condition. The state
    stores one row per key, with the timestamps of those batches.

    In a stream, ``current_timestamp()`` is the batch timestamp. It is checkpointed, so a batch
    replayed after a restart gives the same result. Batch timestamps must be strictly increasing.
    """
    batch_time = col("batch_time")
    flags = (
        F.min(when(condition, batch_time))
        .eqNullSafe(F.max(batch_time))
        .cast("bigint")
        .alias(name)
        for name, condition in conditions.items()
    )
    return df.withColumn("batch_time", current_timestamp()).groupBy(*key).agg(*flags)
