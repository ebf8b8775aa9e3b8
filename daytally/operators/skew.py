"""Salted equi-joins for tables with skewed join keys.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle,
which is not the case when one side was just aggregated by the join key. These joins salt hot keys
explicitly. They read the skewed side twice, so materialise it first if it is costly to compute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

# The most frequent keys are broadcast. Any other key holds less than 1 / HOT_KEYS of the rows, and
# is joined without salting.
HOT_KEYS = 4096
ROWS_PER_LANE = 1000
MAX_SALT_BUCKETS = 4096


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Return the rows of ``left.join(right, key, how)``, salting hot keys on the left.

    A hot key's left rows are spread across salt buckets, and its right rows replicated to each.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the right side"
        )
    left, right = _salt_and_replicate(
        left, right, _find_hot_keys(left, key), key, "_lane"
    )
    return left.join(right, [key, "_lane"], how).drop("_lane")


def salted_join_both(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left.join(right, key)``, salting hot keys on either side or both.

    A key that is hot on both sides is split into one small join per pair of left and right salts.
    """
    hot_left = _find_hot_keys(left, key)
    hot_right = _find_hot_keys(right, key)
    left, right = _salt_and_replicate(left, right, hot_left, key, "_left_lane")
    right, left = _salt_and_replicate(right, left, hot_right, key, "_right_lane")
    salt_columns = ["_left_lane", "_right_lane"]
    return left.join(right, [key, *salt_columns]).drop(*salt_columns)


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    key_counts = df.groupBy(key).count().filter(col("count") > ROWS_PER_LANE)
    num_buckets = least(ceil(col("count") / ROWS_PER_LANE), lit(MAX_SALT_BUCKETS)).cast(
        "int"
    )
    top_keys = key_counts.orderBy(desc("count"), key).limit(HOT_KEYS)
    return top_keys.select(col(key).alias("_hot_key"), num_buckets.alias("_lanes"))


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: DataFrame,
    key: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed_df`` row one of its key's salts, and replicate ``other_df`` rows to all.

    The salt is a hash of the row and its partition id. That spreads even identical rows, and unlike
    a random salt it stays the same when a failed task is retried.
    """
    num_buckets = coalesce("_lanes", lit(1))
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    row_salt = pmod(
        F.hash(*skewed_df.columns, spark_partition_id()), num_buckets
    ).alias(salt_column)
    all_salts = explode(sequence(lit(0), num_buckets - 1)).alias(salt_column)
    return (
        skewed_df.join(broadcast(hot_keys), is_hot, "left").select(
            *skewed_df.columns, row_salt
        ),
        other_df.join(broadcast(hot_keys), is_hot, "left").select(
            *other_df.columns, all_salts
        ),
    )
