import pytest
from pyspark.sql.functions import spark_partition_id

from daytally.operators import skew
from tests.comparing import assert_same_rows


@pytest.fixture
def sides(frame, monkeypatch):
    """Return two small DataFrames with null join keys and more hot keys than the salting limit."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 3)
    monkeypatch.setattr(skew, "HOT_KEYS", 3)
    left_keys = [1] * 30 + [None] * 20 + [2] * 10 + [3] * 5 + [4, 5]
    right_keys = [1] * 10 + [None] * 5 + [3] * 2 + [4] * 8 + [6]
    return frame("a int, key int", enumerate(left_keys)), frame(
        "b int, key int", enumerate(right_keys)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    left, right = sides
    assert_same_rows(
        skew.salted_join(left, right, "key", how), left.join(right, "key", how)
    )


def test_salted_join_both_handles_hot_keys_on_both_sides(sides):
    left, right = sides
    assert_same_rows(skew.salted_join_both(left, right, "key"), left.join(right, "key"))


def test_salted_join_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(*sides, "key", "full")


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["distinct rows", "identical rows"]
)
def test_hot_key_is_spread_across_partitions(spark, settings, payload):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    row_count = 150_000
    left = spark.range(row_count, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", payload
    )
    joined = skew.salted_join(left, spark.range(row_count).toDF("key"), "key")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < row_count / 6
