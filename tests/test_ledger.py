"""Tests for running and trailing revenue, for both unsplit shops and shops split into buckets."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from daytally.plans.definitions import load_sql_definition
from daytally.plans.reports.runs import sql_shop_running_revenue
from tests.comparing import assert_same_rows, fetch_sql_rows

ITEMS_SCHEMA = (
    "id bigint, shop_id bigint, created_at timestamp_ntz, fee bigint, status int"
)
LARGE_ROW_COUNT = 60_000


def generate_paid_items(spark, count: int, shop: str, second: str):
    return spark.range(count, numPartitions=4).selectExpr(
        "id",
        f"bigint({shop}) AS shop_id",
        f"TIMESTAMP_NTZ '2015-03-06 00:00:00' + ({second}) * INTERVAL 1 SECOND AS created_at",
        "id * 7919 % 1000 - 100 AS fee",
        "1 AS status",
    )


def count_shuffled_rows(plan) -> int:
    """Return the total number of rows written by all exchanges in an executed physical plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def ledger_of(spark, tmp_path):
    def compute_ledger(items):
        items.write.parquet(str(tmp_path / "order_items.parquet"))
        return sql_shop_running_revenue(spark, str(tmp_path))

    return compute_ledger


def test_edge_cases_match_sql_for_small_and_large_shops(
    spark, frame, ledger_of, tmp_path
):
    # Daylight saving time starts in the session time zone on the night after this timestamp.
    noon = datetime(2015, 3, 7, 12)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    edge_cases = [
        (-1, noon, 2**40, 1),
        (-2, noon + day - microsecond, 3, 1),
        (-3, noon + day, None, 1),
        (-4, noon + day + microsecond, -5, -1),
        (-5, noon + 30 * day, 7, 1),
        *[(10**9, noon, 11, 1)] * 2,
        (None, noon, 13, 1),
        (-6, None, 17, 1),
        (-7, noon, 19, None),
        (-8, noon, 23, -6),
    ]
    rows = [
        (item_id, shop_id, *rest)
        for shop_id in (1, 2, None)
        for item_id, *rest in edge_cases
    ]
    large_shop_items = generate_paid_items(
        spark, LARGE_ROW_COUNT, shop="1", second="id % 5000 * 60"
    )
    ledger = ledger_of(large_shop_items.union(frame(ITEMS_SCHEMA, rows)))
    # An item with a null id is counted first within its timestamp but produces no output row.
    query = f"SET default_null_order = nulls_first; {load_sql_definition(sql_shop_running_revenue)}"
    expected = fetch_sql_rows(query, tmp_path)
    assert_same_rows(ledger, [row for row in expected if row[0] is not None])


def test_items_of_small_shops_are_shuffled_once(spark, ledger_of):
    ledger = ledger_of(
        generate_paid_items(spark, 5000, shop="id % 10", second="id * 600")
    )
    assert len(ledger.collect()) == 5000
    assert count_shuffled_rows(ledger._jdf.queryExecution().executedPlan()) < 5500


@pytest.mark.parametrize("second", ["id", "0"], ids=["many instants", "one instant"])
def test_large_shop_is_spread_across_partitions(spark, settings, ledger_of, second):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ledger = ledger_of(
        generate_paid_items(spark, LARGE_ROW_COUNT, shop="1", second=second)
    )
    partition_counts = (
        ledger.groupBy(spark_partition_id()).agg(F.count("running_fee")).collect()
    )
    partition_sizes = [size for _, size in partition_counts]
    assert sum(partition_sizes) == LARGE_ROW_COUNT
    assert max(partition_sizes) < LARGE_ROW_COUNT / 2
