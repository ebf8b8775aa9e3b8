"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from daytally.operators import estimates
from daytally.plans.insights import runs
from daytally.plans.summaries.runs import deal_summary_backfill
from tests.comparing import fetch_sql_rows

PAID_CONDITION = "status NOT IN (0, -6, -7)"


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_quantiles(row, fees: list[int]) -> None:
    assert row.order_count == len(fees)
    assert row.p50 <= row.p90 <= row.p99
    for quantile, fee in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        min_rank = bisect_left(fees, fee) + 1
        max_rank = bisect_right(fees, fee)
        tolerance = 0.005 * len(fees) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(fees) <= max_rank + tolerance
        )


def assert_frequent_items(actual_rows, exact_counts: dict[int, int]) -> None:
    row_count = sum(exact_counts.values())
    required_products = {
        product for product, count in exact_counts.items() if count >= 0.002 * row_count
    }
    assert required_products <= {row.product_id for row in actual_rows}
    for product, estimate, total_rows in actual_rows:
        assert (
            exact_counts[product]
            >= 0.001 * row_count
            >= abs(estimate - exact_counts[product])
        )
        assert total_rows == row_count


def test_daily_fees_are_exact_and_order_counts_within_tolerance(spark, tables):
    exact_rows = (
        deal_summary_backfill(spark, tables).filter("gross_order > 0").collect()
    )
    approx_rows = runs.deal_orders_approx(spark, tables).collect()
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:4] == (
            expected.year_month,
            expected.day,
            expected.gmv,
            expected.deal,
        )
        assert is_close(actual.gross_order, expected.gross_order)
        assert is_close(actual.deal_order, expected.deal_order)


def test_buyer_reach_per_month_and_for_all_time(spark, tables):
    query = f"""
        SELECT category, coalesce(month, 0), count(*), count(DISTINCT buyer_id)
        FROM (SELECT *, strftime(created_at, '%Y%m')::INT AS month FROM order_items)
        WHERE {PAID_CONDITION} AND buyer_id IS NOT NULL AND month IS NOT NULL
        GROUP BY category, ROLLUP (month)
    """
    exact_counts = {row[:2]: row[2:] for row in fetch_sql_rows(query, tables)}
    for category, month, item_rows, buyers in runs.buyer_reach_approx(
        spark, tables
    ).collect():
        exact_item_rows, exact_buyers = exact_counts.pop((category, month))
        assert item_rows == exact_item_rows and is_close(buyers, exact_buyers)
    assert not exact_counts


def test_buyer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    items = spark.range(900_000).selectExpr(
        "id % 400000 AS buyer_id",
        "'toys' AS category",
        "1 AS status",
        "date_add(DATE'2015-03-01', int(id % 3)) AS created_at",
    )
    sketches = estimates.buyer_sketches(items)
    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    assert is_close(estimates.estimate_buyer_reach(sketches).first().buyers, 400_000)


def test_fee_quantiles_per_shop(spark, tables):
    query = f"""
        SELECT shop_id, list(fee ORDER BY fee) FROM shop_orders
        WHERE {PAID_CONDITION} AND fee IS NOT NULL GROUP BY shop_id
    """
    fees_by_shop = dict(fetch_sql_rows(query, tables))
    for row in runs.order_fee_quantiles_approx(spark, tables).collect():
        assert_quantiles(row, fees_by_shop.pop(row.shop_id))
    assert not fees_by_shop


def test_fee_quantiles_for_large_shop(spark):
    orders = spark.range(300_000).selectExpr(
        "1 shop_id", "1 status", "id * 7 % 300000 AS fee"
    )
    assert_quantiles(
        estimates.estimate_fee_quantiles(orders).first(), list(range(300_000))
    )


def test_frequent_products(spark, tables):
    query = "SELECT product_id, count(*) FROM order_items WHERE product_id NOT NULL GROUP BY ALL"
    actual_rows = runs.frequent_products_approx(spark, tables).collect()
    assert_frequent_items(actual_rows, dict(fetch_sql_rows(query, tables)))


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    items = spark.range(200_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS product_id"
    )
    exact_counts = dict(items.groupBy("product_id").count().collect())
    assert_frequent_items(
        estimates.find_frequent_products(items).collect(), exact_counts
    )
