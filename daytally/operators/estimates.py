"""Approximate aggregations using sketches, whose size per group is independent of row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    when,
)

from daytally.functions.codes import is_paid
from daytally.functions.dates import day_key_columns
from daytally.functions.numbers import sum_or_zero
from daytally.operators.buyers import filter_valid_purchases

# 2^14 registers: 16 kB and a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Table-wide sketches are first merged into this many groups, so no single task merges them all.
_MERGE_PARTITIONS = 512

# Sentinel year_month for all-time metrics.
ALL_TIME = 0


def estimate_daily_deals(items: DataFrame) -> DataFrame:
    """Compute exact fees and approximate order counts per day, without shuffling order ids."""
    paid = is_paid()
    daily = items.groupBy("created_on").agg(
        sum_or_zero("fee").alias("gmv"),
        sum_or_zero(when(paid, col("fee"))).alias("deal"),
        _approx_count_distinct(col("order_id")).alias("gross_order"),
        _approx_count_distinct(when(paid, col("order_id"))).alias("deal_order"),
    )
    return daily.select(
        *day_key_columns("created_on"), "gmv", "deal", "gross_order", "deal_order"
    )


def buyer_sketches(items: DataFrame) -> DataFrame:
    """Build an HLL sketch of paying buyers per category and day, to be stored and merged later."""
    daily = (
        filter_valid_purchases(items)
        .groupBy("category", to_date("created_at").alias("created_on"))
        .agg(
            count("*").alias("item_rows"),
            hll_sketch_agg("buyer_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return daily.select(
        *day_key_columns("created_on"), "category", "item_rows", "sketch"
    )


def estimate_buyer_reach(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate distinct buyers per group. Filter the daily ``sketches`` to select a period."""
    return sketches.groupBy(*group_cols).agg(
        sum_or_zero("item_rows").alias("item_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_monthly_buyer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category, for each month and for ``ALL_TIME``."""
    periods = sketches.withColumn(
        "year_month", explode(array("year_month", lit(ALL_TIME)))
    )
    return estimate_buyer_reach(periods, "category", "year_month")


def estimate_fee_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of paid order value per shop. Each is an observed fee."""
    quantiles = percentile_approx("fee", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    shop_stats = (
        orders.filter(is_paid() & col("fee").isNotNull())
        .groupBy("shop_id")
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return shop_stats.select("shop_id", "order_count", *quantile_cols)


def find_frequent_products(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all products with at least ``min_share`` of the items, and none below half that share.

    A frequent-items sketch tracking m products has an error of at most 3.5 / m of the rows, here
    under a quarter of ``min_share``. A threshold of three quarters of ``min_share`` therefore meets
    both guarantees, and at most 2 / ``min_share`` products can exceed it.
    """
    max_candidates = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), lit(max_tracked)
    )
    partial_sketches = (
        items.filter(col("product_id").isNotNull())
        .select("product_id", (spark_partition_id() % _MERGE_PARTITIONS).alias("part"))
        .groupBy("part")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(max_candidates))
    summary = partial_sketches.groupBy(lit("all")).agg(
        top_k.alias("top"), F.sum("rows").alias("total_rows")
    )
    products = summary.select(
        inline("top").alias("product_id", "item_rows"), "total_rows"
    )
    return products.filter(col("item_rows") >= 0.75 * min_share * col("total_rows"))


def _approx_count_distinct(column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _HLL_LG_CONFIG_K))
