"""Tests that evaluate models on holdout data or against a reference computation."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, when

from daytally.models import forecast, propensity, segments
from daytally.plans.insights import runs
from daytally.sources.tables import ParquetFolder
from tests.comparing import assert_same_rows, fetch_sql_rows

PAID_CONDITION = "status NOT IN (0, -6, -7)"
CUTOFF = date(2015, 3, 1)


def log_loss(labels: np.ndarray, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(
    ("run", "table", "outcome"),
    [
        (runs.order_payment_model, "shop_orders", PAID_CONDITION),
        (runs.referral_activation_model, "register_refs", "status = 2"),
    ],
)
def test_model_beats_base_rate_on_holdout(spark, sample_tables, run, table, outcome):
    scores = dict(run(spark, sample_tables).collect())
    holdout_query = f"SELECT id, {outcome} FROM {table} WHERE created_at >= '{CUTOFF}'"
    base_rate_query = (
        f"SELECT avg(({outcome})::INT) FROM {table} WHERE created_at < '{CUTOFF}'"
    )
    labels, [(base_rate,)] = dict(
        fetch_sql_rows(holdout_query, sample_tables)
    ), fetch_sql_rows(base_rate_query, sample_tables)

    assert scores.keys() == labels.keys()
    labelled_ids = [row_id for row_id in labels if labels[row_id] is not None]
    y_true, y_prob = np.array(
        [(labels[row_id], scores[row_id]) for row_id in labelled_ids]
    ).T
    assert log_loss(y_true, y_prob) <= 0.97 * log_loss(y_true, base_rate)


def test_all_holdout_rows_are_scored_without_label_leakage(spark, tables):
    # An Observation leaves state in the session that cannot be serialised to executors.
    spark.range(1).observe(Observation(), count("*")).collect()
    orders = ParquetFolder(spark, tables).table("shop_orders")
    is_holdout = col("created_at") >= CUTOFF
    masked_orders = orders.withColumn("status", when(~is_holdout, col("status")))

    scores = propensity.predict_payment_probabilities(orders, CUTOFF).collect()
    assert len(scores) == orders.filter(is_holdout).count()
    assert all(0 < probability < 1 for _, probability in scores)
    assert_same_rows(
        propensity.predict_payment_probabilities(masked_orders, CUTOFF), scores
    )


def test_single_class_training_data_yields_smoothed_base_rate(frame):
    days = [datetime(2015, 2, 1), datetime(2015, 2, 2), datetime(2015, 3, 1)]
    df = frame("id int, created_at timestamp_ntz", enumerate(days))
    scores = propensity.predict(
        df, CUTOFF, {"kind": lit("any")}, col("id") >= 0, "chance"
    )
    assert_same_rows(scores, [(2, 0.75)])


def test_forecasts_match_least_squares_fit(spark, tables):
    daily_fees_query = f"""
        SELECT shop_id, created_at::DATE, coalesce(sum(fee), 0) FROM order_items
        WHERE {PAID_CONDITION} AND shop_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
    """
    fees = {
        (shop, day): fee for shop, day, fee in fetch_sql_rows(daily_fees_query, tables)
    }
    expected = {}
    for shop in {shop for shop, _ in fees}:
        first_day, last_day = min(day for _, day in fees), max(day for _, day in fees)
        days = [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 8)
        ]
        design = np.array(
            [[offset, *np.eye(7)[day.weekday()]] for offset, day in enumerate(days)]
        )
        coefs, *_ = np.linalg.lstsq(
            design[:-7], [fees.get((shop, day), 0) for day in days[:-7]]
        )
        expected |= {
            (shop, day): value for day, value in zip(days[-7:], design[-7:] @ coefs)
        }

    forecasts = runs.shop_deal_forecast(spark, tables).collect()
    assert {row[:2]: row.deal_forecast for row in forecasts} == pytest.approx(
        expected, abs=0.001
    )


@pytest.mark.parametrize(("last_day", "rows"), [(13, 0), (14, 7)])
def test_forecast_requires_two_weeks_of_history(frame, last_day, rows):
    items = frame(
        "shop_id bigint, status int, fee bigint, created_at timestamp_ntz",
        [(1, 1, 100, datetime(2015, 3, day)) for day in (1, last_day)],
    )
    assert forecast.forecast_shop_revenue(items).count() == rows


def test_segments_are_compact_and_rfm_metrics_are_exact(spark, tables):
    rfm_query = f"""
        SELECT
            buyer_id,
            (max(max(created_at)) OVER ())::DATE - max(created_at)::DATE,
            count(*),
            coalesce(sum(fee), 0)
        FROM shop_orders
        WHERE {PAID_CONDITION} AND buyer_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY buyer_id
    """
    buyers = runs.buyer_segments(spark, tables).collect()
    assert_same_rows([row[:4] for row in buyers], fetch_sql_rows(rfm_query, tables))
    if not buyers:
        return

    log_features = np.log1p(np.maximum([row[1:4] for row in buyers], 0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row.segment for row in buyers])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_buyers_with_identical_features_share_a_segment(frame, kinds):
    orders = frame(
        "buyer_id bigint, status int, fee bigint, created_at timestamp_ntz",
        [
            (buyer, 1, 10 ** (buyer % kinds), datetime(2015, 3, 10))
            for buyer in range(12)
        ],
    )
    actual = segments.segment_buyers(orders).select("buyer_id", "segment")
    assert_same_rows(actual, [(buyer, buyer % kinds) for buyer in range(12)])
