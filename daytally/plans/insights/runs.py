"""Buyer and referral analyses, approximate aggregates and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.models import forecast, propensity, segments
from daytally.operators import buyers, estimates, invitations, referrals
from daytally.plans import SALE_MONTH_START
from daytally.sinks.warehouse import DAY_KEY, Warehouse
from daytally.sources.data_root import Exports
from daytally.sources.layouts import ORDER_ITEMS
from daytally.sources.tables import ParquetFolder


def new_and_returning_buyers(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise each day's paying buyers and their fees, split into first-time and returning."""
    return buyers.summarise_new_and_returning(*_tables(spark, data_root, "shop_orders"))


def signup_cohort_retention(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the share of each monthly sign-up cohort with a paid order in each later month."""
    return buyers.compute_cohort_retention(
        *_tables(spark, data_root, "shop_users", "shop_orders")
    )


def referral_funnel(spark: SparkSession, data_root: str) -> DataFrame:
    """Count invitations sent, accepted, activated and followed by a purchase, per month and type."""
    return invitations.compute_funnel(
        *_tables(spark, data_root, "register_refs", "shop_orders")
    )


def referral_chain_depth(spark: SparkSession, data_root: str) -> DataFrame:
    """Trace every invited user back to the root of their referral chain."""
    return referrals.trace_chains(*_tables(spark, data_root, "register_refs"))


def referral_downline_revenue(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate each inviter's direct and indirect referrals and the revenue from them."""
    return referrals.aggregate_downlines(
        *_tables(spark, data_root, "register_refs", "shop_orders")
    )


def referral_networks(spark: SparkSession, data_root: str) -> DataFrame:
    """Find networks of users connected by accepted invitations, with their redundant invitations."""
    return referrals.find_networks(*_tables(spark, data_root, "register_refs"))


def deal_orders_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarise daily deals over the whole export, using approximate order counts."""
    return estimates.estimate_daily_deals(
        Exports(spark, data_root).good_records(ORDER_ITEMS)
    )


def buyer_reach_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate monthly and all-time distinct buyers per category from stored daily sketches."""
    sketches = Warehouse.in_scratch(spark).buyer_sketches
    sketches.upsert(
        estimates.buyer_sketches(*_tables(spark, data_root, "order_items")), DAY_KEY
    )
    return estimates.estimate_monthly_buyer_reach(sketches.read())


def order_fee_quantiles_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate the median and upper quantiles of paid order value per shop."""
    return estimates.estimate_fee_quantiles(*_tables(spark, data_root, "shop_orders"))


def frequent_products_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Find the products that make up at least one in 500 order items."""
    return estimates.find_frequent_products(*_tables(spark, data_root, "order_items"))


def order_payment_model(
    spark: SparkSession, data_root: str, cutoff: date = SALE_MONTH_START
) -> DataFrame:
    """Predict payment probability for orders from ``cutoff`` on, training on earlier ones."""
    return propensity.predict_payment_probabilities(
        *_tables(spark, data_root, "shop_orders"), cutoff
    )


def referral_activation_model(
    spark: SparkSession, data_root: str, cutoff: date = SALE_MONTH_START
) -> DataFrame:
    """Predict the probability that each invitation from ``cutoff`` on yields an activated user."""
    return propensity.predict_activation_probabilities(
        *_tables(spark, data_root, "register_refs"), cutoff
    )


def shop_deal_forecast(spark: SparkSession, data_root: str) -> DataFrame:
    """Forecast each shop's daily paid revenue for the next week."""
    return forecast.forecast_shop_revenue(*_tables(spark, data_root, "order_items"))


def buyer_segments(spark: SparkSession, data_root: str) -> DataFrame:
    """Group paying buyers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(*_tables(spark, data_root, "shop_orders"))


def _tables(spark: SparkSession, data_root: str, *names: str) -> list[DataFrame]:
    return [ParquetFolder(spark, data_root).table(name) for name in names]
