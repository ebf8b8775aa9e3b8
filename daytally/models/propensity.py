"""Propensity models for order payment and invited user activation.

Both are logistic regressions on categorical predictors. Training data is pre-aggregated into
counts per combination of predictors and label, so the large table is scanned once and the
optimiser iterates over the counts. Feature hashing keeps the model size fixed and handles null and
unseen values at scoring time.
"""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    floor,
    from_json,
    greatest,
    hour,
    least,
    lit,
    log2,
    unwrap_udt,
    when,
    zip_with,
)

from daytally.functions.codes import ACTIVATED, is_paid
from daytally.functions.dates import date_literal
from daytally.functions.numbers import sum_or_zero
from daytally.scratch import saved

_NUM_HASHED_FEATURES = 2**14

# Gaussian prior on the coefficients (L2 regularisation); it weakens as the training set grows.
_PRIOR_PRECISION = 4.0

# Clipping the log odds keeps probabilities roughly within [1e-6, 1 - 1e-6].
_MAX_LOG_ODDS = 14.0


def predict_payment_probabilities(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and predict ``paid_probability`` for later orders."""
    fee = col("fee")
    predictors = {
        "pay_type": col("pay_type"),
        "device": col("device"),
        "fee_band": when(fee > 0, floor(log2(fee))).when(fee <= 0, -1),
        "part_of_day": floor(hour("created_at") / 3),
    }
    return predict(orders, cutoff, predictors, is_paid(), "paid_probability")


def predict_activation_probabilities(invitations: DataFrame, cutoff: date) -> DataFrame:
    """Train on invitations before ``cutoff``; predict ``activation_probability`` for later ones."""
    predictors = {
        name: col(name) for name in ("ref_type", "campaign", "reward", "device")
    }
    outcome = col("status") == ACTIVATED
    return predict(invitations, cutoff, predictors, outcome, "activation_probability")


def predict(
    df: DataFrame,
    cutoff: date,
    predictors: Mapping[str, Column],
    outcome: Column,
    output_col: str,
) -> DataFrame:
    """Predict the probability of ``outcome`` for rows created on or after ``cutoff``.

    Trains on earlier rows with a non-null outcome, and returns ``id`` and ``output_col``. If the
    training set is empty or has only one class, every row gets the Laplace-smoothed positive rate.
    """
    feature_cols = [
        coalesce(concat(lit("is "), value.cast("string")), lit("missing")).alias(
            predictor
        )
        for predictor, value in predictors.items()
    ]
    is_before_cutoff = col("created_at") < date_literal(cutoff)
    training_df = df.filter(is_before_cutoff & outcome.isNotNull())
    label = outcome.cast("int").alias("label")
    counts = saved(training_df.groupBy(*feature_cols, label).count(), "cases")
    num_samples, num_positives = counts.agg(
        sum_or_zero("count"), sum_or_zero(col("count") * col("label"))
    ).first()
    scoring_df = df.filter(~is_before_cutoff).select("id", *feature_cols)
    if num_positives in (0, num_samples):
        return scoring_df.select(
            "id", lit((num_positives + 1) / (num_samples + 2)).alias(output_col)
        )

    hasher = FeatureHasher(
        inputCols=list(predictors),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_samples,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(counts))
    return hasher.transform(scoring_df).select(
        "id", _score_features(model).alias(output_col)
    )


def _score_features(model: LogisticRegressionModel) -> Column:
    """Score the sparse ``features`` column directly from the model's coefficients.

    ``model.transform`` would serialise the training summary, and with it the session, for the
    executors, which fails in any session that has used an ``Observation``.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    clipped_log_odds = least(
        greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)
    )
    return 1 / (1 + exp(-clipped_log_odds))
