"""Segment paying buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
)

from daytally.functions.numbers import sum_or_zero
from daytally.operators.buyers import filter_valid_purchases
from daytally.parallel import run_in_parallel
from daytally.scratch import saved

_RFM_METRICS = ("recency_days", "order_count", "paid_fee")
_FEATURE_COLUMNS = ("recency", "frequency", "spending")
_CELLS_PER_STDDEV = 20


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency, paid order count and total fee.

    Recency is the number of days from the buyer's last paid order to the latest one in the dataset.
    """
    paid_orders = filter_valid_purchases(orders)
    reference_date = paid_orders.agg(to_date(F.max("created_at"))).scalar()
    buyers = paid_orders.groupBy("buyer_id").agg(
        to_date(F.max("created_at")).alias("last_order_on"),
        count("*").alias("order_count"),
        sum_or_zero("fee").alias("paid_fee"),
    )
    recency = datediff(reference_date, "last_order_on").alias("recency_days")
    return buyers.select("buyer_id", recency, "order_count", "paid_fee")


def segment_buyers(
    orders: DataFrame, num_segments: int = 4, num_runs: int = 6
) -> DataFrame:
    """Return :func:`compute_rfm_metrics` with a k-means ``segment``, numbered by ascending spend.

    The three metrics are log-transformed and standardised. K-means is fitted to the weighted
    centroids of a fine grid, whose cell count barely grows with the number of buyers. Each buyer is
    then assigned to the nearest cluster using their own features. A single fit can converge to a
    poor local optimum, so the lowest-cost model from ``num_runs`` runs is used.
    """
    buyers = saved(compute_rfm_metrics(orders), "buyers")
    features = _standardise_features(buyers)
    grid_cells = saved(
        features.groupBy(
            *(floor(F.col(name) * _CELLS_PER_STDDEV) for name in _FEATURE_COLUMNS)
        )
        .agg(
            array(*map(avg, _FEATURE_COLUMNS)).alias("point"),
            count("*").alias("buyers"),
        )
        .select(array_to_vector(F.col("point")).alias("features"), "buyers"),
        "cells",
    )
    num_segments = min(num_segments, grid_cells.count())
    if num_segments < 2:
        return buyers.withColumn("segment", lit(0))
    model = _fit_best_kmeans(grid_cells, num_segments, num_runs)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    candidates = (
        struct(
            _squared_distance(centroid).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    )
    nearest_segment = array_min(array(*candidates))["segment"]
    return features.select(*buyers.columns, nearest_segment.alias("segment"))


def _fit_best_kmeans(
    grid_cells: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # Spark's k-means fails unless seeding finds k centroids, which takes k steps on few cells.
        init_params = {"k": num_segments, "initSteps": num_segments, "seed": seed}
        return KMeans(weightCol="buyers", tol=0.01, maxIter=100, **init_params).fit(
            grid_cells
        )

    models = run_in_parallel(grid_cells.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)


def _standardise_features(buyers: DataFrame) -> DataFrame:
    log_metrics = [log1p(greatest(metric, lit(0))) for metric in _RFM_METRICS]
    stats = buyers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_metrics)
    ).first()
    return buyers.withColumns(
        {
            name: (col - mean) / stddev if (stddev or 0) > 1e-12 else lit(0.0)
            for name, col, (mean, stddev) in zip(_FEATURE_COLUMNS, log_metrics, stats)
        }
    )


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(_FEATURE_COLUMNS, centroid)
    )
