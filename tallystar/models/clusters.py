"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("recency_days", "total_orders", "revenue")
NUM_CLUSTERS = 5


def fit_clusters(
    customers: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> PipelineModel:
    """Fit a scaler and k-means on the output of `compute_rfm_metrics`, which must not be empty."""
    scaler = StandardScaler(
        inputCol="_logs", outputCol="_point", withMean=True, withStd=True
    )
    # The block solver fails when there are fewer points than clusters.
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="cluster_id",
        k=num_clusters,
        seed=seed,
        solver="row",
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(customers))


def assign_clusters(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid, using the model's fitted scaler."""
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "cluster_id"
    )


def _with_log_features(customers: DataFrame) -> DataFrame:
    # Log-transform the features so a few very large accounts do not dominate the clustering.
    log_features = (
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    )
    return customers.withColumn("_logs", array_to_vector(F.array(*log_features)))
