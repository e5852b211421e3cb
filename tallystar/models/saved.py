"""Train and save customer models, and load them to score new data."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.models import clusters, repeat_purchase
from tallystar.plans.customer_reports import compute_rfm_metrics
from tallystar.plans.star import StarSchema
from tallystar.session import materialize


def train_clusters(star: StarSchema, location: str) -> None:
    """Train the customer clustering model and save it to a new directory."""
    rfm_df = compute_rfm_metrics(star)
    if rfm_df.isEmpty():
        raise RejectedInputError("There are no customers to learn from")
    clusters.fit_clusters(rfm_df).save(location)


def score_clusters(star: StarSchema, location: str) -> DataFrame:
    """Assign a `cluster_id` to each current customer using a saved model."""
    return clusters.assign_clusters(
        PipelineModel.load(location), compute_rfm_metrics(star)
    )


def train_repeat_purchases(star: StarSchema, location: str) -> None:
    """Train the repeat purchase model on the full history and save it to a new directory."""
    repeat_purchase.fit_repeat_purchase(*_get_history_and_cutoff(star)).save(location)


def score_repeat_purchases(star: StarSchema, location: str) -> DataFrame:
    """Use a saved model to score each customer for the 180 days after the latest order."""
    features_df = repeat_purchase.build_customer_features(
        *_get_history_and_cutoff(star)
    ).drop("bought_again")
    return repeat_purchase.score_customers(
        LogisticRegressionModel.load(location), features_df
    )


def _get_history_and_cutoff(star: StarSchema) -> tuple[DataFrame, date]:
    history_df = materialize(repeat_purchase.get_order_history(star))
    return history_df, history_df.agg(F.max("day")).first()[0] or date.today()
