"""ML models trained on the star schema. Predictive models hold out the latest period."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.models import clusters, forecast, recommendations, repeat_purchase
from tallystar.plans.customer_reports import compute_rfm_metrics
from tallystar.plans.star import StarSchema
from tallystar.session import materialize, new_scratch_path

log = logging.getLogger(__name__)


def customer_clusters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign each current customer to one of five clusters and save the model for `models.saved`."""
    rfm_df = compute_rfm_metrics(StarSchema.open(spark, data_dir))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster_id", F.lit(0))
    model = clusters.fit_clusters(rfm_df)
    _save_model(model, location or new_scratch_path(spark, "customer-clusters"))
    return clusters.assign_clusters(model, rfm_df)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return predicted and actual repeat purchases for the last 180 days, and save the model."""
    history_df = materialize(
        repeat_purchase.get_order_history(StarSchema.open(spark, data_dir))
    )
    cutoff = _get_training_cutoff(history_df)
    model = repeat_purchase.fit_repeat_purchase(history_df, cutoff)
    _save_model(model, location or new_scratch_path(spark, "repeat-purchase"))
    return repeat_purchase.score_customers(
        model, repeat_purchase.build_customer_features(history_df, cutoff)
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's revenue forecast against actuals for the latest three months."""
    return forecast.backtest(
        forecast.aggregate_monthly_revenue(StarSchema.open(spark, data_dir)), months=3
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, excluding the last 180 days from training."""
    purchases_df = materialize(
        recommendations.get_purchases(StarSchema.open(spark, data_dir))
    )
    train_df = purchases_df.filter(F.col("day") <= _get_training_cutoff(purchases_df))
    return recommendations.recommend(train_df, count=10)


def _save_model(model: MLWritable, location: str) -> None:
    model.save(location)
    log.info("The model is saved in %s", location)


def _get_training_cutoff(events_df: DataFrame) -> date:
    """Return the latest event date minus the horizon. With no events, the date is arbitrary."""
    (latest_date,) = events_df.agg(F.max("day")).first()
    return (latest_date or date.today()) - repeat_purchase.HORIZON
