"""Predict the probability that a customer orders again within 180 days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import create_literal_df
from tallystar.plans.star import StarSchema, customer, order_date
from tallystar.session import checkpoint, materialize

HORIZON = timedelta(days=180)

# Aggregates over a customer's orders, where `age` is the days from the order to the cutoff.
FEATURES = (
    "ln(1 + min(age))",
    "sqrt(min(age))",
    "ln(1 + max(age))",
    "ln(count(age))",
    "ln(1 + count_if(age < 90))",
    "ln(1 + count_if(age < 180))",
    "ln(1 + count_if(age < 365))",
    # Recency relative to the customer's typical interval between orders.
    "ln(1 + min(age) * count(age) / (30 + max(age) - min(age)))",
)


def get_order_history(star: StarSchema) -> DataFrame:
    """Return the distinct `customer_id`, `order_id` and `day` of all fact rows."""
    lines_df = star.lines(order_date("full_date AS day"), customer("customer_id"))
    return lines_df.select("customer_id", "order_id", "day").distinct()


def build_customer_features(history_df: DataFrame, cutoff: date) -> DataFrame:
    """Build features for customers who had ordered by the cutoff, using only orders up to it.

    The `bought_again` label indicates whether the customer has a later order in `history_df`.
    """
    age = F.datediff(F.lit(cutoff), "day")
    return (
        history_df.withColumn("age", F.when(age >= 0, age))
        .groupBy("customer_id")
        .agg(
            F.expr("count(DISTINCT if(age IS NULL, NULL, order_id)) AS orders_before"),
            F.expr("bool_or(age IS NULL) AS bought_again"),
            F.expr(f"array({', '.join(FEATURES)}) AS features"),
            F.expr("count(age) > 0 AS had_ordered"),
        )
        .filter("had_ordered")
        .drop("had_ordered")
    )


def fit_repeat_purchase(history_df: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Fit the model on the last horizon fully observed at the cutoff, excluding later data."""
    observed_df = history_df.filter(F.col("day") <= F.lit(cutoff))
    examples_df = checkpoint(
        build_customer_features(observed_df, cutoff - HORIZON).select(
            "features", "bought_again"
        )
    )
    # Laplace smoothing: one all-zero example per class allows training on very short histories.
    smoothing_df = create_literal_df(
        history_df.sparkSession,
        "features array<double>, bought_again boolean",
        [([0.0] * len(FEATURES), label) for label in (False, True)],
    )
    training_df = examples_df.unionByName(smoothing_df).select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)


def score_customers(
    model: LogisticRegressionModel, features_df: DataFrame
) -> DataFrame:
    """Replace the `features` column from `build_customer_features` with a probability `score`."""
    # Score with a column expression: a newly fitted model references the session through its
    # training summary, which prevents `transform` from being serialized to the executors.
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return features_df.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("features")


def predict_repeat_purchases(history_df: DataFrame) -> DataFrame:
    """Predict each customer's `score` for the 180 days after the latest order in the history."""
    history_df = materialize(history_df)
    cutoff = history_df.agg(F.max("day")).first()[0] or date.today()
    scored_df = score_customers(
        fit_repeat_purchase(history_df, cutoff),
        build_customer_features(history_df, cutoff),
    )
    return scored_df.drop("bought_again")
