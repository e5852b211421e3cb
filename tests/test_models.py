"""Tests for model accuracy on holdout data, data leakage and behaviour on minimal input."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tallystar.models import clusters, forecast, recommendations, repeat_purchase
from tallystar.operators.frames import create_literal_df
from tallystar.plans.star import StarSchema
from tallystar.queries import models
from tallystar.queries.expected import load_expected_sql
from tests.support import assert_matches_sql, to_multiset, run_sql

FACTS_SUBQUERY = f"({load_expected_sql('linked_facts')})"


@pytest.fixture
def large(data_root):
    return f"{data_root}/sf0.1"


def split_purchases(data_dir):
    """Return training and holdout products per customer, split 180 days before the last order."""
    _, rows = run_sql(
        data_dir,
        f"""SELECT DISTINCT customer_id, product_id, order_date + 180 <= max(order_date) OVER ()
            FROM {FACTS_SUBQUERY} WHERE quantity > 0 AND has_date AND has_customer AND has_product""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_train in rows:
        (train if is_train else holdout)[customer].add(product)
    return train, holdout


def test_clusters_have_lower_inertia_than_revenue_quintiles(spark, large):
    result = (
        models.customer_clusters(spark, large)
        .orderBy("revenue", "customer_id")
        .toPandas()
    )
    log_features = np.log1p(
        result[list(clusters.FEATURE_COLUMNS)].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(result.cluster_id) == set(range(5))
    assert compute_inertia(result.cluster_id) < 0.8 * compute_inertia(
        np.arange(len(result)) * 5 // len(result)
    )


@pytest.mark.parametrize("count", [1, 4])
def test_saved_model_assigns_identical_customers_to_same_cluster(
    spark, tmp_path, count
):
    ddl = "recency_days int, total_orders bigint, revenue decimal(38,2)"
    customers = create_literal_df(spark, ddl, [(0, 0, Decimal(-5))] * count)
    clusters.fit_clusters(customers).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert to_multiset(
        clusters.assign_clusters(model, customers), "cluster_id"
    ) == to_multiset([(0,)] * count)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_scores_meet_auc_threshold_and_are_calibrated(
    spark, data_root, scale
):
    result = models.repeat_purchase_model(spark, f"{data_root}/{scale}").toPandas()
    num_positive = result.bought_again.sum()
    num_negative = (~result.bought_again).sum()
    u_statistic = (
        result.score.rank()[result.bought_again].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) > 0.75
    assert result.score.mean() == pytest.approx(result.bought_again.mean(), abs=0.1)


def test_repeat_purchase_scores_every_customer_seen_by_cutoff(spark, awkward):
    result = models.repeat_purchase_model(spark, awkward)
    assert all(0 <= row.score <= 1 for row in result.collect())
    assert_matches_sql(
        result.drop("score"),
        awkward,
        f"""SELECT customer_id, count(DISTINCT order_id) FILTER (early) AS orders_before,
                   NOT bool_and(early) AS bought_again
            FROM (SELECT *, order_date + 180 <= max(order_date) OVER () AS early
                  FROM {FACTS_SUBQUERY} WHERE has_date AND has_customer)
            GROUP BY customer_id HAVING bool_or(early)""",
    )


def test_orders_after_cutoff_do_not_leak_into_scores(spark, awkward, tmp_path):
    cutoff, scores = date(2023, 7, 1), []
    history = repeat_purchase.get_order_history(StarSchema.open(spark, awkward))
    for name, orders in (
        ("all", history),
        ("earlier", history.filter(F.col("day") <= cutoff)),
    ):
        repeat_purchase.fit_repeat_purchase(orders, cutoff).save(str(tmp_path / name))
        model = LogisticRegressionModel.load(str(tmp_path / name))
        scored = repeat_purchase.score_customers(
            model, repeat_purchase.build_customer_features(orders, cutoff)
        )
        scores.append(dict(scored.select("customer_id", "score").collect()))
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_score_defaults_to_one_half_with_insufficient_history(spark):
    day = date(2025, 1, 1)
    ddl = "customer_id string, order_id string, day date"
    history = create_literal_df(spark, ddl, [("C", None, day)])
    model = repeat_purchase.fit_repeat_purchase(history, day + timedelta(1))
    scored = repeat_purchase.score_customers(
        model, repeat_purchase.build_customer_features(history, day)
    )
    assert to_multiset(scored) == to_multiset([("C", 0, False, 0.5)])


def test_forecast_outperforms_trailing_12_month_average(spark, large):
    result = models.revenue_forecast(spark, large).collect()
    start = min(date(row.year, row.month, 1) for row in result)
    _, rows = run_sql(
        large,
        f"""SELECT category, sum(sales) / 12 FROM {FACTS_SUBQUERY}
            WHERE has_product AND date_diff('month', order_date, DATE '{start}') BETWEEN 1 AND 12
            GROUP BY category""",
    )
    avg_by_category = dict(rows)
    forecast_error = sum(
        abs(float(row.actual_revenue) - row.forecast_revenue) for row in result
    )
    baseline_error = sum(
        abs(float(row.actual_revenue) - avg_by_category[row.category]) for row in result
    )
    assert forecast_error < 0.7 * baseline_error


def test_backtest_covers_every_category_with_history(spark, awkward):
    result = models.revenue_forecast(spark, awkward)
    assert all(math.isfinite(row.forecast_revenue) for row in result.collect())
    assert_matches_sql(
        result.drop("forecast_revenue"),
        awkward,
        f"""SELECT category, year(tested)::INTEGER AS year, month(tested)::INTEGER AS month,
                   coalesce(sum(sales) FILTER (ordered = tested), 0) AS actual_revenue
            FROM (SELECT *, date_trunc('month', order_date) AS ordered,
                         max(ordered) OVER () - to_months(unnest([0, 1, 2])) AS tested
                  FROM {FACTS_SUBQUERY} WHERE has_date AND has_product)
            GROUP BY category, tested QUALIFY min(ordered) < min(tested) OVER ()""",
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def generate_revenue(period):
        return (1000 + 20 * period) * (2 if period % 12 == 1 else 1)

    rows = [(None, period, Decimal(generate_revenue(period))) for period in range(36)]
    rows += [(None, 36, Decimal(10**9)), ("new", 37, Decimal(1))]
    history = create_literal_df(
        spark, "category string, period int, revenue decimal(38,2)", rows
    )
    actual = {
        row[:2]: row[2] for row in forecast.forecast_periods(history, 36, 3).collect()
    }
    assert actual == pytest.approx(
        {(None, p): generate_revenue(p) for p in (36, 37, 38)}, rel=0.02
    )


def test_predictions_start_after_last_observed_period(spark, awkward):
    star = StarSchema.open(spark, awkward)
    history = repeat_purchase.get_order_history(star)
    scores = dict(
        repeat_purchase.predict_repeat_purchases(history)
        .select("customer_id", "score")
        .collect()
    )
    assert scores.keys() == {
        customer for (customer,) in to_multiset(history, "customer_id")
    }
    assert all(0 < score < 1 for score in scores.values())

    months = to_multiset(
        forecast.forecast_next_periods(forecast.aggregate_monthly_revenue(star), 2),
        "year",
        "month",
    )
    assert max(to_multiset(history, "day"))[0].replace(day=1) == date(2024, 1, 1)
    assert months.keys() == {(2024, 2), (2024, 3)}


def test_recommendations_outperform_popularity_baseline(spark, large):
    train, holdout = split_purchases(large)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout[customer]
        for customer, products in train.items()
        for product in islice(
            (candidate for candidate in popular_products if candidate not in products),
            10,
        )
    )
    result = models.product_recommendations(spark, large).collect()
    assert (
        sum(row.product_id in holdout[row.customer_id] for row in result)
        > 1.1 * baseline_hits
    )


def test_recommendations_fill_top_k_with_unpurchased_products(spark, awkward):
    train, _ = split_purchases(awkward)
    all_products = set().union(*train.values())
    result = models.product_recommendations(spark, awkward).toPandas()
    for customer, products in train.items():
        customer_recs = result[result.customer_id == customer]
        expected_count = min(10, len(all_products - products))
        assert sorted(customer_recs.sort_rank) == list(range(1, expected_count + 1))
        assert (
            len(set(customer_recs.product_id) & (all_products - products))
            == expected_count
        )


def test_recommendations_match_brute_force_scoring(spark, data_root):
    assert_equals_brute_force(
        recommendations.get_purchases(StarSchema.open(spark, f"{data_root}/sf0.001"))
    )


def test_recommends_remaining_products_when_nearly_all_are_purchased(
    spark, as_if_large
):
    unpurchased_by_customer = {
        "all": (),
        "few": (63, 64, 399),
        "last": range(380, 400),
        "first": range(50),
    }
    rows = [
        (customer, f"P{n:03}", "" if n % 5 else "other")
        for customer, unpurchased in unpurchased_by_customer.items()
        for n in range(400)
        if n not in unpurchased
    ]
    ddl = "customer_id string, product_id string, shelf string"
    assert_equals_brute_force(
        create_literal_df(spark, ddl, [*rows, ("one", "P063", "")])
    )


def assert_equals_brute_force(purchases):
    rows = set(to_multiset(purchases, "customer_id", "product_id", "shelf"))
    shelf_by_product = {product: shelf for _, product, shelf in rows}
    buyer_counts = Counter(row[1] for row in rows)
    shelf_counts = Counter(row[2] for row in rows)
    customer_shelf_counts = Counter((customer, shelf) for customer, _, shelf in rows)
    prior = recommendations.PRIOR_PURCHASES / len(rows)
    expected = []
    for customer in {row[0] for row in rows}:
        scores = sorted(
            (
                -buyer_counts[product]
                * (
                    customer_shelf_counts[customer, shelf] / shelf_counts[shelf] + prior
                ),
                product,
            )
            for product, shelf in shelf_by_product.items()
            if (customer, product, shelf) not in rows
        )
        expected += [
            (customer, rank, product) for rank, (_, product) in enumerate(scores[:3], 1)
        ]
    assert to_multiset(recommendations.recommend(purchases, 3)) == to_multiset(expected)


@pytest.mark.parametrize(
    "query",
    [
        models.repeat_purchase_model,
        models.revenue_forecast,
        models.product_recommendations,
    ],
)
def test_empty_fact_table_yields_no_predictions(spark, empty, query):
    assert query(spark, empty).isEmpty()
