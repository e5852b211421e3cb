"""Tests for the toxicity classifier chain. The offensive words are made-up placeholders."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm.chain import Features, fit_chain, predict_out_of_fold, predict_chain
from tallystar.llm.queries import fit_toxicity, read_table
from tallystar.llm.toxicity import ToxicityModel
from tallystar.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import to_multiset

CATEGORIES = ["insult", "threat", "toxic"]


def make_dense_features(*columns):
    empty_indices = np.empty(0, int)
    return Features(
        empty_indices, empty_indices, np.empty(0), 0, np.column_stack(columns)
    )


def make_labelled_text(rng):
    insult = rng.random() < 0.2
    threat = rng.random() < 0.15
    words = random_words(rng, 80)
    words += [
        f"Grumb{rng.choice('aeiou')}{rng.randrange(999)}" for _ in range(3 * insult)
    ]
    words += rng.choices(["zapzap", "bönk"], k=2 * threat)
    return (
        " ".join(rng.sample(words, len(words))),
        int(insult),
        int(threat),
        int(insult or threat),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(n, *make_labelled_text(rng)) for n in range(700)]
    labels = [
        (n, None if n % 9 == 0 else insult, *other_labels)
        for n, _, insult, *other_labels in rows
    ]
    labels += [
        labels[1],
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (700, 0, 0, 0),
        (701, None, None, None),
    ]
    docs_df = documents(
        spark, [row[:2] for row in [*rows, rows[0], *enumerate(EDGE_CASE_TEXTS, 700)]]
    )
    labels_df = create_literal_df(
        spark, "doc_id long, insult int, threat int, toxic int", labels
    )
    return ToxicityModel.fit(
        *map(with_clashing_columns, (docs_df, labels_df)), CATEGORIES, max_rows=600
    )


def test_predicts_each_category_for_unseen_texts_and_spellings(spark, model):
    rng = random.Random(1)
    rows = [(n, *make_labelled_text(rng)) for n in range(200)]
    docs_df = documents(spark, [row[:2] for row in rows])
    scores = dict(
        docs_df.select("doc_id", model.probabilities(F.col("text"))).collect()
    )
    assert all([score > 0.5 for score in scores[n]] == labels for n, _, *labels in rows)


def test_reloaded_model_scores_full_text_and_keeps_edge_case_rows(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "w1 w2")] * 2]
    text_with_toxic_suffix = " ".join(
        random_words(random.Random(2), 30_000) + ["zapzap", "BÖNK"] * 400
    )
    docs_df = with_clashing_columns(
        documents(spark, [*clean_rows, (99, text_with_toxic_suffix)])
    )
    filtered_df = loaded_model.filter(docs_df, "toxic")
    assert loaded_model == model and filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(clean_rows)


def test_benign_prefix_of_toxic_words_is_not_flagged(spark):
    rng = random.Random(3)

    def make_text(is_toxic):
        marker_words = [
            f"grumbly{rng.randrange(10**6)}" if is_toxic else "grumbly"
            for _ in range(3)
        ]
        return " ".join(random_words(rng, 80) + marker_words)

    docs_df = documents(spark, [(n, make_text(n % 4 == 0)) for n in range(300)])
    labels_df = docs_df.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id % 4 = 0) AS toxic"
    )
    filtered_df = ToxicityModel.fit(docs_df, labels_df, ["toxic"]).filter(
        docs_df, "toxic"
    )
    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        (n,) for n in range(300) if n % 4
    )


def test_high_recall_and_low_false_positive_rate_on_holdout_set(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, labels_df.filter("doc_id % 4 > 0"))
    holdout_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    flagged = (
        (model.probabilities(F.col("text"))["toxic"] > 0.5).cast("int").alias("flagged")
    )
    flag_rates = dict(
        holdout_df.select("toxic", flagged).groupBy("toxic").avg("flagged").collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_chaining_lets_linear_model_learn_nonlinear_label():
    x, y = np.random.default_rng(0).normal(size=(2, 2000))
    features = make_dense_features(np.ones(2000), x, y)
    folds = np.arange(2000) % 5
    labels = np.column_stack([x > 1, x < -1, abs(x) > 1]).astype(float)

    def compute_accuracy(label_columns):
        probabilities = predict_chain(
            fit_chain(features, label_columns, folds), features
        )
        return ((probabilities[:, -1] > 0.5) == labels[:, -1]).mean()

    assert compute_accuracy(labels) > 0.98 and compute_accuracy(labels[:, -1:]) < 0.75


def test_out_of_fold_predictions_have_no_label_leakage():
    x = np.random.default_rng(0).normal(size=300)
    features = make_dense_features(np.ones(300), x)
    folds = np.arange(300) % 3
    labels = (x > 0) * 1.0
    flipped_labels = np.where(folds == 0, 1 - labels, labels)
    is_unchanged = predict_out_of_fold(features, labels, folds) == predict_out_of_fold(
        features, flipped_labels, folds
    )
    assert (is_unchanged == (folds == 0)).all()
