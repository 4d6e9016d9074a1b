"""Tests for linear models on large training sets."""

import random

import numpy as np
import pytest

from flowsieve.models import classifiers
from flowsieve.models.classifiers import TrainingSet, prepare_model_input
from flowsieve.models.encoding import BASELINE, Encoding
from tests.support import make_df, make_payment, collect_sorted_tuples


def payments(spark, amounts):
    """Generate payments with up to `amounts` distinct amounts; large and cash payments are flagged more often."""
    rng, rows = random.Random(5), []
    for txn_id in range(2000):
        amount = rng.randrange(amounts) / amounts
        payment_type = rng.choice(["card", "cash", "", None])
        label = int(rng.random() < 0.05 + amount / 2 + 0.4 * (payment_type == "cash"))
        rows.append(
            make_payment(
                txn_id,
                "a",
                "b",
                amount=amount,
                payment_type=payment_type,
                receiver_location=None,
                label=label,
            )
        )
    return prepare_model_input(make_df(spark, rows))


def scores(scored_df):
    return np.array(
        collect_sorted_tuples(scored_df, "txn_id", "raw_score", "score", "prediction")
    )


@pytest.mark.parametrize("model", ["logistic_regression", "linear_svm"])
def test_large_linear_model_matches_spark_ml_scores_without_building_vectors(
    spark, monkeypatch, model
):
    df = payments(spark, amounts=10**6)
    expected = scores(TrainingSet.encode(df, BASELINE).fit(model, maxIter=3).score(df))
    monkeypatch.setattr(classifiers, "MAX_CACHED_TREE_ROWS", 0)
    training_set = TrainingSet.encode(df, BASELINE)
    classifier = training_set.fit(model, maxIter=3)
    monkeypatch.setattr(
        Encoding,
        "to_vectors",
        lambda *_: pytest.fail("a vector was built for each row"),
    )
    assert scores(classifier.score(df)) == pytest.approx(expected, rel=1e-12)
    assert scores(
        classifier.score_encoded(training_set.encode_alike(df))
    ) == pytest.approx(expected, rel=1e-12)
