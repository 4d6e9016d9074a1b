"""Tests for columnar scoring of tree models."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from flowsieve.models import classifiers
from flowsieve.models.classifiers import Classifier, TrainingSet, prepare_model_input
from flowsieve.models.encoding import BASELINE, Encoding
from tests.support import make_df, make_payment, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Build synthetic payments with noisy labels to produce deep trees. The last 100 have an unseen payment type."""
    rng, payments = random.Random(3), []
    for txn_id in range(2000):
        amount = rng.randrange(60) / 2
        payment_type = (
            rng.choice(["card", "cash", "", None]) if txn_id < 1900 else "new"
        )
        label = int(rng.random() < 0.3 + amount / 100 + 0.1 * (payment_type == "cash"))
        payments.append(
            make_payment(
                txn_id, "a", "b", amount=amount, payment_type=payment_type, label=label
            )
        )
    return prepare_model_input(make_df(spark, payments))


def assert_scores_match_spark_ml(classifier, df, monkeypatch):
    expected_df = replace(classifier, by_columns=None).score(df)
    monkeypatch.setattr(
        Encoding,
        "to_vectors",
        lambda *_: pytest.fail("a vector was built for each row"),
    )
    actual_df = classifier.score(df)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("model", ["decision_tree", "random_forest"])
def test_trees_fitted_from_counts_score_without_feature_vectors(
    spark, rows, monkeypatch, model
):
    monkeypatch.setattr(classifiers, "MAX_CACHED_TREE_ROWS", 0)
    classifier = TrainingSet.encode(
        rows.filter("txn_id < 1900 AND amount = int(amount)"), BASELINE
    ).fit(model)
    assert_scores_match_spark_ml(classifier, rows, monkeypatch)
    with pytest.raises(PythonException, match="null or NaN"):
        classifier.score(
            make_df(spark, [make_payment(1, "a", "b", amount=None)])
        ).collect()


def test_loaded_forest_scores_without_feature_vectors(
    spark, rows, monkeypatch, tmp_path
):
    TrainingSet.encode(rows.filter("txn_id < 1900"), BASELINE).fit(
        "random_forest"
    ).save(str(tmp_path))
    assert_scores_match_spark_ml(
        Classifier.load(spark, str(tmp_path)), rows, monkeypatch
    )
