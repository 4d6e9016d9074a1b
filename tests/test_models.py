"""Tests for feature encoding, training and explainability of individual models."""

import random
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from flowsieve.models.classifiers import Classifier, TrainingSet, prepare_model_input
from flowsieve.models.encoding import BASELINE, MULTIMODAL, Encoding
from flowsieve.operators.timeline import split_point, time_split
from flowsieve.plans import classification
from flowsieve.plans.shared_sql import (
    LINKED_CTE,
    SPLIT_CTE,
    account_features_ctes,
    enriched_cte,
    build_query,
)
from tests import awkward
from tests.brute_force import hinge_loss, log_loss, compute_min_loss, roc_auc
from tests.support import (
    collect_by_key,
    make_df,
    make_payment,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def kept(shared_data):
    """Valid payments with their train/test assignment and graph features."""
    select = "SELECT * FROM enriched WHERE isfinite(amount) AND label IN (0, 1)"
    sql = build_query(
        LINKED_CTE,
        SPLIT_CTE,
        account_features_ctes("linked"),
        enriched_cte("split"),
        select,
    )
    return run_sql(sql, shared_data).to_pandas()


def feature_values(df, feature_name):
    column, is_categorical, value = feature_name.partition("=")
    return (df[column] == value if is_categorical else df[column]).to_numpy(float)


def compute_min_baseline_loss(loss_fn, valid_payments):
    train = valid_payments[valid_payments.is_train]
    one_hot_features = [
        f"{column}={value}"
        for column in BASELINE.categories
        for value in train[column].dropna().unique()
    ]
    feature_matrix = np.column_stack(
        [feature_values(train, name) for name in ["amount", *one_hot_features]]
    )
    return compute_min_loss(loss_fn, feature_matrix, train.label.to_numpy())


def validate_and_split_scores(scores, valid_payments, threshold=0.5):
    """Run the checks common to all models, then return the scored training and test rows."""
    rows = collect_by_key(scores, "txn_id")
    assert {txn_id: row[1:3] for txn_id, row in rows.items()} == dict(
        zip(valid_payments.txn_id, zip(valid_payments.is_train, valid_payments.label))
    )
    assert all(row.prediction == (row.score > threshold) for row in rows.values())
    return [row for row in rows.values() if row.is_train], [
        row for row in rows.values() if not row.is_train
    ]


def test_unseen_and_null_categories_encode_as_all_zeros(spark):
    def make_payments_df(*categories, **overrides):
        return make_df(
            spark,
            (
                make_payment(i, "a", "b", payment_type=category, **overrides)
                for i, category in enumerate(categories)
            ),
        )

    train = make_payments_df("wire", "card", "card", "", None, sender_location=None)
    test = make_payments_df("card", "", "wire", "new", None)
    encoding = Encoding.fit(train)
    assert [name for _, name in collect_sorted_tuples(encoding.slot_names(BASELINE))][
        3:
    ] == [
        "receiver_location=north",
        "payment_type=card",
        "payment_type=",
        "payment_type=wire",
    ]
    vectors = [
        list(row.features.toArray())
        for row in encoding.assemble(test, BASELINE).orderBy("txn_id").collect()
    ]
    assert vectors == [
        [10, 1, 1, 1, *one_hot]
        for one_hot in ([1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0])
    ]


def test_vectors_match_slot_values_with_large_vocabulary(spark, tiny_tasks):
    df = prepare_model_input(make_df(spark, awkward.generate_tables()["payments"]))
    encoding = Encoding.fit(df.where("txn_id < 3000"))
    slot_values = collect_sorted_tuples(
        encoding.slot_values(df, BASELINE).where("slot_value != 0"),
        "txn_id",
        "slot",
        "slot_value",
    )
    vectors = encoding.assemble(df, BASELINE).collect()
    nonzero_entries = [
        (row.txn_id, slot, value)
        for row in vectors
        for slot, value in enumerate(row.features.toArray())
        if value
    ]
    assert slot_values == sorted(nonzero_entries)


def test_logistic_regression(spark, shared_data, kept):
    train, test = validate_and_split_scores(
        classification.logistic_regression_scores(spark, shared_data), kept
    )
    loss = -mean(np.log(row.score if row.label else 1 - row.score) for row in train)
    assert loss == pytest.approx(compute_min_baseline_loss(log_loss, kept), abs=0.001)
    assert roc_auc(test) > 0.65


def test_decision_tree_score_equals_leaf_positive_rate(spark, shared_data, kept):
    train, test = validate_and_split_scores(
        classification.decision_tree_scores(spark, shared_data), kept
    )
    labels_by_score = defaultdict(list)
    for row in train:
        labels_by_score[row.score].append(row.label)
    assert 1 < len(labels_by_score) <= 32
    assert all(
        score == pytest.approx(mean(labels))
        for score, labels in labels_by_score.items()
    )
    assert roc_auc(test) > 0.65


def test_random_forest(spark, shared_data, kept):
    train, test = validate_and_split_scores(
        classification.random_forest_scores(spark, shared_data), kept
    )
    assert mean(row.score for row in train) == pytest.approx(
        mean(row.label for row in train), abs=0.005
    )
    assert roc_auc(test) > 0.65


def test_linear_svm(spark, shared_data, kept):
    train, _ = validate_and_split_scores(
        classification.linear_svm_scores(spark, shared_data), kept, threshold=0
    )
    loss = hinge_loss(np.array([(2 * row.label - 1) * row.score for row in train]))
    assert loss == pytest.approx(compute_min_baseline_loss(hinge_loss, kept), abs=0.005)


def test_class_weights_balance_classes(spark, shared_data, kept):
    train, test = validate_and_split_scores(
        classification.class_weighted_scores(spark, shared_data), kept
    )
    assert sum(
        mean(row.score for row in train if row.label == label) for label in (0, 1)
    ) == pytest.approx(1, abs=0.02)
    assert roc_auc(test) > 0.65
    assert mean(row.prediction for row in test if row.label) > 0.5


def test_decision_tree_rules_reproduce_node_counts(spark, shared_data, kept):
    nodes = collect_by_key(
        classification.decision_tree_rules(spark, shared_data), "node_no"
    )

    def impurity(node):
        return node.train_flagged * (1 - node.train_flagged / node.train_rows)

    def visit(node_no, df):
        node = nodes.pop(node_no)
        train = df[df.is_train]
        test = df[~df.is_train]
        assert node[3:] == (len(train), train.label.sum(), len(test), test.label.sum())
        if node.feature_name is not None:
            left_mask = feature_values(df, node.feature_name) <= node.threshold
            children = visit(2 * node_no, df[left_mask]), visit(
                2 * node_no + 1, df[~left_mask]
            )
            assert sum(map(impurity, children)) < impurity(node)
        return node

    assert visit(1, kept).feature_name and not nodes


def get_ranked_features_by_model(ranked_df, weight_col):
    """Validate the ranking and return each model's features in rank order."""
    features_by_model = defaultdict(list)
    for row in ranked_df.orderBy("rank_no").collect():
        features_by_model[row.model].append(row)
    for rows in features_by_model.values():
        assert [(row.rank_no, row.is_top) for row in rows] == [
            (rank, rank <= 10) for rank in range(1, len(rows) + 1)
        ]
        magnitudes = [abs(row[weight_col]) for row in rows]
        assert magnitudes == sorted(magnitudes, reverse=True)
    return features_by_model


def test_feature_importances_sum_to_one(spark, shared_data):
    features_by_model = get_ranked_features_by_model(
        classification.tree_feature_importances(spark, shared_data), "importance"
    )
    assert features_by_model.keys() == {"decision_tree", "random_forest"}
    for rows in features_by_model.values():
        assert sum(row.importance for row in rows) == pytest.approx(1)
        assert "amount" in [row.feature_name for row in rows if row.is_top]


def test_linear_coefficients_achieve_near_minimum_loss(spark, shared_data, kept):
    train = kept[kept.is_train]
    labels, margins = train.label.to_numpy(), {}
    for model, rows in get_ranked_features_by_model(
        classification.linear_coefficients(spark, shared_data), "coefficient"
    ).items():
        feature_matrix = np.column_stack(
            [feature_values(train, row.feature_name) for row in rows]
        )
        margins[model] = (2 * labels - 1) * (
            feature_matrix @ [row.coefficient for row in rows] + rows[0].intercept
        )
    for model, loss_fn in {
        "logistic_regression": log_loss,
        "linear_svm": hinge_loss,
    }.items():
        assert loss_fn(margins[model]) == pytest.approx(
            compute_min_loss(loss_fn, feature_matrix, labels), abs=0.005
        )


def test_permuting_amount_reduces_random_forest_auc(spark, shared_data):
    importances = collect_by_key(
        classification.permutation_importance(spark, shared_data), "column_name"
    )
    assert importances.keys() == set(MULTIMODAL.columns)
    assert (
        importances["amount"].auc_loss > 0.01
        and importances["amount"].auc + importances["amount"].auc_loss > 0.65
    )


def test_training_is_independent_of_test_rows_and_row_order(
    spark, awkward_data, tmp_path
):
    scores = classification.random_forest_scores(spark, awkward_data)
    train_scores = dict(
        collect_sorted_tuples(scores.where("is_train"), "txn_id", "score")
    )
    test_ids = {
        txn_id
        for (txn_id,) in collect_sorted_tuples(scores.where("NOT is_train"), "txn_id")
    }
    modified_rows = [
        (
            row | {"label": 1, "amount": 1e6, "payment_type": "novel"}
            if row["txn_id"] in test_ids
            else row
        )
        for row in awkward.generate_tables()["payments"]
    ]
    random.Random(0).shuffle(modified_rows)
    scores = classification.random_forest_scores(
        spark, write_tables(tmp_path, payments=modified_rows)
    )
    assert (
        dict(collect_sorted_tuples(scores.where("is_train"), "txn_id", "score"))
        == train_scores
    )
    assert len(set(train_scores.values())) > 1


@pytest.mark.parametrize(
    "model", ["logistic_regression", "decision_tree", "random_forest", "linear_svm"]
)
def test_model_fits_separable_data_and_round_trips_through_save_and_load(
    spark, tmp_path, model
):
    classes = [
        {"amount": 20.0, "payment_type": "card", "label": 0},
        {"amount": 900.0, "label": 1},
    ]
    df = make_df(
        spark, (make_payment(i, "a", "b", **classes[i % 2]) for i in range(60))
    )
    df = prepare_model_input(time_split(df, split_point(df)))
    classifier = TrainingSet.encode(df.where("is_train"), BASELINE).fit(model)
    classifier.save(str(tmp_path))
    scores = collect_sorted_tuples(
        Classifier.load(spark, str(tmp_path)).score(df), "txn_id", "score", "prediction"
    )
    assert scores == collect_sorted_tuples(
        classifier.score(df), "txn_id", "score", "label"
    )


def test_training_set_requires_valid_rows(spark):
    with pytest.raises(ValueError, match="no training row"):
        TrainingSet.encode(
            prepare_model_input(make_df(spark, [make_payment(1, "a", "b", label=2)])),
            BASELINE,
        )


def test_category_indexing_uses_single_lookup(spark):
    categories = ["card", "card", "", "new", None]
    df = make_df(
        spark,
        (
            make_payment(i, "a", "b", payment_type=category)
            for i, category in enumerate(categories)
        ),
    )
    indexed = Encoding.fit(df.where("txn_id < 3")).index(
        prepare_model_input(df), ("payment_type",)
    )
    actual = indexed.select("txn_id", "payment_type_index")
    assert collect_sorted_tuples(actual) == list(enumerate([0, 0, 1, 2, 2]))
    assert get_physical_plan(actual).count("array_position") == 1
