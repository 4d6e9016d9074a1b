"""Tests for decision trees and random forests trained on aggregated row counts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer

from flowsieve.models import classifiers, counted_trees
from flowsieve.models.classifiers import Classifier, TrainingSet, prepare_model_input
from flowsieve.models.counted_trees import CountedRows
from flowsieve.models.encoding import BASELINE
from flowsieve.models.split_counts import (
    bootstrap_weights,
    allocate_bit_fields,
    pack_cells,
)
from tests.brute_force import roc_auc
from tests.support import make_df, make_payment, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Generate synthetic payments in which most large cash payments are labelled positive."""
    rng, payments = random.Random(1), []
    for txn_id in range(4000):
        amount = float(rng.randrange(-20, 300))
        payment_type = rng.choice(["card", "cash", "wire", "", None])
        positive_rate = (
            0.8
            if payment_type == "cash" and amount > 150
            else 0.6 if amount > 270 else 0.05
        )
        payments.append(
            make_payment(
                txn_id,
                "a",
                "b",
                amount=amount,
                payment_type=payment_type,
                label=int(rng.random() < positive_rate),
            )
        )
    return prepare_model_input(make_df(spark, payments))


def scores(classifier, df):
    return dict(collect_sorted_tuples(classifier.score(df), "txn_id", "score"))


def test_count_based_tree_matches_row_based_tree(rows, monkeypatch):
    expected = TrainingSet.encode(rows, BASELINE).fit("decision_tree")
    monkeypatch.setattr(classifiers, "MAX_CACHED_TREE_ROWS", 0)
    actual = TrainingSet.encode(rows, BASELINE).fit("decision_tree")
    assert actual.model.numNodes == expected.model.numNodes > 3
    assert scores(actual, rows) == pytest.approx(scores(expected, rows))
    assert actual.model.featureImportances.toArray() == pytest.approx(
        expected.model.featureImportances.toArray()
    )


def test_count_based_forest_avoids_caching_rows_and_is_independent_of_partitioning(
    spark, rows, monkeypatch, tmp_path
):
    reference_predictions = (
        TrainingSet.encode(rows, BASELINE).fit("random_forest").score(rows).collect()
    )
    monkeypatch.setattr(classifiers, "MAX_CACHED_TREE_ROWS", 0)
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("every row was cached")
    )
    forest = TrainingSet.encode(rows, BASELINE).fit("random_forest")
    predictions = forest.score(rows).collect()
    expected = scores(forest, rows)
    assert (
        len(forest.model.trees) == 100
        and max(tree.depth for tree in forest.model.trees) == 5
    )
    assert roc_auc(predictions) == pytest.approx(
        roc_auc(reference_predictions), abs=0.02
    )
    assert np.mean([row.score - row.label for row in predictions]) == pytest.approx(
        0, abs=0.005
    )
    TrainingSet.encode(rows.repartition(3), BASELINE).fit("random_forest").save(
        str(tmp_path)
    )
    assert scores(Classifier.load(spark, str(tmp_path)), rows) == expected


def test_histogram_subtraction_counts_only_smaller_sibling_and_yields_same_forest(
    rows, monkeypatch
):
    trees_by_level = []
    original_best_splits = CountedRows._best_splits

    def record_level(dataset, trees, *args):
        trees_by_level.append(trees)
        return original_best_splits(dataset, trees, *args)

    monkeypatch.setattr(classifiers, "MAX_CACHED_TREE_ROWS", 0)
    monkeypatch.setattr(CountedRows, "_best_splits", record_level)
    training_set = TrainingSet.encode(rows, BASELINE)
    nodes = training_set.fit("random_forest", numTrees=10).nodes
    for tree in (tree for trees in trees_by_level for tree in trees.values()):
        assert sorted(node // 2 for node in tree.counted) == sorted(
            {node // 2 for node in tree.open}
        )
    node_sizes = {(tree_id, node["id"]): node["rawCount"] for tree_id, node in nodes}
    roots = {tree_id: node for tree_id, node in nodes if node["leftChild"] == 1}
    smaller_children = {
        tree_id: [
            2 + (node_sizes[tree_id, 1] > node_sizes[tree_id, root["rightChild"]])
        ]
        for tree_id, root in roots.items()
    }
    assert (
        roots
        and {tree_id: trees_by_level[1][tree_id].counted for tree_id in roots}
        == smaller_children
    )
    for max_bins in (0, 1000):
        monkeypatch.setattr(counted_trees, "_MAX_HISTOGRAM_BINS", max_bins)
        assert training_set.fit("random_forest", numTrees=10).nodes == nodes
        assert not any(tree.counted for tree in trees_by_level[-1].values())


@pytest.mark.parametrize("copies", [[1, 3, 4, 5, 1000], [50], [1]])
def test_bootstrap_samples_duplicate_rows_independently(copies):
    weights = np.array(
        list(bootstrap_weights(np.array(copies), ([seed] for seed in range(4000))))
    )
    assert weights.mean(axis=0) == pytest.approx(copies, rel=0.05)
    assert weights.var(axis=0) == pytest.approx(copies, rel=0.1)


def test_multi_word_cells_are_packed_in_lexicographic_order():
    max_values = [0, 127, 128, 70_000, *[31] * 10, 1]
    rng = random.Random(2)
    fields, cells = allocate_bit_fields(max_values), [
        max_values,
        *([rng.randint(0, max_value) for max_value in max_values] for _ in range(200)),
    ]
    rows = [
        {"block": 3, "copies": sum(cell), "word_0": 0, "word_1": 0} for cell in cells
    ]
    for row, cell in zip(rows, cells):
        for value, field in zip(cell, fields):
            row[field.word] |= value << field.shift
    (block,), cells = pack_cells(
        pa.Table.from_pylist(rows), fields
    ).to_pylist(), np.array(sorted(cells))
    keys = [
        np.frombuffer(column, f"u{len(column) // len(cells)}")
        for column in block["keys"]
    ]
    assert [column.itemsize for column in keys] == [1, 1, 2, 4, *[1] * 10]
    assert np.array_equal(np.column_stack(keys), 2 * cells[:, :-1] + cells[:, -1:])
    assert np.array_equal(np.frombuffer(block["copies"], np.int64), cells.sum(axis=1))


def test_numeric_binning_is_vectorized(spark, monkeypatch):
    monkeypatch.setattr(
        Bucketizer,
        "transform",
        lambda *_: pytest.fail("each number was binned on its own"),
    )
    df = spark.range(30).selectExpr(
        "id AS txn_id", "id % 3 - 1D AS amount", "int(id < 3) AS label"
    )
    dataset = CountedRows.of(df, 30, ("amount",), {}, bins=32)
    cell_counts = {}
    for block in dataset.blocks.collect():
        cell_counts |= {
            divmod(key, 2): count
            for key, count in zip(block["keys"][0], np.frombuffer(block.copies, "i8"))
        }
    assert dataset.thresholds == [[-0.5, 0.5]]
    assert cell_counts == {
        (bin_index, label): 1 if label else 9
        for bin_index in range(3)
        for label in (0, 1)
    }
    with pytest.raises(PythonException, match="null or NaN"):
        CountedRows.of(df.replace(1.0, None, "amount"), 30, ("amount",), {}, bins=32)
