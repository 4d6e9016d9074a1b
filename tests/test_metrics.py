import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from flowsieve.operators import metrics
from flowsieve.operators.degrees import estimate_counterparties
from flowsieve.plans import monitors
from tests.support import collect_by_key, collect_sorted_tuples


def make_scores_df(spark, rows):
    return spark.createDataFrame(
        [("m", *row) for row in rows],
        "model string, label int, score double, prediction int",
    )


def test_metrics_match_spark_ml_evaluators(spark):
    positives = [(1, 0.9, 1), (1, 0.8, 1), (1, 0.3, 0), (1, 0.2, 0)]
    negatives = [
        (0, 0.8, 1),
        (0, 0.4, 0),
        (0, 0.3, 0),
        (0, 0.1, 0),
        (0, 0.1, 0),
        (0, 0.05, 0),
    ]
    invalid_rows = [
        (None, 0.5, 1),
        (2, 0.5, 1),
        (1, None, 1),
        (1, float("nan"), 1),
        (1, 0.5, -1),
    ]
    actual = metrics.evaluate(
        make_scores_df(spark, positives + negatives + invalid_rows), ["model"]
    ).first()

    valid_df = make_scores_df(spark, positives + negatives).selectExpr(
        "label", "score AS rawPrediction", "double(prediction)"
    )
    assert (
        actual.auc
        == pytest.approx(BinaryClassificationEvaluator(numBins=0).evaluate(valid_df))
        == 0.75
    )
    assert actual.weighted_f1 == pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(valid_df)
    )
    for metric in ("precision", "recall"):
        for label in (0, 1):
            evaluator = MulticlassClassificationEvaluator(
                metricName=f"{metric}ByLabel", metricLabel=label
            )
            assert actual[f"{metric}_{label}"] == pytest.approx(
                evaluator.evaluate(valid_df)
            )


def test_missing_class_gives_null_auc_and_zero_recall(spark):
    actual = metrics.evaluate(
        make_scores_df(spark, [(0, 0.1, 0), (0, 0.7, 1)]), ["model"]
    ).first()
    assert (actual.auc, actual.recall_1, actual.precision_1, actual.recall_0) == (
        None,
        0,
        0,
        0.5,
    )


def test_binned_auc_handles_ties_and_skewed_scores(spark):
    df = spark.range(200_000).selectExpr(
        "id AS txn_id", "int(rand(1) < 0.02) AS label", "randn(2) AS noise"
    )
    df = df.selectExpr(
        "txn_id",
        "label",
        "stack(2, 'lopsided', exp(30 * (noise + label)), 'tied', if(abs(noise) < 1, label * 1e-9, noise))"
        " AS (model, score)",
    )
    exact, estimated = (
        collect_by_key(auc_fn(df, ["model"]), "model")
        for auc_fn in (metrics.auc, metrics.binned_auc)
    )
    for model, row in exact.items():
        assert estimated[model].auc_estimate == pytest.approx(row.auc, abs=0.005)


@pytest.mark.parametrize("data", ["shared_data", "awkward_data"])
def test_binned_auc_approximates_exact_auc_for_each_monitor(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = [
        pytest.approx(row, abs=0.005)
        for row in collect_sorted_tuples(monitors.monitor_auc(spark, data_dir))
    ]
    assert collect_sorted_tuples(monitors.binned_auc(spark, data_dir)) == exact


@pytest.mark.parametrize("payers", [3000, 50_000])
def test_counterparty_estimate_is_independent_of_duplicates_and_partitioning(
    spark, payers
):
    def estimate_payers(num_rows, num_partitions):
        ids = spark.range(0, num_rows, 1, num_partitions)
        payments = ids.selectExpr(
            f"string(id % {payers}) AS sender", "'hub' AS receiver"
        )
        return (
            estimate_counterparties(payments)
            .filter("account = 'hub'")
            .first()
            .payers_estimate
        )

    assert (
        estimate_payers(payers, 1)
        == estimate_payers(3 * payers, 7)
        == pytest.approx(payers, rel=0.1)
    )
