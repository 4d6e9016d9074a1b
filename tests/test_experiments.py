"""Tests that training and scoring jobs report metrics consistent with their published scores."""

from collections import Counter
from itertools import pairwise

import pytest

from flowsieve.jobs import scoring
from flowsieve.models.classifiers import ESTIMATORS
from flowsieve.operators.timeline import split_point
from flowsieve.plans import classification, streams
from flowsieve.plans.model_inputs_sql import DISTINCT_HOLDOUT
from flowsieve.plans.networks_sql import TAGGED_PAYMENTS
from flowsieve.plans.shared_sql import (
    EPOCH_EXPR,
    PARSED_LINES_CTES,
    components_ctes,
    build_query,
)
from flowsieve.schema import CATEGORY_COLUMNS
from flowsieve.sources.store import read_table
from flowsieve.sources.tables import read_transactions
from flowsieve.streaming.alerts import score_feed
from flowsieve.streaming.feed import Feed
from tests import awkward
from tests.brute_force import roc_auc
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql,
    collect_sorted_tuples,
    write_table,
)

VALID_ROW_PREDICATE = "coalesce(isfinite(amount) AND label IN (0, 1), false)"


@pytest.fixture(scope="module")
def fifths(shared_data):
    """Return the IDs of the valid payments in each chronological quintile."""
    query = f"SELECT txn_id, {VALID_ROW_PREDICATE} AS is_usable FROM payments ORDER BY {EPOCH_EXPR} NULLS FIRST, txn_id"
    rows = run_sql(query, shared_data).to_pylist()
    quintiles = (rows[i * len(rows) // 5 : (i + 1) * len(rows) // 5] for i in range(5))
    return [
        sorted(row["txn_id"] for row in quintile if row["is_usable"])
        for quintile in quintiles
    ]


@pytest.fixture(scope="module")
def holdout(shared_data):
    return sorted(
        run_sql(
            f"SELECT txn_id FROM ({DISTINCT_HOLDOUT}) WHERE {VALID_ROW_PREDICATE}",
            shared_data,
        )[0].to_pylist()
    )


@pytest.fixture
def output(tmp_path, monkeypatch):
    """Redirect the classification queries' job output to a temporary directory and return its path."""
    monkeypatch.setattr(classification, "scratch_folder", lambda spark: str(tmp_path))
    return str(tmp_path)


def read_published_scores(spark, output, run_name, expected_ids):
    scores = read_table(spark, f"{output}/scores/{run_name}").collect()
    assert sorted(row.txn_id for row in scores) == expected_ids
    return scores


def assert_report_matches_scores(report, scores):
    confusion = Counter((row.label, row.prediction) for row in scores)
    expected = {
        "tp": confusion[1, 1],
        "fp": confusion[0, 1],
        "fn": confusion[1, 0],
        "tn": confusion[0, 0],
        "test_rows": len(scores),
    }
    expected |= {
        "test_flagged": confusion[1, 1] + confusion[1, 0],
        "auc": pytest.approx(roc_auc(scores)),
    }
    assert {name: report[name] for name in expected if name in report} == {
        name: value for name, value in expected.items() if name in report
    }


@pytest.mark.parametrize(
    ("query", "feature_set", "top_features"),
    [
        (classification.baseline_experiment, "baseline", 10),
        (classification.graph_experiment, "graph", 8),
        (classification.multimodal_experiment, "multimodal", 10),
        (classification.leak_free_experiment, "multimodal", 10),
    ],
)
def test_experiment_publishes_scores_metrics_and_top_features(
    spark, shared_data, fifths, holdout, output, query, feature_set, top_features
):
    report = collect_by_key(query(spark, shared_data), "model")
    for model in ESTIMATORS:
        assert_report_matches_scores(
            report[model],
            read_published_scores(spark, output, f"{feature_set}/{model}", holdout),
        )
        assert report[model].train_rows == sum(map(len, fifths[:4]))
    assert min(report["logistic_regression"].auc, report["random_forest"].auc) > 0.65
    feature_counts = (
        read_table(spark, f"{output}/top_features").groupBy("model").count()
    )
    assert dict(collect_sorted_tuples(feature_counts)) == dict.fromkeys(
        ESTIMATORS, top_features
    )
    timings = collect_sorted_tuples(
        read_table(spark, f"{output}/metrics"),
        "start_seconds",
        "fit_seconds",
        "score_seconds",
        "model",
    )
    assert [
        model
        for _, fit_seconds, score_seconds, model in timings
        if fit_seconds > 0 and score_seconds > 0
    ] == list(ESTIMATORS)
    assert all(
        sum(previous[:3]) <= current[0] for previous, current in pairwise(timings)
    )


def test_scheme_detection_report_matches_scores(spark, shared_data, output):
    report = classification.scheme_detection_report(spark, shared_data).collect()
    for feature_set in ("baseline", "multimodal"):
        scores = (
            read_table(spark, f"{output}/scores/{feature_set}")
            .fillna("unknown", "scheme")
            .collect()
        )
        report_by_scheme = {
            row.scheme: row for row in report if row.feature_set == feature_set
        }
        assert "channel" in scores[0] and report_by_scheme.keys() == {
            score.scheme for score in scores
        }
        for scheme, row in report_by_scheme.items():
            assert_report_matches_scores(
                row, [score for score in scores if score.scheme == scheme]
            )
            scheme_and_negatives = [
                score for score in scores if score.scheme == scheme or not score.label
            ]
            assert (row.scheme_auc, row.overall_auc) == pytest.approx(
                (roc_auc(scheme_and_negatives), roc_auc(scores))
            )


def test_promotes_model_with_higher_auc(spark, shared_data, fifths, output):
    report = collect_by_key(
        classification.retrain_and_promote(spark, shared_data), "model_role"
    )
    scores = {role: read_table(spark, f"{output}/scores/{role}") for role in report}
    for role, row in report.items():
        assert_report_matches_scores(row, scores[role].collect())
    train_ids = {txn_id for quintile in fifths[:4] for txn_id in quintile}
    assert (
        report["incumbent"].train_rows
        == len(train_ids)
        < report["challenger"].train_rows
    )
    assert train_ids.isdisjoint(row.txn_id for row in scores["incumbent"].collect())
    best_role = (
        "challenger"
        if report["challenger"].auc > report["incumbent"].auc
        else "incumbent"
    )
    assert [role for role, row in report.items() if row.is_serving] == [
        best_role
    ] and report[best_role].auc > 0.6
    test_payments = read_table(spark, f"{output}/payments").join(
        scores[best_role], "txn_id", "left_semi"
    )
    serving_detector = scoring.Detector.load(spark, f"{output}/serving")
    assert_same_rows(
        serving_detector.score(test_payments).select(scores[best_role].columns),
        scores[best_role],
    )


def test_comparison_covers_all_models_and_feature_sets(
    spark, shared_data, holdout, output
):
    report = {
        row[:2]: row
        for row in classification.feature_set_comparison(spark, shared_data).collect()
    }
    assert len(report) == 12
    for (feature_set, model), row in report.items():
        assert_report_matches_scores(
            row, read_published_scores(spark, output, f"{feature_set}/{model}", holdout)
        )
        assert row.auc_gain == row.auc - report["baseline", model].auc
        assert row.auc > 0.65 or model in ("decision_tree", "linear_svm")


def test_walk_forward_validation_uses_expanding_training_window(
    spark, shared_data, fifths, output
):
    report = collect_by_key(
        classification.walk_forward_validation(spark, shared_data), "fold"
    )
    for fold in range(1, 5):
        assert_report_matches_scores(
            report[fold], read_published_scores(spark, output, fold, fifths[fold])
        )
        assert report[fold].train_rows == sum(map(len, fifths[:fold]))
        assert report[fold].auc > 0.6


def test_cross_validation_assigns_each_component_to_one_fold(
    spark, shared_data, fifths, output
):
    report = collect_by_key(
        classification.unseen_network_validation(spark, shared_data), "fold"
    )
    scores = {
        fold: read_table(spark, f"{output}/scores/{fold}").collect()
        for fold in (1, 2, 3)
    }
    valid_ids = sorted(txn_id for quintile in fifths for txn_id in quintile)
    assert sorted(row.txn_id for rows in scores.values() for row in rows) == valid_ids
    component_by_txn = {
        row["txn_id"]: row["component_id"]
        for row in run_sql(TAGGED_PAYMENTS, shared_data).to_pylist()
    }
    component_folds = {
        (component_by_txn[row.txn_id], row.fold)
        for rows in scores.values()
        for row in rows
        if row.txn_id in component_by_txn
    }
    assert len(component_folds) == len(dict(component_folds))
    for fold, rows in scores.items():
        assert_report_matches_scores(report[fold], rows)
        assert report[fold].train_rows == len(valid_ids) - len(rows)
        assert report[fold].auc > 0.65


def test_max_depth_is_selected_by_validation_auc(spark, shared_data, fifths, output):
    report = collect_by_key(
        classification.tune_forest_depth(spark, shared_data), "max_depth"
    )
    validation_aucs = {
        depth: roc_auc(
            read_published_scores(spark, output, f"validation/{depth}", fifths[3])
        )
        for depth in (3, 5, 8)
    }
    best_depth = max(validation_aucs, key=validation_aucs.get)
    test_auc = roc_auc(
        read_published_scores(spark, output, f"test/{best_depth}", fifths[4])
    )
    split_sizes = (sum(map(len, fifths[:3])), len(fifths[3]), len(fifths[4]))
    for depth, auc in validation_aucs.items():
        assert report[depth][1:] == pytest.approx(
            (
                *split_sizes,
                auc,
                depth == best_depth,
                test_auc if depth == best_depth else None,
            )
        )
    assert test_auc > 0.65


def test_batch_and_streaming_scores_match_for_new_payments(spark, shared_data):
    scores = classification.score_new_payments(spark, shared_data)
    seen_predicate = " AND ".join(
        f"{name} IN (SELECT {name} FROM payments WHERE {VALID_ROW_PREDICATE})"
        for name in CATEGORY_COLUMNS
    )
    expected_sql = f"SELECT DISTINCT txn_id, label, ({seen_predicate}) IS NOT TRUE AS has_unseen_category FROM payment_feed"
    assert_same_rows(
        scores.drop("score", "prediction"),
        run_sql(f"{expected_sql} WHERE isfinite(amount)", shared_data),
    )
    assert roc_auc(scores.collect()) > 0.65
    columns = ("txn_id", "score", "prediction")
    assert collect_sorted_tuples(
        streams.stream_score_payments(spark, shared_data), *columns
    ) == collect_sorted_tuples(scores, *columns)


def test_scores_are_unaffected_by_model_reload_batching_or_labels(
    spark, awkward_data, tmp_path
):
    detector = scoring.train_detector(
        spark, f"{awkward_data}/payments.parquet", f"{tmp_path}/detector"
    )
    feed_payments = read_transactions(
        spark, f"{awkward_data}/payment_feed.parquet"
    ).distinct()
    unlabelled = [
        row | {"label": None} for row in awkward.generate_tables()["payment_feed"]
    ]
    (tmp_path / "feed").mkdir()
    for batch_id in range(2):
        write_table(
            tmp_path / "feed" / f"{batch_id}.parquet",
            "payment_feed",
            unlabelled[batch_id::2],
        )
        stream_scores = score_feed(
            spark, Feed(f"{tmp_path}/feed"), f"{tmp_path}/detector", str(tmp_path)
        ).read()
    columns = ("txn_id", "sender_degree", "group_node_count", "score")
    assert collect_sorted_tuples(stream_scores, *columns) == collect_sorted_tuples(
        detector.score(feed_payments), *columns
    )
    assert (
        0
        < read_table(spark, f"{tmp_path}/unscored").count()
        == feed_payments.count() - stream_scores.count()
    )


def test_alert_pipeline_resumes_after_failure(
    spark, shared_data, output, tmp_path, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(scoring, "_score_test_period", simulate_failure)
        classification.export_to_alerts(spark, shared_data)
    scores = classification.export_to_alerts(spark, shared_data)

    assert {len(list(stage.iterdir())) for stage in tmp_path.iterdir()} == {1}
    test_period_sql = build_query(
        PARSED_LINES_CTES,
        "accepted AS (SELECT * FROM parsed WHERE reason IS NULL)",
        components_ctes("members", "accepted"),
        f"""SELECT txn_id, component_id, label FROM accepted JOIN members ON account = sender
        QUALIFY row_number() OVER (ORDER BY {EPOCH_EXPR} NULLS FIRST, txn_id) > count(*) OVER () * 4 // 5""",
    )
    assert_same_rows(
        scores.drop("score", "is_alert"), run_sql(test_period_sql, shared_data)
    )
    assert_same_rows(
        read_table(spark, f"{output}/alerts"), scores.filter("score > 0.5")
    )
    assert roc_auc(scores.collect()) > 0.65
