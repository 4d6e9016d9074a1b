"""Tests for training and saving a detector when payments and accounts exceed the per-task row limit."""

from flowsieve.jobs.scoring import Detector
from flowsieve.models import classifiers
from flowsieve.models.classifiers import TrainingSet, prepare_model_input
from flowsieve.models.encoding import MULTIMODAL
from flowsieve.operators.features import enrich_transactions
from flowsieve.schema import CATEGORY_COLUMNS
from flowsieve.session import ROWS_PER_TASK_SETTING
from tests.support import assert_same_rows, make_df, make_payment, get_physical_plan


def test_accounts_are_written_once_and_not_during_scoring(spark, tmp_path, setting):
    payments = make_df(
        spark,
        (
            make_payment(n, f"a{n}", f"b{n}", amount=float(n), label=int(n > 20))
            for n in range(30)
        ),
    )
    detector = Detector.train(payments, f"{tmp_path}/trained", "decision_tree")
    setting(ROWS_PER_TASK_SETTING, "40")
    detector.copy_to(f"{tmp_path}/copy")
    assert_same_rows(
        Detector.load(spark, f"{tmp_path}/copy").score(payments),
        detector.score(payments),
    )
    assert [folder.name for folder in tmp_path.glob("copy/*/accounts/*")] == [
        "00000001-full~0~2"
    ]


def test_categories_are_indexed_before_account_join_without_changing_model(
    spark, tmp_path, monkeypatch
):
    payment_types = ["cash", "card", "", None, "card"] * 6
    valid_payments = [
        make_payment(
            n, f"a{n % 4}", "b", payment_type=payment_type, label=int(not payment_type)
        )
        for n, payment_type in enumerate(payment_types)
    ]
    payments = make_df(
        spark,
        [
            *valid_payments,
            make_payment(30, "a0", "c", payment_type="unlabelled", label=None),
        ],
    )
    plans = []
    original_checkpoint = classifiers.checkpoint

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(classifiers, "MAX_CACHED_TREE_ROWS", 0)
    monkeypatch.setattr(classifiers, "checkpoint", record_plan)
    detector = Detector.train(payments, str(tmp_path), "decision_tree")
    post_join_plan, _ = plans[0].split("Join", 1)
    assert not any(f"{name}#" in post_join_plan for name in CATEGORY_COLUMNS)
    enriched = prepare_model_input(
        enrich_transactions(payments, detector.accounts.read())
    )
    expected = TrainingSet.encode(enriched, MULTIMODAL).fit("decision_tree")
    assert detector.classifier.nodes == expected.nodes and len(expected.nodes) > 1
    assert_same_rows(
        detector.classifier.encoding.vocabulary, expected.encoding.vocabulary
    )
