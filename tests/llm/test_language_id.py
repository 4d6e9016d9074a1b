import random

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.llm import queries
from flowsieve.llm.byte_gru import PADDING, ByteGru
from flowsieve.llm.language_id import (
    identify_language,
    pooled_probabilities,
    train_language_model,
)
from flowsieve.sources.local import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key

# Two synthetic languages that share an alphabet, so only character order distinguishes them.
SYLLABLES = {"up": ["abc", "def", "ghi"], "down": ["cba", "fed", "ihg"]}


def generate_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


def make_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (lang, generate_language_text(lang, 40, seed))
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return rows + [(None, "no label"), ("up", None), ("digits", "123")]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(make_labelled_df(spark, training_rows), steps=100)


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(2 * weights.astype(float) for weights in ByteGru.random(3, 2, rng))
    )
    windows = rng.integers(4, size=(7, 3)).astype(np.uint8)
    labels = np.array([0, 1, 1])
    windows[5:, 0] = PADDING

    def compute_loss(direction, step):
        perturbed = ByteGru(
            *(weights + step * delta for weights, delta in zip(network, direction))
        )
        return -np.log(perturbed.probabilities(windows)[:, labels, np.arange(3)])[
            windows != PADDING
        ].mean()

    for param_index, gradient in enumerate(network.gradient(windows, labels)):
        direction = [
            rng.normal(size=weights.shape) * (i == param_index)
            for i, weights in enumerate(network)
        ]
        finite_difference = (
            compute_loss(direction, 1e-6) - compute_loss(direction, -1e-6)
        ) / 2e-6
        assert (gradient * direction[param_index]).sum() == pytest.approx(
            finite_difference, rel=1e-4
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = (
        generate_language_text("up", 1000) + " " + generate_language_text("down", 3000)
    )
    predictions = collect_by_key(
        identify_language(
            documents(
                spark, [(1, mixed_text), (2, generate_language_text("up", 5, 99))]
            ),
            model,
        ),
        "doc_id",
    )
    assert model.languages == ("down", "up")
    assert (predictions[1].lang_pred, predictions[2].lang_pred) == ("down", "up")
    assert predictions[1].score == pytest.approx(0.75, abs=0.03)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_language_text("up", 13), generate_language_text("down", 300)]
    single_probs, batch_probs = (
        pooled_probabilities(pa.array(batch), model.network)
        for batch in (texts[1:], texts)
    )
    assert single_probs[0] == pytest.approx(batch_probs[1], abs=1e-6)


def test_training_is_independent_of_row_order_and_partitioning(spark, training_rows):
    training_dfs = make_labelled_df(spark, training_rows), make_labelled_df(
        spark, training_rows[::-1]
    ).repartition(5)
    first, second = (
        train_language_model(df, sample_size=12, steps=3).network for df in training_dfs
    )
    assert all(map(np.array_equal, first, second))


def test_language_is_undetermined_for_text_without_letters(spark, model):
    predictions = identify_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS, 8), "score"), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
            if has_letter
            else row.lang_pred == "und"
        )
    assert_conflicting_columns_preserved(predictions)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("up", "abc")], ("up", 1))]
)
def test_handles_model_with_zero_or_one_language(spark, rows, expected):
    trivial_model = train_language_model(make_labelled_df(spark, rows))
    assert (
        identify_language(documents(spark, [(1, "some text")]), trivial_model).first()[
            2:
        ]
        == expected
    )
    assert identify_language(documents(spark, []), trivial_model).isEmpty()


def test_held_out_accuracy_on_corpus(spark, shared_data):
    predictions = collect_by_key(
        queries.language_predictions(spark, shared_data), "doc_id"
    )
    labels = read_table_rows(shared_data, "documents", "doc_id", "lang")
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, lang in labels
                if predictions[doc_id].held_out
            ]
        )
        >= 0.98
    )
