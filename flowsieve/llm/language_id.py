"""Identify the language of documents with a recurrent network that classifies every byte."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    greatest,
    length,
    lit,
    row_number,
    sort_array,
    substr,
)

from flowsieve.arguments import InputError, require_at_least
from flowsieve.functions.common import hash_fraction
from flowsieve.llm.byte_gru import PADDING, ByteGru
from flowsieve.llm.columns import apply_text_udf, with_struct_fields
from flowsieve.sources.local import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Texts are split into consecutive windows of this many bytes, which are processed in vectorized batches.
WINDOW_BYTES = 64

# Maximum length in characters of the training excerpt taken from each sampled document, at a hash-based offset.
EXCERPT_CHARS = 1024

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 512
_WINDOWS_PER_STEP = 48
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained classifier. About 50 kB at the default size."""

    languages: Sequence[str]
    network: ByteGru


def train_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 4000,
    hidden: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` rows, with an equal quota per language.

    Sampling uses a hash of the text, so the model is independent of row order and partitioning, and duplicates
    count once. Rows with a null language or no letters are dropped. If no rows remain, the model has no
    languages.
    """
    require_at_least(1, sample_size=sample_size, hidden=hidden, steps=steps)
    corpora = _sample_corpora(labelled_docs, sample_size)
    rng = np.random.default_rng(seed)
    network = ByteGru.random(hidden, max(1, len(corpora)), rng)
    if len(corpora) > 1:
        network.train(
            _training_batches(list(corpora.values()), rng),
            np.linspace(_LEARNING_RATE, 0, steps, False),
        )
    return LanguageModel(tuple(corpora), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its mean probability over all bytes as ``score``.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Reads only ``text`` and requires no shuffle.
    """

    def predict_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        pooled = pooled_probabilities(texts, model.network)
        is_known = np.asarray(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        ) & bool(model.languages)
        label_indices = np.where(is_known, pooled.argmax(axis=1), len(model.languages))
        labels = pa.array([*model.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(label_indices),
            "score": np.where(is_known, pooled.max(axis=1), 0),
        }

    return with_struct_fields(
        docs, apply_text_udf(predict_batch, "lang_pred string, score double")
    )


def pooled_probabilities(texts: pa.Array, network: ByteGru) -> np.ndarray:
    """Return class probabilities mean-pooled over each text's bytes, with shape (text, class)."""
    padded = [
        text + bytes([PADDING]) * (-len(text) % WINDOW_BYTES)
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
    row_indices = np.repeat(
        np.arange(len(texts)), [len(text) // WINDOW_BYTES for text in padded]
    )
    sums = np.zeros((len(windows), len(network.bias)))
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = windows[start : start + _WINDOWS_PER_BATCH].T.copy()
        probabilities = network.probabilities(batch)
        probabilities *= (batch != PADDING).astype(np.float32)[:, None]
        sums[start : start + _WINDOWS_PER_BATCH] = probabilities.sum(axis=0).T
    pooled = np.stack(
        [np.bincount(row_indices, class_sums, len(texts)) for class_sums in sums.T],
        axis=1,
    )
    return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def _sample_corpora(
    labelled_docs: DataFrame, sample_size: int
) -> dict[str, np.ndarray]:
    """Return each language's sampled excerpts as a byte array, keyed by language in alphabetical order."""
    df = labelled_docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > min(MAX_LANGUAGES, sample_size):
        raise InputError(
            f"lang must have at most {min(MAX_LANGUAGES, sample_size)} values"
        )
    quota = sample_size // max(1, len(lang_counts))
    # Pre-sample so only about twice the quota is shuffled, however many rows a language has.
    sample_rates = [(lang, 2 * quota / count) for lang, count in lang_counts]
    start = floor(
        hash_fraction("text", "excerpt")
        * greatest(length("text") - EXCERPT_CHARS + 1, lit(1))
    ).cast("int")
    excerpts = (
        df.withColumn("lot", hash_fraction("text", "sample"))
        .join(
            broadcast(
                create_small_dataframe(
                    df.sparkSession, sample_rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .filter((col("lot") < col("rate")) & col("text").rlike(_LETTER))
        .select(
            "lang",
            "lot",
            substr("text", start + 1, lit(EXCERPT_CHARS))
            .cast("binary")
            .alias("excerpt"),
        )
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt")),
        )
        .filter(col("place") <= quota)
        .groupBy("lang")
        .agg(sort_array(collect_list("excerpt")))
    )
    return {
        lang: np.frombuffer(b"\n".join(texts), np.uint8)
        for lang, texts in sorted(excerpts.collect())
    }


def _training_batches(
    corpora: list[np.ndarray], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows from random languages. Some are padded to mimic the last window of a text."""
    offsets = np.arange(WINDOW_BYTES)
    while True:
        labels = rng.integers(len(corpora), size=_WINDOWS_PER_STEP)
        windows = np.stack(
            [
                corpora[lang].take(
                    rng.integers(len(corpora[lang])) + offsets, mode="wrap"
                )
                for lang in labels
            ],
            axis=1,
        )
        windows[offsets[:, None] > rng.integers(8 * WINDOW_BYTES, size=len(labels))] = (
            PADDING
        )
        yield windows, labels
