"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage consumes the output of the previous one. Every stage but the last preserves the input columns,
regardless of their names. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from flowsieve.llm.line_dedup import remove_repeated_lines
from flowsieve.llm.queries import read_input, verified_pieces
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.sources.scratch import checkpoint

# Low enough to keep a document that quotes other languages.
MIN_LANGUAGE_SCORE = 0.35


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct so that operator outputs cannot overwrite the original columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and keep the documents in a known language, labelled or not.

    Texts that are null or contain no letters are dropped. If no row is labelled, all rows are dropped.
    """
    identified = identify_language(
        _wrap_row_in_struct(docs), train_language_model(docs)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return identified.filter(is_known).select("row.*")


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated line only in its first document and recompute ``n_chars``. No rows are dropped."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeated_lines(_wrap_row_in_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    contamination = find_contamination(
        _wrap_row_in_struct(docs), read_input(spark, sf_dir, "benchmark")
    )
    return contamination.filter(~col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` (null for null text), ``n_tokens`` and the ``round_trip`` check."""
    return verified_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
