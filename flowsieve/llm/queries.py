"""Queries that run each corpus operator with default settings on a full table in a data directory.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    replace,
    sha2,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from flowsieve.arguments import InputError
from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.language_id import identify_language, train_language_model
from flowsieve.llm.line_dedup import remove_repeated_lines
from flowsieve.llm.piece_model import SPACE_MARK, load_piece_model
from flowsieve.llm.repetition import apply_repetition_rules
from flowsieve.llm.sentence_pieces import encode_pieces
from flowsieve.llm.simhash import near_duplicate_groups
from flowsieve.llm.token_files import read_token_files, write_token_files
from flowsieve.llm.url_filter import filter_urls
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.scratch import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3

# Site-specific allow/block rules. These take precedence over the keyword rules.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Patterns for gambling, adult and pharma spam hosts, and for pages without prose content.
BLOCKED_KEYWORDS = (
    "*^bets^*",
    "*^casino^*",
    "*^poker^*",
    "*^porn^*",
    "*^xxx^*",
    "*^pills^*",
    "*/*^wp-login^",
)


def read_input(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_file_index(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read back each one's start offset, token count and checksum."""
    path = scratch_folder(spark)
    docs = read_input(spark, sf_dir, "documents")
    write_token_files(
        docs, path, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by its matching site ``rule``, falling back to a ``keyword_rule``. The default is allow."""
    rules = [(pattern, verdict, 1) for pattern, verdict in SITE_RULES.items()]
    rules += [(pattern, "block", 0) for pattern in BLOCKED_KEYWORDS]
    classified_pages = filter_urls(
        read_input(spark, sf_dir, "pages"),
        create_small_dataframe(
            spark, rules, "pattern string, verdict string, priority int"
        ),
    )
    rule = col("rule")
    site_rule, keyword_rule = (
        when(rule.isin(*patterns), rule) for patterns in (SITE_RULES, BLOCKED_KEYWORDS)
    )
    return classified_pages.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        keyword_rule.alias("keyword_rule"),
    )


def verified_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ``ids``, its token count, and whether the text round-trips."""
    model = load_piece_model(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    expected_hash = xxhash64(replace("text", lit(SPACE_MARK), lit(" "))).alias(
        "expected"
    )
    decoded = encode_pieces(
        docs.select("doc_id", "text", expected_hash), model, decode_again=True
    )
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens")
    return decoded.select(
        "doc_id",
        "ids",
        n_tokens,
        (xxhash64("text") == col("expected")).alias("round_trip"),
    )


def sentence_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and verify the round trip."""
    return verified_pieces(read_input(spark, sf_dir, "documents"), tokenizer_dir)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning each one's dropped line count and remaining text digest."""
    return remove_repeated_lines(read_input(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_input(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return repetition metrics per document. ``base_failed`` flags too few words, or too many in repeated windows."""
    metrics = apply_repetition_rules(
        read_input(spark, sf_dir, "documents").select("doc_id", "text")
    )
    base_failed = arrays_overlap(
        "failed_rules", lit(["few_words", "repeat_words"])
    ).alias("base_failed")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics.select(
        *leading_cols,
        base_failed,
        "kept",
        *metrics.drop(*leading_cols, "text", "kept").columns,
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts, matching spans, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        to_json("spans").alias("spans"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the ``held_out`` third."""
    docs = read_input(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
