"""Input table readers. Each raises on missing or mistyped columns and passes extra columns through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsieve import schema
from flowsieve.functions.common import quoted_columns
from flowsieve.schema import require_schema
from flowsieve.sources.exports import normalize_export_table, has_export_columns
from flowsieve.sources.store import read_table


def _read_payments(spark: SparkSession, path: str, expected: StructType) -> DataFrame:
    df = read_table(spark, path)
    if has_export_columns(df):
        df = normalize_export_table(df)
    return require_schema(df, expected, path).select(
        *expected.names, *quoted_columns(df.drop(*expected.names))
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read typed payments, accepting either the library's column names or the export header's."""
    return _read_payments(spark, path, schema.PAYMENT_SCHEMA)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_transactions``, for payments already enriched with the nine graph features."""
    return _read_payments(spark, path, schema.ENRICHED_SCHEMA)


def read_monitor_scores(spark: SparkSession, path: str) -> DataFrame:
    return require_schema(read_table(spark, path), schema.MONITOR_SCORE_SCHEMA, path)


def read_label_reviews(spark: SparkSession, path: str) -> DataFrame:
    return require_schema(read_table(spark, path), schema.LABEL_REVIEW_SCHEMA, path)


def read_case_accounts(spark: SparkSession, path: str) -> DataFrame:
    return require_schema(read_table(spark, path), schema.CASE_ACCOUNT_SCHEMA, path)
