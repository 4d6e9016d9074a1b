"""Loaders for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources import tables


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_transactions(spark, path(data_dir, "payments"))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_transactions(spark, path(data_dir, "payment_feed"))


def monitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_monitor_scores(spark, path(data_dir, "monitor_scores"))


def case_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_case_accounts(spark, path(data_dir, "case_accounts"))
