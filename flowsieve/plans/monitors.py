"""Queries that evaluate how well external monitoring systems detect laundering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.jobs.monitors import report_monitors
from flowsieve.operators import metrics
from flowsieve.plans import inputs
from flowsieve.sources.scratch import scratch_folder


def monitor_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's exact ROC AUC."""
    return metrics.auc(inputs.monitor_scores(spark, data_dir), ["monitor"])


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monitor's ROC AUC from about 1,000 score bins."""
    return metrics.binned_auc(inputs.monitor_scores(spark, data_dir), ["monitor"])


def monitor_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's precision, recall and F1 for the clean and laundering classes."""
    return metrics.compute_class_metrics(
        inputs.monitor_scores(spark, data_dir), ["monitor"]
    )


def monitor_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's alert counts, precision and recall at every score threshold."""
    return metrics.compute_threshold_curve(
        inputs.monitor_scores(spark, data_dir), ["monitor"]
    )


def monitor_alert_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's average precision, and its true positives within an alert budget of 1% of payments."""
    return metrics.compute_precision_summary(
        inputs.monitor_scores(spark, data_dir), ["monitor"]
    )


def monitor_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's summary metrics, read back from the Parquet, CSV and JSON reports."""
    reports = report_monitors(
        spark, inputs.path(data_dir, "monitor_scores"), scratch_folder(spark)
    )
    tagged_reports = (
        report.select(lit(file_format).alias("file_format"), "*")
        for file_format, report in reports.items()
    )
    return reduce(DataFrame.union, tagged_reports)
