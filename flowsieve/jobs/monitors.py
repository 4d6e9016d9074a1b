"""Performance reports for the monitoring systems that score payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators.metrics import evaluate
from flowsieve.session import map_concurrently
from flowsieve.sources.reports import REPORT_FORMATS, format_for_display, write_report
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.tables import read_monitor_scores


def report_monitors(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Write each monitor's key metrics as ``parquet``, ``csv`` and ``json``, plus a formatted ``display`` copy.

    Returns the report as read back from each of the three formats.
    """
    metrics = evaluate(read_monitor_scores(spark, source), ["monitor"])
    report = checkpoint(
        metrics.select(
            "monitor", "row_count", "auc", "precision_0", "recall_0", "weighted_f1"
        )
    )
    write_report(format_for_display(report), f"{output}/display", "csv")
    saved_reports = map_concurrently(
        spark, lambda fmt: write_report(report, f"{output}/{fmt}", fmt), REPORT_FORMATS
    )
    return dict(zip(REPORT_FORMATS, saved_reports))
