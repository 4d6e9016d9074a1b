"""Report output in Parquet, CSV or JSON that round-trips without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from flowsieve.arguments import require_one_of
from flowsieve.sources.store import VersionLog

REPORT_FORMATS = ("parquet", "csv", "json")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use a null marker that never occurs, so empty fields read as null and quoted empty fields as empty strings.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}


def write_report(
    report_df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish a report in one of ``REPORT_FORMATS`` and read it back with its original schema."""
    require_one_of(REPORT_FORMATS, file_format=file_format)
    spark = report_df.sparkSession
    is_csv = file_format == "csv"
    with VersionLog(spark, path).publish() as folder:
        report_df.write.save(folder, file_format, **(_CSV_OPTIONS if is_csv else {}))
    return spark.read.load(
        folder, file_format, report_df.schema, **(_CSV_READ_OPTIONS if is_csv else {})
    )


def format_for_display(report_df: DataFrame) -> DataFrame:
    """Format double columns as strings with four decimal places, or two for durations in seconds."""
    formats = {
        name: "%.2f" if name.endswith("seconds") else "%.4f"
        for name, dtype in report_df.dtypes
        if dtype == "double"
    }
    return report_df.withColumns(
        {
            name: when(col(name).isNotNull(), format_string(fmt, name))
            for name, fmt in formats.items()
        }
    )
