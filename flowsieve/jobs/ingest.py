"""Jobs that ingest a bank's CSV exports into a typed payments table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, explode, size, when

from flowsieve.operators.quality import parse_lines, parse_records, split_parsed
from flowsieve.operators.skew import lookup
from flowsieve.schema import REQUIRED_HEADER, SchemaError, map_export_columns
from flowsieve.session import map_concurrently, ensure_parallelism
from flowsieve.sources.csv_records import describe_files, read_records
from flowsieve.sources.exports import read_export
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.store import publish

MAX_COLUMNS = 1000
INGEST_TABLES = ("payments", "quarantine", "file_counts")


class IngestResult(NamedTuple):
    payments: DataFrame
    quarantine: DataFrame
    file_counts: DataFrame


def ingest_csv(
    spark: SparkSession, source: str, output: str, source_format: str = "csv"
) -> IngestResult:
    """Parse CSV exports into typed payments and quarantine invalid lines with a rejection reason.

    The source is either ``csv`` files with a common header and one record per line, or a table of their ``lines``.
    Extra fields keep their names. Publishes ``payments``, ``quarantine`` and ``file_counts``.
    """
    export = read_export(spark, source, source_format)
    return _publish(
        parse_lines(ensure_parallelism(export.lines, "line_id"), export.header),
        "line_text",
        output,
    )


def ingest_csv_files(spark: SparkSession, source: str, output: str) -> IngestResult:
    """Ingest CSV files like ingest-csv, allowing different headers and multiline quoted fields.

    Ids are assigned in order of file name, then record number. Also publishes ``files``, with the rejection reason
    for each file that has an invalid header, and ``columns``, which maps header names to column names.
    """
    records = read_records(spark, source)
    valid_files = publish(describe_files(records), output, "files").filter(
        "refusal IS NULL"
    )
    header_names = [
        name
        for (name,) in valid_files.select(explode("header"))
        .distinct()
        .take(MAX_COLUMNS + 1)
    ]
    if len(header_names) > MAX_COLUMNS:
        raise SchemaError(
            f"the headers in {source} have more than {MAX_COLUMNS} different names"
        )
    names = [*REQUIRED_HEADER, *sorted(set(header_names) - set(REQUIRED_HEADER))]
    columns = dict(zip(names, map_export_columns(names)))
    publish(
        create_small_dataframe(
            spark, columns.items(), "header_name string, column_name string"
        ),
        output,
        "columns",
    )
    parsed = parse_records(
        lookup(records.filter("record_no > 1"), valid_files, "file_name", "record_no"),
        txn_id=col("records_before") + col("record_no"),
        text=when(~col("is_oversized"), col("text")),
        width=size("header"),
        places={
            column: array_position("header", name).cast("int") - 1
            for name, column in columns.items()
        },
    )
    return _publish(
        parsed.select("file_name", "record_no", "text", "payment", "reason"),
        "text",
        output,
    )


def _publish(parsed: DataFrame, text_col: str, output: str) -> IngestResult:
    tables = dict(zip(INGEST_TABLES, split_parsed(parsed, text_col)))
    return IngestResult(
        *map_concurrently(
            parsed.sparkSession,
            lambda name: publish(tables[name], output, name),
            tables,
        )
    )
