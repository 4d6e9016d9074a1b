"""Readers for bank exports: CSV files, a table of CSV lines, or Parquet with the export's column names.

Exports have no row IDs, so IDs are assigned in input order: by file name, then by position in the file.
"""

from __future__ import annotations

import csv
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flowsieve.arguments import require_one_of
from flowsieve.operators.ordering import with_running_totals
from flowsieve.operators.skew import lookup
from flowsieve.schema import (
    ENRICHED_SCHEMA,
    EXPORT_HEADER,
    EXPORT_LINE_SCHEMA,
    PAYMENT_COLUMNS,
    SchemaError,
    map_export_columns,
    require_schema,
)
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.store import read_table

EXPORT_FORMATS = ("csv", "lines")


class Export(NamedTuple):
    """Numbered CSV lines and their field names."""

    lines: DataFrame
    header: tuple[str, ...] = tuple(EXPORT_HEADER)


def read_export(spark: SparkSession, path: str, source_format: str = "csv") -> Export:
    """Read ``csv`` files, or a table of ``lines`` whose fields are in the standard order."""
    require_one_of(EXPORT_FORMATS, source_format=source_format)
    if source_format == "csv":
        return read_csv(spark, path)
    return Export(require_schema(read_table(spark, path), EXPORT_LINE_SCHEMA, path))


def read_csv(spark: SparkSession, path: str) -> Export:
    """Read CSV files as raw text lines. All files must have the same header."""
    lines_df = _with_line_numbers(read_lines_with_position(spark, path)).select(
        *EXPORT_LINE_SCHEMA.names
    )
    headers = (
        lines_df.filter(col("line_no") == 1).select("line_text").distinct().take(2)
    )
    if len(headers) > 1:
        raise SchemaError(
            f"the files in {path} have different headers: {headers[0][0]!r}, {headers[1][0]!r}"
        )
    return (
        Export(lines_df, tuple(next(csv.reader(headers[0]))))
        if headers
        else Export(lines_df)
    )


def read_lines_with_position(
    spark: SparkSession, path: str, **options: str
) -> DataFrame:
    """Read and checkpoint lines with their file name, input split offset (``block``) and position (``place``)."""
    # Generated IDs are consecutive within a block.
    return checkpoint(
        spark.read.text(path, **options).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )


def has_export_columns(df: DataFrame) -> bool:
    return "Sender_account" in df.columns


def normalize_export_table(df: DataFrame) -> DataFrame:
    """Rename and cast the columns of a Parquet export to the library's schema, and assign row IDs."""
    position_exprs = (
        "_metadata.file_path AS file_name",
        "0 AS block",
        "_metadata.row_index AS place",
    )
    source_columns = {
        column: col("row")[name]
        for name, column in zip(df.columns, map_export_columns(df.columns))
    }
    columns = (
        dict.fromkeys(PAYMENT_COLUMNS, lit(None))
        | {"txn_id": col("line_id")}
        | source_columns
    )
    known_fields = (field for field in ENRICHED_SCHEMA if field.name in columns)
    cast_columns = {
        field.name: columns[field.name].try_cast(field.dataType)
        for field in known_fields
    }
    numbered_df = _with_line_numbers(df.selectExpr("struct(*) AS row", *position_exprs))
    return numbered_df.select(
        *(expr.alias(name) for name, expr in (columns | cast_columns).items())
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_id`` and ``line_no`` from each row's position in its block. Only block summaries are sorted."""
    blocks_df = df.groupBy("file_name", "block").agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    file_running_count = F.sum("rows").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = with_running_totals(
        blocks_df, {"overall": col("rows")}, ["file_name", "block"]
    ).select(
        "file_name",
        "block",
        F.expr("overall - last AS to_id"),
        (file_running_count - col("last")).alias("to_no"),
    )
    return (
        lookup(df, checkpoint(offsets_df), ("file_name", "block"), "place")
        .selectExpr("*", "place + to_id AS line_id", "place + to_no AS line_no")
        .drop("block", "place", "to_id", "to_no")
    )
