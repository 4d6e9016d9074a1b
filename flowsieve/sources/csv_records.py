"""Reader for CSV files with multiline quoted fields and headers that may differ between files.

A line break ends a record only after an even number of quotes. Files are still read in parallel blocks:
quotes are counted per block first to determine whether each block starts inside a quoted field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    exists,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from flowsieve.functions.csv_text import unquote_field, split_csv_line
from flowsieve.operators.ordering import with_running_totals
from flowsieve.operators.skew import lookup
from flowsieve.schema import REQUIRED_HEADER
from flowsieve.sources.exports import read_lines_with_position
from flowsieve.sources.scratch import checkpoint

# An unbalanced quote can turn the rest of a file into one record. Records above this size are not reassembled.
MAX_RECORD_BYTES = 16 << 20

_RECORD_KEY = ["file_name", "record_no"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read non-empty records as ``file_name``, 1-based ``record_no``, and ``text`` without the line ending.

    Records flagged ``is_oversized`` are returned as one row per line.
    """
    lines_df = read_lines_with_position(spark, path, lineSep="\n")
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    starts_record = (col("quotes") - quote_count) % 2 == 0
    boundaries_df = checkpoint(
        _with_file_running_total(lines_df, "quotes", quote_count)
        .withColumns({"opens": starts_record, "closes": col("quotes") % 2 == 0})
        .filter(~(col("opens") & col("line_text").isin("", "\r")))
    )
    stripped_text = when(
        col("closes"), regexp_replace("line_text", r"\r\z", "")
    ).otherwise(col("line_text"))
    numbered_df = checkpoint(
        _with_file_running_total(
            boundaries_df, "record_no", col("opens").cast("int")
        ).select(
            *_RECORD_KEY,
            "block",
            "place",
            stripped_text.alias("text"),
            expr("opens AND closes AS is_whole"),
        )
    )
    single_line_df = numbered_df.filter("is_whole").selectExpr(
        *_RECORD_KEY, "text", "false AS is_oversized"
    )
    return single_line_df.unionByName(
        checkpoint(_assemble_records(numbered_df.filter("NOT is_whole")))
    )


def describe_files(records_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, ``record_count`` and global record offset (``records_before``).

    If the header is invalid, ``refusal`` holds the rejection reason.
    """
    header_names = transform(
        split_csv_line(col("first_record")), lambda field: unquote_field(field)
    )
    rejection_reason = (
        when(col("header").isNull(), "malformed_header")
        .when(exists("header", lambda name: name.isNull()), "empty_name")
        .when(size(array_distinct("header")) < size("header"), "repeated_name")
        .when(
            size(array_except(lit(list(REQUIRED_HEADER)), "header")) > 0, "missing_name"
        )
    )
    files_df = records_df.groupBy("file_name").agg(
        F.max("record_no").alias("record_count"),
        expr(
            "max(text) FILTER (WHERE record_no = 1 AND NOT is_oversized) AS first_record"
        ),
    )
    return (
        with_running_totals(files_df, {"up_to": col("record_count")}, ["file_name"])
        .withColumn("header", header_names)
        .withColumn("refusal", rejection_reason)
        .selectExpr(
            "file_name",
            "header",
            "refusal",
            "record_count",
            "up_to - record_count AS records_before",
        )
    )


def _with_file_running_total(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a per-file running total of ``value``. Each task processes only one block of lines at a time."""
    block_key = ["file_name", "block"]
    cumulative_total = F.sum("own").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_totals_df = lines.groupBy(*block_key).agg(F.sum(value).alias("own"))
    offsets_df = block_totals_df.select(
        *block_key, (cumulative_total - col("own")).alias(name)
    )
    block_window = Window.partitionBy(*block_key).orderBy("place")
    return lines.join(offsets_df, block_key).withColumn(
        name, col(name) + F.sum(value).over(block_window)
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    is_oversized = F.sum(octet_length("text") + 1) > MAX_RECORD_BYTES
    size_checked_df = lookup(
        lines_df,
        lines_df.groupBy(*_RECORD_KEY).agg(is_oversized.alias("is_oversized")),
        _RECORD_KEY,
        "place",
    )
    text = array_join(
        sort_array(collect_list(struct("block", "place", "text"))).text, "\n"
    )
    assembled_df = (
        size_checked_df.filter("NOT is_oversized")
        .groupBy(*_RECORD_KEY, "is_oversized")
        .agg(text.alias("text"))
    )
    return assembled_df.unionByName(
        size_checked_df.filter("is_oversized").select(assembled_df.columns)
    )
