"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.functions.common import evaluate_once
from flowsieve.llm.batches import release_memory, slice_texts


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a non-null document key that handles null or duplicate ids. Only exact duplicates share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand an expensive struct into columns without letting downstream filters recompute it."""
    tmp_col = unique_column_name(df, "_fields")
    df = df.withColumn(tmp_col, evaluate_once(fields))
    return df.withColumns(
        {name: col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_document_columns(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have at most one row per ``row_key``."""
    key_col = unique_column_name(docs, "_key")
    struct_col = unique_column_name(docs, "_found")
    value_cols = lookup_df.drop("row_key").columns
    lookup_df = lookup_df.select(
        col("row_key").alias(key_col), struct(*value_cols).alias(struct_col)
    )
    joined = docs.withColumn(key_col, row_key()).join(lookup_df, key_col, "left")
    return joined.withColumns(
        {name: col(struct_col)[name] for name in value_cols}
    ).drop(key_col, struct_col)


def apply_text_udf(
    func: Callable[..., Mapping[str, Any]],
    fields: str,
    extra_cols: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols`` as an Arrow UDF, in chunks of rows, and return a struct column.

    Invalid UTF-8 in ``text`` is replaced with U+FFFD before ``func`` is called.
    """
    return_type = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(return_type)

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[rows].flatten()
            for batch in batches
            for rows in slice_texts(batch.field("text"))
        )
        yield from (
            pa.record_batch(dict(func(*columns)), arrow_schema).to_struct_array()
            for columns in chunks
        )
        release_memory()

    return arrow_udf(in_chunks, return_type)(struct(valid_text(), *extra_cols))


def valid_text() -> Column:
    return make_valid_utf8("text").alias("text")
