"""Test helpers for building small inputs and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from flowsieve import schema
from flowsieve.session import ROWS_PER_TASK_SETTING

TABLE_SCHEMAS = {
    "payments": schema.PAYMENT_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "payment_feed": schema.FEED_SCHEMA,
    "monitor_scores": schema.MONITOR_SCORE_SCHEMA,
    "label_reviews": schema.LABEL_REVIEW_SCHEMA,
    "case_accounts": schema.CASE_ACCOUNT_SCHEMA,
}

# Simulate a large table with a few hundred rows: hot keys, no broadcast joins and no partition coalescing.
SMALL_PARTITION_SETTINGS = {
    ROWS_PER_TASK_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def make_payment(txn_id, sender, receiver, **overrides):
    """Build a synthetic payment record from valid defaults and the given field overrides."""
    return {
        "txn_id": txn_id,
        "txn_date": "2024-03-01",
        "txn_time": "09:00:00",
        "sender": sender,
        "receiver": receiver,
        "amount": 10.0,
        "payment_currency": "crown",
        "received_currency": "crown",
        "sender_location": "north",
        "receiver_location": "north",
        "payment_type": "wire",
        "label": 0,
        "memo": None,
    } | overrides


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, rows, table_name="payments"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_payments_from_pairs(spark, pairs):
    """Build a DataFrame with one default payment per (sender, receiver) pair."""
    return make_df(
        spark, (make_payment(txn_id, *pair) for txn_id, pair in enumerate(pairs))
    )


def write_table(path, table_name, rows):
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write each table as a Parquet file in `folder` and return the directory path."""
    Path(folder).mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        write_table(f"{folder}/{table_name}.parquet", table_name, rows)
    return str(folder)


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(query).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return (
        repr(value) if isinstance(value, float) and not math.isfinite(value) else value
    )


def _sorted_rows(table):
    """Normalize and sort rows, using floats only as tie-breakers to limit the effect of rounding errors."""
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def _values_match(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-10) if both_floats else left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    assert [
        (actual_row, expected_row)
        for actual_row, expected_row in pairs
        if not all(map(_values_match, actual_row, expected_row))
    ][:3] == []


def collect_by_key(df, key_column):
    """Collect a DataFrame into a dict of rows keyed by `key_column`, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key_column]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = df.select(*columns or ["*"]).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
