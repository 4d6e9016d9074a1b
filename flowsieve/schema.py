"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from flowsieve.arguments import InputError


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


CATEGORY_COLUMNS = (
    "payment_currency",
    "received_currency",
    "sender_location",
    "receiver_location",
    "payment_type",
)

PAYMENT_SCHEMA = StructType(
    _fields(
        txn_id=LongType(),
        txn_date=StringType(),
        txn_time=StringType(),
        sender=StringType(),
        receiver=StringType(),
        amount=DoubleType(),
        **dict.fromkeys(CATEGORY_COLUMNS, StringType()),
        label=IntegerType(),
        memo=StringType(),
    )
)
PAYMENT_COLUMNS = tuple(PAYMENT_SCHEMA.names)
PAYMENT_CONTENT = PAYMENT_COLUMNS[1:]

# Maps bank export header names, in file order, to payment columns.
EXPORT_HEADER = {
    "Date": "txn_date",
    "Time": "txn_time",
    "Sender_account": "sender",
    "Receiver_account": "receiver",
    "Amount": "amount",
    "Payment_currency": "payment_currency",
    "Received_currency": "received_currency",
    "Sender_bank_location": "sender_location",
    "Receiver_bank_location": "receiver_location",
    "Payment_type": "payment_type",
    "Is_laundering": "label",
    "Memo": "memo",
}
REQUIRED_HEADER = tuple(EXPORT_HEADER)[:-1]

_GRAPH_FEATURE_FIELDS = _fields(
    group_node_count=LongType(),
    group_edge_count=LongType(),
    group_bidirect_ratio=DoubleType(),
    sender_degree=LongType(),
    receiver_degree=LongType(),
    sender_closeness=DoubleType(),
    receiver_closeness=DoubleType(),
    sender_betweenness=DoubleType(),
    receiver_betweenness=DoubleType(),
)
GRAPH_FEATURES = tuple(field.name for field in _GRAPH_FEATURE_FIELDS)

ENRICHED_SCHEMA = StructType(PAYMENT_SCHEMA.fields + _GRAPH_FEATURE_FIELDS)
FEED_SCHEMA = StructType(PAYMENT_SCHEMA.fields + _fields(posted_at=TimestampType()))
EXPORT_LINE_SCHEMA = StructType(
    _fields(
        line_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    )
)
MONITOR_SCORE_SCHEMA = StructType(
    _fields(
        txn_id=LongType(),
        monitor=StringType(),
        score=DoubleType(),
        prediction=IntegerType(),
        label=IntegerType(),
    )
)
LABEL_REVIEW_SCHEMA = StructType(
    _fields(
        review_id=LongType(),
        txn_id=LongType(),
        label=IntegerType(),
        reviewed_at=TimestampType(),
    )
)
CASE_ACCOUNT_SCHEMA = StructType(
    _fields(entry_id=LongType(), case_id=LongType(), account=StringType())
)


class SchemaError(InputError):
    """Raised when an input column is missing or has the wrong type."""


def map_export_columns(header: Sequence[str]) -> list[str]:
    """Map each export header field to its output column name.

    Extra fields keep their names. Underscores are appended only to names that are empty or collide
    (case-insensitively) with another column.
    """
    missing = [name for name in REQUIRED_HEADER if name not in header]
    if missing:
        raise SchemaError(f"the export's header lacks {', '.join(missing)}")
    used_names = {"", *PAYMENT_COLUMNS}
    column_mapping = dict(EXPORT_HEADER)
    columns = []
    for name in header:
        if name in column_mapping:
            name = column_mapping.pop(name)
        else:
            while name.lower() in used_names:
                name += "_"
        used_names.add(name.lower())
        columns.append(name)
    return columns


def require_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Validate that ``df`` has the expected columns and types, and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
