"""Parse export lines into payments and run data quality checks on stored payments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from flowsieve.functions.common import (
    quoted_columns,
    evaluate_once,
    is_binary,
    is_finite,
    rejection_reason,
)
from flowsieve.functions.csv_text import (
    unquote_field,
    parse_decimal,
    parse_label,
    split_csv_line,
)
from flowsieve.functions.times import event_epoch
from flowsieve.operators.skew import find_hot_keys, lookup
from flowsieve.schema import (
    CATEGORY_COLUMNS,
    EXPORT_HEADER,
    PAYMENT_COLUMNS,
    map_export_columns,
)
from flowsieve.session import task_count
from flowsieve.sources.scratch import checkpoint


def parse_lines(
    lines: DataFrame, header: Sequence[str] = tuple(EXPORT_HEADER)
) -> DataFrame:
    """Parse lines with ``parse_records``, skipping each file's first line. ``header`` lists the fields in order."""
    places = {
        column: lit(index) for index, column in enumerate(map_export_columns(header))
    }
    return parse_records(
        lines.filter("line_no != 1"),
        col("line_id"),
        col("line_text"),
        lit(len(header)),
        places,
    )


def parse_records(
    records: DataFrame,
    txn_id: Column,
    text: Column,
    width: Column,
    places: Mapping[str, Column],
) -> DataFrame:
    """Add a typed ``payment`` struct, including any extra fields, and a rejection ``reason`` for invalid records.

    ``places`` maps each column to its index among the ``width`` fields, or to -1 if the record lacks that column.
    """
    fields = col("fields")
    columns = dict.fromkeys(PAYMENT_COLUMNS, lit(None).cast("string")) | {
        "txn_id": txn_id
    }
    columns |= {
        column: unquote_field(get(fields, index)) for column, index in places.items()
    }
    validation_cols = {
        "sender": columns["sender"],
        "receiver": columns["receiver"],
        "label": parse_label(columns["label"]),
    }
    typed_cols = columns | {name: col(name) for name in (*validation_cols, "amount")}
    return (
        records.withColumn("fields", evaluate_once(split_csv_line(text)))
        .withColumn("amount", evaluate_once(parse_decimal(columns["amount"])))
        .withColumns(validation_cols)
        .select(
            *records.columns,
            struct(*(value.alias(name) for name, value in typed_cols.items())).alias(
                "payment"
            ),
            when(array_size(fields) == width, rejection_reason())
            .otherwise("malformed")
            .alias("reason"),
        )
    )


def split_parsed(
    parsed: DataFrame, text: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return accepted payments, rejected records and per-file counts of both, parsing the input only once."""
    is_accepted = col("reason").isNull()
    records = checkpoint(
        parsed.withColumns(
            {
                "payment": when(is_accepted, col("payment")),
                text: when(~is_accepted, col(text)),
            }
        )
    )
    counts = records.groupBy("file_name").agg(
        count_if(is_accepted).alias("accepted_count"),
        count("reason").alias("rejected_count"),
    )
    return (
        records.filter(is_accepted).select("payment.*"),
        records.filter(~is_accepted).drop("payment"),
        counts,
    )


def count_rule_violations(payments: DataFrame) -> DataFrame:
    """Return the violation count and first failing ``txn_id`` for each rule the graph and model jobs rely on."""
    rules = {
        "missing_sender": col("sender").isNull(),
        "missing_receiver": col("receiver").isNull(),
        "bad_amount": ~is_finite(col("amount")),
        "bad_label": ~is_binary(col("label")),
        "missing_category": greatest(*map(isnull, CATEGORY_COLUMNS)),
        "unreadable_time": event_epoch().isNull(),
    }
    rule_exprs = [
        f"struct('{rule}' AS rule_name, count_if({rule}) AS bad_rows,"
        f" min(txn_id) FILTER (WHERE {rule}) AS first_txn_id)"
        for rule in rules
    ]
    summary = checkpoint(
        payments.withColumns(rules).selectExpr(
            f"array({', '.join(rule_exprs)}) AS findings", "count(*) AS total_rows"
        )
    )
    candidates = _find_duplicate_candidates(payments, summary.first().total_rows)
    duplicate_count, known_duplicate_id = (
        candidates.groupBy(*_dedup_key_columns(candidates))
        .agg(count("*").alias("copies"), F.max("txn_id").alias("last_id"))
        .selectExpr("sum(copies - 1)", "min(last_id) FILTER (WHERE copies > 1)")
        .first()
    )
    duplicate_finding = struct(
        lit("repeated_payment").alias("rule_name"),
        lit(duplicate_count).cast("long").alias("bad_rows"),
        lit(_first_repeat(candidates, known_duplicate_id))
        .cast("long")
        .alias("first_txn_id"),
    )
    return summary.select(
        inline(concat("findings", array(duplicate_finding))), "total_rows"
    ).fillna(0, ["bad_rows", "total_rows"])


def _dedup_key_columns(payments: DataFrame) -> list[Column]:
    """Return the deduplication key: every column except ``txn_id``."""
    return quoted_columns(payments.drop("txn_id"))


def _find_duplicate_candidates(payments: DataFrame, size: int) -> DataFrame:
    """Return payments whose field hash matches another payment's. Only these need a full comparison."""
    hashed = payments.withColumn(
        "_hash", xxhash64(*_dedup_key_columns(payments.select(*PAYMENT_COLUMNS)))
    )
    # Nearly all hashes are unique, so partial aggregation before the shuffle would only waste memory.
    hot = find_hot_keys(hashed, "_hash", at_most=size)
    shared_hashes = checkpoint(
        hot.spread(hashed, "_hash", "txn_id", "_salt")
        .repartition(task_count(payments.sparkSession, size), "_hash", "_salt")
        .groupBy("_hash", "_salt")
        .count()
        .filter((col("count") > 1) | hot.is_hot("_hash"))
        .select("_hash")
    )
    return checkpoint(
        lookup(
            hashed,
            shared_hashes,
            "_hash",
            "txn_id",
            "left_semi",
            hot,
            shared_hashes.count(),
        ).drop("_hash")
    )


def _first_repeat(payments: DataFrame, some_repeat: int | None) -> int | None:
    """Return the lowest ``txn_id`` that duplicates an earlier payment.

    ``some_repeat`` is the ID of a known duplicate and serves as an upper bound.
    """
    if some_repeat is None:
        return None
    # Spark keeps only two rows per group before this window's shuffle, so heavily duplicated keys cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy(*_dedup_key_columns(payments)).orderBy("txn_id")
    )
    ranked = payments.filter(col("txn_id") <= some_repeat).withColumn(
        "copy_no", row_number
    )
    return ranked.filter(col("copy_no") == 2).agg(F.min("txn_id")).first()[0]
