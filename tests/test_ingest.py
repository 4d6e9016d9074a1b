"""Tests for payment ingestion. All export lines, including the malformed ones, are synthetic."""

import pytest
from flowsieve.jobs.ingest import ingest_csv, ingest_csv_files
from flowsieve.operators.quality import parse_lines, count_rule_violations
from flowsieve.operators.timeline import distinct_holdout, split_point
from flowsieve.schema import EXPORT_HEADER, SchemaError
from flowsieve.sources import csv_records
from flowsieve.sources.store import read_table
from flowsieve.sources.tables import read_transactions
from tests.support import collect_by_key, make_df, make_payment, collect_sorted_tuples

HEADER = ",".join(EXPORT_HEADER)


def make_csv_line(sender="a", amount="1.5", label="0", memo=""):
    return f"2024-01-01,no time,{sender},b,{amount},x,x,north,north,wire,{label},{memo}"


def parse(spark, lines):
    rows = [
        {
            "line_id": line_no,
            "file_name": "f.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]
    return collect_by_key(
        parse_lines(make_df(spark, rows, "export_lines")).select("*", "payment.*"),
        "line_text",
    )


def test_rejected_lines_report_first_validation_failure(spark):
    malformed = [
        "",
        make_csv_line() + ",",
        make_csv_line()[:-1],
        make_csv_line(memo='"open'),
        make_csv_line(memo='5" nail'),
        make_csv_line(memo='"a"b'),
    ]
    invalid_amounts = [
        "",
        "n/a",
        '"12,50"',
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "1 2",
        "\t1",
        "١",
    ]
    expected = (
        dict.fromkeys(malformed, "malformed")
        | dict.fromkeys(
            [make_csv_line(sender=""), make_csv_line(sender='""', amount="n/a")],
            "missing_account",
        )
        | dict.fromkeys(
            [
                HEADER,
                *(
                    make_csv_line(amount=amount, label="x")
                    for amount in invalid_amounts
                ),
            ],
            "bad_amount",
        )
        | dict.fromkeys(
            [make_csv_line(label=label) for label in ["", "x", "1.0", "01", "+1", "2"]],
            "bad_label",
        )
    )
    assert {
        text: row.reason for text, row in parse(spark, expected).items()
    } == expected


def test_parses_valid_values(spark):
    amounts = {" 1.25E3 ": 1250.0, "-.5": -0.5, "+5.": 5.0, '"7"': 7.0}
    memos = {
        '""': None,
        '""""': '"',
        '"a,""b"""': 'a,"b"',
        " x\\": " x\\",
        '"' + 'y""' * 50_000 + '"': 'y"' * 50_000,
    }
    lines = [make_csv_line(amount=text) for text in amounts] + [
        make_csv_line(memo=text) for text in memos
    ]
    parsed = parse(spark, [*lines, make_csv_line(sender=" 007", label=" 1 ")])
    assert {row.reason for row in parsed.values()} == {None}
    assert {
        text: parsed[make_csv_line(amount=text)].amount for text in amounts
    } == amounts
    assert {text: parsed[make_csv_line(memo=text)].memo for text in memos} == memos
    assert [
        (row.sender, row.txn_time) for row in parsed.values() if row.label == 1
    ] == [(" 007", "no time")]


def test_csv_lines_are_numbered_in_input_order_across_partitions(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    source = tmp_path / "exports"
    output = str(tmp_path / "out")
    source.mkdir()
    (source / "b.csv").write_text(
        "\r\n".join([HEADER, "broken", make_csv_line(amount=204)])
    )
    (source / "a.csv").write_text(
        "\n".join(
            [HEADER, *(make_csv_line(amount=line_id) for line_id in range(2, 202))]
        )
        + "\n"
    )
    for _ in range(2):
        result = ingest_csv(spark, str(source), output)
    payments = read_table(spark, f"{output}/payments")
    assert collect_sorted_tuples(payments, "txn_id", "amount") == [
        (line_id, line_id) for line_id in [*range(2, 202), 204]
    ]
    assert collect_sorted_tuples(
        result.quarantine, "line_id", "line_no", "line_text", "reason"
    ) == [(203, 2, "broken", "malformed")]
    assert [counts for _, *counts in collect_sorted_tuples(result.file_counts)] == [
        [200, 0],
        [1, 1],
    ]


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    header = ["Time", "Date", *list(EXPORT_HEADER)[2:-1], "Pattern"]
    (tmp_path / "export.csv").write_text(
        ",".join(header) + "\n10:00:00,2024-01-01,a,b,3,x,x,n,n,wire,1,fan-in\n"
    )
    row = ingest_csv(
        spark, str(tmp_path / "export.csv"), str(tmp_path / "out")
    ).payments.first()
    assert (row.txn_date, row.txn_time, row.label, row.Pattern) == (
        "2024-01-01",
        "10:00:00",
        1,
        "fan-in",
    )


@pytest.mark.parametrize(
    ("headers", "problem"),
    [([HEADER, HEADER[::-1]], "different headers"), (["Date"], "lacks")],
)
def test_invalid_headers_raise_schema_error(spark, tmp_path, headers, problem):
    for i, header in enumerate(headers):
        (tmp_path / f"{i}.csv").write_text(header)
    with pytest.raises(SchemaError, match=problem):
        ingest_csv(spark, f"{tmp_path}/*.csv", str(tmp_path / "out"))


def test_reading_parquet_with_export_column_names_assigns_ids_and_casts_types(
    spark, tmp_path
):
    source_df = make_df(spark, (make_payment(0, str(i), "9") for i in range(20))).drop(
        "txn_id", "memo"
    )
    source_df = source_df.withColumn("sender", source_df.sender.cast("long"))
    source_df.withColumnsRenamed(
        {
            internal_name: export_name
            for export_name, internal_name in EXPORT_HEADER.items()
        }
    ).write.parquet(f"{tmp_path}/t")
    payments = read_transactions(spark, f"{tmp_path}/t")
    assert collect_sorted_tuples(payments, "txn_id", "sender", "memo") == [
        (i + 1, str(i), None) for i in range(20)
    ]


def test_handles_per_file_headers_and_multiline_fields(
    spark, setting, tmp_path, monkeypatch
):
    setting("spark.sql.files.maxPartitionBytes", "1500")
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 3000)
    memo = f'a ""b""\r\n\n{HEADER}\n' * 12
    contents = {
        "a": "\ufeff"
        + "\r\n".join(
            [
                HEADER,
                make_csv_line(memo=f'"{memo}"'),
                "",
                make_csv_line(amount="n/a"),
                make_csv_line(amount=4),
            ]
        ),
        "b": "\n".join(
            [
                "",
                '"Fee, net",' + HEADER.removesuffix(",Memo"),
                "0.5," + make_csv_line(amount=6)[:-1],
                '"cut\n',
            ]
        ),
        "c": "\n".join([f"{HEADER},Memo", f"{make_csv_line()},"]),
        "d": "\n".join(
            [
                HEADER,
                make_csv_line(memo='"' + "long\n" * 1000 + '"'),
                make_csv_line(amount=12),
            ]
        ),
        "e": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(content.encode())
    payments, quarantine, _ = ingest_csv_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(payments, "txn_id", "amount", "memo", "Fee, net") == [
        (2, 1.5, memo.replace('""', '"'), None),
        (4, 4, None, None),
        (6, 6, None, "0.5"),
        (12, 12, None, None),
    ]
    rejected = {
        (row.file_name[-5], row.record_no, row.reason) for row in quarantine.collect()
    }
    assert rejected == {
        ("a", 3, "bad_amount"),
        ("b", 3, "malformed"),
        ("d", 2, "malformed"),
    }
    files = collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/files"), "file_name", "refusal"
    )
    assert [rejection_reason for _, rejection_reason in files] == [
        None,
        None,
        "repeated_name",
        None,
    ]


def test_missing_column_or_type_mismatch_raises_schema_error(spark, tmp_path):
    payments = make_df(spark, [make_payment(1, "a", "b")])
    payments.drop("sender").withColumn(
        "label", payments.label.cast("string")
    ).write.parquet(f"{tmp_path}/t")
    with pytest.raises(
        SchemaError,
        match="sender must be string but is missing; label must be int but is string",
    ):
        read_transactions(spark, f"{tmp_path}/t")


def test_duplicate_rule_reports_second_occurrence_as_first_violation(spark):
    duplicates = [make_payment(txn_id, "a", "b") for txn_id in (1, 5, 9)] + [
        make_payment(txn_id, "c", "d") for txn_id in (2, 7)
    ]
    assert collect_by_key(
        count_rule_violations(make_df(spark, duplicates)), "rule_name"
    )["repeated_payment"][1:] == (3, 5, 5)
