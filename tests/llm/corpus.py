"""Small test corpora. All text is synthetic."""

import os
import random
import re
import string

import pyarrow.parquet as pq

from flowsieve.sources.local import create_small_dataframe

LONG_TEXT = " ".join(f"w{i * 7919 % 20011}" for i in range(30_000))

# Null and duplicate IDs, duplicate rows, and texts that are null, empty, blank, very long or unusual.
EDGE_CASE_ROWS = [
    (7, "The same opening line here\nand a line of its own, seven"),
    (3, "  the SAME opening line here\t\r\nshort\nshort\nThe same opening line here"),
    (3, "Another text under a repeated id\nThe same opening line here"),
    (5, "a repeated row that is long enough"),
    (5, "a repeated row that is long enough"),
    (None, "The same opening line here\na text without any id"),
    (None, None),
    (8, None),
    (9, ""),
    (10, " \n\t\n"),
    (11, "12345 ... !!!"),
    (
        -4,
        "ÉCOLE école İstanbul ΟΔΟΣ 😀 漢字 a\u00a0b e\u0301 \x00 \x1c <|endoftext|> <s> it's #*$",
    ),
    (2**63 - 1, LONG_TEXT),
]

# Names that the operators use for temporary columns.
CONFLICTING_COLUMNS = (
    "_key",
    "_found",
    "_fields",
    "_copy",
    "_filler",
    "_address",
    "_winner",
    "row",
    "row_key",
    "word",
    "count",
)


def documents(spark, rows, num_partitions=3):
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df, *output_columns):
    """Add columns whose names collide with temporary columns and ``output_columns``, plus one with a dotted name."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "a.b", *output_columns)
        ),
    )


def assert_conflicting_columns_preserved(rows):
    assert {row[name] for row in rows for name in (*CONFLICTING_COLUMNS, "a.b")} == {
        "mine"
    }


def read_table_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def ascii_lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"t{rng.randrange(vocabulary)}" for _ in range(n_words))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
