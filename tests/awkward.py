"""Small test tables with many edge cases. All data, including the corrupted text, is synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from flowsieve.schema import CATEGORY_COLUMNS, EXPORT_HEADER, PAYMENT_CONTENT
from tests.support import make_payment

NAN, INFINITY = float("nan"), float("inf")

# The last two sort in opposite orders under UTF-8 and UTF-16.
EDGE_CASE_ACCOUNTS = [
    "007",
    "7",
    "7 ",
    "",
    "a,b",
    "x:y",
    "é",
    "é",
    "E",
    "Ａ",
    "\U0001f4b0",
]
DATES = [
    None,
    "",
    "2024-02-30",
    "0000-01-01",
    "16/01/2024",
    "2024-3-7",
    "1969-12-31",
    "2024-03-07\n",
    "2024-02-29",
]
TIMES = [
    None,
    "99:00:00",
    "24:00:00",
    "12:61:07",
    "08:42",
    "9:5:0",
    "10:00:00.250",
    "10:00:00.",
    "23:59:59.9",
]
AMOUNTS = [None, NAN, INFINITY, -INFINITY, 0.0, -5.5]
LABELS = [None, 2, -1, 1, 1]


def _generate_account_pairs(rng):
    """Generate a bidirectional hub with two-hop neighbors, a chain, a cycle, meshes, self-loops and null accounts."""
    pairs = [(f"p{i}", "hub") for i in range(60)] + [
        ("hub", f"p{i}") for i in range(50, 66)
    ]
    pairs += [(f"q{i}", f"p{i % 20}") for i in range(30)]
    pairs += [(f"c{i}", f"c{i + 1}") for i in range(9)]
    pairs += [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)]
    for mesh in range(8):
        pairs += [
            (f"m{mesh}-{rng.randrange(5)}", f"m{mesh}-{rng.randrange(5)}")
            for _ in range(9)
        ]
    pairs += [tuple(rng.sample(EDGE_CASE_ACCOUNTS[:-2], 2)) for _ in range(6)] + [
        tuple(EDGE_CASE_ACCOUNTS[-2:])
    ]
    return pairs + [("loop", "loop"), (None, "hub"), ("orphan", None), (None, None)]


def _generate_payment(rng, txn_id, pair):
    def sample_value(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    return make_payment(
        txn_id,
        *pair,
        txn_date=sample_value(
            f"2024-0{rng.randint(1, 4)}-{rng.choice(['01', '10', '28'])}", DATES
        ),
        txn_time=sample_value(rng.choice(["00:00:00", "02:30:00", "23:59:59"]), TIMES),
        amount=sample_value(float(rng.randint(1, 50)), AMOUNTS),
        label=sample_value(0, LABELS),
        memo=sample_value(None, ["", 'say "hi", twice', "back\\slash", "long " * 2000]),
        **{
            name: sample_value(rng.choice(["x", "y"]), [None, *EDGE_CASE_ACCOUNTS])
            for name in CATEGORY_COLUMNS
        },
    )


def _generate_payments(rng, pairs, ids):
    rows = [_generate_payment(rng, ids.pop(), pair) for pair in pairs]
    return rows + [row | {"txn_id": ids.pop()} for row in rng.choices(rows[:25], k=40)]


def _generate_export_lines(rng, payments):
    lines = []
    for row in payments:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            row[name] for name in PAYMENT_CONTENT
        )
        line = buffer.getvalue()
        corrupted_lines = [
            "",
            line[: len(line) // 2],
            line + ",extra",
            line + '"',
            ",".join(EXPORT_HEADER),
        ]
        lines.append(rng.choice(corrupted_lines) if rng.random() < 0.1 else line)
    return [
        {
            "line_id": i,
            "file_name": f"file-{i // 150}.csv",
            "line_no": i % 150 + 1,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]


def generate_tables():
    rng = random.Random(7)
    ids = rng.sample(range(-50, 5000), 2000)
    pairs = _generate_account_pairs(rng)
    payments = _generate_payments(rng, rng.sample(pairs * 2, 2 * len(pairs)), ids)
    known_ids = [row["txn_id"] for row in payments]
    start = datetime(2024, 3, 2, tzinfo=UTC)

    bridges = [
        ("c3", "r1"),
        ("m0-1", "!new"),
        ("!new", "m1-1"),
        ("new1", "new2"),
        ("m2-1", "hub"),
        ("zz", "m3-1"),
    ]
    feed = _generate_payments(
        rng, bridges + rng.sample(pairs[:110] + pairs[-4:], 60), ids
    )
    feed += [row | {"receiver": "m4-1", "label": 1} for row in payments[:3]] + payments[
        3:6
    ]
    feed = [
        row | {"posted_at": start + timedelta(microseconds=rng.choice([0, 1, 10**12]))}
        for row in feed
    ]
    return {
        "payments": payments,
        "export_lines": _generate_export_lines(rng, payments),
        "payment_feed": rng.sample(feed + feed[::3], len(feed) + len(feed[::3])),
        "monitor_scores": [
            {
                "txn_id": rng.choice([*known_ids[:150], 999_999]),
                "monitor": monitor,
                "score": rng.choice(
                    [
                        None,
                        NAN,
                        INFINITY,
                        0.0,
                        -0.0,
                        1.0,
                        -1e300,
                        rng.random(),
                        rng.random(),
                    ]
                ),
                "prediction": (
                    0 if monitor == "silent" else rng.choice([None, -1, 0, 0, 1])
                ),
                "label": (
                    0 if monitor == "all clean" else rng.choice([None, 2, 0, 0, 1])
                ),
            }
            for monitor in rng.choices(
                ["silent", "all clean", "", ' "odd",\nname ', "Silent"], k=600
            )
        ],
        "label_reviews": [
            {
                "review_id": review_id,
                "txn_id": rng.choice([*known_ids[:40], 999_999]),
                "label": rng.choice([None, 2, 0, 1, 1]),
                "reviewed_at": rng.choice([None, start, start + timedelta(days=1)]),
            }
            for review_id in rng.sample(range(500), 150)
        ],
        "case_accounts": [
            {"entry_id": entry_id, "case_id": entry_id // 10, "account": account}
            for entry_id, account in enumerate(
                [account for pair in rng.choices(pairs, k=60) for account in pair]
                + [None, "unknown", "loop"]
            )
        ],
    }
