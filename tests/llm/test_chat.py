"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql.functions import col, lit

from flowsieve.llm.chat import format_conversations, extract_masked_texts, parse_turns
from flowsieve.sources.local import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_events_df(spark, events):
    schema = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
    return create_small_dataframe(
        spark, random.Random(4).sample(events, len(events)), schema
    ).repartition(3)


def parse_formatted_chats(formatted_df):
    text, spans = col("text"), col("loss_spans")
    return formatted_df.select(
        "*",
        parse_turns(text).alias("turns"),
        extract_masked_texts(text, spans).alias("masked"),
    )


def test_replays_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 10, 1, "start", "user", "Helo"),
        (1, 1, 11, 2, "start", "assistant", ""),
        (1, 1, 11, 3, "delta", None, "Wh"),
        (1, 0, 10, 4, "edit", None, "Héllo"),
        (1, 1, 11, 5, "regenerate", None, "H"),
        (1, 1, 11, 6, "delta", None, "i"),
        (1, 1, 11, 6, "delta", None, "i"),
        (1, 1, 11, 7, "delta", None, "i!"),
        (1, 2, 12, 8, "start", "user", "withdrawn"),
        (1, 2, 12, 9, "delete", None, None),
        (1, 2, 12, 10, "delta", None, "too late"),
        (1, 1, 11, 11, "typing", None, "ignored"),
    ]
    expected = "### user: Héllo</turn>\n### assistant: Hii!</turn>\n"
    assert collect_sorted_tuples(
        format_conversations(make_events_df(spark, events))
    ) == [(1, 0, 2, expected, [(39, 43)])]


def test_prevents_turn_injection_and_splits_long_conversations(spark):
    rng, fragments = random.Random(5), [
        "\\",
        "### ",
        "#",
        ": ",
        ":",
        "</turn>",
        "</turn",
        "\n",
        "0",
        "1",
        "2",
        "3",
        "é",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(1000)
    ] + [("assistant", LONG_TEXT)]
    events = [
        (1, turn, turn, turn, "start", *message) for turn, message in enumerate(turns)
    ]
    parts = (
        parse_formatted_chats(
            format_conversations(make_events_df(spark, events), turns_per_part=100)
        )
        .orderBy("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [100] * 10 + [1]
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert [text for part in parts for text in part.masked] == [
        text for role, text in turns if role == "assistant"
    ]
    assert sum(part.text.count("</turn>") for part in parts) == len(turns)


def test_handles_nulls_ties_and_conflicting_columns(spark):
    events = [
        (None, None, None, None, "start", None, None),
        (None, 0, 1, 1, "start", "user", "b"),
        (None, 0, 2, 1, "start", "user", "a"),
        (None, 0, 2, 1, "delta", None, "+"),
        (None, 1, 3, None, "delta", "assistant", "never started"),
        (None, 2, 4, 2, None, "user", "no kind"),
    ]
    parts_df = parse_formatted_chats(
        format_conversations(
            with_conflicting_columns(make_events_df(spark, events), "part", "log")
        )
    )
    assert collect_sorted_tuples(parts_df, "part", "turns") == [
        (-1, [("", "")]),
        (0, [("user", "a+"), ("user", "b"), ("assistant", "never started")]),
    ]
    assert format_conversations(make_events_df(spark, [])).isEmpty()


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    events = spark.range(9).selectExpr(
        "id conv_id", "id turn", "id message_id", "id seq", "'start' kind", "'' role"
    )
    format_conversations(events.withColumn("text", lit("x"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
