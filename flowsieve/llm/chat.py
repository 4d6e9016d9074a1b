"""Training text from the event logs of a chat service, with built-in functions only.

An event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a ``seq`` that orders the log, a
``kind``, a ``role`` and a ``text``:

* ``start`` opens a message, and ``delta`` streams more text onto its end;
* ``edit`` replaces its text, and ``regenerate`` begins it afresh, to be continued by further deltas;
* ``delete`` withdraws it, until another start, edit or regeneration.

A turn is rendered as ``### role: text</turn>`` and a line break. Inside roles and texts each control string is
written as a backslash and a digit, so that no message can forge a turn and all can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    greatest,
    inline,
    instr,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from flowsieve.arguments import require_at_least
from flowsieve.llm.columns import let

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
TURNS_PER_PART = 256

# The strings that are escaped, each by its position here. The backslash must be the first.
_TEXT_CONTROLS = ("\\", TURN_START, TURN_END)
_ROLE_CONTROLS = (*_TEXT_CONTROLS, ROLE_END)

_RESET_EVENTS = ("start", "edit", "regenerate")


def format_conversations(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replays the logs and renders them: ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    A conversation is cut into parts of ``turns_per_part`` turn numbers, which are handled apart and join up in
    their order, so that no conversation needs to fit one task. The spans are the UTF-8 byte ranges of the trained
    role's texts in ``text``. There is one shuffle.

    Events may arrive in any order, and identical ones count once. Those of an unknown or null kind are ignored, as
    are other columns. Ties in ``seq`` put deltas last, and ties in ``turn`` go by role and text. A null role or
    text is empty, a null seq comes first, a null turn falls into part -1, and a null id is an id like any other.
    """
    require_at_least(1, turns_per_part=turns_per_part)
    return _render(get_final_messages(events, turns_per_part), trained_role)


def get_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The ``role`` and ``text`` that each message is left with, partitioned by ``conv_id`` and ``part``."""
    event = struct(
        "seq", (col("kind") == "delta").alias("is_delta"), "kind", "role", "text"
    )
    part = coalesce(expr(f"turn DIV {turns_per_part}"), lit(-1))
    logs = (
        events.filter(col("kind").isin("delta", "delete", *_RESET_EVENTS))
        .select(
            "conv_id",
            greatest(part, lit(-1)).alias("part"),
            "turn",
            "message_id",
            event.alias("event"),
        )
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(sort_array(collect_set("event")).alias("log"))
    )
    return logs.select(
        "conv_id", "part", "turn", "message_id", inline(_replay(col("log")))
    )


def _replay(log: Column) -> Column:
    """The message that a sorted log leaves, as an array of one or none.

    The fold notes where the current version begins, so that the text is put together only once.
    """

    def state(seen: Column, first: Column, is_live: Column, role: Column) -> Column:
        return struct(
            seen.alias("seen"),
            first.alias("first"),
            is_live.alias("is_live"),
            role.alias("role"),
        )

    def apply(now: Column, event: Column) -> Column:
        return state(
            now.seen + 1,
            when(event.is_delta, now.first).otherwise(now.seen + 1),
            when(event.is_delta, now.is_live).otherwise(event.kind != "delete"),
            coalesce(event.role, now.role),
        )

    def finish(last: Column) -> Column:
        text = array_join(F.slice(log.text, last.first, last.seen), "")
        return when(
            last.is_live, array(struct(last.role.alias("role"), text.alias("text")))
        )

    return aggregate(log, state(lit(0), lit(1), lit(True), lit("")), apply, finish)


def _render(messages: DataFrame, trained_role: str) -> DataFrame:
    turns = messages.groupBy("conv_id", "part").agg(
        transform(
            sort_array(collect_list(struct("turn", "role", "text"))),
            lambda message: struct(
                concat(
                    lit(TURN_START),
                    _escape(message.role, _ROLE_CONTROLS),
                    lit(ROLE_END),
                ).alias("head"),
                _escape(message.text, _TEXT_CONTROLS).alias("body"),
                (message.role == trained_role).alias("is_trained"),
            ),
        ).alias("turns")
    )
    rendered = transform(
        "turns", lambda turn: concat(turn.head, turn.body, lit(TURN_END + "\n"))
    )
    return turns.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def _loss_spans(turns: Column) -> Column:
    def state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def advance(now: Column, turn: Column) -> Column:
        start = now.offset + octet_length(turn.head)
        stop = start + octet_length(turn.body)
        with_turn = array_append(
            now.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        return state(
            stop + len(TURN_END) + 1,
            when(turn.is_trained, with_turn).otherwise(now.spans),
        )

    return aggregate(
        turns,
        state(lit(0), array().cast("array<struct<start: int, stop: int>>")),
        advance,
    ).spans


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered conversation, as they were before rendering."""

    def parse(turn: Column) -> Column:
        role_end = instr(turn, ROLE_END)
        role = substr(turn, lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1)
        body = substr(turn, role_end + len(ROLE_END))
        return struct(
            _unescape(role, _ROLE_CONTROLS).alias("role"),
            _unescape(body, _TEXT_CONTROLS).alias("text"),
        )

    return transform(array_remove(split(text, TURN_END + "\n"), ""), parse)


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""

    def cut(data: Column) -> Column:
        parts = transform(
            loss_spans,
            lambda span: substr(data, span.start + 1, span.stop - span.start),
        )
        return transform(
            parts, lambda part: _unescape(part.cast("string"), _TEXT_CONTROLS)
        )

    return let(text.cast("binary"), cut)


def _escape(text: Column, controls: Sequence[str]) -> Column:
    for code, control in enumerate(controls):
        text = replace(text, lit(control), lit(f"\\{code}"))
    return text


def _unescape(text: Column, controls: Sequence[str]) -> Column:
    for code, control in reversed(list(enumerate(controls))):
        text = replace(text, lit(f"\\{code}"), lit(control))
    return text
