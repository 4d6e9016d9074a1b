import hashlib
import re
from collections import defaultdict

import pytest

from flowsieve.llm import queries
from flowsieve.llm.broadcasts import BROADCAST_BYTES_SETTING
from flowsieve.llm.decontamination import find_contamination, winnow
from flowsieve.sources.local import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def split_normalized_words(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    )


def build_reference_search(items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))

    def search(text):
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if words[start : start + length] in item_ids_by_ngram:
                hit_positions |= set(range(start, start + length))
                matched_ids |= item_ids_by_ngram[words[start : start + length]]
        return len(words), sorted(hit_positions), sorted(matched_ids - {None})

    return search


@pytest.mark.parametrize("broadcast_bytes, gram_words", [(10**7, 5), (0, 2)])
def test_finds_all_shared_windows_with_ties_and_short_items(
    spark, setting, broadcast_bytes, gram_words
):
    setting(BROADCAST_BYTES_SETTING, str(broadcast_bytes))
    items = [
        (size, generate_text(-size, size, vocabulary=2))
        for size in (6, 7, 9, 10, 11, 25, 40)
    ]
    items += [
        (1, "SHORT"),
        (2, "école İstanbul"),
        (2, "école İstanbul"),
        (3, "ÉCOLE ÉCOLE"),
        (4, "same, opening"),
    ]
    items += [
        (None, "repeated row"),
        (5, None),
        (8, "..."),
        (12, "t0 " * 12),
        (13, LONG_TEXT[5000:5400]),
    ]
    rows = (
        EDGE_CASE_ROWS
        + [(i, generate_text(i, i, vocabulary=2)) for i in range(120)]
        + [(1, "t0 " * 99)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans", "hits", "window", "n_hit"
    )
    results = find_contamination(
        docs_df, make_benchmark_df(spark, items), gram_words=gram_words
    ).collect()
    search = build_reference_search(items)
    assert len(results) == len(rows)
    for row in results:
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == search(row.text)
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        assert all(
            previous.stop < current.start
            for previous, current in zip(row.spans, row.spans[1:])
        )
    assert_conflicting_columns_preserved(results)


def test_winnowing_covers_every_window_at_expected_density(spark):
    words_df = documents(spark, [(1, generate_text(9, 3000))]).selectExpr(
        "doc_id AS row_key", "split(text, ' ') AS words"
    )
    positions = [
        row.position for row in winnow(words_df, [10], 5).select("position").collect()
    ]
    assert {
        current - previous
        for previous, current in zip([-1, *positions], [*positions, 2996])
    } <= set(range(1, 7))
    assert len(positions) / 3000 == pytest.approx(2 / 7, abs=0.03)


def test_finds_passage_at_every_offset(spark):
    items = [(1, generate_text(-1, 10)), (2, generate_text(-2, 7))]
    filler = LONG_TEXT.split()
    rows = [
        (offset, " ".join([*filler[:offset], items[0][1], "and", items[1][1]]))
        for offset in range(530)
    ]
    spans_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).select("doc_id", "spans")
    assert dict(spans_df.collect()) == {
        offset: [(offset, offset + 10), (offset + 11, offset + 18)]
        for offset, _ in rows
    }


def test_overlap_report_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, setting, shared_data, capsys
):
    setting(BROADCAST_BYTES_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    queries.benchmark_overlap(spark, shared_data).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert (
        find_contamination(
            documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
        )
        .filter("contaminated")
        .isEmpty()
    )


def test_benchmark_overlap_matches_reference_on_corpus(spark, shared_data):
    results_by_id = collect_by_key(
        queries.benchmark_overlap(spark, shared_data), "doc_id"
    )
    search = build_reference_search(
        read_table_rows(shared_data, "benchmark", "item_id", "text")
    )
    assert any(row.contaminated for row in results_by_id.values())
    for doc_id, text in read_table_rows(shared_data, "documents", "doc_id", "text"):
        n_words, hit_positions, item_ids = search(text)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert results_by_id.pop(doc_id)[1:6] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert not results_by_id
