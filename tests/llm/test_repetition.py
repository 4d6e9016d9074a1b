from collections import Counter

from flowsieve.llm import queries
from flowsieve.llm.repetition import apply_repetition_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key


def reference_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def find_duplicate_positions(n):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "line_chars": sum(map(len, lines)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(map(len, duplicate_lines)),
        "n_repeat_words": len(find_duplicate_positions(5)),
    } | {
        f"dup_{n}gram_chars": sum(len(words[i]) for i in find_duplicate_positions(n))
        for n in range(5, 11)
    }


def test_metrics_match_reference_and_respect_document_boundaries(spark):
    rows = EDGE_CASE_ROWS + [
        (i, generate_text(i, i, vocabulary=2).replace("t0 t0", "é\né"))
        for i in range(150)
    ]
    results = apply_repetition_rules(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.asDict().items() >= reference_repetition_metrics(row.text).items()
    assert_conflicting_columns_preserved(results)


def test_rules_pass_at_threshold_and_fail_beyond_it(spark):
    unique_words = [f"u{i:03d}" for i in range(200)]
    texts = [
        unique_words[:190] + unique_words[:10],
        unique_words[:189] + unique_words[:10],
        unique_words[:10],
        unique_words[:9],
    ]
    results_by_id = collect_by_key(
        apply_repetition_rules(documents(spark, enumerate(map(" ".join, texts)))),
        "doc_id",
    )
    assert [results_by_id[doc_id].failed_rules for doc_id in range(4)] == [
        [],
        ["dup_10gram_chars"],
        [],
        ["few_words"],
    ]
    assert [results_by_id[doc_id].kept for doc_id in range(4)] == [
        True,
        False,
        True,
        False,
    ]


def test_handles_empty_table_and_null_text(spark):
    assert apply_repetition_rules(documents(spark, [])).isEmpty()
    assert apply_repetition_rules(
        documents(spark, [(1, None)])
    ).first().failed_rules == ["few_words"]


def test_repetition_verdicts_match_reference_on_corpus(spark, shared_data):
    results_by_id = collect_by_key(
        queries.repetition_verdicts(spark, shared_data), "doc_id"
    )
    for doc_id, text in read_table_rows(shared_data, "documents", "doc_id", "text"):
        row = results_by_id.pop(doc_id)
        assert row.asDict().items() >= reference_repetition_metrics(text).items()
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert not results_by_id
