import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from flowsieve.llm import queries
from flowsieve.llm.broadcasts import BROADCAST_BYTES_SETTING
from flowsieve.llm.line_dedup import (
    build_line_index,
    drop_indexed_lines,
    remove_repeated_lines,
)
from flowsieve.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)


def reference_line_dedup(rows, min_documents=2):
    def normalize_lines(text):
        return [
            ascii_lower(line.strip(" \t\n\v\f\r")) for line in (text or "").split("\n")
        ]

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in set(normalize_lines(text)):
            if len(key) >= 10 and doc_id is not None:
                doc_ids_by_line[key].append(doc_id)
    for doc_id, text in rows:
        drop_mask = [
            len(doc_ids_by_line[key]) >= min_documents
            and min(doc_ids_by_line[key]) != doc_id
            for key in normalize_lines(text)
        ]
        deduped_text = text and "\n".join(
            line for line, drop in zip(text.split("\n"), drop_mask) if not drop
        )
        yield doc_id, deduped_text, len(drop_mask), np.flatnonzero(drop_mask).tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.slots(keys + 1).max(initial=-1) < size
    assert 8 * perfect_hash.words.nbytes <= 3.5 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("broadcast_bytes, min_documents", [(10**6, 2), (0, 2), (0, 3)])
def test_index_lookup_matches_reference_with_and_without_broadcast(
    spark, setting, broadcast_bytes, min_documents
):
    setting(BROADCAST_BYTES_SETTING, str(broadcast_bytes))
    rng = random.Random(6)
    lines = (
        [f"Line number {i}" for i in range(600)]
        + ["a line on every page"] * 300
        + ["é" * 9, "É" * 10]
    )
    rows = EDGE_CASE_ROWS + [
        (100 + i, "\n".join(rng.choices(lines, k=6))) for i in range(300)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_lines", "dropped_lines", "shard"
    )
    index = build_line_index(docs_df, keys_per_shard=100)
    results = drop_indexed_lines(
        docs_df, index, min_documents, probes_per_task=200
    ).collect()
    assert index.n_shards > 3
    actual = sort_rows(
        (row.doc_id, row.text, row.n_lines, row.dropped_lines) for row in results
    )
    assert actual == sort_rows(reference_line_dedup(rows, min_documents))
    assert_conflicting_columns_preserved(results)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "a line that occurs twice\na line that occurs twice")]]
)
def test_keeps_all_lines_without_cross_document_duplicates(spark, rows):
    assert (
        sort_rows(
            remove_repeated_lines(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )


def test_line_dedup_matches_reference_on_corpus(spark, shared_data):
    expected = [
        (
            doc_id,
            n_lines,
            len(dropped_lines),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, deduped_text, n_lines, dropped_lines in reference_line_dedup(
            read_table_rows(shared_data, "documents", "doc_id", "text")
        )
    ]
    assert sort_rows(queries.repeated_lines(spark, shared_data).collect()) == sort_rows(
        expected
    )
