import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import bit_count, col

from flowsieve.llm import queries
from flowsieve.llm.broadcasts import BROADCAST_BYTES_SETTING
from flowsieve.llm.hamming_join import (
    choose_group_count,
    embed_fingerprint,
    hamming_links,
)
from flowsieve.llm.simhash import drop_near_duplicates, near_duplicate_groups
from flowsieve.sources.local import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def simhash(text):
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if (left ^ right).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[left] | component_by_node[right], merged
            )
    return component_by_node


def reference_simhash_dedup(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_embedded_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    rng = random.Random(7)
    pairs = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(50)]
    pairs_df = create_small_dataframe(
        spark,
        [(to_signed_int64(left), to_signed_int64(right)) for left, right in pairs],
        "a long, b long",
    )
    results = pairs_df.select(
        bit_count(embed_fingerprint(col("a")).bitwiseXOR(embed_fingerprint(col("b"))))
    ).collect()
    assert [distance for (distance,) in results] == [
        sum(
            abs((left >> bit & 3).bit_count() - (right >> bit & 3).bit_count())
            for bit in range(0, 64, 2)
        )
        for left, right in pairs
    ]


@pytest.mark.parametrize(
    "distance, groups, points_per_part",
    [(4, None, 2048), (4, 7, 3), (2, None, 5), (0, None, 9)],
)
def test_hamming_links_preserve_connected_components(
    spark, distance, groups, points_per_part
):
    rng, fingerprints = random.Random(8), set()
    for chain_length in [2] * 200 + [30] * 5:
        fingerprint = rng.getrandbits(64)
        for _ in range(chain_length):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
            )
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(20), 5)) for _ in range(80)
    }
    fingerprints_df = create_small_dataframe(
        spark,
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint long",
    )
    results = hamming_links(
        fingerprints_df, distance, groups, points_per_part
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in results]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_group_count_increases_with_input_size():
    assert (
        5
        == choose_group_count(1000, 4)
        < choose_group_count(10**7, 4)
        < choose_group_count(10**10, 4)
    )


def test_groups_edge_case_rows_by_text_and_keeps_one_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT.upper() + " and a changed end"),
        (None, LONG_TEXT),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "group")
    expected = [
        (doc_id, to_signed_int64(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in reference_simhash_dedup(rows)
    ]
    assert sort_rows(near_duplicate_groups(docs_df).collect()) == sort_rows(expected)
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert sorted((row.doc_id for row in deduped_rows), key=str) == [
        -4,
        1,
        11,
        3,
        3,
        5,
        7,
        8,
        None,
    ]
    assert list(deduped_rows[0].asDict()) == docs_df.columns and len(
        deduped_rows[0]
    ) == len(docs_df.columns)
    assert_conflicting_columns_preserved(deduped_rows)


@pytest.mark.parametrize("broadcast_bytes, shuffles", [(10**7, 0), (0, 1)])
def test_texts_are_shuffled_at_most_once(
    spark, setting, shared_data, capsys, broadcast_bytes, shuffles
):
    setting(BROADCAST_BYTES_SETTING, str(broadcast_bytes))
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = drop_near_duplicates(
        queries.read_input(spark, shared_data, "documents")
    )
    deduped_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*text#", capsys.readouterr().out))
        == shuffles
    )
    canonical_ids = {
        canonical_id
        for *_, canonical_id in reference_simhash_dedup(
            read_table_rows(shared_data, "documents", "doc_id", "text")
        )
    }
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(canonical_ids)


def test_node_degree_is_bounded_in_large_group(spark):
    fingerprints = [
        (to_signed_int64(1 << left | 1 << right),)
        for left in range(64)
        for right in range(left)
    ]
    edges = hamming_links(
        create_small_dataframe(spark, fingerprints, "fingerprint long"), 4, groups=5
    ).collect()
    degrees = Counter(node for edge in edges for node in edge)
    assert len(degrees) == len(fingerprints) and max(degrees.values()) <= 2 * 5


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_duplicates_match_reference_on_corpus(spark, shared_data):
    groups = reference_simhash_dedup(
        read_table_rows(shared_data, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    ]
    assert sort_rows(
        queries.near_duplicates(spark, shared_data).collect()
    ) == sort_rows(expected)
