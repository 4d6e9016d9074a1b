"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from flowsieve.arguments import require_at_least
from flowsieve.llm.broadcasts import broadcast_if_small
from flowsieve.llm.columns import apply_text_udf, row_key, unique_column_name
from flowsieve.llm.hamming_join import hamming_links
from flowsieve.operators.components import link_components
from flowsieve.operators.skew import lookup
from flowsieve.sources.scratch import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: a strict per-bit majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace and only A to Z are lowercased. Text shorter than a shingle is treated as
    a single shingle. Null text or text with no words yields zero.
    """
    require_at_least(1, shingle_words=shingle_words)
    return apply_text_udf(
        partial(_fingerprints, shingle_words=shingle_words), "fingerprint long"
    ).fingerprint


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``; the search is exact. Rows with
    a null or duplicate id are grouped by their own text, and a group with only null ids has a null ``component_id``.
    Other columns are not read.
    """
    fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    representatives = groups.groupBy("group").agg(F.min("first").alias("first"))
    labeled_groups = lookup(
        groups.drop("first"), representatives, "group", "fingerprint"
    )
    return lookup(fingerprints, labeled_groups, "fingerprint", "row_key").selectExpr(
        "row_key.doc_id", "fingerprint", "first.row_key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to a single row with the smallest id, keeping all columns.

    The texts are not shuffled as long as the keys to drop are few enough to broadcast. Exact duplicates (same id
    and text) are deduplicated map-side before they are shuffled.
    """
    fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "_key")
    representatives = groups.groupBy("group").agg(F.min("first").row_key.alias(key_col))
    key_counts = fingerprints.groupBy(col("row_key").alias(key_col)).count()
    duplicates = checkpoint(
        key_counts.join(representatives, key_col, "left").filter(
            "group IS NULL OR count > 1"
        )
    )
    keyed = docs.withColumn(key_col, row_key())
    repeated_keys = duplicates.filter("group IS NOT NULL").select(key_col)
    deduped = keyed.join(
        broadcast_if_small(duplicates.select(key_col)), key_col, "left_anti"
    )
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            keyed.join(
                broadcast_if_small(repeated_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the ``first`` row and ``group`` of each distinct fingerprint.

    Fingerprints are deduplicated before the Hamming join, so each is searched only once.
    """
    fingerprints = checkpoint(
        docs.select(
            row_key().alias("row_key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    first_row = F.min(
        struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    edges = hamming_links(distinct.select("fingerprint"), max_distance)
    components = link_components(
        checkpoint(edges.selectExpr("string(src) AS src", "string(dst) AS dst"))
    )
    group_ids = components.selectExpr(
        "bigint(account) AS fingerprint", "bigint(component_id) AS group"
    )
    groups = distinct.join(group_ids, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    return fingerprints, checkpoint(groups)


def _fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    n_shingles = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        while digest_batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
            n_shingles[row] += len(bits)
    return {
        "fingerprint": np.packbits(2 * bit_counts > n_shingles)
        .view(">i8")
        .astype(np.int64)
    }
