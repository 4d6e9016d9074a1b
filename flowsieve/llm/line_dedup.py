"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notices.

A line's *key* is the line trimmed of ASCII whitespace, with A to Z lower-cased. Only 128-bit hashes of keys are
ever shuffled. The distinct hashes are partitioned into shards, and in each shard a minimal perfect hash indexes
three flat arrays: a fingerprint for membership checks, the document count, and the minimum ``doc_id``.
Documents probe these arrays, which avoids a join on lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from flowsieve.arguments import require_at_least
from flowsieve.llm.batches import (
    flatten_lists,
    offsets,
    releasing_memory,
    chunk_text_batches,
)
from flowsieve.llm.broadcasts import BroadcastModel, broadcast_if_small, broadcast_limit
from flowsieve.llm.columns import (
    let,
    apply_text_udf,
    index_range,
    row_key,
    valid_text,
    with_document_columns,
    with_struct_fields,
)
from flowsieve.llm.perfect_hash import PerfectHash
from flowsieve.sources.scratch import checkpoint

KEYS_PER_SHARD = 100_000
PROBES_PER_TASK = 1_000_000

_SHARD_COLUMNS = (
    "shard long, n_bytes long, n_holders long, level_words array<long>, words binary, "
    "fingerprints binary, counts binary, owners binary"
)
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class LineIndex:
    """A materialized table with one row per shard, plus the parameters needed to probe it."""

    shards: DataFrame
    n_shards: int
    min_chars: int


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate the lines of ``text`` across documents.

    Adds ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based line numbers).

    If a key has at least ``min_chars`` code points and occurs in at least ``min_documents`` rows, its lines are kept
    only in the document with the smallest ``doc_id`` that contains it. Rows sharing that id all keep the line. Rows
    with a null id are not counted and keep no repeated line. Null text counts as one empty line and stays null.

    Less frequent keys are not indexed, so their lines fail the fingerprint check and are kept.
    """
    return drop_indexed_lines(
        docs, build_line_index(docs, min_chars, min_documents), min_documents
    )


def build_line_index(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 1,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Count all keys and index those found in at least ``min_documents`` rows, using about 20 bytes per key."""
    require_at_least(1, min_documents=min_documents, keys_per_shard=keys_per_shard)
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), valid_text()
    )
    key_counts = checkpoint(
        texts.mapInArrow(
            partial(_distinct_keys, min_chars=min_chars),
            "high long, low long, doc_id long",
        )
        .groupBy("high", "low")
        .agg(count("*").alias("count"), F.min("doc_id").alias("owner"))
        .filter(col("count") >= min_documents)
    )
    n_shards = max(1, math.ceil(key_counts.count() / keys_per_shard))
    by_shard = key_counts.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
        "shard"
    )
    return LineIndex(
        checkpoint(by_shard.applyInArrow(_build_shard, _SHARD_COLUMNS)),
        n_shards,
        min_chars,
    )


def drop_indexed_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 2,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Deduplicate lines like ``remove_repeated_lines``, using an index that may come from other documents.

    A small enough index is broadcast, so the documents are not shuffled. Otherwise their line hashes are shuffled
    to the matching shards. Both strategies give the same result.
    """
    index_bytes = index.shards.agg(F.sum("n_bytes")).first()[0] or 0
    if index_bytes <= broadcast_limit(docs.sparkSession):
        flagged_docs = _probe_with_broadcast(docs, index, min_documents)
    else:
        flagged_docs = _probe_with_shuffle(docs, index, min_documents, probes_per_task)
    dropped = coalesce("dropped_lines", F.array().cast("array<int>"))
    lines = split(coalesce("text", lit("")), "\n")

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), dropped),
            lambda line_no: lines[line_no],
        )

    text = when(
        (size(dropped) > 0) & col("text").isNotNull(),
        array_join(let(lines, filter_lines), "\n"),
    )
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    n_lines = coalesce(n_newlines, lit(0)).cast("long") + 1
    return flagged_docs.withColumns(
        {
            "text": text.otherwise(col("text")),
            "n_lines": n_lines,
            "dropped_lines": dropped,
        }
    )


def _hash_lines(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and (high, low) hash of each line whose key meets ``min_chars``."""
    lines, row_idx = flatten_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    is_eligible = pc.utf8_length(keys).to_numpy() >= min_chars
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.filter(is_eligible).cast(pa.binary()).to_pylist(),
        )
    )
    line_no = (np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)).astype(
        np.int32
    )
    return (
        row_idx[is_eligible],
        line_no[is_eligible],
        np.frombuffer(digests, "<i8").reshape(-1, 2),
    )


@releasing_memory
def _distinct_keys(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        row_idx, _, hashes = _hash_lines(chunk["text"], min_chars)
        row_idx, high, low = np.unique(np.column_stack([row_idx, hashes]), axis=0).T
        yield pa.record_batch(
            {"high": high, "low": low, "doc_id": chunk["doc_id"].take(row_idx)}
        )


def _extract_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()])


def _build_shard(counted: pa.Table) -> pa.Table:
    keys = _extract_hashes(counted).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    by_slot = counted.take(np.argsort(perfect_hash.slots(keys)))
    counts = by_slot["count"].to_numpy()
    arrays = {
        "words": perfect_hash.words,
        "fingerprints": by_slot["low"].to_numpy().astype("<i8"),
        "counts": counts.clip(max=_MAX_COUNT).astype("<u4"),
        "owners": by_slot["owner"].to_numpy().astype("<i8"),
    }
    metadata = {
        "shard": counted["shard"][0].as_py(),
        "n_bytes": sum(array.nbytes for array in arrays.values()),
        "n_holders": int(counts.sum()),
        "level_words": perfect_hash.level_words,
    }
    return pa.Table.from_pylist(
        [metadata | {name: array.tobytes() for name, array in arrays.items()}]
    )


class _Shard:
    def __init__(self, row: Mapping[str, Any]) -> None:
        self._function = PerfectHash(
            row["level_words"], np.frombuffer(row["words"], "<u8")
        )
        self._fingerprints, self._owners = (
            np.frombuffer(row[name], "<i8") for name in ("fingerprints", "owners")
        )
        self._counts = np.frombuffer(row["counts"], "<u4")

    def drops(
        self, hashes: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (line hash, document id) pairs to drop."""
        slot = self._function.slots(hashes.view(np.uint64))
        is_repeated = (
            (slot >= 0)
            & (self._fingerprints[slot] == hashes[:, 1])
            & (self._counts[slot] >= min_documents)
        )
        return is_repeated & np.asarray(
            pc.not_equal(doc_ids, self._owners[slot]).fill_null(True)
        )


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shards = BroadcastModel(
        docs.sparkSession, {row.shard: _Shard(row) for row in index.shards.collect()}
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    def probe(texts: pa.Array, doc_ids: pa.Array) -> dict[str, pa.Array]:
        row_idx, line_no, hashes = _hash_lines(texts, min_chars)
        shard_ids = hashes[:, 0] % n_shards
        is_dropped = np.zeros(len(row_idx), bool)
        for shard_id, shard in shards.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            is_dropped[indices] = shard.drops(
                hashes[indices], doc_ids.take(row_idx[indices]), min_documents
            )
        list_offsets = offsets(np.bincount(row_idx[is_dropped], minlength=len(texts)))
        return {
            "dropped_lines": pa.ListArray.from_arrays(list_offsets, line_no[is_dropped])
        }

    return with_struct_fields(
        docs,
        apply_text_udf(probe, "dropped_lines array<int>", [col("doc_id").cast("long")]),
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Cogroup salted probes with shards, replicated once per ``probes_per_task`` probes to avoid hot-key skew."""
    min_chars = index.min_chars

    def hash_lines(texts: pa.Array) -> dict[str, pa.Array]:
        row_idx, line_no, hashes = _hash_lines(texts, min_chars)
        lines = pa.StructArray.from_arrays(
            [line_no, hashes[:, 0], hashes[:, 1]], ["line_no", "high", "low"]
        )
        return {
            "lines": pa.ListArray.from_arrays(
                offsets(np.bincount(row_idx, minlength=len(texts))), lines
            )
        }

    def probe(probes: pa.Table, shard: pa.Table) -> pa.Table:
        doc_ids = pc.struct_field(probes["row_key"], "doc_id")
        is_dropped = _Shard(shard.to_pylist()[0]).drops(
            _extract_hashes(probes), doc_ids, min_documents
        )
        return probes.select(["row_key", "line_no"]).filter(is_dropped)

    hashed = apply_text_udf(
        hash_lines, "lines array<struct<line_no: int, high: long, low: long>>"
    )
    probes = checkpoint(docs.select(row_key().alias("row_key"), inline(hashed.lines)))
    estimated_probes = col("n_holders") + probes.count() / index.n_shards
    sized_shards = index.shards.withColumn(
        "copies", ceil(estimated_probes / probes_per_task)
    )
    salted_probes = (
        probes.withColumn("shard", pmod("high", lit(index.n_shards)))
        .join(
            broadcast_if_small(checkpoint(sized_shards.select("shard", "copies"))),
            "shard",
        )
        .withColumn("copy", pmod(xxhash64("row_key", "line_no"), "copies"))
    )
    shard_replicas = sized_shards.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
        shard_replicas.groupBy("shard", "copy")
    )
    dropped = cogrouped.applyInArrow(probe, probes.select("row_key", "line_no").schema)
    dropped_lines = sort_array(collect_set("line_no")).alias("dropped_lines")
    return with_document_columns(docs, dropped.groupBy("row_key").agg(dropped_lines))
