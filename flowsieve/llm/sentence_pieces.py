"""SentencePiece encoding and decoding of whole corpora.

Each distinct word is segmented once, by ``piece_lattice``, and the texts themselves are never shuffled:

1. A task splits a *block* of its texts into words and spills them to the scratch folder as dictionary codes.
2. Only the block's vocabulary is shuffled, in hash shards. Matching shards from many blocks go to the same
   partition (the ``place`` column), which segments their distinct words and returns the piece ids for each shard.
3. The responses for a block are collected in one task, which replaces the spilled codes with piece ids.

The number of words per partition is bounded regardless of corpus size. Frequent words cause no skew, because
each word is sent at most once per block.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from flowsieve.llm.batches import (
    CHUNK_BYTES,
    concat_lists,
    bytes_to_texts,
    texts_to_bytes,
    list_lengths,
    offsets,
    release_memory,
    releasing_memory,
    slice_by_size,
    chunk_text_batches,
)
from flowsieve.llm.broadcasts import BroadcastModel
from flowsieve.llm.columns import unique_column_name, valid_text
from flowsieve.llm.piece_lattice import segment_words
from flowsieve.llm.piece_model import SPACE_MARK, PieceModel
from flowsieve.session import MIN_TASKS
from flowsieve.sources.folders import Folder
from flowsieve.sources.scratch import checkpoint, scratch_folder
from flowsieve.sources.shared_files import create_file, open_file

MAX_WORD_CHARS = 512
WORDS_PER_PARTITION = 200_000

_CHUNKS_PER_BLOCK = 20
_SHARDS = 64
_PAIR_SLOTS = 1 << 20
_IPC_WRITE_OPTIONS = {"compression": "zstd", "use_threads": False}


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    decode_again: bool = False,
    words_per_place: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Replace each row's ``text`` with its piece ``ids``, matching the output of the SentencePiece library.

    Null text yields null and empty text yields an empty array; ``doc_id`` is not required. Words are split between
    any two characters that are not adjacent in any piece. A run of more than ``MAX_WORD_CHARS`` characters with no
    such break is split at the library's piece boundaries, which keeps the lattices small without changing the ids.

    ``decode_again`` applies ``decode_pieces`` within the same tasks, avoiding a second Python worker per task.
    """
    spark = docs.sparkSession
    broadcast_model = BroadcastModel(spark, model)
    folder = Folder(spark, scratch_folder(spark)).uri
    # The placeholder field keeps the struct from being empty.
    placeholder_col = unique_column_name(docs, "_filler")
    rows = docs.select(
        struct("*", lit(0).alias(placeholder_col))
        .dropFields("text", "ids")
        .alias("row"),
        valid_text(),
    )
    requests = checkpoint(
        rows.mapInArrow(
            lambda batches: _spill_blocks(batches, broadcast_model.value, folder),
            "block string, shard int, n_words int, words binary",
        )
    )
    requests, n_partitions = _assign_partitions(requests, words_per_place)
    words = requests.groupBy("place").applyInArrow(
        _distinct_words, "place int, word string"
    )
    segmented = segment_words(words.repartitionById(n_partitions, "place"), model)
    responses = (
        requests.groupBy("place")
        .cogroup(segmented.groupBy("place"))
        .applyInArrow(
            lambda left, right: _lookup_word_ids(left, right, broadcast_model.value),
            "block string, shard int, ids binary",
        )
    )
    by_block = (
        responses.repartition(n_partitions, "block")
        .groupBy("block")
        .agg(sort_array(collect_list(struct("shard", "ids"))).ids.alias("answers"))
    )
    schema = (
        StructType([rows.schema["row"]])
        .add("ids", ArrayType(IntegerType()))
        .add("text", BinaryType())
    )
    encoded = by_block.mapInArrow(
        lambda batches: _assemble_blocks(batches, broadcast_model.value, decode_again),
        schema,
    )
    decoded_cols = [_as_text(col("text")).alias("text")] if decode_again else []
    return encoded.select("row.*", "ids", *decoded_cols).drop(placeholder_col)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, which is null where ``ids`` is null.

    Control pieces are dropped, null or out-of-range ids are treated as the unknown piece, and byte pieces that are
    invalid UTF-8 become U+FFFD. As in SentencePiece, a space marker in the original text decodes to a space.
    """
    broadcast_model = BroadcastModel(encoded.sparkSession, model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            ids[rows]
            for ids in batches
            for rows in slice_by_size(list_lengths(ids) + 1, CHUNK_BYTES // 4)
        )
        yield from (_decode(ids, broadcast_model.value) for ids in chunks)
        release_memory()

    return encoded.withColumn("text", _as_text(arrow_udf(decode, "binary")("ids")))


def _as_text(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))


def _decode(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    data, starts = texts_to_bytes(pa.array(model.surfaces).take(flat_ids))
    texts = bytes_to_texts(data, starts[offsets(list_lengths(ids))]).view(pa.binary())
    if model.adds_space:
        texts = pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)
    return pc.if_else(ids.is_valid(), texts, None)


def _assign_partitions(
    requests: DataFrame, words_per_place: int
) -> tuple[DataFrame, int]:
    """Repartition requests by shard, salting by block when more partitions than shards are needed."""
    target_partitions = max(
        MIN_TASKS,
        math.ceil((requests.agg(F.sum("n_words")).first()[0] or 0) / words_per_place),
    )
    n_salts = math.ceil(target_partitions / _SHARDS)
    n_buckets = min(_SHARDS, 2 ** math.ceil(math.log2(target_partitions)))
    partition_id = (
        pmod(F.hash("block"), lit(n_salts)) * n_buckets + col("shard") % n_buckets
    )
    return (
        requests.withColumn("place", partition_id).repartitionById(
            n_salts * n_buckets, "place"
        ),
        n_salts * n_buckets,
    )


def _make_normalizer(model: PieceModel) -> Callable[[str], str]:
    if model.rewrites_text:
        processor = SentencePieceProcessor(model_proto=model.serialized)
        return lambda text: processor.normalize(text).replace(SPACE_MARK, " ")
    prefix = " " if model.adds_space else ""
    return lambda text: prefix + text.replace(SPACE_MARK, " ")


def _pair_slots(text: str) -> np.ndarray:
    """Hash each pair of adjacent characters to a slot. A collision only makes a word longer than necessary."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * 1031 + code_points[1:]) & (_PAIR_SLOTS - 1)


def _build_word_break_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table, indexed by hash slot, of whether a character pair is a word boundary."""
    pairs = {left + right for piece in model.ids for left, right in pairwise(piece)}
    is_break = np.ones(_PAIR_SLOTS, bool)
    is_break[_pair_slots("".join(pairs))[::2]] = False
    return is_break


def _make_run_splitter(model: PieceModel) -> Callable[[str], np.ndarray]:
    """Return a function that finds best-path piece boundaries in a long run, about ``MAX_WORD_CHARS`` apart."""
    get_processor = cache(lambda: SentencePieceProcessor(model_proto=model.verbatim))

    def find_splits(run: str) -> np.ndarray:
        piece_ends = np.cumsum(
            [len(piece) for piece in get_processor().encode_as_pieces(run)]
        )
        targets = np.arange(MAX_WORD_CHARS, len(run), MAX_WORD_CHARS)
        boundaries = piece_ends[np.searchsorted(piece_ends, targets)]
        # Only unknown characters form a piece this long, and those can be split anywhere.
        return np.where(boundaries - targets < MAX_WORD_CHARS, boundaries, targets)

    return find_splits


def _split_into_words(
    texts: list[str], is_break: np.ndarray, find_splits: Callable[[str], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    joined = "".join(texts)
    text_starts = offsets([len(text) for text in texts])
    is_boundary = np.ones(len(joined) + 1, bool)
    is_boundary[1:-1] = is_break.take(_pair_slots(joined))
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    long_runs = np.flatnonzero(np.diff(boundaries) > MAX_WORD_CHARS)
    if len(long_runs):
        extra_splits = [
            boundaries[i] + find_splits(joined[boundaries[i] : boundaries[i + 1]])
            for i in long_runs
        ]
        boundaries = np.union1d(boundaries, np.concatenate(extra_splits))
    data = np.frombuffer(joined.encode(), np.uint8)
    character_starts = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    return bytes_to_texts(data, character_starts[boundaries]), np.searchsorted(
        boundaries, text_starts
    )


@releasing_memory
def _spill_blocks(
    batches: Iterable[pa.RecordBatch], model: PieceModel, folder: str
) -> Iterator[pa.RecordBatch]:
    """Spill each block to a file and yield its vocabulary. A word's code combines its shard and in-shard index."""
    normalize = _make_normalizer(model)
    is_break = _build_word_break_table(model)
    find_splits = _make_run_splitter(model)

    def pretokenize(
        chunk: pa.RecordBatch,
    ) -> tuple[pa.Array, pa.Array, np.ndarray, pa.DictionaryArray]:
        texts = [normalize(text) if text else "" for text in chunk["text"].to_pylist()]
        words, bounds = _split_into_words(texts, is_break, find_splits)
        # Copy the other columns so that the buffer they share with the texts can be freed.
        return (
            pa.concat_arrays([chunk["row"]]),
            chunk["text"].is_null(),
            bounds,
            words.dictionary_encode(),
        )

    for chunks in batched(
        map(pretokenize, chunk_text_batches(batches)), _CHUNKS_PER_BLOCK
    ):
        rows, null_masks, bounds, encoded_words = zip(*chunks)
        encoded_words = pa.chunked_array(encoded_words).unify_dictionaries().chunks
        vocabulary = encoded_words[0].dictionary
        shard_ids = (
            np.fromiter(
                map(zlib.crc32, vocabulary.view(pa.binary()).to_pylist()), np.int64
            )
            % _SHARDS
        )
        shards = [np.flatnonzero(shard_ids == shard) for shard in range(_SHARDS)]
        word_codes = np.empty(len(vocabulary), np.int32)
        for shard, word_indices in enumerate(shards):
            word_codes[word_indices] = np.arange(len(word_indices)) * _SHARDS + shard
        code_lists = [
            pa.ListArray.from_arrays(
                starts, word_codes[words.indices.to_numpy()], mask=is_null
            )
            for starts, words, is_null in zip(bounds, encoded_words, null_masks)
        ]
        block_path = f"{folder}/{uuid.uuid4().hex}.arrow"
        with create_file(block_path) as file:
            _write_ipc_stream(
                file,
                pa.table(
                    {
                        "row": pa.chunked_array(rows),
                        "numbers": pa.chunked_array(code_lists),
                    }
                ),
            )
        yield pa.record_batch(
            {
                "block": [block_path] * _SHARDS,
                "shard": np.arange(_SHARDS, dtype=np.int32),
                "n_words": np.array(
                    [len(word_indices) for word_indices in shards], np.int32
                ),
                "words": [
                    _serialize_array(vocabulary.take(word_indices))
                    for word_indices in shards
                ],
            }
        )


def _distinct_words(requests: pa.Table) -> pa.Table:
    words = pa.concat_arrays(
        [_deserialize_array(serialized) for serialized in requests["words"]]
    ).unique()
    return pa.table(
        {"place": pa.repeat(requests["place"][0], len(words)), "word": words}
    )


def _lookup_word_ids(
    requests: pa.Table, segmented: pa.Table, model: PieceModel
) -> pa.Table:
    """Look up the piece ids for each request's words, preserving word order."""
    ids = _paths_to_ids(segmented["path"].combine_chunks(), model)
    requested = [_deserialize_array(serialized) for serialized in requests["words"]]
    indices = pc.index_in(pa.concat_arrays(requested), segmented["word"])
    serialized = [
        _serialize_array(ids.take(indices[start:stop]))
        for start, stop in pairwise(offsets([len(words) for words in requested]))
    ]
    release_memory()
    return requests.select(["block", "shard"]).append_column(
        "ids", pa.array(serialized, pa.binary())
    )


def _paths_to_ids(paths: pa.ListArray, model: PieceModel) -> pa.ListArray:
    """Convert lattice paths to piece ids, resolving the negative symbols that encode single characters."""
    symbols = paths.flatten().dictionary_encode()
    symbol_ids = [
        [symbol] if symbol >= 0 else model.spell(chr(-1 - symbol))
        for symbol in symbols.dictionary.to_pylist()
    ]
    return concat_lists(
        pa.array(symbol_ids, pa.list_(pa.int32())).take(symbols.indices),
        offsets(list_lengths(paths)),
    )


@releasing_memory
def _assemble_blocks(
    batches: Iterable[pa.RecordBatch], model: PieceModel, decode: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_path, responses in zip(batch["block"].to_pylist(), batch["answers"]):
            shards = [_deserialize_array(serialized) for serialized in responses]
            word_ids = pa.concat_arrays(shards)
            shard_starts = offsets([len(shard) for shard in shards])
            with open_file(block_path) as file:
                for chunk in pa.ipc.open_stream(file):
                    word_codes = chunk["numbers"]
                    index, shard = np.divmod(word_codes.flatten().to_numpy(), _SHARDS)
                    ids_per_word = word_ids.take(shard_starts[shard] + index)
                    ids = concat_lists(
                        ids_per_word,
                        offsets(list_lengths(word_codes)),
                        word_codes.is_null(),
                    )
                    ids = _fuse_unknown(ids, model.unknown_id)
                    text = (
                        _decode(ids, model)
                        if decode
                        else pa.nulls(len(ids), pa.binary())
                    )
                    yield pa.record_batch(
                        {"row": chunk["row"], "ids": ids, "text": text}
                    )


def _fuse_unknown(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids within each row into one."""
    flat_ids = ids.flatten().to_numpy()
    bounds = offsets(list_lengths(ids))
    unknown_indices = np.flatnonzero(flat_ids == unknown_id)
    repeats = np.setdiff1d(unknown_indices[1:][np.diff(unknown_indices) == 1], bounds)
    if not len(repeats):
        return ids
    bounds = bounds - np.searchsorted(repeats, bounds)
    return pa.ListArray.from_arrays(
        bounds, np.delete(flat_ids, repeats), mask=ids.is_null()
    )


def _write_ipc_stream(sink: pa.NativeFile, table: pa.Table) -> None:
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(**_IPC_WRITE_OPTIONS)
    ) as writer:
        writer.write_table(table)


def _serialize_array(values: pa.Array) -> bytes:
    """Serialize an array to one compressed blob, which is much cheaper to shuffle than individual rows."""
    sink = pa.BufferOutputStream()
    _write_ipc_stream(sink, pa.table({"values": values}))
    return sink.getvalue().to_pybytes()


def _deserialize_array(serialized: pa.BinaryScalar) -> pa.Array:
    return pa.ipc.open_stream(serialized.as_py()).read_all()["values"].combine_chunks()
