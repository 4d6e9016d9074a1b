"""Storage of a corpus as one stream of token ids, in compact binary files for training.

The output is a published folder of ``.pfor`` files and a Parquet ``manifest``, which lists each file's name,
counts, and ``start`` offset in the stream. Documents never span files. The file layout is little-endian::

    blocks (see token_blocks) | block offsets, i64 each plus an end offset | document index | trailer

The block offset index lets a reader decode any range of ids without reading the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from flowsieve.arguments import InputError
from flowsieve.llm.batches import (
    CHUNK_BYTES,
    bytes_to_texts,
    list_lengths,
    offsets,
    releasing_memory,
    slice_by_size,
    chunk_text_batches,
)
from flowsieve.llm.broadcasts import BroadcastModel
from flowsieve.llm.columns import valid_text
from flowsieve.llm.text_encoder import TextEncoder
from flowsieve.llm.token_blocks import (
    BLOCK_IDS,
    WIDTH_PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from flowsieve.operators.ordering import with_running_totals
from flowsieve.sources.folders import Folder
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.shared_files import create_file, open_file
from flowsieve.sources.store import VersionLog

MAGIC = b"PFORIDS1"

_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_TRAILER = np.dtype([("n_blocks", "<i8"), ("n_docs", "<i8"), ("magic", "S8")])

_IDS_PER_BATCH = 2048 * BLOCK_IDS


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = WIDTH_PERCENTILE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the ids in ascending ``doc_id`` order and return the manifest.

    Null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first, and ties are broken
    by text hash. Other columns are not stored, and empty input produces no token files. ``path`` must be on
    a file system accessible to both Spark and PyArrow.
    """
    if not (0 <= end_id < 2**32 and 0 < percentile <= 100):
        raise InputError(
            "end_id must fit 32 unsigned bits, and percentile be above 0 and at most 100"
        )
    spark = docs.sparkSession
    encoder = BroadcastModel(
        spark, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
        )
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", valid_text())
    )
    with VersionLog(spark, path).publish() as folder:
        write_partition = partial(
            _write_part,
            encoder=encoder,
            folder=Folder(spark, folder).uri,
            end_id=end_id,
            percentile=percentile,
        )
        files = checkpoint(
            sorted_docs.mapInArrow(
                write_partition, "part long, file string, n_docs long, n_tokens long"
            )
        )
        file_offsets = with_running_totals(files, {"stop": col("n_tokens")}, ["part"])
        manifest = file_offsets.selectExpr(
            "file", "stop - n_tokens AS start", "n_docs", "n_tokens"
        )
        manifest.repartition(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian uint32 bytes."""
    folder = VersionLog(spark, path).latest()
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        partial(_read_files, folder=Folder(spark, folder).uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random-access reader for the token ids in an open file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_start = file.size() - _TRAILER.itemsize
        n_blocks, n_docs, magic = np.frombuffer(
            file.read_at(_TRAILER.itemsize, trailer_start), _TRAILER
        ).item()
        if magic != MAGIC:
            raise ValueError("this is no token file, or it was cut short")
        index_size = 8 * (n_blocks + 1) + _DOCUMENT.itemsize * n_docs
        index = file.read_at(index_size, trailer_start - index_size)
        self._block_starts = np.frombuffer(index, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            index, _DOCUMENT, offset=self._block_starts.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at token positions ``[start, stop)``, relative to the beginning of the file."""
        first_block, offset_in_block = divmod(start, BLOCK_IDS)
        bounds = self._block_starts[first_block : -(-stop // BLOCK_IDS) + 1]
        data = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return decode_blocks(data, bounds[:-1] - bounds[0])[
            offset_in_block : offset_in_block + stop - start
        ]


@releasing_memory
def _write_part(
    batches: Iterable[pa.RecordBatch],
    encoder: BroadcastModel,
    folder: str,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    """Stream one partition into one file and yield its manifest row."""
    chunks = chunk_text_batches(batches, 3 * CHUNK_BYTES)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.pfor"
    documents = []
    block_sizes = []
    buffered_ids = np.empty(0, np.uint32)
    with create_file(f"{folder}/{file_name}") as file:

        def write_blocks(ids: np.ndarray) -> None:
            for start in range(0, len(ids), _IDS_PER_BATCH):
                data, sizes = encode_blocks(
                    ids[start : start + _IDS_PER_BATCH], percentile
                )
                file.write(data)
                block_sizes.append(sizes)

        for chunk in chain([first_chunk], chunks):
            encoded = encoder.value.encode(chunk["text"])
            lengths = list_lengths(encoded)
            documents.append(_index_entries(chunk["doc_id"], lengths + 1))
            buffered_ids = np.append(
                buffered_ids,
                np.insert(encoded.flatten().to_numpy(), lengths.cumsum(), end_id),
            )
            full_blocks, buffered_ids = np.split(
                buffered_ids, [len(buffered_ids) // BLOCK_IDS * BLOCK_IDS]
            )
            write_blocks(full_blocks)
        write_blocks(buffered_ids)
        block_starts = offsets(np.concatenate(block_sizes)).astype("<i8")
        index = np.concatenate(documents)
        trailer = np.array((len(block_starts) - 1, len(index), MAGIC), _TRAILER)
        file.write(block_starts.tobytes() + index.tobytes() + trailer.tobytes())
    counts = {"n_docs": len(index), "n_tokens": int(index["n_tokens"].sum())}
    yield pa.RecordBatch.from_pylist(
        [{"part": partition_id, "file": file_name} | counts]
    )


def _index_entries(doc_ids: pa.Array, n_tokens: np.ndarray) -> np.ndarray:
    entries = np.empty(len(doc_ids), _DOCUMENT)
    entries["doc_id"], entries["has_id"], entries["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        n_tokens,
    )
    return entries


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = TokenFile(file)
            starts = offsets(reader.documents["n_tokens"])
            for rows in slice_by_size(reader.documents["n_tokens"], _IDS_PER_BATCH):
                documents, bounds = (
                    reader.documents[rows],
                    starts[rows.start : rows.stop + 1],
                )
                ids = reader.ids(bounds[0], bounds[-1]).view(np.uint8)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": bytes_to_texts(ids, 4 * (bounds - bounds[0])).view(
                            pa.binary()
                        ),
                    }
                )
