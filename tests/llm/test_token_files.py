import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowsieve.llm import queries, text_encoder
from flowsieve.llm.batches import offsets
from flowsieve.llm.text_encoder import TextEncoder
from flowsieve.llm.token_blocks import BLOCK_IDS, decode_blocks, encode_blocks
from flowsieve.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def reference_token_ids(texts, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 9),
    st.sampled_from([1, 50, 90, 100]),
)
def test_block_encoding_round_trips(ids, repeats, percentile):
    ids = np.array(ids * repeats, np.uint32)
    data, sizes = encode_blocks(ids, percentile)
    assert decode_blocks(data, offsets(sizes)[:-1])[: len(ids)].tolist() == ids.tolist()


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    ids = 1000 + np.arange(BLOCK_IDS) % 8
    ids[5] = 1000 + 2**19
    data, _ = encode_blocks(ids)
    assert data[:7].tobytes() == (1000).to_bytes(4, "little") + bytes([3, 1, 3])
    assert data[7 + 3 * BLOCK_IDS // 8 :].tobytes() == bytes([5]) + (2**16).to_bytes(
        3, "little"
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(text_encoder, "MEMO_BYTES", 2000)
    path = queries.tokenizer_file(name)
    encoder = TextEncoder(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None)
    @given(
        st.lists(
            st.text(
                st.characters(codec="utf-8")
                | st.sampled_from(" \n\t~ab'sΣ\u0301\u00a0\x1c")
            )
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_reference()


def test_case_and_trailing_punctuation_do_not_add_cache_entries():
    encoder = TextEncoder(
        Path(queries.tokenizer_file(queries.WORD_TOKENIZER)).read_text()
    )
    encoder.encode(pa.array(["größe zebra , ?!"]))
    cache_size = len(encoder._words)
    texts = ["Größe, GRÖßE?! Zebra ZEBRA, zebra?!"]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)
    assert len(encoder._words) == cache_size


@pytest.mark.parametrize("added", [[], ["b."], ["Ab"]])
def test_encoder_matches_reference_for_latin_characters_in_any_position(added):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    tokenizer.add_special_tokens(added)
    texts = [
        f"{c} Ab{c} {c}b. A{c}s!) ab.{c} ab{c}., A<|endoftext|>{c}"
        for c in map(chr, range(0x370))
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        TextEncoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist() == expected
    )


def test_stores_edge_case_rows_in_order_and_supports_range_reads(
    spark, tmp_path, tiny_tasks
):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "text_hash"
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path), queries.tokenizer_file(queries.WORD_TOKENIZER), end_id=1
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    id_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, id_lists), initial=0)
    )[:-1]
    expected = [
        (doc_id, [*token_ids, 1])
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts))
    ]
    assert sort_rows(zip((row.doc_id for row in stored_rows), id_lists)) == sort_rows(
        expected
    )

    assert manifest_df.count() > 1
    last_entry = manifest_df.orderBy("start").tail(1)[0]
    with pa.OSFile(str(next(tmp_path.glob(f"*/{last_entry.file}")))) as file:
        assert (
            TokenFile(file).ids(1000, 1300).tolist()
            == sum(id_lists, [])[last_entry.start + 1000 : last_entry.start + 1300]
        )


def test_empty_table_overwrites_existing_output(spark, tmp_path):
    for rows in (EDGE_CASE_ROWS[:1], []):
        write_token_files(
            documents(spark, rows),
            str(tmp_path),
            queries.tokenizer_file(queries.WORD_TOKENIZER),
            1,
        )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_file_index_matches_reference_on_corpus(spark, shared_data):
    doc_ids, texts = zip(
        *sorted(read_table_rows(shared_data, "documents", "doc_id", "text"))
    )
    id_arrays = [
        np.array([*token_ids, 1], "<u4") for token_ids in reference_token_ids(texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, id_arrays), initial=0),
        map(len, id_arrays),
        map(zlib.crc32, id_arrays),
    )
    assert collect_sorted_tuples(queries.token_file_index(spark, shared_data)) == list(
        expected
    )
