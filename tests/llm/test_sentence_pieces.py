import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from flowsieve.llm import queries
from flowsieve.llm.piece_model import load_piece_model
from flowsieve.llm.sentence_pieces import MAX_WORD_CHARS, decode_pieces, encode_pieces
from flowsieve.sources.local import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def bpe_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


def encode_with_sentencepiece(model_file, rows):
    processor = SentencePieceProcessor(model_file=model_file)
    return sort_rows(
        (doc_id, None if text is None else processor.encode(text))
        for doc_id, text in rows
    )


def generate_documents(fragments, n_docs):
    rng = random.Random(2)
    return [
        (100 + i, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
        for i in range(n_docs)
    ]


def test_viterbi_matches_bpe_on_edge_cases_and_overlapping_merges(spark, bpe_file):
    fragments = [
        "a",
        "l",
        "in",
        "th",
        "e",
        "ing",
        " ",
        "   ",
        "=",
        "-",
        "\n",
        "é",
        "ñ",
        "я",
        "1",
        "\U0001f9a9",
        "▁",
    ]
    rows = (
        EDGE_CASE_ROWS
        + generate_documents(fragments, 1500)
        + [(size, "x" + " " * size + "y") for size in range(70)]
    )
    results = encode_pieces(
        with_conflicting_columns(documents(spark, rows), "ids"),
        load_piece_model(bpe_file),
    ).collect()
    assert sort_rows(
        (row.doc_id, row.ids) for row in results
    ) == encode_with_sentencepiece(bpe_file, rows)
    assert_conflicting_columns_preserved(results)


def test_viterbi_matches_unigram_model_across_multiple_block_batches(spark, tmp_path):
    # This synthetic model has no byte pieces and collapses consecutive spaces.
    rng, model = random.Random(3), ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(2, 4)))
        for _ in range(50)
    }
    for piece in [*"▁abc", *sorted(multi_char_pieces)]:
        model.pieces.add(piece=piece, score=-rng.randint(64, 600) / 64)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    rows = [
        *generate_documents("aaabbbccc  xy", 400),
        (1, "".join(rng.choices("abc", k=8 * MAX_WORD_CHARS))),
    ]
    encoded_df = encode_pieces(
        documents(spark, rows), load_piece_model(str(path)), words_per_place=12
    )
    assert sort_rows(encoded_df.collect()) == encode_with_sentencepiece(str(path), rows)


def test_encoding_matches_sentencepiece_on_long_unbroken_runs(spark, bpe_file):
    rng, length = random.Random(4), 6 * MAX_WORD_CHARS
    runs = [
        "inter" * length,
        "=" * length,
        "x" + " " * length,
        "é" + "".join(rng.choices("acgt", k=length)) + "😀",
    ]
    rows = [
        *enumerate(runs),
        *((size, "a" * size) for size in range(MAX_WORD_CHARS - 2, MAX_WORD_CHARS + 4)),
    ]
    encoded_df = encode_pieces(documents(spark, rows), load_piece_model(bpe_file))
    assert sort_rows(encoded_df.collect()) == encode_with_sentencepiece(bpe_file, rows)


def test_text_round_trips_even_when_long_runs_are_split(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "inter" * 3 * MAX_WORD_CHARS),
        (2, "  two spaces ▁ and a mark "),
    ]
    results = queries.verified_pieces(documents(spark, rows)).collect()
    assert [row.round_trip for row in results] == [True] * len(rows)


def test_decoding_matches_sentencepiece_on_edge_case_ids(spark, bpe_file):
    processor = SentencePieceProcessor(model_file=bpe_file)
    id_lists = [
        [],
        [1, *processor.encode("a b"), 2],
        [*processor.encode("x"), 0],
        [3 + 0xFF],
        [300, None, -1, 10**6],
        None,
    ]
    expected = [
        *map(processor.decode, id_lists[:4]),
        processor.decode([300, 0, 0, 0]),
        None,
    ]
    decoded_df = decode_pieces(
        create_small_dataframe(spark, enumerate(id_lists), "n int, ids array<int>"),
        load_piece_model(bpe_file),
    )
    assert collect_sorted_tuples(decoded_df, "n", "text") == list(enumerate(expected))


def test_encoding_matches_sentencepiece_on_corpus(spark, shared_data, bpe_file):
    results = queries.sentence_pieces(spark, shared_data).collect()
    rows = read_table_rows(shared_data, "documents", "doc_id", "text")
    assert sort_rows(row[:2] for row in results) == encode_with_sentencepiece(
        bpe_file, rows
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in results)
