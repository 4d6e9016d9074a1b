import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from flowsieve.sources.scratch import checkpoint
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
FOOTER = "a footer that several pages share"


def write_data_dir(folder, texts, benchmark_items):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en" if doc_id else None}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": range(len(benchmark_items)), "text": benchmark_items}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    texts = [
        (1, f"{generate_text(1, 50)}\n{FOOTER}"),
        (2, f"{FOOTER}\n{generate_text(2, 50)}"),
        (3, None),
        (4, "12 34"),
        (5, ""),
    ]
    texts += [
        (6, LONG_TEXT),
        (7, f"{LONG_TEXT} changed"),
        (8, f"{generate_text(8, 30)} {generate_text(0, 12)}"),
        (None, generate_text(3, 20)),
    ]
    texts += [(9, generate_text(9, 40))] * 2
    data_dir = write_data_dir(tmp_path, texts, [generate_text(0, 20)])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "score",
        "n_lines",
        "contaminated",
    )
    input_columns, stage_results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = checkpoint(stage(spark, docs, data_dir))
        stage_results.append(sorted(docs.collect(), key=lambda row: row.doc_id or 0))
    assert [[row.doc_id for row in rows] for rows in stage_results] == [
        [None, 1, 2, 6, 7, 8, 9, 9],
        [None, 1, 2, 6, 7, 8, 9, 9],
        [None, 1, 2, 6, 8, 9],
        [None, 1, 2, 6, 9],
        [None, 1, 2, 6, 9],
    ]
    _, first, second, *_ = stage_results[3]
    assert FOOTER in first.text and (second.text, second.n_chars) == (
        generate_text(2, 50),
        len(generate_text(2, 50)),
    )
    assert (first.score, first.n_lines, first.contaminated) == ("mine",) * 3
    assert_conflicting_columns_preserved(stage_results[3])
    assert all(row.round_trip and row.n_tokens for row in stage_results[4])


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_dir(tmp_path, [], ["an item"])
    ).isEmpty()
