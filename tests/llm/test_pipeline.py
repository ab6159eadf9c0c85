"""Test the pipeline end to end with one targeted case per stage. The documents and the secret are synthetic."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from leadloom.workspace import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_prose, table, generate_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_prose("item", 30)
FILTER_CASE_DOCUMENTS = {
    1: " | ".join(generate_words("menu", 100)),
    2: generate_prose("original", 300),
    3: generate_prose("original", 300),
    4: generate_prose("original", 290),
    5: f"{generate_prose('leak', 90)}\n{BENCHMARK_ITEM}",
    6: f"{generate_prose('careless', 200)} Use token = 'made-up-for-the-test' here.",
}
CLEAN_DOCUMENTS = [(n, generate_prose(n, 120)) for n in range(10, 60)]


def write_corpus(spark, folder, rows: list[tuple]) -> str:
    rows_with_metadata = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in rows
    ]
    table(spark, rows_with_metadata, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, plain_ids):
    folder = write_corpus(
        spark,
        tmp_path,
        [*FILTER_CASE_DOCUMENTS.items(), *CLEAN_DOCUMENTS, *EDGE_CASE_DOCUMENTS],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs.dtypes
    valid_edge_cases = [*EDGE_CASE_DOCUMENTS[6:12], EDGE_CASE_DOCUMENTS[13]]
    redacted = FILTER_CASE_DOCUMENTS | {
        6: FILTER_CASE_DOCUMENTS[6].replace("made-up-for-the-test", "[REDACTED]")
    }
    expected_by_stage = [
        [
            *CLEAN_DOCUMENTS,
            *valid_edge_cases,
            *((n, FILTER_CASE_DOCUMENTS[n]) for n in (2, 3, 4, 5, 6)),
        ],
        [
            *CLEAN_DOCUMENTS,
            *set(valid_edge_cases),
            *((n, FILTER_CASE_DOCUMENTS[n]) for n in (2, 5, 6)),
        ],
        [
            *CLEAN_DOCUMENTS,
            *set(valid_edge_cases),
            *((n, FILTER_CASE_DOCUMENTS[n]) for n in (2, 6)),
        ],
        [*CLEAN_DOCUMENTS, *set(valid_edge_cases), *((n, redacted[n]) for n in (2, 6))],
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        assert_rows_equal(docs.select("doc_id", "text"), rows)

    chunks = corpus_pipeline.run(spark, folder)
    assert_rows_equal(
        chunks.where("start = 0").select("doc_id", "doc_tokens"),
        [(n, len(plain_ids(t)) + 1) for n, t in rows],
    )
    packed = b"".join(
        chunk.ids for chunk in chunks.where("doc_id = 6").orderBy("start").collect()
    )
    assert np.frombuffer(packed, "<u4").tolist() == [*plain_ids(redacted[6]), 1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
