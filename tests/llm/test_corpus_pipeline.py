"""Tests for the pipeline on a corpus with one injected case per stage. The spam and the credential are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from gapline.llm.tokenizer import BytePairTokenizer
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150 + doc_id) for doc_id in range(80)}
SPAM_DOCS = {
    doc_id: generate_text(doc_id, 100).upper().replace(" ", "!!! ")
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: replace_words(CLEAN_DOCS[1], 1, 0),
    202: f"{generate_text(202, 100)} {BENCHMARK_ITEM} {generate_text(-302, 100)}",
    203: f"{generate_text(203, 200)} password=hunter2hunter2 {generate_text(303, 200)}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, (CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS).items()),
        "labels": create_small_dataframe(
            spark,
            [(id_, int(id_ in CLEAN_DOCS)) for id_ in CLEAN_DOCS | SPAM_DOCS],
            "doc_id long, quality int",
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    rows = (
        BytePairTokenizer.from_file()
        .decode(corpus_pipeline.run(spark, corpus))
        .collect()
    )
    expected = CLEAN_DOCS | {
        203: INJECTED_DOCS[203].replace("hunter2hunter2", "[REDACTED]")
    }
    assert sorted((row.doc_id, row.decoded.decode()) for row in rows) == sorted(
        expected.items()
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert all(row.n_chars == len(expected[row.doc_id]) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, corpus)
    rows = result.collect()
    assert name == "tokens" or result.dtypes == odd_docs.dtypes
    assert all(
        row.SCORE == row.kept == row.secrets == row["a.b"] == "mine" for row in rows
    )
    if name == "quality":
        assert {9005, 9009, 9010, None} <= {row.doc_id for row in rows} and all(
            row.text.strip() for row in rows
        )
    else:
        assert len(rows) == len(
            set(make_edge_case_rows())
            if name == "near_duplicates"
            else make_edge_case_rows()
        )
    assert stage(spark, no_docs, corpus).collect() == []
