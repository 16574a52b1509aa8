"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns whose names collide with those used by the operators."""
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    """Sample document texts keyed by ``doc_id``."""
    return dict(
        sample.spark.read.parquet(f"{sample.root}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
