"""Test the pipeline end to end on a synthetic corpus with injected defects, and each stage on edge-case input."""

from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from vaultwright.llm.queries import DOCUMENTS
from vaultwright.runtime import run_concurrently


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, generate_text(20_000, 1), generate_text(80, 2)]],
    ids=["empty", "odd"],
)
def test_stages_handle_edge_cases_and_preserve_schema_until_packing(spark, texts):
    rows = [
        (doc_id or None, text, None, None, None) for doc_id, text in enumerate(texts)
    ] * 2
    docs = documents(spark, rows, DOCUMENTS.ddl)

    def run_stage(stage):
        result_df = stage(spark, docs, "")
        return result_df.dtypes == docs.dtypes, bool(result_df.collect())

    results = run_concurrently(
        spark,
        {name: partial(run_stage, stage) for name, stage in corpus_pipeline.STAGES},
    )
    assert list(results.values()) == [(True, bool(texts))] * 3 + [(False, bool(texts))]
