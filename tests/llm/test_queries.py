"""The corpus queries against their SQL, and all of them on empty tables."""

import inspect
from functools import partial

import pytest

from tests.support import to_multiset, run_sql
from vaultwright.llm import queries, sql
from vaultwright.runtime import run_concurrently
from vaultwright.sources.folder import table_path

REFERENCE_SQL_BY_QUERY = {
    queries.warc_round_trip: sql.ARCHIVED_RECORDS,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
    queries.document_quality: sql.BASE_QUALITY,
    queries.nearest_vectors: sql.NEAREST_VECTORS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_its_sql(spark, sample_dir, query):
    columns, expected = run_sql(REFERENCE_SQL_BY_QUERY[query], sample_dir)
    assert (
        expected and to_multiset(query(spark, sample_dir).select(columns)) == expected
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    for table in (queries.DOCUMENTS, queries.PAGES, queries.EMBEDDINGS):
        table.empty(spark).write.parquet(table_path(str(tmp_path), table))

    def rows_of(query):
        return query(spark, str(tmp_path)).collect()

    functions = inspect.getmembers(queries, inspect.isfunction)
    own = [query for _, query in functions if query.__module__ == queries.__name__]
    runs = {
        query: partial(rows_of, query)
        for query in own
        if "data_dir" in inspect.signature(query).parameters
    }
    assert list(run_concurrently(spark, runs).values()) == [[]] * 9
