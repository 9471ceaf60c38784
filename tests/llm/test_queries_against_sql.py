"""Tests that the deduplication queries match their reference SQL."""

import pytest

from skyledger.llm import queries, queries_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    queries.similar_documents: queries_sql.SHINGLE_COMPONENTS,
    queries.similar_embeddings: queries_sql.COSINE_COMPONENTS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    assert_matches_sql(
        query(spark, sample_tables), REFERENCE_SQL_BY_QUERY[query], sample_tables
    )
