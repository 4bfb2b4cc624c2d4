"""Compare the deduplication queries with their brute-force reference SQL on the full sample corpus."""

from __future__ import annotations

import pytest

from starload.llm import queries, sql
from tests.support.results import assert_matches_sql

SQL_BY_QUERY = {
    queries.suffix_array_dedup: sql.SUFFIX_ARRAY_DEDUP,
    queries.jaccard_join: sql.JACCARD_JOIN,
    queries.embedding_dedup: sql.EMBEDDING_DEDUP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir),
        SQL_BY_QUERY[query],
        sample_dir,
        ["documents", "embeddings"],
    )
