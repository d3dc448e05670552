"""Check that the exact jobs return the same rows and types as their reference SQL."""

import pytest

from mudcast.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.repeated_bytes: queries_sql.REPEATED_BYTES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.filter_interactions: queries_sql.FILTER_INTERACTIONS,
    queries.top_collocations: queries_sql.TOP_COLLOCATIONS,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_sample_data(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(SQL_BY_QUERY[job], sample_dir))
