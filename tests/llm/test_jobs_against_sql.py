import pytest

from demandcast.llm import jobs, jobs_sql
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    jobs.archive_pages: jobs_sql.ARCHIVED_PAGES,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.vector_codes: jobs_sql.VECTOR_CODES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_data, job):
    expected = run_sql(
        SQL_BY_JOB[job], sample_data, ["documents", "embeddings", "pages"]
    )
    assert_same_table(job(spark, sample_data).toArrow(), expected)
