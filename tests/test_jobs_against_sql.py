"""Check that each job with a reference SQL query returns the same result as that query."""

import pytest

from shardlearn.__main__ import all_jobs
from shardlearn.jobs import sql
from tests.support import assert_same_table


@pytest.mark.parametrize("name", sql.job_names())
def test_job_matches_reference_sql(tables, name):
    expected = tables.connection.sql(sql.render_sql(name)).to_arrow_table()
    assert_same_table(all_jobs()[name](tables.spark, tables.folder).toArrow(), expected)
