"""Check that every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.plans import assert_scalable, plans_run
from trialframe.catalogue import JOBS
from trialframe.statements import has_statement

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_realistic_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_dir, at_scale, name):
    with plans_run() as plans:
        result = JOBS[name](spark, awkward_dir)
    assert_scalable(result, *plans)
    assert_matches_sql(result, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), name, empty_dir)
