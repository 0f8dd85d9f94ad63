"""Each query that has SQL beside its code returns what that SQL returns in DuckDB."""

import pytest

from marquee.catalog import JOBS
from marquee.expected_sql import expected_sql

from .compare import assert_same_rows

CASES = sorted(expected_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_at_sf001(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, expected_sql()[name])


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, expected_sql()[name])
