"""Every query that has reference SQL returns exactly the rows that SQL returns."""

import pytest

from bankmart import jobs
from bankmart.plans.sql import available

from .helpers import assert_matches_reference


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_reference(df, sf001, name)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_reference(df, odd, name)
