"""Each job with a fixed answer equals its reference SQL run by DuckDB."""

import pytest

from reelframe.jobs import JOBS
from reelframe.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    result = JOBS[name](spark, sf001).toPandas()
    expected = duckdb_result(sf001, REFERENCE_SQL[name])
    assert_same_rows(result, expected, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir).toPandas()
    expected = duckdb_result(odd_dir, REFERENCE_SQL[name])
    assert_same_rows(result, expected, name)
