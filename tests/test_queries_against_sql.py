"""Compare each named query that has a SQL equivalent against that SQL run in DuckDB."""

import pytest

from axlewatch.plans.catalog import discover_queries
from axlewatch.plans.expected import load_expected_sql, list_sql_query_names
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", list_sql_query_names())
@pytest.mark.parametrize("data", ["data_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, data, name):
    dataset_dir = request.getfixturevalue(data)
    expected = run_sql(dataset_dir, load_expected_sql(name))
    assert len(expected) or data == "empty_dir"
    assert_same_rows(discover_queries()[name](spark, dataset_dir), expected)
