"""Every query with a SQL equivalent must match the result of its DuckDB reference statement."""

import pytest

from fundlake.plans import cross_check
from fundlake.plans.registry import all_queries
from tests.comparing import assert_same_rows, run_named_sql

QUERIES_WITH_SQL = sorted(filter(cross_check.has_statement, all_queries()))


@pytest.mark.answers
@pytest.mark.parametrize("tables", ["market", "sf0.01"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_reference(answer, data_dirs, name, tables):
    expected = run_named_sql(name, data_dirs[tables])
    assert expected.num_rows > 0
    assert_same_rows(answer(name, tables), expected)
