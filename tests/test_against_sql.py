"""Every ready-to-run query with expected-result SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from sightline.plans import batch
from sightline.plans.expected import all_expected_sql
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

EXPECTED = all_expected_sql()


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_expected_sql(spark, sf001, name):
    df = getattr(batch, name)(spark, sf001)
    columns, expected = duckdb_rows(EXPECTED[name], sf001)
    assert df.columns == columns
    assert_same_rows(spark_rows(df), expected)
