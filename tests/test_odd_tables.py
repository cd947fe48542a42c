"""The queries on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from sightline.plans import batch
from sightline.plans.expected import all_expected_sql
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

EXPECTED = all_expected_sql()


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_odd_tables_match_expected_sql(spark, odd, name):
    df = getattr(batch, name)(spark, odd)
    _, expected = duckdb_rows(EXPECTED[name], odd)
    assert_same_rows(spark_rows(df), expected)
