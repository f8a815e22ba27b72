"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from ordermart.reference import reference_sql, reference_sql_names
from ordermart.queries import QUERIES

from .compare import assert_same

NAMES = [n for n in reference_sql_names() if n in QUERIES]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_same(QUERIES[name](spark, odd_root), reference_sql(name), odd_root)
