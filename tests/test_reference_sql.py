"""Every snapshot query equals its reference SQL (run by DuckDB) as a multiset of rows."""

import pytest

from vitalflow.plans import queries
from vitalflow.plans.reference_sql import REFERENCE_SQL

import support


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, sf, name):
    folder = support.data_dir(sf)
    got_rows = getattr(queries, name)(spark, folder).collect()
    want_rows = support.duck(folder).sql(REFERENCE_SQL[name]).fetchall()
    if not support.same_rows(got_rows, want_rows):
        got = support.rows_of_spark(getattr(queries, name)(spark, folder))
        want = support.rows_of_duck(support.duck(folder), REFERENCE_SQL[name])
        raise AssertionError(support.diff(got, want))
