"""Each query with reference SQL returns exactly the rows DuckDB computes.

The comparison ignores row order (order is tested separately) and runs on the
smallest scale and on the deliberately odd copy of the tables, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.support import data_dir, diff, duckdb_rows, normalised, spark_rows
from transitlake import jobs
from transitlake.plans.reference_sql import names, reference_sql

QUERIES = sorted(n for n in names() if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, scale):
    feed_dir = data_dir(scale)
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, feed_dir))
    d_cols, d_rows = duckdb_rows(feed_dir, reference_sql(name))
    assert s_cols == d_cols
    a, b = normalised(s_rows), normalised(d_rows)
    assert a == b, diff(a, b)
