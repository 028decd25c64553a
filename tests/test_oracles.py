"""Each query with independent SQL matches DuckDB over the same tables."""

import pytest

from quoteflow import jobs
from quoteflow.plans.oracles import reference_sql
from tests.compare import data_dir, differences, duckdb_rows, frame_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, scale):
    root = data_dir(scale)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = frame_rows(duckdb_rows(SQL[name], root))
    diffs = differences(got, want)
    assert not diffs, "\n".join(diffs)
