"""Every query with expected SQL returns exactly what the SQL returns."""

import os

import pytest

from tatami.plans import jobs
from tatami.plans.expected_sql import expected_sql
from tatami.streaming import jobs as stream_jobs
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir

SQL = expected_sql()


def job_for(name):
    fn = getattr(jobs, f"{name}_job", None) or getattr(stream_jobs, f"{name}_job")
    return fn


def folders():
    base = data_dir()
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(base, "odd")):
        odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("root", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, root):
    cols, expected = duckdb_rows(root, SQL[name])
    got_cols, got = spark_rows(job_for(name)(spark, root))
    assert got_cols == cols
    assert got == expected, diff(expected, got)
