"""Every query with reference SQL returns what the SQL returns, on two data sets.

The SQL runs in an in-process DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from compare import diff, duck, rows
from strata.jobs import batch, loads, streams
from strata.plans.sql import statements

MODULES = (batch, loads, streams)
STATEMENTS = statements()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


CASES = [n for n in STATEMENTS if job(n) is not None]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, dataset, name):
    path, con = dataset
    expected = rows(con.execute(STATEMENTS[name]).fetchall())
    got = rows([tuple(r) for r in job(name)(spark, path).collect()])
    assert diff(got, expected) is None, diff(got, expected)
