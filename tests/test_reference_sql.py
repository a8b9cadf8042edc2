"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import pytest

from compare import diff, duck_rows, spark_rows
from trendterms.plans import ingest
from trendterms.plans.oracle import ORACLE_SQL

JOBS = {name: getattr(ingest, name) for name in ORACLE_SQL}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_sf001(spark, sf01, name):
    got, want = spark_rows(JOBS[name](spark, sf01)), duck_rows(sf01, ORACLE_SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_odd(spark, odd, name):
    got, want = spark_rows(JOBS[name](spark, odd)), duck_rows(odd, ORACLE_SQL[name])
    assert got == want, diff(got, want)
