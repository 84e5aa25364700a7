"""Every job with reference SQL returns the same rows as that SQL, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from spendlens import jobs
from spendlens.plans.reference_sql import reference_sql

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql):
    tables = os.path.join(data_dir(), folder)
    df = getattr(jobs, name)(spark, tables)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(tables, sql)
    assert_same_rows(actual, expected, df.columns)
