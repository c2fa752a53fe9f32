"""Every job that has a DuckDB reference statement returns the same rows as it."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from visitlens.plans import queries
from visitlens.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference(spark, sample_dir, name):
    df = getattr(queries, name)(spark, sample_dir)
    got = [tuple(r) for r in df.collect()]
    want = duck(sample_dir).execute(f"SELECT {', '.join(df.columns)} FROM ({ORACLE_SQL[name]})").fetchall()
    assert_same(got, want)
