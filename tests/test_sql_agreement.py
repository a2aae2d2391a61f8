"""Every job with a SQL statement returns the same rows as DuckDB running
that statement, on the small table set and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tripframe.plans import queries as Q
from tripframe.plans.sql_statements import sql_statements

from compare import assert_same, duck

STATEMENTS = sql_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_tables(spark, small_dir, name):
    assert_same(getattr(Q, name)(spark, small_dir), duck(small_dir), STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(Q, name)(spark, odd_dir), duck(odd_dir), STATEMENTS[name])
