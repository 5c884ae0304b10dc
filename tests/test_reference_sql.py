"""Each job that has reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from turnstile import runs
from turnstile.reference_sql import reference_sql
from turnstile.sources.schemas import SOURCE_SCHEMAS
from turnstile.testing import compare, duck_run

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, source_dir, name):
    df = getattr(runs, name)(spark, source_dir)
    cols, duck_rows = duck_run(SQL[name], source_dir, list(SOURCE_SCHEMAS))
    assert df.columns == cols
    problems = compare([tuple(r) for r in df.collect()], duck_rows)
    assert not problems, problems
