"""Each query with reference SQL returns what the SQL returns (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, folders, same_rows
from tokenscope.plans import loads, reports
from tokenscope.plans.reference_sql import reference_sql


def job(name: str):
    for module in (reports, loads):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, folder, name):
    cols, expected = duckdb_rows(folder, reference_sql()[name])
    df = job(name)(spark, folder)
    assert df.columns == cols
    ok, diff = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, diff
