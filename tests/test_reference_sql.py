"""Each query with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from audora.plans import customers, demographics, enrichment, interests, profiles, reconcile
from audora.plans.reference_sql import available, reference_sql
from compare import duckdb_rows, same_rows

QUERIES = {
    name: getattr(mod, name)
    for mod in (customers, demographics, enrichment, interests, profiles, reconcile)
    for name in available()
    if hasattr(mod, name)
}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = str(data_root / folder)
    cols, expected = duckdb_rows(reference_sql(name), base)
    df = QUERIES[name](spark, base)
    assert df.columns == cols
    ok, diff = same_rows(df.collect(), cols, expected)
    assert ok, diff
