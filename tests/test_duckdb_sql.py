"""Each query with checking SQL is compared with DuckDB on the same tables."""

import re

import pytest

from compare import diff_rows, duckdb_rows
from tessera import jobs
from tessera.plans import ingest, ratings, reports, segments, shop, shop_insights


def _pairs():
    out = []
    for module in (ratings, ingest, shop, segments, reports, shop_insights):
        for name in dir(module):
            m = re.fullmatch(r"([A-Z_]+)_SQL", name)
            if m and hasattr(jobs, m.group(1).lower()):
                out.append((m.group(1).lower(), getattr(module, name)))
    return out


PAIRS = _pairs()


def test_checking_sql_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_checking_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
