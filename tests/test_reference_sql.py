"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import glob
import os

import duckdb
import pytest

from finlake import jobs
from finlake.operators import facts, screening
from finlake.testing import as_multiset, diff_multisets
from tests.conftest import data_root

_CONS = {}


def duck(folder: str):
    if folder not in _CONS:
        con = duckdb.connect()
        for f in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(f)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
        _CONS[folder] = con
    return _CONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_screener_matches_reference_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    con.register("index_constituents", jobs.index_constituents(spark, d).toArrow())
    want = as_multiset(con.sql(screening.company_screener_sql(jobs.DEFAULT_EARNINGS_CONCEPT, jobs.DEFAULT_SHARES_CONCEPT)).fetchall())
    got = as_multiset(jobs.company_screener(spark, d).collect())
    assert got == want, diff_multisets(got, want)
