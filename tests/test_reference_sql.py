"""Every job with reference SQL returns the rows DuckDB computes from that SQL."""

import duckdb
import pytest

from tessera.plans import cluster, graph, incremental, matrix, relational, sketch, text
from tessera.plans.reference import reference_sql
from tessera.streaming import jobs

from helpers import same_rows

MODULES = [graph, text, matrix, cluster, relational, sketch, incremental, jobs]
SQL = reference_sql()


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None and getattr(f, "__module__", "") == m.__name__:
            return f
    raise KeyError(name)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module")
def ducks(data_root):
    return {name: duck(data_root / name) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, ducks, folder, name):
    got = job(name)(spark, str(data_root / folder)).collect()
    expected = ducks[folder].execute(SQL[name]).fetchall()
    assert same_rows(got, expected)
