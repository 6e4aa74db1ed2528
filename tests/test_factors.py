"""Components of sparse matrices against numpy, on made-up matrices and on whole tables."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.operators import factors
from tessera.plans import jobs, matrix


def judge(found, cells, components):
    """Assert that the factors are as good as the best ones, up to small errors."""
    rows, columns = (sorted({c[k] for c in cells}) for k in (0, 1))
    dense = np.zeros((len(rows), len(columns)))
    for (i, j), v in cells.items():
        dense[rows.index(i), columns.index(j)] = v
    exact = np.linalg.svd(dense, compute_uv=False)
    rank = min(components, int((exact > exact[0] * 1e-7).sum()))
    side = {s: {r.index_: r.factors for r in found if r.side == s} for s in ("row", "column")}
    assert sorted(side["row"]) == rows and sorted(side["column"]) == columns
    u, v = np.array([side["row"][i] for i in rows]), np.array([side["column"][j] for j in columns])
    assert u.shape[1] == v.shape[1] == rank
    best = (exact[rank:] ** 2).sum()
    assert ((dense - u @ v.T) ** 2).sum() <= 1.01 * best + 1e-10 * (dense**2).sum()
    assert np.allclose(np.linalg.norm(v, axis=0), 1, atol=1e-6)
    assert np.allclose(np.linalg.norm(u, axis=0), exact[:rank], rtol=0.01)
    for part in (u, v):
        unit = part / np.linalg.norm(part, axis=0)
        assert np.abs(unit.T @ unit - np.eye(rank)).max() < 0.001


def collected(df):
    return df.withColumnRenamed("index", "index_").collect()


@pytest.mark.parametrize("rank", [3, 40])
def test_factors_are_nearly_the_best(spark, scratch, rank):
    rng = np.random.default_rng(rank)
    dense = np.round(rng.normal(0, 1, (50, rank)) @ rng.normal(0, 1, (rank, 45)), 3) if rank > 10 else \
        rng.integers(-3, 4, (50, rank)) @ rng.integers(-3, 4, (rank, 45)).astype(float)
    cells = {(i * 7, j + 1000): v for (i, j), v in np.ndenumerate(dense) if v}
    rows = [(i, j, float(v) / 2) for (i, j), v in cells.items()] * 2 + [(1, 1, None), (2, 2, 5.0), (2, 2, -5.0)]
    found, values = factors.truncated_svd(spark, spark.createDataFrame(rows, "i long, j long, v double"), scratch, components=6)
    judge(collected(found), cells, 6)
    assert values == sorted(values, reverse=True)


def test_close_components_take_few_rounds(spark, scratch):
    cells = {(i, i): 0.995**i for i in range(60)}
    rows = spark.createDataFrame([(*c, v) for c, v in cells.items()], "i long, j long, v double")
    found, _ = factors.truncated_svd(spark, rows, scratch)
    judge(collected(found), cells, 10)
    assert len(list(Path(scratch, "rows").glob("round=*"))) <= 14


def test_empty_matrix_has_no_factors(spark, scratch):
    found, values = factors.truncated_svd(spark, spark.createDataFrame([(1, 1, 0.0)], "i long, j long, v double"), scratch)
    assert found.count() == 0 and values == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matrix_tables(spark, data_root, folder):
    cells = defaultdict(float)
    for r in pq.read_table(data_root / folder / "matrix_entries.parquet").to_pylist():
        if r["matrix"] == "M" and r["v"] is not None:
            cells[r["i"], r["j"]] += r["v"]
    found = matrix.truncated_svd(spark, str(data_root / folder))
    judge(collected(found), {c: v for c, v in cells.items() if v}, 10)


def test_runner_writes_singular_values(spark, data_root, scratch):
    jobs.run("truncated_svd", spark, str(data_root / "sf0.001"), scratch)
    values = [float(r.value.split("\t")[1]) for r in spark.read.text(f"{scratch}/singular_values").collect()]
    assert len(values) == 10 and min(values) > 0
