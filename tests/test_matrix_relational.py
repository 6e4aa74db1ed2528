"""Matrix product and relational steps on small hand-made tables."""

import random

from tessera.operators import matrix, relational

from helpers import rows


def test_matrix_cancelled_cell_survives(spark):
    m = spark.createDataFrame([(0, 0, 1.0), (0, 0, 1.0), (0, 1, 2.0), (1, 2, 5.0)], "i bigint, j bigint, v double")
    n = spark.createDataFrame([(0, 0, 3.0), (1, 0, -3.0), (1, 1, 4.0)], "i bigint, j bigint, v double")
    assert matrix.partial_products(m, n).count() == 4
    assert sorted(rows(matrix.multiply(m, n))) == [(0, 0, 0.0), (0, 1, 8.0)]
    assert rows(matrix.product_row_sums(m, n)) == [(0, 2, 8.0)]


def test_identity_returns_consolidated_entries(spark):
    rnd = random.Random(2)
    entries = [(rnd.randrange(6), rnd.randrange(6), rnd.randrange(-8, 8) / 4) for _ in range(30)]
    m = spark.createDataFrame(entries, "i bigint, j bigint, v double")
    eye = spark.createDataFrame([(k, k, 1.0) for k in range(6)], "i bigint, j bigint, v double")
    cons = matrix.consolidate(m.selectExpr("'M' AS matrix", "i", "j", "v")).select("i", "j", "v")
    assert sorted(rows(matrix.multiply(m, eye))) == sorted(rows(cons))


def test_join_null_and_repeated_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "w")], "k int, r string")
    got = rows(relational.equi_join(left, right, "k"))
    assert len(got) == 4 and all(k == 1 for k, _, _ in got)


def test_group_mean_count_and_summary(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, None), (2, None), (None, 5.0), (None, None), (3, 1e9)],
                               "key int, value double")
    assert dict(rows(relational.group_mean(df, "key", "value"))) == {1: 3.0, 2: None, 3: 1e9}
    assert dict(rows(relational.group_count_non_null(df, "key", "value"))) == {1: 2, 2: 0, None: 1, 3: 1}
    summary = {r[0]: r[1:] for r in rows(relational.measure_summary(df))}
    assert summary[1] == (3, 2, 6.0, 2.0, 4.0, 3.0)
    assert summary[2] == (1, 0, None, None, None, None)


def test_sorted_names_keep_case_and_spaces(spark):
    df = spark.createDataFrame([(1, "bob "), (1, "Bob"), (1, "bob"), (1, "bob"), (None, "x"), (2, "Émile")],
                               "dno int, ename string")
    got = {r[0]: (r[1], list(r[2])) for r in rows(
        relational.group_sorted_list(df, "dno", "ename", "enames", count_alias="n"))}
    assert got == {1: (4, ["Bob", "bob", "bob", "bob "]), 2: (1, ["Émile"])}
