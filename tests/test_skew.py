"""Salted joins split hot keys and return exactly the rows of a plain join."""


from tessera.operators import matrix
from tessera.operators.skew import copy_per_salt, hot_keys, join_splits, salt_rows, split_join

from helpers import rows


def test_hub_is_split_and_join_is_unchanged(spark):
    # One hub source holds a third of the rows; the rest are spread thinly.
    hub = [(7, d) for d in range(3000)]
    rest = [(100 + s, s % 50) for s in range(6000)]
    edges = spark.createDataFrame(hub + rest + [(7, 1), (7, 1)], "src bigint, dst bigint")
    hot = hot_keys(spark, edges, "src")
    found = dict(rows(hot))
    assert set(found) == {7} and found[7] > 1
    salted = salt_rows(edges, "src", hot, ["dst"])
    assert salted.filter("src = 7").select("salt").distinct().count() == found[7]
    front = spark.createDataFrame([(7, "a"), (100, "b"), (5, "c")], "src bigint, tag string")
    joined = copy_per_salt(front, "src", hot).join(salted, ["src", "salt"]).select("src", "tag", "dst")
    plain = front.join(edges, "src").select("src", "tag", "dst")
    assert sorted(rows(joined)) == sorted(rows(plain))


def test_dense_inner_index_product_unchanged(spark):
    m = [(i, 0, 1.0) for i in range(2000)] + [(i, i % 30 + 1, 0.5) for i in range(2000)]
    n = [(0, j, 2.0) for j in range(40)] + [(k, k, -1.0) for k in range(31)]
    M = spark.createDataFrame(m, "i bigint, j bigint, v double")
    N = spark.createDataFrame(n, "i bigint, j bigint, v double")
    hot = matrix.dense_inner_indices(spark, M, N)
    assert [k for k, _, _ in rows(hot)] == [0]
    assert sorted(rows(matrix.multiply(M, N, hot))) == sorted(rows(matrix.multiply(M, N)))


def test_no_part_of_a_join_makes_more_than_twice_a_fair_share(spark, data_root):
    """Walks through hubs and products of dense indices, at 16 partitions."""
    edges = spark.read.parquet(str(data_root / "sf0.01" / "graph_edges.parquet")).groupBy("src", "dst").count()
    entries = spark.read.parquet(str(data_root / "sf0.01" / "matrix_entries.parquet"))
    m, n = matrix.factor_rows(matrix.matrix_rows(entries, "M"), matrix.matrix_rows(entries, "N"))
    # A third join whose heaviest key is common on both sides, beside keys without a partner.
    both = spark.range(3000).selectExpr("if(id < 1000, 0, id) AS k", "id AS a")
    other = spark.range(2500).selectExpr("if(id < 700, 0, id + 1500) AS k", "id AS b")
    joins = [(edges.selectExpr("src AS a", "dst AS k"), edges.selectExpr("src AS k", "dst AS b"), ["a"], ["b"]),
             (m, n, ["i", "mv"], ["j", "nv"]), (both, other, ["a"], ["b"])]
    for left, right, left_by, right_by in joins:
        splits = join_splits(spark, left, right, "k", partitions=16)
        joined = split_join(left, right, "k", splits, left_by, right_by)
        parts = [r["count"] for r in joined.groupBy("k", "left_part", "right_part").count().collect()]
        plain = left.join(right, "k")
        assert max(parts) <= 2 * sum(parts) / 16
        total = "count(*)", "sum(hash(*))"
        assert joined.select(plain.columns).selectExpr(*total).first() == plain.selectExpr(*total).first()


def test_bfs_with_salted_hub_matches_plain_search(spark, scratch, monkeypatch):
    from tessera.operators import layout, partition

    # Tiny partitions make the hub hot, so the loop runs its salted join.
    monkeypatch.setattr(layout, "BYTES_PER_PARTITION", 512)
    hub = [(1, d) for d in range(2, 400)]
    chain = [(d, d + 1000) for d in range(2, 400, 7)] + [(1400, 1401), (5, 1)]
    edges = spark.createDataFrame(hub + chain + [(1, 3)] * 5, "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,), (1400,)], "id bigint")
    got = {r.id: (r.label, r.depth) for r in partition.seeded_bfs(
        spark, edges, seeds, f"{scratch}/salted", max_hops=3, prefer="min").collect()}
    assert spark.read.parquet(f"{scratch}/salted/hubs/round=00000").count() == 1
    out = {}
    for s, d in hub + chain:
        out.setdefault(s, []).append(d)
    best = {}
    for seed in (1, 1400):
        frontier, dist = [seed], {seed: 0}
        while frontier:
            nxt = []
            for u in frontier:
                for v in out.get(u, []):
                    if v not in dist and dist[u] < 3:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        for v, dd in dist.items():
            if v not in best or (dd, seed) < best[v]:
                best[v] = (dd, seed)
    assert got == {v: (s_, dd) for v, (dd, s_) in best.items()}


def test_kept_table_is_sorted_by_its_key(spark):
    from tessera.operators.layout import keyed_cache

    kept = keyed_cache(spark, spark.range(0, 5000, 1, 4).selectExpr("id * 7919 % 5000 AS k"), "k", 3)
    parts = kept.rdd.map(lambda r: r.k).glom().collect()
    kept.unpersist()
    assert len(parts) == 3 and all(p == sorted(p) for p in parts)
