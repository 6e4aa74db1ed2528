"""Structure of a graph: triangles, core numbers and strongly connected components.

Edges come as ``(src, dst)``; rows with a null end are ignored and repeats count once.
Loops save every round, and a rerun resumes from the last saved one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import keyed_cache, partitions_for
from tessera.operators.skew import copy_per_salt, hot_keys, join_splits, salt_rows, split_join
from tessera.state import RoundStore

#: Core numbers look only at what changed once the fallen vertices hold less than one in so many links.
FEW_LINKS = 4


def _whole(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def _ends(edges: DataFrame) -> DataFrame:
    """``(id)``: both ends of every edge, repeats included."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def _save_links(store: RoundStore, edges: DataFrame) -> None:
    """Save ``links (src, dst)``, each undirected link in both directions, and
    ``vertices (id, n_links)``."""
    if not store.done("links", 0):
        pairs = _whole(edges).filter("src <> dst") \
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
        both = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                 F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
        store.save("links", 0, pairs.select(both.alias("link")).select("link.*"))
    if not store.done("vertices", 0):
        linked = store.load("links", 0).select(F.col("src").alias("id"), F.lit(1).alias("n"))
        store.save("vertices", 0, linked.unionByName(_ends(_whole(edges)).withColumn("n", F.lit(0)))
                   .groupBy("id").agg(F.sum("n").alias("n_links")))


def triangle_counts(spark: SparkSession, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(id, n_links, n_triangles, clustering)`` of every vertex, direction ignored.

    Each link points from its end with fewer links to the one with more. A triangle then
    has exactly one corner from which both its links leave, and no vertex has more than
    ``sqrt(2 * links)`` of those, so a hub makes no quadratic number of pairs.
    """
    store = RoundStore(spark, state_dir)
    _save_links(store, edges)
    vertices = store.load("vertices", 0)
    if not store.done("upward", 0):
        size = vertices.select("id", "n_links")
        store.save("upward", 0, store.load("links", 0)
                   .join(size.withColumnsRenamed({"id": "src", "n_links": "src_links"}), "src")
                   .join(size.withColumnsRenamed({"id": "dst", "n_links": "dst_links"}), "dst")
                   .filter("(src_links, src) < (dst_links, dst)").select("src", "dst", "dst_links"))
    upward = store.load("upward", 0)
    first = upward.select("src", F.col("dst").alias("v"), F.col("dst_links").alias("v_links"))
    second = upward.select("src", F.col("dst").alias("w"), F.col("dst_links").alias("w_links"))
    corners = split_join(first, second, "src", join_splits(spark, first, second, "src"), ["v"], ["w"]) \
        .filter("(v_links, v) < (w_links, w)").select(F.col("src").alias("u"), "v", "w")
    triangles = corners.join(upward.select(F.col("src").alias("v"), F.col("dst").alias("w")), ["v", "w"])
    counts = triangles.select(F.explode(F.array("u", "v", "w")).alias("id")) \
        .groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    n, links = F.coalesce("n", F.lit(0)).cast("bigint"), F.col("n_links")
    return vertices.join(counts, "id", "left").select(
        "id", "n_links", n.alias("n_triangles"),
        F.when(links < 2, F.lit(0.0)).otherwise(2.0 * n / (links.cast("double") * (links - 1))).alias("clustering"))


def _kept_links(spark: SparkSession, store: RoundStore, name: str, round_no: int, key: str = "src") -> tuple[DataFrame, DataFrame]:
    """The saved table of links, kept by ``key`` for the joins of a loop, and the hot keys it is salted for."""
    saved, parts = store.load(name, round_no), partitions_for(store.size(name, round_no))
    if not store.done(f"{name}-hubs", round_no):
        store.save(f"{name}-hubs", round_no, hot_keys(spark, saved, key, partitions=parts))
    hubs = store.load(f"{name}-hubs", round_no)
    other = "dst" if key == "src" else "src"
    return keyed_cache(spark, salt_rows(saved, key, hubs, [other]), [key, "salt"], parts), hubs


def core_numbers(spark: SparkSession, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(id, core)``: the largest k for which a vertex is in the k-core, direction ignored.

    Every vertex starts from its number of links. In each round it takes the largest h for
    which h neighbours hold h or more; values only fall, and where none does they are the
    core numbers. A long chain takes a round per few of its vertices. Different values are
    at most ``sqrt(2 * links)``, which bounds what is ranked per vertex.

    Once the vertices that fell hold few of the links, only those neighbours are worked out
    again whose own value such a fall has passed; nothing changed for the others.
    """
    store = RoundStore(spark, state_dir)
    _save_links(store, edges)
    vertices = store.load("vertices", 0)
    links, hubs = _kept_links(spark, store, "links", 0)
    if not store.done("cores", 0):
        store.save("cores", 0, vertices.filter("n_links > 0")
                   .select("id", "n_links", F.col("n_links").alias("core"), F.col("n_links").alias("before")))
    n_links = store.load("links", 0).count()
    r = 0
    while store.read_note(f"fell-{r + 1:05d}"):
        r += 1
    fell = int(store.read_note(f"fell-{r:05d}") or n_links)
    from_largest = Window.partitionBy("id").orderBy(F.desc("core"))
    while fell:
        state = store.load("cores", r)
        if fell > n_links / FEW_LINKS:
            heard = copy_per_salt(state.select(F.col("id").alias("src"), "core"), "src", hubs) \
                .join(links, ["src", "salt"]).select(F.col("dst").alias("id"), "core")
        else:
            falls = state.filter("core < before").select(F.col("id").alias("src"), F.col("core").alias("now"), "before")
            passed = copy_per_salt(falls, "src", hubs).join(links, ["src", "salt"]).select(F.col("dst").alias("id"), "now", "before") \
                .join(state.select("id", "core"), "id").filter("now < core AND core <= before")
            heard = copy_per_salt(passed.select(F.col("id").alias("src")).distinct(), "src", hubs).join(links, ["src", "salt"]) \
                .join(state.select(F.col("id").alias("dst"), "core"), "dst").select(F.col("src").alias("id"), "core")
        held = heard.groupBy("id", "core").agg(F.count(F.lit(1)).alias("n")) \
            .select("id", F.least("core", F.sum("n").over(from_largest)).alias("h")).groupBy("id").agg(F.max("h").alias("h"))
        seen = store.save_observed("cores", r + 1, state.join(held, "id", "left").select(
            "id", "n_links", F.coalesce("h", "core").alias("core"), F.col("core").alias("before")),
            fell=F.coalesce(F.sum(F.when(F.col("core") < F.col("before"), F.col("n_links"))), F.lit(0)))
        fell = seen["fell"]
        r += 1
        store.write_note(f"fell-{r:05d}", str(fell))
    links.unpersist()
    alone = vertices.filter("n_links = 0").select("id", F.lit(0).cast("bigint").alias("core"))
    return store.load("cores", r).select("id", "core").unionByName(alone)


def _smallest_reaching(store: RoundStore, name: str, links: DataFrame, hubs: DataFrame, start: DataFrame,
                       source: str = "src", target: str = "dst") -> DataFrame:
    """``(id, label)``: the smallest label among the vertices from which each one can be
    reached, itself included; null where none has a label.

    ``links`` are kept by ``source`` (see :func:`_kept_links`). Only labels that changed in the
    last round travel on.
    """
    if not store.done(name, 0):
        store.save(name, 0, start.withColumn("moved", F.col("label").isNotNull()))
    r = 0
    while store.read_note(f"{name}-{r + 1:05d}"):
        r += 1
    while store.read_note(f"{name}-{r:05d}") != "0":
        state = store.load(name, r)
        sent = copy_per_salt(state.filter("moved").select(F.col("id").alias(source), "label"), source, hubs) \
            .join(links, [source, "salt"]).select(F.col(target).alias("id"), "label", F.lit(None).cast("bigint").alias("own"))
        found = state.select("id", "label", F.col("label").alias("own")).unionByName(sent) \
            .groupBy("id").agg(F.min("label").alias("label"), F.min("own").alias("own"))
        seen = store.save_observed(name, r + 1, found.select("id", "label", (~F.col("label").eqNullSafe(F.col("own")))
                                                             .alias("moved")), moved=F.count_if("moved"))
        r += 1
        store.write_note(f"{name}-{r:05d}", str(seen["moved"]))
    return store.load(name, r).select("id", "label")


def strongly_connected_components(spark: SparkSession, edges: DataFrame, state_dir: str) -> DataFrame:
    """``(id, component)``: vertices that can all reach each other, named by the smallest id.

    Each pass colours every vertex with the smallest id that reaches it. Those that reach
    that id back over their own colour are its component. Edges of found vertices, edges
    between colours and edges into dead ends lie on no further cycle and go, and the next
    pass works on the rest. The edges of a pass are kept where its rounds need them, so that
    only labels are shuffled.
    """
    store = RoundStore(spark, state_dir)
    if not store.done("edges", 0):
        store.save("edges", 0, _whole(edges).filter("src <> dst").distinct())
    k = 0
    while not store.load("edges", k).isEmpty():
        if not store.done("edges", k + 1):
            links, hubs = _kept_links(spark, store, "edges", k)
            colours = _smallest_reaching(store, f"forward-{k}", links, hubs, _ends(store.load("edges", k)).distinct()
                                         .withColumn("label", F.col("id")))
            if not store.done("within", k):
                from_colour = colours.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
                store.save("within", k, copy_per_salt(from_colour, "src", hubs).join(links, ["src", "salt"])
                           .join(colours.select(F.col("id").alias("dst"), F.col("label").alias("dst_label")), "dst")
                           .filter("src_label = dst_label").select("src", "dst"))
            links.unpersist()
            links, hubs = _kept_links(spark, store, "within", k, "dst")
            back = _smallest_reaching(store, f"backward-{k}", links, hubs, colours.select(
                "id", F.when(F.col("id") == F.col("label"), F.col("id")).alias("label")), "dst", "src")
            store.save("found", k, back.filter("label IS NOT NULL").withColumnRenamed("label", "component"))
            rest = back.filter("label IS NULL").select("id")
            open_edges = store.save("open", k, copy_per_salt(rest.withColumnRenamed("id", "dst"), "dst", hubs)
                                    .join(links, ["dst", "salt"]).join(rest.withColumnRenamed("id", "src"), "src", "left_semi")
                                    .select("src", "dst"))
            links.unpersist()
            entered = open_edges.select(F.col("dst").alias("src")).distinct()
            exited = open_edges.select(F.col("src").alias("dst")).distinct()
            store.save("edges", k + 1, open_edges.join(entered, "src", "left_semi").join(exited, "dst", "left_semi"))
        k += 1
    named = _ends(_whole(edges)).distinct().withColumn("component", F.col("id"))
    for i in range(k):
        named = named.unionByName(store.load("found", i))
    # A vertex that no pass put into a component is one of its own.
    return named.groupBy("id").agg(F.min("component").alias("component"))
