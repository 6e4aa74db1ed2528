"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of that bit in the hashes of
its word shingles, so texts that share most shingles differ in few bits. Fingerprints at
most a few bits apart are linked by a binary trie joined with itself: pairs of trie nodes
are followed downwards together, the bits in which they differ add up, and a pair is
dropped as soon as it differs in too many.

One trie over everything would visit too many pairs near its root, where all prefixes are
taken. The join therefore starts below it: the 64 bits are cut into blocks, and of
``max_bits + 2`` blocks at least two must be equal in any linked pair. For every choice of
two blocks Spark brings together the fingerprints that agree there, and each such bucket
is a subtree that one task joins with itself. A crowded bucket is cut into parts by a few
more bits, and every pair of parts that are close enough is joined by itself.

Only groups are wanted, not all pairs. So the closest pairs are linked first, and a pair of
trie nodes is not followed once everything below it is in one group: a large group of near
copies then costs about as much as its members, not as its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import save
from tessera.llm.textbytes import text_blocks
from tessera.operators.components import connected_components
from tessera.state import new_state_dir

HASH_SEED = 42

#: Fingerprints in a bucket from which it is divided among tasks.
CROWDED = 1 << 16

#: Pairs of trie nodes that a task follows at once.
NODE_PAIRS = 1 << 14


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of each run of ``shingle_words`` words joined by spaces, A-Z in lower case."""
    words = text.lower().split()
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.r_[0, gaps + 1].tolist()
    ends = np.r_[gaps, len(line)].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:])]


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint: bits set in more than half of the shingle hashes; 0 without words."""
    hashes = np.array(shingle_hashes(text, shingle_words), dtype=">u8")
    if len(hashes) == 0:
        return 0
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, *, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, fp)``: each document's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows, np.uint64)
            for row, data, offsets in text_blocks(batch.column(1)):
                content = data.tobytes()
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    out[row + i] = simhash(content[a:b], shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], [id_col, "fp"])

    docs = documents.select(id_col, text_col)
    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fp bigint")


def block_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks of the 64 bits."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


class Groups:
    """Which of a task's fingerprints are joined by the links found so far."""

    def __init__(self, n: int):
        self._group = np.arange(n)
        self._changes = np.arange(n)

    def hold(self, a_lo: np.ndarray, a_hi: np.ndarray, b_lo: np.ndarray, b_hi: np.ndarray) -> np.ndarray:
        """Whether all of each two ranges is in one group."""
        group, changes = self._group, self._changes
        return (group[a_lo] == group[b_lo]) & (changes[a_lo] == changes[a_hi - 1]) & (changes[b_lo] == changes[b_hi - 1])

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Add links; returns the places of those that joined two groups."""
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = x = parent.get(up, up)
            return x

        kept = []
        new = np.flatnonzero(self._group[a] != self._group[b])
        for at, x, y in zip(new.tolist(), self._group[a[new]].tolist(), self._group[b[new]].tolist()):
            rx, ry = root(x), root(y)
            if rx != ry:
                parent[rx] = ry
                kept.append(at)
        if kept:
            names = np.arange(len(self._group))
            names[list(parent)] = [root(x) for x in list(parent)]
            self._group = names[self._group]
            self._changes = np.r_[0, np.cumsum(self._group[1:] != self._group[:-1])]
        return np.array(kept, np.int64)


def trie_join(fps: np.ndarray, nodes: list[np.ndarray], max_bits: int,
              groups: Groups | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints at most ``max_bits`` apart, in chunks.

    ``nodes`` are the pairs of ranges ``[a_lo, a_hi, b_lo, b_hi]`` to join, each range sorted,
    so that every trie node below is a range too. Up to ``NODE_PAIRS`` node pairs are
    followed at once and the others wait, which bounds the memory. What ``groups`` holds in
    one group by then is left out.
    """
    zeros: dict[int, np.ndarray] = {}
    waiting = [(63, [*nodes, np.zeros(len(nodes[0]), np.int8)])]
    while waiting:
        bit, pairs = waiting.pop()
        if len(pairs[0]) > NODE_PAIRS:
            waiting.append((bit, [x[NODE_PAIRS:] for x in pairs]))
            pairs = [x[:NODE_PAIRS] for x in pairs]
        if groups:
            open_pairs = ~groups.hold(*pairs[:4])
            pairs = [x[open_pairs] for x in pairs]
        a_lo, a_hi, b_lo, b_hi, apart = pairs
        if len(a_lo) == 0:
            continue
        if bit < 0:
            yield a_lo, b_lo
            continue
        if bit not in zeros:
            zeros[bit] = np.r_[0, np.cumsum((fps >> np.uint64(bit)) & np.uint64(1) == 0)].astype(np.int32)
        below = zeros[bit]
        a_mid, b_mid = a_lo + below[a_hi] - below[a_lo], b_lo + below[b_hi] - below[b_lo]
        other = a_lo != b_lo
        steps = [(a_lo, a_mid, b_lo, b_mid, apart, None), (a_mid, a_hi, b_mid, b_hi, apart, None),
                 (a_lo, a_mid, b_mid, b_hi, apart + 1, None), (a_mid, a_hi, b_lo, b_mid, apart + 1, other)]
        parts = []
        for al, ah, bl, bh, d, only in steps:
            ok = (ah > al) & (bh > bl) & (d <= max_bits) & ((al != bl) | (ah - al > 1))
            ok = ok if only is None else ok & only
            parts.append([x[ok] for x in (al, ah, bl, bh, d)])
        waiting.append((bit - 1, [np.concatenate(x) for x in zip(*parts)]))


def spanning_links(fps: np.ndarray, nodes: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough of the pairs that :func:`trie_join` finds to connect each group."""
    groups, found = Groups(len(fps)), [np.zeros((2, 0), np.int64)]
    for bits in range(1, max_bits + 1):
        for a, b in trie_join(fps, nodes, bits, groups):
            kept = groups.join(a, b)
            found.append(np.stack([a[kept], b[kept]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def divided(spark: SparkSession, buckets: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, key, side)``: the fingerprints to join, by the key at which they meet.

    Those of side 0 are joined with each other, those of side 1 with those of side 2. A
    bucket of more than ``CROWDED`` fingerprints is divided by those of its bits that halve
    it best; a fingerprint then meets each part that differs in at most ``max_bits`` of them.
    """
    crowded = save(spark, buckets.groupBy("choice", "bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED),
                   "simhash-crowded")
    if crowded.rows.isEmpty():
        return buckets.select("fp", F.xxhash64("choice", "bucket").alias("key"), F.lit(0).alias("side"))
    ones = [F.struct(F.abs(2 * F.sum(F.shiftright("fp", b).bitwiseAND(F.lit(1))) - F.count(F.lit(1))), F.lit(b).alias("bit"))
            for b in range(64)]
    cuts = (buckets.join(crowded.for_join(), ["choice", "bucket"]).groupBy("choice", "bucket")
            .agg(F.array_sort(F.array(*ones)).alias("ones"), F.ceil(F.log2(F.max("n") / CROWDED)).cast("int").alias("depth"))
            .select("choice", "bucket", F.slice("ones.bit", F.lit(1), F.col("depth")).alias("bits"),
                    F.expr(f"filter(sequence(0, shiftleft(1, depth) - 1), x -> bit_count(x) <= {max_bits})").alias("flips")))
    part = F.expr("aggregate(bits, 0, (p, b) -> 2 * p + cast(shiftright(fp, b) & 1 as int))")
    other = F.col("part").bitwiseXOR(F.col("flip"))
    return (buckets.join(save(spark, cuts, "simhash-cuts").for_join(), ["choice", "bucket"], "left")
            .select("fp", "choice", "bucket", F.coalesce(part, F.lit(0)).alias("part"),
                    F.explode(F.coalesce("flips", F.array(F.lit(0)))).alias("flip"))
            .select("fp", F.xxhash64("choice", "bucket", F.least("part", other), "flip").alias("key"),
                    F.when(F.col("flip") == 0, 0).when(F.col("part") < other, 1).otherwise(2).alias("side")))


def fingerprint_links(spark: SparkSession, distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)``: links between the distinct fingerprints ``fp`` that are at most
    ``max_bits`` apart, enough of them to connect each group."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(max_bits)])
    buckets = (distinct.select("fp", F.posexplode(masks).alias("choice", "mask"))
               .select("fp", "choice", F.col("fp").bitwiseAND(F.col("mask")).alias("bucket")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> pa.RecordBatch:
            fp, key, side = (table.column(c).to_numpy() for c in ("fp", "key", "side"))
            lo = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (side[1:] != side[:-1])])
            hi = np.r_[lo[1:], len(fp)]
            alone = np.flatnonzero((side[lo] == 0) & (hi - lo > 1))
            first = np.flatnonzero((side[lo[:-1]] == 1) & (side[lo[1:]] == 2) & (key[lo[:-1]] == key[lo[1:]]))
            a, b = np.r_[alone, first], np.r_[alone, first + 1]
            i, j = spanning_links(fp.view(np.uint64), [lo[a], hi[a], lo[b], hi[b]], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(fp[i]), pa.array(fp[j])], ["src", "dst"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            # A key may go on in the next batch: its rows wait for the rest.
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if held and (cut or held[-1].column("key")[-1].as_py() != key[0]):
                yield linked(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield linked(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield linked(pa.Table.from_batches(held))

    # Signed order puts the fingerprints with the top bit set first; sorting by that bit's
    # complement keeps every subtree's range in trie order.
    trie_order = F.col("fp").bitwiseXOR(F.lit(-(1 << 63)))
    return (divided(spark, buckets, max_bits).repartition("key").sortWithinPartitions("key", "side", trie_order)
            .mapInArrow(run, "src bigint, dst bigint"))


def near_duplicates(spark: SparkSession, documents: DataFrame, *, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fp, component)``: each document with its fingerprint and its group of
    near duplicates, named by the group's smallest id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and a
    group is everything reachable over links. Null, empty and blank texts have the
    fingerprint 0 and are linked like any other. Rows that repeat an id each come back.
    Ids are integers; a row without one is in the group of its fingerprint but never
    names it, and a group of such rows has no name.
    """
    docs = save(spark, fingerprints(documents, shingle_words=shingle_words, id_col=id_col, text_col=text_col),
                "simhash-documents").rows
    distinct = save(spark, docs.groupBy("fp").agg(F.min(id_col).cast("bigint").alias("smallest")),
                    "simhash-fingerprints").rows
    groups = connected_components(spark, fingerprint_links(spark, distinct.select("fp"), max_bits),
                                  new_state_dir(spark, "simhash-groups"))
    member = distinct.join(groups.withColumnRenamed("id", "fp"), "fp", "left") \
        .select("fp", "smallest", F.coalesce("component", "fp").alias("group"))
    names = member.groupBy("group").agg(F.min("smallest").alias("component"))
    named = save(spark, member.join(names, "group").select("fp", "component"), "simhash-components")
    return docs.join(named.for_join(), "fp").select(id_col, "fp", "component")
