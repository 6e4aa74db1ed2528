"""Grouping the spelling variants of words: each rare word and the common word it comes from.

Words one edit apart are found in a trie over letter counts. The alphabet is dealt into
groups, and a word goes down one level for each group, by how many of its letters belong
there. One inserted, deleted or replaced letter changes these counts by at most one surplus
and one deficit, so a depth-first search for a word follows its own branch at every level
and spends each of the two at most once. All words of a task search together, one array step
for each branch. In the leaf they reach, a word meets those that share its first or
its second half, one of which every single edit leaves alone, and the edit is verified.

Spark deals the trie out by its first levels. A word visits every bucket that one edit can
lead to, and each bucket answers with a count and its best find instead of its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import save
from tessera.llm.textbytes import RangeHashes, mixed

#: Letters by trie level, about equally frequent in English; all others share a last level.
LETTER_GROUPS = ("e", "tj", "ax", "oq", "iz", "nk", "sv", "hb", "ry", "dlw", "cug", "mfp")
#: Words that a bucket of the trie should hold at most. Deeper levels part larger ones.
BUCKET_WORDS = 100_000
#: Words of a bucket that search it at once, some 500 bytes each.
SEARCHING_WORDS = 1 << 16
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 1 << 18


def word_counts(documents: DataFrame, least_chars: int = 6, least_n: int = 5, text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts, A-Z in lower case, with their occurrences."""
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_chars)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Lower-casing bytes changes A-Z alone.
                    counts.update(run.findall(text.as_py().encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return (documents.select(text_col).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_n))


def expanded(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(range, value)`` for every value of every range from start to end."""
    sizes = ends - starts
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[row]


class Letters:
    """The words of one bucket as a single array of code points."""

    def __init__(self, words: pa.Array):
        self.points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.end = np.cumsum(self.length)
        self.start = self.end - self.length
        hashes = RangeHashes(mixed(self.points.astype(np.uint64), 1))
        # Halves of a word as they are cut if it is the longer of two, and if it is one letter short.
        self.halves = []
        for longest in (self.length, self.length + 1):
            half = longest // 2
            self.halves.append((hashes(self.start, np.minimum(self.start + half, self.end)),
                                hashes(np.maximum(self.end - (longest - half), self.start), self.end)))

    def group_counts(self) -> np.ndarray:
        """How many letters of each group every word has."""
        levels = len(LETTER_GROUPS) + 1
        group = np.full(128, levels - 1)
        for level, letters in enumerate(LETTER_GROUPS):
            group[[ord(letter) for letter in letters]] = level
        level = np.where(self.points < 128, group[self.points & 127], levels - 1)
        word = np.repeat(np.arange(len(self.length)), self.length)
        return np.bincount(word * levels + level, minlength=len(self.length) * levels).reshape(-1, levels)

    def shared(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """Letters that words ``a`` and ``b`` have in common from their first or last one on."""
        at, other, step = (self.start[a], self.start[b], 1) if forward else (self.end[a] - 1, self.end[b] - 1, -1)
        limit, n = np.minimum(self.length[a], self.length[b]), np.zeros(len(a), np.int64)
        going = np.flatnonzero(limit > 0)
        while len(going):
            going = going[self.points[at[going] + step * n[going]] == self.points[other[going] + step * n[going]]]
            n[going] += 1
            going = going[n[going] < limit[going]]
        return n

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether exactly one inserted, deleted or replaced letter tells ``a`` from ``b``."""
        ahead, longest = self.shared(a, b, True), np.maximum(self.length[a], self.length[b])
        return (ahead < longest) & (ahead + self.shared(a, b, False) >= longest - 1)


def near_pairs(words: pa.Array, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(word, near)`` index pairs: every word with each ``home`` word that is one edit away.

    A bucket has several times as many visitors as words of its own, so words search in
    turns, and only those of one turn are kept as letters beside the ``home`` words.
    """
    for start in range(0, len(words), SEARCHING_WORDS):
        turn = np.arange(start, min(start + SEARCHING_WORDS, len(words)))
        for a, b in pairs_with_first(words.take(pa.array(np.concatenate([home, turn]))), len(home)):
            yield turn[a - len(home)], home[b]


def pairs_with_first(words: pa.Array, n_home: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(word, near)`` index pairs: every later word with each of the first ``n_home`` that is one edit away."""
    home = np.arange(n_home)
    letters = Letters(words)
    counts = letters.group_counts()
    width = int(counts.max(initial=0)) + 2  # No child has the last number, so -1 finds none.
    node, levels = np.zeros(len(home), np.int64), []
    for level in range(counts.shape[1]):
        children, node = np.unique(node * width + counts[home, level], return_inverse=True)
        levels.append(children)

    def key(leaf: np.ndarray, half: np.ndarray) -> np.ndarray:
        return mixed(half + mixed(leaf.astype(np.uint64), 2))

    index = {}
    for short in (0, 1):
        for side in (0, 1):
            keys = key(node, letters.halves[short][side][home])
            order = np.argsort(keys)
            index[short, side] = keys[order], home[order]

    # A stack, as a function that calls itself would keep all these arrays alive after its end.
    seeking = np.arange(n_home, len(words))
    open_branches = [(0, seeking, np.zeros(len(seeking), np.int64), 0, 0)] if n_home else []
    while open_branches:
        level, word, node, surplus, deficit = open_branches.pop()
        if level == len(levels):
            # A surplus alone makes the leaf's words one letter longer, a deficit alone one shorter.
            mine, theirs = int(surplus > deficit), int(deficit > surplus)
            for side in (0, 1):
                keys, found = index[theirs, side]
                wanted = key(node, letters.halves[mine][side][word])
                row, at = expanded(np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right"))
                a, b = word[row], found[at]
                if side:  # Words with equal first halves have met already.
                    new = letters.halves[mine][0][a] != letters.halves[theirs][0][b]
                    a, b = a[new], b[new]
                good = letters.one_edit(a, b)
                yield a[good], b[good]
            continue
        for step in (0, 1, -1):
            if (step == 1 and surplus) or (step == -1 and deficit):
                continue
            child = node * width + counts[word, level] + step
            at = np.minimum(np.searchsorted(levels[level], child), len(levels[level]) - 1)
            hit = levels[level][at] == child
            if hit.any():
                open_branches.append((level + 1, word[hit], at[hit], surplus + (step == 1), deficit + (step == -1)))


def first_counts(levels: int) -> list[Column]:
    """A word's letters in each of the first ``levels`` groups."""
    return [F.length("word") - F.length(F.translate("word", group, "")) for group in LETTER_GROUPS[:levels]]


def trie_levels(words: DataFrame) -> int:
    """How many levels part the trie into subtrees of at most ``BUCKET_WORDS`` words, if that is possible."""
    for levels in range(2, len(LETTER_GROUPS), 2):
        largest = words.groupBy(*first_counts(levels)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= BUCKET_WORDS:
            return levels
    return len(LETTER_GROUPS)


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``(word, n, n_near, near, near_n)``: how many words are one edit from each, and the most frequent one.

    ``words`` are distinct, with their occurrences ``n``. Of equally frequent ones ``near``
    is the first in code-point order.
    """
    levels = trie_levels(words)
    buckets = 1 + 2 * words.count() // BUCKET_WORDS
    counts = first_counts(levels)
    zero = [0] * levels
    moves = [zero] + [[sign * (i == k) for k in range(levels)] for i in range(levels) for sign in (1, -1)] \
        + [[(i == k) - (j == k) for k in range(levels)] for i in range(levels) for j in range(levels) if i != j]
    places = [F.pmod(F.xxhash64(*[count + F.lit(step) for count, step in zip(counts, move)]), F.lit(buckets))
              for move in moves]
    visits = (words.select("word", "n", places[0].alias("home"), F.explode(F.array_distinct(F.array(*places))).alias("bucket")))

    def search(bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        word, n = bucket["word"].combine_chunks(), bucket["n"].to_numpy()
        if isinstance(word, pa.ChunkedArray):
            word = pa.concat_arrays(word.chunks)
        at_home = bucket["home"].to_numpy() == bucket["bucket"].to_numpy()
        place = np.empty(len(n), np.int64)
        place[pc.sort_indices(word).to_numpy()] = np.arange(len(n))
        n_near, best = np.zeros(len(n), np.int64), np.full(len(n), -1)
        for a, b in near_pairs(word, np.flatnonzero(at_home)):
            n_near += np.bincount(a, minlength=len(n))
            # Of each word's finds keep the best, and compare it with the best so far.
            order = np.lexsort((place[b], -n[b], a))
            a, b = a[order], b[order]
            first = np.r_[True, a[1:] != a[:-1]][:len(a)]
            a, b = a[first], b[first]
            old = best[a]
            better = (old < 0) | (n[b] > n[old]) | ((n[b] == n[old]) & (place[b] < place[old]))
            best[a[better]] = b[better]
        # A word is heard of from its home, and from wherever else it has near words.
        said = np.flatnonzero(at_home | (n_near > 0))
        near = pa.array(best[said], mask=best[said] < 0)
        return pa.table({"word": word.take(pa.array(said)), "n": n[said], "n_near": n_near[said],
                         "near": word.take(near), "near_n": pa.array(n).take(near)})

    found = visits.groupBy("bucket").applyInArrow(search, "word string, n bigint, n_near bigint, near string, near_n bigint")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near"))).alias("best")
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
            .select("word", "n", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")))


def spelling_groups(spark: SparkSession, documents: DataFrame, *, least_chars: int = 6, least_n: int = 5,
                    ratio: int = 5, text_col: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: the words of all texts with their usual spelling.

    Words are runs of Latin letters, A-Z in lower case, with at least ``least_chars`` letters
    and ``least_n`` occurrences ``n``. ``n_near`` counts the words one edit away. ``form`` is
    the most frequent of them, the first in code-point order of several, if it occurs at
    least ``ratio`` times as often as the word; else it is null. ``root`` is where the forms
    of forms end, or the word itself.

    Null and empty texts have no words. Repeated rows count each time, letters in a run of
    any length are looked at, an empty table gives no rows, and other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("forms lead to an end only if each is at least twice as frequent as the last")
    words = save(spark, word_counts(documents, least_chars, least_n, text_col), "spelling-words").rows
    common = F.col("near_n") >= ratio * F.col("n")
    found = save(spark, near_words(spark, words).withColumn("form", F.when(common, F.col("near"))), "spelling-near").rows

    # Each round doubles the forms that a link leads over, until every link ends at a root.
    links = save(spark, found.filter("form is not null").select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        further = links.for_join().select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = save(spark, links.rows.join(further, "root", "left"), "spelling-links")
        if longer.rows.filter("next is not null").isEmpty():
            break
        links = save(spark, longer.rows.select("word", F.coalesce("next", "root").alias("root")), "spelling-links")
    return found.join(links.for_join(), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n"))
