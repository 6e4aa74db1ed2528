"""Shards and rearranged texts, on small documents made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import sharding
from tessera.llm.infilling import LineEnds, move_middles, restored
from tessera.llm.sharding import assign_shards


def documents(spark, rows):
    """The rows as documents, with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows],
                                 "doc_id long, text string, shard int, form string").repartition(3)


@pytest.mark.parametrize("part_bytes", [256 << 20, 3000])
def test_shards_are_even_and_numbered(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(sharding, "PART_BYTES", part_bytes)
    rnd = random.Random(3)
    # A third of all rows are copies of one text.
    rows = [(i, rnd.choice([None, "", "é" * rnd.randint(1, 300), "copy " * 30, "copy " * 30])) for i in range(2000)]
    got = assign_shards(spark, documents(spark, rows), shards=9).collect()
    assert Counter((r.document.doc_id, r.document.text) for r in got) == Counter(rows)
    assert all(r["size"] == len((r.document.text or "").encode()) + 16 for r in got)
    size, slots, copies = Counter(), defaultdict(list), set()
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        if r.document.text == "copy " * 30:
            copies.add(r.shard)
    share = sum(size.values()) / 9
    assert sorted(size) == list(range(9))
    assert max(abs(size[s] - share) for s in size) < 620 + 0.002 * share
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(copies) - min(copies) == len(copies) - 1


def test_shards_of_odd_tables(spark):
    assert assign_shards(spark, documents(spark, [])).count() == 0
    twice = assign_shards(spark, documents(spark, [(1, "a"), (1, "a"), (None, "b" * 5000), (None, None)]), shards=3).collect()
    assert len(twice) == 4 and len({(r.shard, r.slot) for r in twice}) == 4
    assert len({r.shard for r in twice if r.document.doc_id == 1}) == 1


def test_line_ends_match_a_pattern():
    rnd = random.Random(4)
    for _ in range(300):
        text = "".join(rnd.choice("\n\n\x0b\x8aé日a ") for _ in range(rnd.randint(0, 40)))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        ends = LineEnds(text.encode())
        assert ends.n == len(lines)
        assert [ends.end(k) for k in range(len(lines) + 1)] == [len("".join(lines[:k]).encode()) for k in range(len(lines) + 1)]


def test_middles_move_and_come_back(spark):
    rnd = random.Random(5)
    texts = [None, "", "\n", "no newline", "has <S> in it\n", "<" * 9 + "\n<S\n>M>", "ü\n" * 400_000] + [
        "".join(rnd.choice(["a\n", "é日", "\n", "<P", "> ", "x" * 20]) for _ in range(rnd.randint(1, 30))) for _ in range(200)]
    rows = list(enumerate(texts)) + [(3, "other text of one id\n"), (None, "a\nb")]
    expected = Counter()
    for i, text in rows:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80:
            expected[i, len(lines), "plain", None, None, text, text] += 1
            continue
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "spm" if h[3] % 100 < 50 else "psm"
        output = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
        expected[i, len(lines), form, len(p), len(m), output, text] += 1
    got = move_middles(documents(spark, rows), percent=80).withColumn("back", restored(F.col("form"), F.col("output")))
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert {k[2] for k in expected} == {"plain", "psm", "spm"}
    assert move_middles(documents(spark, [])).count() == 0
