"""Spelling variants against a brute-force search, on made-up words."""

import gc
import random
import re
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import spelling
from tessera.llm.spelling import spelling_groups


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(texts, least_chars, least_n, ratio):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= least_chars)
    words = {w: n for w, n in counts.items() if n >= least_n}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return rows


def texts(seed):
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abeÉé") for _ in range(rnd.choice((1, 3, 4, 5, 6)))) for _ in range(150)]
    words += ["x" * 3000, "x" * 2999 + "Z", "x" * 3001, "colour", "color", "colours", "ÿÿÿÿ", "ÿÿÿ"]
    weight = [rnd.choice((1, 1, 2, 12, 70)) for _ in words]
    drawn = rnd.choices(words, weight, k=6000)
    return [None, "", "?!", "1 2"] + ["".join(w.upper() + rnd.choice([" ", "\n", "1", "日"]) for w in drawn[i:i + 50])
                                      for i in range(0, len(drawn), 50)]


@pytest.mark.parametrize("bucket_words", [100_000, 40])
def test_variants_match_brute_force(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
    made = texts(bucket_words)
    # Extra columns with the operator's own names, and repeated rows.
    docs = spark.createDataFrame([(t, "w", i) for i, t in enumerate(made + made[-3:])], "text string, word string, n int")
    got = [tuple(r) for r in spelling_groups(spark, docs, least_chars=3, least_n=2, ratio=2).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(made + made[-3:], 3, 2, 2)
    assert any(r[1] and r[2] != r[1] for r in got)


def test_no_documents_give_no_words(spark):
    assert spelling_groups(spark, spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_groups(spark, spark.createDataFrame([], "text string"), ratio=1)


def test_a_bucket_is_searched_in_turns_that_leave_nothing_behind(monkeypatch):
    kept = []

    class Watched(spelling.Letters):
        def __init__(self, words):
            super().__init__(words)
            kept.append(weakref.ref(self))
            assert len(words) <= 3 + 4 and sum(ref() is not None for ref in kept) <= 2

    monkeypatch.setattr(spelling, "Letters", Watched)
    monkeypatch.setattr(spelling, "SEARCHING_WORDS", 4, raising=False)
    words = ["colour", "color", "colours", "honour", "honor", "honours", "colon", "hour", "cool", "colors"]
    gc.disable()
    try:
        found = {(words[a], words[b]) for some in spelling.near_pairs(pa.array(words), np.arange(3)) for a, b in zip(*some)}
        assert len(kept) == 3 and not any(ref() for ref in kept)
    finally:
        gc.enable()
    assert found == {("color", "colour"), ("colour", "color"), ("colours", "colour"), ("colour", "colours"),
                     ("colon", "color"), ("colors", "color"), ("colors", "colours")}
