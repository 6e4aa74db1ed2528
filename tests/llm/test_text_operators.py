"""The text operators against brute-force versions, on small made-up documents.

All texts, labels and pages here are invented for the tests, odd characters included.
"""

import base64
import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (decontaminate, lines, packing, passages, quality_classifier, repetition, simhash, substrings,
                         token_counts, warc)
from tessera.state import new_state_dir

ODD = [None, "", " \n\t ", "one", "É É é", "a\nb\n\nc", "x" * 3000]


def corpus(seed, words=60, size=70):
    """Documents that share passages, whole texts and near copies, with odd ones between."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(words)]
    passage = [[rnd.choice(vocabulary) for _ in range(rnd.choice((13, 14, 20, 60)))] for _ in range(6)]
    texts = list(ODD)
    for _ in range(size):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            parts += rnd.choice(passage) if rnd.random() < 0.5 else [rnd.choice(vocabulary) for _ in range(rnd.randint(1, 40))]
        texts.append("".join(w + rnd.choice([" ", " ", " ", "\n", ", "]) for w in parts))
    texts += [texts[10], texts[11], texts[10]]
    ids = rnd.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def frame(spark, rows):
    """The rows as documents, with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, start int").repartition(3)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def removed(units, gone):
    return [u for u, g in zip(units, gone) if not g]


def test_contamination_matches_brute_force(spark):
    rows = corpus(1)
    rnd = random.Random(2)
    long = [t.replace(",", "!").title() for _, t in rows if t and len(t.split()) > 20]
    items = [(10, " ".join(long[0].split()[3:30])), (9, long[5]), (9, "one"), (7, ""), (None, long[3]), (5, None), (11, rows[20][1])]
    word = lambda t: [w for w in "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else c if c.isalnum() or ord(c) > 127 else " " for c in t or "").split(" ") if w]
    windows = defaultdict(set)
    for item, text in items:
        w = word(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(item)
    expected = {}
    for i, text in rows:
        w = word(text)
        hit, found = [False] * len(w), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if k + n <= len(w) and tuple(w[k:k + n]) in windows:
                    hit[k:k + n] = [True] * n
                    found |= windows[tuple(w[k:k + n])]
        ids = sorted(str(x) for x in found if x is not None)
        expected[i] = (len(w), sum(hit), len(ids), ids, sum(hit) > 0 and 20 * sum(hit) >= len(w))
    rnd.shuffle(items)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(decontaminate.contamination(spark, frame(spark, rows), benchmark)) == expected
    twice = decontaminate.contamination(spark, frame(spark, [(1, "one"), (1, "one"), (1, "two")]), benchmark)
    assert sorted(r.n_hit for r in twice.collect()) == [0, 1, 1]


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [1 << 16, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rows = corpus(3)
    rows += [(2000 + i, " ".join(("word%d" % (k if k != 7 * i else -i)) for k in range(300))) for i in range(30)]
    prints = {i: brute_simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for a in prints:
            group[a] = min(group[b] for b in prints if bin(prints[a] ^ prints[b]).count("1") <= 4)
        if group == before:
            break
    got = by_id(simhash.near_duplicates(spark, frame(spark, rows)))
    assert {i: fp % 2**64 for i, (fp, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == group
    assert len(set(group.values())) < len(group)


def test_trie_join_finds_all_close_pairs():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = sum(np.uint64(1) << rng.integers(0, 64, (40, 20), dtype=np.uint64) for _ in range(3))
    fps = np.unique(np.r_[base, (base[:, None] ^ flips).ravel()])
    whole = [np.array([x]) for x in (0, len(fps), 0, len(fps))]
    a, b = (np.concatenate(x) for x in zip(*simhash.trie_join(fps, whole, 4)))
    apart = np.bitwise_count(fps[:, None] ^ fps[None, :])
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == \
        {frozenset(p) for p in np.argwhere(apart <= 4).tolist() if p[0] != p[1]}


def test_large_group_is_linked_without_all_its_pairs(monkeypatch):
    fps = np.arange(1 << 14, dtype=np.uint64) << np.uint64(30)  # 12 million pairs at most 4 bits apart
    seen, join = [], simhash.Groups.join
    monkeypatch.setattr(simhash.Groups, "join", lambda self, a, b: seen.append(len(a)) or join(self, a, b))
    a, b = simhash.spanning_links(fps, [np.array([x]) for x in (0, len(fps), 0, len(fps))], 4)
    assert len(a) == len(fps) - 1 and np.bitwise_count(fps[a] ^ fps[b]).max() <= 4
    assert max(seen) <= simhash.NODE_PAIRS and sum(seen) < 14 * len(fps)


def test_repeated_strings_match_brute_force(spark):
    rows = corpus(5)
    count = Counter(t[k:k + 200] for t in ((t or "").encode() for _, t in rows) for k in range(len(t) - 199))
    expected = {}
    for i, text in rows:
        t = (text or "").encode()
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if count[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        expected[i] = (len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(removed(t, gone)))
    assert sum(e[1] for e in expected.values()) > 3000
    got = by_id(substrings.remove_repeated_strings(spark, frame(spark, rows)))
    assert {i: (*x[:3], bytes(x[3])) for i, x in got.items()} == expected


@pytest.mark.parametrize("bucket_rows, copies", [(2000, 100), (3, 100), (3, 5)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, bucket_rows, copies):
    monkeypatch.setattr(passages, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(passages, "COPIES", copies)
    rows, first = corpus(6), {}
    # Large groups: copies of a long and of a short text, and near copies with one word changed.
    words = [f"w{k}" for k in range(120)]
    rows += [(1000 + i, " ".join(words)) for i in range(20)] + [(1100 + i, "a short text") for i in range(20)]
    rows += [(1200 + i, " ".join(words[:5 * i] + ["new"] + words[5 * i + 1:])) for i in range(20)]
    for i, t in sorted(rows, key=lambda r: r[0]):
        w = (t or "").encode().split()
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    expected = {}
    for i, t in rows:
        w = (t or "").encode().split()
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone[k:k + 13] = [True] * 13
        expected[i] = (len(w), sum(gone), b" ".join(removed(w, gone)).decode())
    assert by_id(passages.remove_repeated_passages(spark, frame(spark, rows))) == expected


def test_rows_with_one_id_lose_only_their_own_repeated_passages(spark):
    long, other = " ".join(f"a{k}" for k in range(50)), " ".join(f"b{k}" for k in range(50))
    rows = [(1, long), (2, long), (2, other), (2, other), (3, other)]
    got = Counter(tuple(r)[:3] for r in passages.remove_repeated_passages(spark, frame(spark, rows)).collect())
    assert got == {(1, 50, 0): 1, (2, 50, 50): 1, (2, 50, 0): 2, (3, 50, 50): 1}


def test_rows_with_one_id_are_documents_of_their_own(spark):
    rnd = random.Random(12)
    long, other = (" ".join(str(rnd.random()) for _ in range(30)) for _ in range(2))
    rows = [(1, long), (2, long), (2, other), (2, "short"), (3, other + "\nnew"), (4, "twice"), (4, "twice")]
    got = Counter((r.doc_id, r.n_bytes, r.n_removed) for r in substrings.remove_repeated_strings(spark, frame(spark, rows)).collect())
    n, m = len(long), len(other)
    assert got == Counter([(1, n, n), (2, n, n), (2, m, m), (2, 5, 0), (3, m + 4, m), (4, 5, 0), (4, 5, 0)])
    left = Counter((r.doc_id, r.n_lines, r.kept) for r in lines.remove_repeated_lines(spark, frame(spark, rows)).collect())
    assert left == Counter([(1, 1, long), (2, 1, ""), (2, 1, other), (2, 1, "short"), (3, 2, "new"), (4, 1, "twice"), (4, 1, "twice")])


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_repeated_lines_match_brute_force(spark):
    rnd = random.Random(7)
    base = ["".join(rnd.choice("abcdé ") for _ in range(n)) for n in (20, 21, 31, 32, 33, 63, 64, 65, 128, 129, 300)]
    rows = [(i, t) for i, t in enumerate(ODD)]
    for i in range(50):
        text = []
        for _ in range(5):
            line = rnd.choice(base)
            k = rnd.randrange(len(line))
            text.append(rnd.choice([line, line[:k] + "x" + line[k + 1:], line[:k] + line[k + 1:], line[:k] + "y" + line[k:], line[:9]]))
        rows.append((100 + i * 7 % 51, "\n".join(text)))
    seen, expected = [], {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        all_lines = [] if t is None else t.split("\n")
        kept = []
        for line in all_lines:
            near = len(line) >= 20 and any(len(other) >= 20 and one_edit(line, other) for other in seen)
            if not line.strip() or not (near or line in seen):
                kept.append(line)
            seen.append(line)
        expected[i] = (len(all_lines), len(all_lines) - len(kept), None if t is None else "\n".join(kept))
    assert by_id(lines.remove_repeated_lines(spark, frame(spark, rows)).drop("version")) == expected


def test_copied_documents_of_short_lines_go_whole(spark):
    text = "Contents\n\nA line that is long enough to have near copies\nThe end"
    rows = [(1, text, len(text)), (2, text, len(text)), (3, "The end\n \nContents", 18), (4, "The End", 7), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    assert by_id(corpus_pipeline.drop_repeated_lines(spark, docs, "")) == {i: (t, n) for i, t, n in rows if i in (1, 4, 5)}


def test_shortened_documents_keep_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "first line", 10, "a"), (2, "first line\nsecond", 17, "b"), (2, "first line\nsecond", 17, "b"), (2, "third", 5, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, kept string")
    got = Counter(tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect())
    assert got == Counter([rows[0], (2, "second", 6, "b"), (2, "second", 6, "b"), rows[3]])


def test_repetition_counts_match_brute_force(spark):
    rows = corpus(8) + [(3000, "menu | home\nmenu | home\n" * 40), (3001, " ".join(f"w{i}" for i in range(80)))]
    expected = {}
    for i, t in rows:
        t = t or ""
        w = t.encode().split()
        grams = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        inside = {k + j for k in range(len(w) - 2) if grams[tuple(w[k:k + 3])] > 1 for j in range(3)}
        with_word = [x for x in t.split("\n") if x.split()]
        expected[i] = (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in t),
                       len(with_word) - len(set(with_word)), len(inside), len(w) < 50 or 2 * len(inside) > len(w))
    got = repetition.repetition_rules(frame(spark, rows))
    assert by_id(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
    kept = by_id(got.select("doc_id", "kept"))
    assert kept[3001] == (True,) and kept[3000] == (False,)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    rows = corpus(9) + [(4000, "It's <|endoftext|> DON'T a≠b 12,5... x y"), (4001, "long words " * 3000),
                        (4002, "H\u0331anukkah J\u030c x T\u0308 W\u030a, h\u0331 j\u030c")]
    pieces = defaultdict(list)
    packed = packing.pack(frame(spark, rows), path).collect()
    assert [r.length for r in packed] == sorted(r.length for r in packed)
    for r in packed:
        pieces[r.doc_id].append(r)
    sequences = [p.sequence_id for x in pieces.values() for p in x]
    assert len(sequences) == len(set(sequences))
    for i, t in rows:
        parts = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in parts), "<u4").tolist()
        assert ids == whole.encode(t or "", add_special_tokens=False).ids + [1]
        assert all(p.length <= 2048 and p.length & (p.length - 1) == 0 and p.doc_tokens == len(ids) for p in parts)


def test_section_tokens_add_up_to_the_whole_text(spark):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    rows = corpus(10)
    encoding = token_counts.SpanEncoder(path)._encoding
    counts, spans = Counter(), defaultdict(list)
    for r in token_counts.section_token_counts(frame(spark, rows), path).collect():
        counts[r.doc_id] += r.n_tokens
        spans[r.doc_id].append((r.section, r.start, r.end))
    for i, t in rows:
        t = t or ""
        assert counts[i] == len(encoding.encode_ordinary(t))
        assert [t[a:b] for _, a, b in sorted(spans[i])] == (t.splitlines(keepends=True) or [""])


def test_long_white_space_keeps_its_tokens(monkeypatch):
    encoder = token_counts.SpanEncoder(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    assert len(encoder.ids("a" + " " * 1_000_000 + "b")) > 2
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("10000", "3")))
    rnd = random.Random(13)
    for _ in range(3000):
        text = "".join(rnd.choice(" \n\t\u00a0\x1c  ab1.'s") for _ in range(rnd.randint(0, 30)))
        assert encoder.ids(text) == encoder._encoding.encode_ordinary(text)


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    pages = [(i, rnd_url, html) for i, (rnd_url, html) in enumerate(
        [(None, None), ("http://a.example.com/x", "<p>é</p>"), ("https://b.example.com/x y?q=1#f", "<p>é</p>"), ("bad\nurl", ""),
         ("http://a.example.com/x", "other\r\n\r\n"), ("HTTP://A.Example.com/x", "<p>é</p>")] * 4)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives, folder = new_state_dir(spark, "warc-test"), new_state_dir(spark, "warc-test-index")
    index = warc.write_index(warc.write_archives(spark, df, archives), folder)
    keys = df.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key")).unionByName(spark.sql("select 'no,such)/ 1' as key"))
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    expected = {}
    for i, _, html in pages:
        content, origin = (html or "").encode(), first[html or ""]
        revisit = origin != i
        expected[i] = (len(content), base64.b32encode(hashlib.sha1(content).digest()).decode(),
                       "revisit" if revisit else "response", origin if revisit else None, None if revisit else content)
    got = by_id(warc.read_captures(keys, index, folder, archives))
    assert {i: (*x[:4], None if x[4] is None else bytes(x[4])) for i, x in got.items()} == expected


def test_classifier_learns_and_scores_odd_texts(spark):
    rnd = random.Random(11)
    rows = [(i, " ".join(rnd.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(60))) for i in range(200)]
    rows = [(i, t.upper() + "!!" if i % 3 == 0 else t) for i, t in rows]
    data = spark.createDataFrame([(i, t, int(i % 3 > 0)) for i, t in rows], "doc_id long, text string, label int")
    model = quality_classifier.fit(data.drop("label"), data.filter("doc_id < 150"))
    scores = {i: s for i, (s,) in by_id(quality_classifier.score(data, model)).items()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(150, 200))
    odd = by_id(quality_classifier.score(frame(spark, list(enumerate(ODD))), model))
    assert all(0 <= s <= 1 for (s,) in odd.values()) and odd[0] == odd[1]


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [(1, "x")]).filter("doc_id = 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    model = quality_classifier.fit(none, none.withColumn("label", F.lit(1)))
    results = [
        decontaminate.contamination(spark, none, benchmark), simhash.near_duplicates(spark, none),
        substrings.remove_repeated_strings(spark, none), repetition.repetition_rules(none),
        passages.remove_repeated_passages(spark, none), lines.remove_repeated_lines(spark, none),
        packing.pack(none, f"{folder}/word_bpe_49k.json"), quality_classifier.score(none, model),
        token_counts.section_token_counts(none, f"{folder}/byte_bpe_50k.tiktoken")]
    assert [r.count() for r in results] == [0] * len(results)


def test_packing_encodes_plain_words_without_patterns():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encode = packing.encoder(path)
    whole, letters = encode._tokenizer, encode._letters
    assert json.loads(letters.to_str())["pre_tokenizer"]["type"] == "ByteLevel"
    texts = ["", " a  b ", "x.y,,z <|endoftext|> a|b", "DON'T İstanbul é É ß×  b　c", "x1y2.3\x85q", "word " * 999]
    ids, sizes = encode(pa.array(texts))
    expected = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert sizes.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])
