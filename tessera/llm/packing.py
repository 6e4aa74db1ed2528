"""Packing documents into training sequences without padding.

Each document's tokens are cut into pieces whose lengths are powers of two, as in the
binary form of the document's length, with as many full-length pieces as fit. Every piece
is a sequence of its own: none crosses documents, none is padded, and sequences of one
length form a bucket from which equal-sized batches are drawn.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import save

#: Words whose token ids each Python worker remembers, at about 200 bytes each. Texts
#: repeat most of their words, and looking one up is many times faster than encoding it.
REMEMBERED_WORDS = 600_000

#: Bytes of token ids that one task writes, about.
TASK_BYTES = 32 << 20

#: Bytes of text that are encoded at once, about.
ENCODED_BYTES = 4 << 20

#: Where an ASCII letter or digit meets ASCII punctuation.
WORD_END = r"([A-Za-z0-9])([!-/:-@\[-`{-~])"

#: Words that no normal form changes and no pattern splits.
LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def letters_tokenizer(tokenizer):
    """The tokenizer without its patterns, which cost more than the rest, for words of Latin letters.

    Where its steps are not a pattern that keeps letters together and a mapping of bytes,
    it is the tokenizer itself.
    """
    spec = json.loads(tokenizer.to_str())
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    forms = (spec["normalizer"] or {}).get("normalizers", [])
    if [s["type"] for s in steps] != ["Split", "ByteLevel"] or "[\\p{L}]+" not in steps[0]["pattern"].get("Regex", "") \
            or not {f["type"] for f in forms} <= {"NFC", "Replace", "Lowercase"} \
            or any(f["pattern"] != {"Regex": "\\s+"} for f in forms if f["type"] == "Replace"):
        return tokenizer
    spec["pre_tokenizer"] = steps[1]
    spec["normalizer"] = {"type": "Sequence", "normalizers": [f for f in forms if f["type"] == "Lowercase"]}
    return type(tokenizer).from_str(json.dumps(spec))


class WordEncoder:
    """Token ids of many texts at once from a word tokenizer.

    Works for tokenizers that drop white space, and split there and between letters and
    punctuation before anything else: a text's ids are then those of its parts in order,
    and few parts are new. Parts keep their case, as a capital and its small letter may
    compose differently with the accent that follows.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._letters = letters_tokenizer(self._tokenizer)
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if LATIN_LETTERS.fullmatch(w)]
        others = [w for w in words if not LATIN_LETTERS.fullmatch(w)]
        for tokenizer, some in ((self._letters, plain), (self._tokenizer, others)):
            for at in range(0, len(some), 10_000):
                part = some[at:at + 10_000]
                encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self._known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, encoded))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (none null) in a row, and how many each text has."""
        # Special tokens are found before anything is split and may hold punctuation.
        parted = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.replace_substring_regex(texts, WORD_END, r"\1 \2"))
        words = pc.ascii_split_whitespace(parted)
        coded = words.flatten().dictionary_encode()
        distinct, place = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        known = self._known
        new = [w for w in distinct if w not in known]
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = distinct
            self._learn(new)
        found = [known[w] for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = (np.cumsum(sizes) - sizes)[place]
        n = sizes[place]
        ends = np.cumsum(n)
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(n.sum()) + np.repeat(starts - (ends - n), n)]
        before = np.r_[0, ends][words.offsets.to_numpy() - words.offsets[0].as_py()]
        return ids, np.diff(before)


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
    return _encoders[tokenizer_path]


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as pieces of ``longest`` (a power of two) and then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def by_bucket(pieces: DataFrame) -> DataFrame:
    """``pieces`` in order of length, with about as many bytes in each partition.

    A long piece has thousands of times the bytes of a short one, so each length gets
    partitions by its bytes, and neighbouring short lengths share one.
    """
    sizes = pieces.groupBy("length").agg(F.sum(4 * F.col("length")).alias("n")).orderBy("length").collect()  # one row a length
    per_task = max(1, min(TASK_BYTES, sum(s.n for s in sizes) // pieces.sparkSession.sparkContext.defaultParallelism))
    place, before = F.lit(0.0), 0
    for size in sizes:
        # Spread evenly over the bytes from ``before`` on, whatever the ids look like.
        spread = F.pmod(F.xxhash64("sequence_id"), F.lit(1 << 20)) / (1 << 20)
        place = F.when(F.col("length") == size.length, before + spread * size.n).otherwise(place)
        before += size.n
    parts = max(1, -(-before // per_task))
    return (pieces.repartitionById(parts, F.least(F.floor(place / per_task), F.lit(parts - 1)).cast("int"))
            .sortWithinPartitions("length", "sequence_id"))


def pack(documents: DataFrame, tokenizer_path: str, *, longest: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``(id_col, start, length, tokens, doc_tokens, sequence_id, offset)``.

    ``tokens`` holds ``length`` ids as little-endian 32-bit integers; ``start`` is their
    place in the document, whose ``doc_tokens`` ids end with ``end_id``. Each piece is the
    only one of its sequence, so ``offset`` is 0; ``length`` names the bucket. Rows come
    bucket by bucket, a long bucket over several partitions.

    A null or empty text is just the end id. Repeated rows are packed each on their own;
    other columns are ignored. ``tokenizer_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        names = [id_col, "start", "length", "tokens", "doc_tokens"]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            group = np.cumsum(pc.binary_length(texts).to_numpy()) // ENCODED_BYTES
            bounds = np.r_[0, np.flatnonzero(np.diff(group)) + 1, batch.num_rows].tolist()
            for first, last in zip(bounds, bounds[1:]):
                ids, sizes = encode(texts.slice(first, last - first))
                ids, done, rows = ids.tobytes(), 0, []
                for at, size in enumerate(sizes.tolist(), first):
                    doc, start = ids[4 * done:4 * (done + size)] + end, 0
                    for length in binary_lengths(size + 1, longest):
                        rows.append((at, start, length, doc[4 * start:4 * (start + length)], size + 1))
                        start += length
                    done += size
                if rows:
                    places, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(places)), *map(pa.array, columns, kinds)], names)

    docs = documents.select(id_col, text_col)
    pieces = docs.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, start bigint, "
                                  "length bigint, tokens binary, doc_tokens bigint")
    saved = save(documents.sparkSession, pieces.withColumn("sequence_id", F.monotonically_increasing_id()), "packed-pieces").rows
    return by_bucket(saved).withColumn("offset", F.lit(0).cast("bigint"))
