"""A text quality classifier with learned subword embeddings.

Every word, pair of words and short run of characters of a text picks a vector from a
hashed table. A text is the mean of its vectors, and a softmax layer over it gives the
class. Table and layer are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled texts; scoring runs over all documents in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import RangeHashes, mixed, text_blocks, word_bounds

CHAR_RUNS = (2, 4)


class Model(NamedTuple):
    """``vectors`` has a row per hash bucket, ``layer`` a column and ``bias`` a value per class."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the buckets of a block's features in text order and where
    each text's begin."""
    hashes, last = RangeHashes.of_bytes(data), np.uint64(buckets - 1)
    starts, ends, first = word_bounds(data, offsets)
    words = hashes(starts, ends)
    # A text's last word is paired with 0 rather than with the next text's first word.
    following = np.r_[words[1:], np.zeros(min(1, len(words)), np.uint64)]
    following[first[1:][first[1:] > 0] - 1] = 0
    kinds = [(words, first), (mixed(words * np.uint64(3) + following), first)]
    chars = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
    char_first = np.searchsorted(chars, offsets)
    for n in CHAR_RUNS:
        # Runs at the end of a text are cut short at its end.
        stops = np.minimum(np.arange(len(chars) - 1) + n, np.repeat(char_first[1:], np.diff(char_first)))
        kinds.append((mixed(hashes(chars[:-1], chars[stops]), n), char_first))
    return [((h & last).astype(np.int64), at) for h, at in kinds]


def train(texts: list[str | None], labels: list[int], *, classes: int = 2, buckets: int = 1 << 17, width: int = 8,
          epochs: int = 6, rate: float = 2.0, seed: int = 1) -> Model:
    """Fit vectors and layer to labelled texts, visiting them in a new order each epoch."""
    rng = np.random.default_rng(seed)
    bags = []
    for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        kinds = features(data, offsets, buckets)
        for i in range(len(offsets) - 1):
            found, counts = np.unique(np.concatenate([f[at[i]:at[i + 1]] for f, at in kinds]), return_counts=True)
            bags.append((found.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    vectors = rng.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
    layer = np.zeros((width, classes), np.float32)
    bias = np.zeros(classes, np.float32)
    step, steps = 0, max(1, epochs * len(bags))
    for _ in range(epochs):
        for i in rng.permutation(len(bags)).tolist():
            found, share = bags[i]
            pace = rate * (1 - step / steps)
            step += 1
            hidden = share @ vectors[found]
            odds = hidden @ layer + bias
            slope = np.exp(odds - odds.max())
            slope /= slope.sum()
            slope[labels[i]] -= 1
            back = layer @ slope
            layer -= pace * np.outer(hidden, slope)
            bias -= 0.1 * pace * slope
            # Vectors of frequent features would hardly move if a long text's step were shared out evenly.
            vectors[found] -= pace * np.outer(np.sqrt(share), back)
    return Model(vectors, layer, bias)


def fit(documents: DataFrame, labels: DataFrame, *, most_rows: int = 4000, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "label") -> Model:
    """Train on the texts of at most ``most_rows`` rows of ``labels``, chosen evenly by a hash of the id.

    Only the chosen texts reach the driver. Rows without an id or label are left out, and
    so are labels of missing documents; null texts train as empty ones. Without any row the
    model gives every text the same even score.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, label_col)
              .orderBy(F.xxhash64(F.col(id_col)), id_col, label_col).limit(most_rows))
    rows = documents.select(id_col, text_col).join(F.broadcast(chosen), id_col).collect()
    rows.sort(key=lambda r: (r[id_col], r[label_col], r[text_col] or ""))
    return train([r[text_col] for r in rows], [int(r[label_col]) for r in rows])


def score(documents: DataFrame, model: Model, *, positive: int = 1, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``(id_col, score)``: each document's probability of class ``positive`` against the rest.

    Null and empty texts have no features and get the score that the bias gives. Repeated
    rows each come back; other columns are ignored.
    """
    # The layer is linear in the mean, so each bucket can carry its classes' odds directly.
    odds = (model.vectors @ model.layer).astype(np.float32)
    if odds.shape[1] != 2:
        raise ValueError("scores are defined for two classes")
    weight = odds[:, positive] - odds[:, 1 - positive]
    bias = float(model.bias[positive] - model.bias[1 - positive])
    shared = documents.sparkSession.sparkContext.broadcast(weight)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, data, offsets in text_blocks(batch.column(1)):
                total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
                for found, at in features(data, offsets, len(weight)):
                    total += np.diff(np.r_[0.0, np.cumsum(weight[found], dtype=np.float64)][at])
                    count += np.diff(at)
                scores[row:row + len(total)] = total / np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-(scores + bias))))],
                                             [id_col, "score"])

    docs = documents.select(id_col, text_col)
    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
