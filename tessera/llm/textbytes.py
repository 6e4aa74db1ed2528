"""Array arithmetic on the UTF-8 bytes of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes (one text at least), which keeps
#: a task's arrays small however many rows Spark sends it at once.
BLOCK_BYTES = 1 << 20

#: True for the bytes that separate words: space, and the controls 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, data, offsets)`` blocks of a string column; a null counts as empty.

    Row ``first_row + i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return
    _, where, content = texts.buffers()
    ends = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def in_large_batches(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` with its many small output batches joined into few."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in run(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 1 << 16:
                yield pa.concat_batches(held)
                held, rows = [], 0
        if held:
            yield pa.concat_batches(held)

    return joined


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the differences between values over all 64 bits."""
    x = values ^ np.uint64((seed * 0xD1B54A32D192ED03) % 2**64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class RangeHashes:
    """64-bit hashes of any ranges of one sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(_FACTOR, n), out=self._sums[1:])
        self._shift = powers(pow(_FACTOR, -1, 2**64), n + 1)

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHashes:
        return cls(_BYTE_VALUES[data])

    def _plain(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shift[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed(self._plain(starts, ends))

    def without(self, starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray, resumes: np.ndarray) -> np.ndarray:
        """Hash of each range as if the part from ``cuts`` to ``resumes`` were not there."""
        rest = self._plain(resumes, ends) * powers(_FACTOR, int((cuts - starts).max(initial=0)) + 1)[cuts - starts]
        return mixed(self._plain(starts, cuts) + rest)

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` values from each position that has as many."""
        sums = self._sums
        return mixed((sums[length:] - sums[:len(sums) - length]) * self._shift[:len(sums) - length])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)`` of the words in a block; text i has words first[i] to first[i + 1]."""
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.r_[inside[1:], False])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    out, reach = values, 1
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as ascending ranges that neither overlap nor touch."""
    if len(starts) == 0:
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], True]]


def minimiser_runs(values: np.ndarray, width: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, count, least)``: runs of neighbouring windows that share their smallest value.

    A window is ``width`` values long and known by its first one; only ``valid`` ones count.
    Windows share a value only if it is the same occurrence of it, the leftmost in each.
    """
    least = sliding_min(values, width)
    at = np.flatnonzero(valid[:len(least)])
    if len(at) == 0:
        return at, at, values[:0]
    before = at[:-1]
    # A window that begins with its smallest value leaves it behind.
    new = np.r_[True, (at[1:] != before + 1) | (least[at[1:]] != least[before]) | (least[before] == values[before])]
    first = np.flatnonzero(new)
    return at[first], np.diff(np.r_[first, len(at)]), least[at[first]]
