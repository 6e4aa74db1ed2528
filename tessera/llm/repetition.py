"""Quality rules that look at how much of a text repeats itself.

Scraped menus, boilerplate and looping generated text repeat their own words. For several
lengths n, every run of n words is hashed with a rolling hash, and the characters in runs
and in lines that occurred earlier in the text are measured against all characters. Each text is judged alone, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.textbytes import IS_SPACE, RangeHashes, mixed, text_blocks, word_bounds

#: Largest share of a text's characters that may lie in repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
#: Largest share of its characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.20
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
BASE_RUN = 3


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    before, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, before


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``length`` from one of ``starts``."""
    depth = np.zeros(n + 1, np.int64)
    depth[starts] += 1
    depth[starts + length] -= 1
    return np.cumsum(depth[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text of a block; see :func:`repetition_rules`."""
    texts = len(offsets) - 1
    starts, ends, first = word_bounds(data, offsets)
    text_of = np.repeat(np.arange(texts), np.diff(first))
    salt = mixed(np.arange(texts, dtype=np.uint64), 1)
    hashes = RangeHashes.of_bytes(data)
    sums = lambda values, at: np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][at])
    # Characters are counted by the bytes that begin one.
    chars_before = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    chars = chars_before[ends] - chars_before[starts]
    out = {"n_words": np.diff(first), "word_chars": sums(chars, first), "n_symbols": sums(IS_SYMBOL[data], offsets)}

    newline = np.flatnonzero(data == 10)
    line_starts = np.union1d(newline + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.r_[line_starts[1:], len(data)]
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    real = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[real], line_ends[real]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    _, again = repeated(hashes(line_starts, line_ends) ^ salt[line_text])
    in_line = (chars_before[line_ends] - chars_before[line_starts]) - np.diff(np.r_[0, np.cumsum(IS_SPACE[data])][
        np.stack([line_starts, line_ends], axis=1)], axis=1).ravel() if len(line_starts) else np.zeros(0, np.int64)
    out["n_dup_lines"] = np.bincount(line_text[again], minlength=texts)
    out["dup_line_chars"] = np.bincount(line_text[again], in_line[again], minlength=texts).astype(np.int64)

    # A repeated run of n words begins with a repeated run of three, so only those are tried.
    runs = RangeHashes(hashes(starts, ends))
    at = np.flatnonzero(text_of[BASE_RUN - 1:] == text_of[:len(text_of) - BASE_RUN + 1]) if len(starts) >= BASE_RUN \
        else np.zeros(0, np.int64)
    for n in (BASE_RUN, *RUN_LIMITS):
        at = at[at + n <= len(starts)]
        at = at[text_of[at + n - 1] == text_of[at]]
        many, before = repeated(runs(at, at + n) ^ salt[text_of[at]])
        if n == BASE_RUN:
            out["n_repeat_words"] = sums(covered(at[many], n, len(starts)), first)
        else:
            out[f"dup_{n}_chars"] = sums(chars * covered(at[before], n, len(starts)), first)
        at = at[many]
    return out


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
          *(f"dup_{n}_chars" for n in RUN_LIMITS)]


def repetition_rules(documents: DataFrame, *, least_words: int = 50, most_repeated_percent: int = 50,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts and whether the rules keep it.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in three-word runs
    that occur twice or more), and the characters in repeats of earlier lines
    (``dup_line_chars``) and earlier runs (``dup_<n>_chars``) are counts.
    ``base_failed`` marks texts with fewer than ``least_words`` words or more than
    ``most_repeated_percent`` percent repeated words; ``kept`` is false for those and for
    texts over a limit in ``RUN_LIMITS`` or ``LINE_LIMIT``.

    Null and empty texts have no words and fail. Repeated rows each come back; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                m = measure(data, offsets)
                failed = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > most_repeated_percent * m["n_words"])
                kept = ~failed & (m["dup_line_chars"] <= LINE_LIMIT * m["word_chars"])
                for n, limit in RUN_LIMITS.items():
                    kept &= m[f"dup_{n}_chars"] <= limit * m["word_chars"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), *(pa.array(m[c], pa.int64()) for c in COUNTS),
                     pa.array(failed), pa.array(kept)], [id_col, *COUNTS, "base_failed", "kept"])

    docs = documents.select(id_col, text_col)
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {counts}, "
                                "base_failed boolean, kept boolean")
