"""Rearranging texts so that a model learns to fill in their middle.

Each text is cut at two line ends into prefix, middle and suffix, and written with the
middle last. The cuts are found eight bytes at a time: the UTF-8 bytes are viewed as 64-bit
words, arithmetic on whole words marks the bytes that end a line, and their counts per word
are added up. A search in these sums leads to the word that holds the wanted line end, and
clearing the marks before it leads to its byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of where prefix, suffix and middle begin.
SENTINELS = ("<P>", "<S>", "<M>")
NEWLINES = np.uint64(0x0A0A0A0A0A0A0A0A)
LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
#: Bytes of text that a task hands on at once.
OUTPUT_BYTES = 4 << 20


class LineEnds:
    """Where the lines of one UTF-8 text end; the last may lack a newline."""

    def __init__(self, data: bytes):
        self.size = len(data)
        words = np.frombuffer(data + bytes(-len(data) % 8), "<u8") ^ NEWLINES
        # Newlines are zero bytes now. Only they stay clear of their high bit here.
        self.marks = ~(((words & LOW_BITS) + LOW_BITS) | words | LOW_BITS)
        self.counts = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)
        self.newlines = int(self.counts[-1]) if len(words) else 0
        self.n = self.newlines + (self.size > 0 and data[-1] != 10)

    def end(self, lines: int) -> int:
        """How many bytes the first ``lines`` lines take."""
        if lines == 0:
            return 0
        if lines > self.newlines:
            return self.size
        word = int(np.searchsorted(self.counts, lines))
        marks = int(self.marks[word])
        for _ in range(lines - (int(self.counts[word - 1]) if word else 0) - 1):
            marks &= marks - 1
        return 8 * word + (marks & -marks).bit_length() // 8


def draws(seed: int, doc_id: object) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4")[:4].tolist()


def move_middles(documents: DataFrame, *, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)``: each text with its middle last.

    Two of the ``n + 1`` places around a text's ``n`` lines are drawn as cuts. ``form`` says
    how the parts are arranged: ``psm`` is prefix, suffix, middle; ``spm``, in about
    ``suffix_first_percent`` of a hundred cases, is suffix, prefix, middle. Each part follows
    its mark. ``plain`` texts stay as they are: all but ``percent`` of a hundred, and those
    that are empty or hold a mark already; their two counts are null.

    A null text counts as empty, and a null id draws like an empty one. Rows with equal ids
    draw the same numbers. Other columns are ignored. Texts are rearranged whole, one at a time.
    """
    prefix_mark, suffix_mark, middle_mark = marks = [mark.encode() for mark in SENTINELS]

    def arrange(doc_id: object, data: bytes) -> tuple:
        lines = LineEnds(data)
        one, two, chance, order = draws(seed, doc_id)
        if not data or any(mark in data for mark in marks) or chance % 100 >= percent:
            return lines.n, "plain", None, None, data
        a, b = (lines.end(k) for k in sorted((one % (lines.n + 1), two % (lines.n + 1))))
        prefix, middle, suffix = data[:a], data[a:b], data[b:]
        form = "spm" if order % 100 < suffix_first_percent else "psm"
        parts = [suffix_mark, suffix, prefix_mark, prefix] if form == "spm" else [prefix_mark, prefix, suffix_mark, suffix]
        return lines.n, form, len(prefix.decode()), len(middle.decode()), b"".join([*parts, middle_mark, middle])

    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size, done = [], 0, 0
            for i, (doc_id, text) in enumerate(zip(*batch.columns), 1):
                rows.append(arrange(doc_id.as_py(), (text.as_py() or "").encode()))
                size += len(rows[-1][-1])
                if size > OUTPUT_BYTES or i == batch.num_rows:
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                    columns[-1] = columns[-1].cast(pa.string())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, i - done), *columns], [id_col, *names])
                    rows, size, done = [], 0, i

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that :func:`move_middles` was given, put together from its output."""
    prefix_mark, suffix_mark, middle_mark = SENTINELS

    def before(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    def after(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, -1)

    last = after(output, middle_mark)
    first = after(before(output, suffix_mark), prefix_mark)
    psm = F.concat(first, last, before(after(output, suffix_mark), middle_mark))
    spm = F.concat(before(after(output, prefix_mark), middle_mark), last, after(before(output, prefix_mark), suffix_mark))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
