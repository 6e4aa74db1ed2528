"""Token counts for the sections of documents, from encoding each document once.

Sections encoded alone give other tokens than the whole text does. So the text is encoded
whole, every token is mapped back to the characters it came from, and the spans are joined
to the sections they lie in. A token that crosses a boundary belongs to the section that
holds its first character's first byte, so that section counts always add up to the
document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.textbytes import in_large_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space (without the four controls that only Python counts as such) too long for the
#: tokenizer's pattern, which overflows on about a million.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class SpanEncoder:
    """Byte offsets of a text's tokens, for a byte-level vocabulary that drops nothing."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)

    def ids(self, text: str) -> list[int]:
        """The text's tokens; long white space is cut out where the pattern would split."""
        found, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last one goes with what follows
            found += self._encoding.encode_ordinary(text[at:run.start()])
            found += self._encoding._encode_single_piece(text[run.start():end])
            at = end
        return found + self._encoding.encode_ordinary(text[at:])

    def starts(self, text: str) -> np.ndarray:
        sizes = self._sizes[np.array(self.ids(text), np.int64)]
        return np.cumsum(sizes) - sizes


_encoders: dict[str, SpanEncoder] = {}


def section_token_counts(documents: DataFrame, ranks_path: str, *, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(id_col, section, start, end, n_tokens)``: one row for each line of each document.

    ``section`` numbers the lines from 0; ``start`` and ``end`` are their characters, with
    the newline that ends them. Null and empty texts have one empty section without tokens.
    Texts may be of any length. Repeated rows each come back; other columns are ignored. ``ranks_path`` names a file of
    base64 tokens and ranks that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_path not in _encoders:
            _encoders[ranks_path] = SpanEncoder(ranks_path)
        encoder = _encoders[ranks_path]
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                starts = np.r_[0, np.flatnonzero(data[:-1] == 10) + 1]
                section = np.searchsorted(starts, encoder.starts(text), "right") - 1
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                edges = chars[np.r_[starts, len(data)]]
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(n, i))), pa.array(np.arange(n)), pa.array(edges[:-1]),
                     pa.array(edges[1:]), pa.array(np.bincount(section, minlength=n))],
                    [id_col, "section", "start", "end", "n_tokens"])

    docs = documents.select(id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(in_large_batches(run), f"`{id_col}` {kind}, section bigint, start bigint, end bigint, n_tokens bigint")
