"""Writing pages as WARC archives, and finding them again through a two-level index.

Every record is a gzip member of its own, so it can be read alone. The index sorts all
captures by URL with the host reversed, which keeps a site's pages together, and stores
them in compressed blocks of a few thousand. Beside each index file lies a small directory
with the first key of each block. A lookup searches the files' first keys, then one
directory, then one block by bisection, and reads two byte ranges: the block and the record.

Tasks write the files themselves, through pyarrow's file systems, to new names. A task that
runs twice leaves a file that no index mentions.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import save

BLOCK_CAPTURES = 3000
ARCHIVE_BYTES = 1 << 30
RECORD_URI = "urn:page:"
#: Archived bytes that one task reads, about, and the files it keeps open meanwhile.
TASK_BYTES = 32 << 20
OPEN_FILES = 64


class CaptureIndex(NamedTuple):
    """The index files in key order, with the first key of each; one per writing task.
    ``archived_bytes`` is the size of all records that they list."""

    first_keys: list[bytes]
    files: list[str]
    archived_bytes: int


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Spark's names for stores that
    pyarrow knows by another are translated."""
    uri = re.sub("^s3[an]://", "s3://", re.sub("^dbfs:/+", "/dbfs/", uri))
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def capture_key(url: Column, page_id: Column) -> Column:
    """``org,example,www)/path 00000000000000000042``: sorts by host from the top domain down,
    then by path, then by page. A page without a URL sorts under ``)``."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest, F.lit(" "),
                    F.lpad(F.coalesce(page_id.cast("string"), F.lit("")), 20, "0"))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the page whose payload it shares and holds none."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_URI}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{RECORD_URI}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes) -> dict:
    """The fields of one record; its payload is checked against its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(v) if (v := fields.get(name, "<>").strip("<>").removeprefix(RECORD_URI)) else None
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": number("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, *, least_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write a record per page under ``folder``; returns ``(key, file, offset, length)`` of each.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, that with the
    smallest id is a response and the others revisit it. Null payloads count as empty and
    null URLs as ``about:blank``; a page without an id may revisit another, but is never
    revisited. Rows that repeat an id are further records of that page. ``date`` stamps the
    records. Other columns are ignored.
    """
    page = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    page = page.withColumn("digest", F.sha1("payload"))
    copies = save(spark, page.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                  .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "warc-copies")
    records = page.join(copies.for_join(), "digest", "left").select(
        capture_key(F.col("url"), F.col("id")).alias("key"), "id", "url", "payload",
        F.when(F.col("id").isNull() | (F.col("first") < F.col("id")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for key, page_id, url, payload, refers_to in zip(*batch.columns):
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    store.create_dir(path, recursive=True)
                    name, at = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                member = gzip.compress(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date), 6)
                out.write(member)
                rows.append((key.as_py(), name.rsplit("/", 1)[1], at, len(member)))
                at += len(member)
            if rows:
                kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds)], ["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    return save(spark, records.mapInArrow(run, "key string, file string, offset bigint, length bigint"), "warc-captures").rows


def write_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort ``captures`` by key into index files under ``folder``, each with its block directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, out, at, archived, directory, held = uuid.uuid4().hex, None, 0, 0, [], []

        def flush(at: int) -> int:
            member = gzip.compress("\n".join(json.dumps(x) for x in held).encode())
            out.write(member)
            directory.append((held[0][0], at, len(member)))
            held.clear()
            return at + len(member)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}.cdx.gz", compression=None)
                held.append(row)
                archived += row[3]
                at = flush(at) if len(held) == BLOCK_CAPTURES else at
        if out is not None:
            if held:
                flush(at)
            out.close()
            with store.open_output_stream(f"{path}/{name}.idx") as f:
                f.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name]), pa.array([archived])],
                                             ["first_key", "file", "archived"])

    files = (captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key")
             .mapInArrow(run, "first_key string, file string, archived bigint")).collect()  # one row per writing task
    order = sorted((r.first_key.encode(), r.file) for r in files)
    return CaptureIndex([k for k, _ in order], [f for _, f in order], sum(r.archived for r in files))


class CaptureReader:
    """Looks up captures in an index; remembers the directory and block it used last, and
    keeps some archives open, as neighbouring keys lie in many of them."""

    def __init__(self, index: CaptureIndex, index_folder: str, archive_folder: str):
        self._index, self._directory_of, self._block_of = index, None, None
        self._index_store, self._index_path = open_store(index_folder)
        self._store, self._path = open_store(archive_folder)
        self._directory: list = []
        self._firsts: list[bytes] = []
        self._block: list = []
        self._open: dict[str, pa.NativeFile] = {}

    def find(self, key: str) -> list[dict]:
        """The records under ``key``; none if it was never captured."""
        wanted, found = key.encode(), []
        # Equal keys may run over the end of a block or file, so the search begins before the first.
        shard = max(0, bisect_left(self._index.first_keys, wanted) - 1)
        while shard < len(self._index.files) and self._index.first_keys[shard] <= wanted:
            name = self._index.files[shard]
            if self._directory_of != name:
                with self._index_store.open_input_file(f"{self._index_path}/{name}.idx") as f:
                    self._directory = [(k.encode(), at, n) for k, at, n in json.loads(f.read())]
                self._firsts = [k for k, _, _ in self._directory]
                self._directory_of = name
            block = max(0, bisect_left(self._firsts, wanted) - 1)
            while block < len(self._firsts) and self._firsts[block] <= wanted:
                found += self._in_block(name, block, wanted)
                block += 1
            shard += 1
        return found

    def _in_block(self, name: str, block: int, wanted: bytes) -> Iterator[dict]:
        if self._block_of != (name, block):
            _, at, n = self._directory[block]
            with self._index_store.open_input_file(f"{self._index_path}/{name}.cdx.gz") as f:
                lines = gzip.decompress(f.read_at(n, at)).split(b"\n")
            self._block = [(k.encode(), *rest) for k, *rest in map(json.loads, lines)]
            self._keys = [x[0] for x in self._block]
            self._block_of = (name, block)
        for _, file, at, n in self._block[bisect_left(self._keys, wanted):bisect_right(self._keys, wanted)]:
            yield parse_record(gzip.decompress(self._archive(file).read_at(n, at)))

    def _archive(self, file: str) -> pa.NativeFile:
        if file not in self._open:
            if len(self._open) == OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[file] = self._store.open_input_file(f"{self._path}/{file}")
        return self._open[file]

    def close(self) -> None:
        for file in self._open.values():
            file.close()


def read_captures(keys: DataFrame, index: CaptureIndex, index_folder: str, archive_folder: str, *,
                  with_payload: bool = True) -> DataFrame:
    """The records of all ``keys`` (one ``key`` column, each looked up once).

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to, payload)``.
    Keys are sorted first, so that a task reads each block of its range once. There are tasks
    for the archives' bytes, as the keys themselves are tiny.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][:6 if with_payload else 5]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, size = CaptureReader(index, index_folder, archive_folder), [], 0
        table = lambda: pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)
        for batch in batches:
            for key in batch.column(0).to_pylist():
                for found in reader.find(key):
                    rows.append(found if with_payload else {n: found[n] for n in names})
                    size += len(found["payload"] or b"") * with_payload + 100
                if size > 4 << 20:
                    yield table()
                    rows, size = [], 0
        reader.close()
        if rows:
            yield table()

    columns = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    tasks = max(keys.sparkSession.sparkContext.defaultParallelism, -(-index.archived_bytes // TASK_BYTES))
    return keys.select("key").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInArrow(
        run, columns + ", payload binary" * with_payload)
