"""WARC archives of web pages with a two-level capture index.

Archive files hold one gzip member per record, so each record can be read alone.
Pages with the payload of an earlier page become short revisit records.

The index sorts captures by their URL with the host's labels reversed, which
keeps a site together. Lines go into compressed blocks; each index file ends
with a directory of its blocks' first keys. A lookup finds the file by binary
search over the files' first keys, the block by binary search over its
directory, and then reads only that block's and that record's bytes.

Tasks write files under names of their own, and only files of tasks that
finished are referred to, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.support import read_table, slices, spread_join, work_path, written

# What one task looks up in the index, and reads from the archives.
TASK_LOOKUPS, TASK_BYTES = 20_000, 16 << 20

BLOCK_LINES = 3000

_CAPTURE = "key string, page_id long, file string, offset long, length long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def capture_key(url: str | None) -> str:
    """The URL with its host's labels in reverse order, without scheme, port and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return re.sub(r"\s", "%20", url or "")
    key = ",".join(reversed(host.split("."))) + ")" + (parts.path or "/")
    return re.sub(r"\s", "%20", key + (f"?{parts.query}" if parts.query else ""))


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >> 63 else number


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None, size: int, digest: str,
           date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP headers only."""
    payload = b"" if refers_to is not None else (html or "").encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s", "%20", url or "urn:unknown")),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _record_id(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + len(payload))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8") + http + payload + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value for name, _, value in
            (line.partition(": ") for line in head.decode("utf-8").split("\r\n")[1:])}


def parse_record(data: bytes) -> dict:
    """The parts of one WARC record; sizes and digests of responses come from the payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    return {"page_id": _page_id(warc["warc-record-id"]), "url": warc["warc-target-uri"],
            "record_type": warc["warc-type"], "payload": None if revisit else payload,
            "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
            "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:") if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "refers_to": _page_id(warc["warc-refers-to"]) if revisit else None}


def _archive(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            for part in slices(batch, "html"):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                rows = []
                for page in part.to_pylist():
                    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
                    data = gzip.compress(record(page["page_id"], page["url"], page["html"], page["refers_to"],
                                                page["size"], digest, date), 5, mtime=0)
                    out.write(data)
                    rows.append((capture_key(page["url"]), page["page_id"], name, offset, len(data)))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["key", "page_id", "file", "offset", "length"])
        if out:
            out.close()
    return run


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages whose payload an earlier page holds, with the smallest such ``page_id``."""
    pages = pages.where(F.col("size") >= min_bytes).select("page_id", "sha1")
    firsts = written(pages.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "payloads")
    both = spread_join(pages, firsts, "sha1")
    return both.where("page_id != refers_to").select("page_id", "sha1", "refers_to")


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    The payload is the HTML in UTF-8, empty if null. Of pages with equal payloads
    of at least ``min_revisit_bytes``, the one with the smallest ``page_id`` is a
    response and the others are revisits of it. Rows without ``page_id`` are left
    out; repeated rows give repeated records.

    Returns the captures: ``key``, ``page_id``, ``file``, ``offset``, ``length``.
    """
    _create(folder)
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.make_valid_utf8("html"), F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html")).withColumn("size", F.octet_length("html").cast("long"))
    revisits = written(_revisits(written(pages.select("page_id", "sha1", "size"), "digests"), min_revisit_bytes),
                       "revisits")
    records = pages.join(revisits, ["page_id", "sha1"], "left").select(
        "page_id", "url", F.when(F.isnull("refers_to"), F.col("html")).alias("html"), "refers_to", "size", "sha1")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(records.mapInArrow(_archive(folder, date), _CAPTURE), "captures")


def _create(folder: str) -> None:
    files, root = _open(folder)
    files.create_dir(root, recursive=True)


def _index(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name = f"{uuid.uuid4().hex}.cdx"
        directory, lines, offset, out = [], [], 0, None

        def flush() -> None:
            nonlocal offset
            block = gzip.compress("\n".join(lines).encode("utf-8"), mtime=0)
            directory.append([*json.loads(lines[0])[:2], offset, len(block)])
            out.write(block)
            offset += len(block)
            lines.clear()

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                lines.append(json.dumps(row))
                if len(lines) == BLOCK_LINES:
                    flush()
        if out:
            if lines:
                flush()
            footer = gzip.compress(json.dumps(directory).encode("utf-8"), mtime=0)
            out.write(footer + len(footer).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([directory[0][0]]), pa.array([directory[0][1]], pa.int64()), pa.array([name])],
                ["first_key", "first_page", "index_file"])
    return run


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files in ``folder``.

    Returns one row per file: ``first_key``, ``first_page`` and ``index_file``.
    There are as many files as shuffle partitions at most.
    """
    _create(folder)
    order = ["key", "page_id"]
    return written(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("key", "page_id", "file", "offset", "length")
                   .mapInArrow(_index(folder), "first_key string, first_page long, index_file string"), "index")


def _order(key: str, page_id: int) -> tuple[bytes, int]:
    return key.encode("utf-8"), page_id


def _choose_file(index: list[tuple[tuple[bytes, int], str]]):
    firsts = [first for first, _ in index]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                key = capture_key(url)
                # Equal keys may cross a file's edge.
                low = max(bisect.bisect_left(firsts, _order(key, page_id)) - 1, 0)
                high = bisect.bisect_right(firsts, _order(key, page_id))
                rows += [(key, page_id, index[i][1]) for i in range(low, high)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "page_id", "index_file"])
    return run


def _find(folder: str):
    """Look up sorted keys: binary search in the file's directory, then read whole blocks once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name, source, directory, firsts = None, None, [], []
        at, block = None, {}
        for batch in batches:
            found = []
            for key, page_id, file in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, at = file, None
                    source = files.open_input_file(f"{root}/{name}")
                    size = source.size()
                    length = int.from_bytes(source.read_at(8, size - 8), "big")
                    directory = json.loads(gzip.decompress(source.read_at(length, size - 8 - length)))
                    firsts = [_order(*entry[:2]) for entry in directory]
                low = max(bisect.bisect_left(firsts, _order(key, page_id)) - 1, 0)
                for number in range(low, bisect.bisect_right(firsts, _order(key, page_id))):
                    if number != at:
                        at, block = number, {}
                        data = source.read_at(directory[number][3], directory[number][2])
                        for line in gzip.decompress(data).decode("utf-8").split("\n"):
                            capture = json.loads(line)
                            block.setdefault((capture[0], capture[1]), []).append(capture)
                    found += block.get((key, page_id), [])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                 ["key", "page_id", "file", "offset", "length"])
    return run


def find_captures(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Captures of ``wanted`` (``url``, ``page_id``) found through the index files in ``folder``."""
    files = sorted((_order(r.first_key, r.first_page), r.index_file) for r in index.collect())
    if not files:
        return wanted.sparkSession.createDataFrame([], _CAPTURE)
    keyed = wanted.select("url", "page_id").mapInArrow(
        _choose_file(files), "key string, page_id long, index_file string").distinct()
    order = ["index_file", "key", "page_id"]
    tasks = 1 + wanted.count() // TASK_LOOKUPS
    return keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("key", "page_id", "index_file"
                                                                                 ).mapInArrow(_find(folder), _CAPTURE)


_PARTS = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]


def read_records(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read each capture's record from the archives in ``folder`` by its byte range.

    Rows of ``captures`` are small but stand for whole records, so tasks are dealt
    by the records' bytes. ``captures`` is read twice and best comes from a stored table.
    """
    parts = _PARTS if with_payload else _PARTS[:-1]
    types = dict(page_id="long", url="string", payload_bytes="long", payload_digest="string", record_type="string",
                 refers_to="long", payload="binary")
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for file, offset, length in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    if file != name:
                        name, source = file, files.open_input_file(f"{root}/{file}")
                    rows.append(parse_record(gzip.decompress(source.read_at(length, offset))))
                yield pa.RecordBatch.from_arrays([pa.array([r[p] for r in rows], arrow[types[p]]) for p in parts], parts)

    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (captures.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(run, ", ".join(f"{p} {types[p]}" for p in parts)))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table, then look every page up and read its record back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = work_path(spark, "archive")
    index = write_index(write_archive(pages, f"{folder}/warc"), f"{folder}/index")
    wanted = pages.where("page_id is not null").select(
        F.make_valid_utf8("url").alias("url"), F.col("page_id").cast("long").alias("page_id"))
    found = written(find_captures(wanted, index, f"{folder}/index"), "found")
    return read_records(found, f"{folder}/warc", with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
