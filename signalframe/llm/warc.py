"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent frames of whole records, closed by a seek table in a
skippable frame (the public seekable format), so any reader of either format can use it. The index maps
each record to its frame and its offset within the frame; one record is read without the others.

Pages with equal payloads share one ``response``, the one with the largest id; the others become
``revisit`` records that keep the HTTP header only.

Odd input: null html is an empty payload; a null id gives a record that no index entry finds by id and
that revisits nothing; rows that repeat the largest id are all responses; a null url is replaced by the
record's own name; an empty table makes no bundle.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.files import new_file, one_per_task, reader
from signalframe.runtime import ensure_on_workers
from signalframe.storage import run_path, spool

FRAME_BYTES = 1 << 20
#: Magic numbers of a skippable frame that holds a seek table, and of the table's end.
SEEK_FRAME, SEEK_END = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, path string, frame_at long, frame_bytes long, offset long, length long"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _id(name: str | None) -> int | None:
    number = (name or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = quote(url, safe="/:?&=#%+,;@!$'()*~[]") if url else _name(page_id)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_name(page_id)}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if revisit:
        head += [f"WARC-Refers-To: <{_name(refers_to)}>", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends."""
    body = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    payload_at = data.index(b"\r\n\r\n", body, end) + 4
    http = dict(line.split(": ", 1) for line in data[body:payload_at - 4].decode().split("\r\n")[1:])
    full = head["WARC-Type"] == "response"
    payload = data[payload_at:end] if full else None
    return {"page_id": _id(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
            "payload_bytes": len(payload) if full else int(http["Content-Length"]),
            "payload_digest": digest(payload) if full else head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": head["WARC-Type"], "refers_to": _id(head.get("WARC-Refers-To")), "payload": payload}, end + 4


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, html, refers_to): equal payloads refer to the one with the largest id.

    Payloads are compared by digest on narrow rows, and only rows that refer to another page are
    joined back.
    """
    payload = F.coalesce("html", F.lit(""))
    sha = F.unhex(F.sha1(payload))
    digests = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", sha.alias("sha"))
    latest = (digests.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
              .where("_least < refers_to").drop("_least"))
    revisits = digests.join(latest, "sha").where("page_id < refers_to").select("page_id", "sha", "refers_to").distinct()
    # pages that share an id keep their own payloads
    return pages.select("page_id", "url", "html", sha.alias("sha")).join(revisits, ["page_id", "sha"], "left").drop("sha")


def write_bundles(pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
                  date: str = "2020-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles and return the index of all records."""
    spark = pages.sparkSession
    ensure_on_workers(spark)
    folder = folder or run_path(spark, "warc")
    schema = pa.schema([("page_id", pa.int64()), ("path", pa.string()), *[(c, pa.int64()) for c in ("frame_at", "frame_bytes", "offset", "length")]])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, out, path, at, sizes = zstandard.ZstdCompressor(level=3), None, None, 0, []
        frame, held, rows = [], 0, []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal at, held
            data = press.compress(b"".join(frame))
            out.write(data)
            ids, offsets, lengths = zip(*rows)
            n = len(rows)
            done = pa.record_batch([list(ids), [path] * n, [at] * n, [len(data)] * n, list(offsets), list(lengths)], schema=schema)
            sizes.append((len(data), held))
            at, held = at + len(data), 0
            frame.clear(), rows.clear()
            yield done

        finished = []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*[batch[c] for c in ("page_id", "url", "html", "refers_to")]):
                if out is None:
                    path, out = new_file(folder, ".warc.zst")
                data = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                frame.append(data)
                rows.append((page_id.as_py(), held, len(data)))
                held += len(data)
                if held >= frame_bytes:
                    finished += flush()
        if frame:
            finished += flush()
        if out:
            table = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, SEEK_END)
            out.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
            out.close()
        yield from finished

    return spool(with_references(pages, least_bytes).mapInArrow(write, INDEX_SCHEMA), "warc-index")


def frames(file) -> Iterator[bytes]:
    """All frames of a bundle, decompressed, found by its seek table."""
    size = file.size()
    file.seek(size - 9)
    n, _, end = struct.unpack("<IBI", file.read(9))
    if end != SEEK_END:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(size - 9 - 8 * n)
    table, at = file.read(8 * n), 0
    for packed, full in struct.iter_unpack("<II", table):
        file.seek(at)
        yield zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=full)
        at += packed


def _records(found: list[dict], columns: list[str]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array([x[c] for x in found], kinds.get(c, pa.string())) for c in columns], names=columns)


def read_bundles(paths: DataFrame, columns: list[str]) -> DataFrame:
    """Every record of the bundles named in ``paths`` (path), with the given columns of a record."""
    ensure_on_workers(paths.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with reader(path) as file:
                    for data in frames(file):
                        at, found = 0, []
                        while at < len(data):
                            one, at = parse(data, at)
                            found.append(one)
                        yield _records(found, columns)

    return one_per_task(paths.select("path")).mapInArrow(read, _schema(paths.sparkSession, columns))


def read_records(entries: DataFrame, columns: list[str]) -> DataFrame:
    """Only the records of the given index entries, each frame decompressed once per run of entries."""
    ensure_on_workers(entries.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, data = None, b""
        for batch in batches:
            found = []
            for x in batch.to_pylist():
                if last != (x["path"], x["frame_at"]):
                    last = x["path"], x["frame_at"]
                    with reader(x["path"]) as file:
                        file.seek(x["frame_at"])
                        data = zstandard.ZstdDecompressor().decompress(file.read(x["frame_bytes"]))
                found.append(parse(data, x["offset"])[0])
            yield _records(found, columns)

    bundles = max(entries.select("path").distinct().count(), 1)
    grouped = entries.repartition(bundles, "path").sortWithinPartitions("path", "frame_at", "offset")
    return grouped.mapInArrow(read, _schema(entries.sparkSession, columns))


def _schema(spark: SparkSession, columns: list[str]) -> str:
    kinds = dict(c.split() for c in RECORD_SCHEMA.split(", "))
    return ", ".join(f"{c} {kinds[c]}" for c in columns)
