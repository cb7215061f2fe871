"""Web archives in WARC format, with a two-level index of their captures.

Captures are sorted by the reversed host of their address and packed into
compressed blocks.  A sparse directory holds the first key of each block.  To
find captures, the directory is searched by bisection, the block is unpacked,
and only the record's own range of bytes is read from the archive.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.words import text_chunks

#: Bytes after which a task begins a new archive; captures in a block; in a part of the index.
ARCHIVE_BYTES, BLOCK, PART = 256 << 20, 512, 50_000
#: Shorter payloads are stored again each time.
REVISIT_BYTES = 100
CAPTURE = "key string, file string, offset bigint, length bigint"


def reversed_key(url: str | None, page: int | None) -> str:
    """A sort key that keeps the pages of a domain together: reversed host, path, and the page's number."""
    try:
        parts = urlsplit(url or "")
        host, rest = parts.hostname or "", parts.path + ("?" + parts.query if parts.query else "")
    except ValueError:  # not an address that can be taken apart
        host, rest = "", url or ""
    return f"{','.join(reversed(host.split('.')))}){rest} {'' if page is None else page}"


def _record(page: dict, written: str) -> bytes:
    """One record, compressed on its own so that it can be read alone."""
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Date": written,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Page-ID": "" if page["page"] is None else str(page["page"]),
        "WARC-Target-URI": "".join((page["url"] or "").splitlines()), "WARC-Payload-Digest": f"sha256:{page['digest']}",
        **({"WARC-Refers-To-Page": str(page["refers_to"]), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers of the record and of the response, and the payload, of one compressed record."""
    data = zlib.decompress(data, wbits=31)

    def headers(raw: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])
    head, _, rest = data.partition(b"\r\n\r\n")
    record = headers(head)
    response, _, payload = rest[:int(record["Content-Length"])].partition(b"\r\n\r\n")
    return record, headers(response), payload


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to archives in ``folder`` and return where each stands.

    ``folder`` is an address that all executors can write to.  Of pages with
    equal payloads of at least ``REVISIT_BYTES`` bytes, those with the smallest
    key are stored and the others refer to them.  A null page has an empty
    payload.  A task that is repeated writes new files; only those of the
    attempt that succeeded are in the result, which is read from a checkpoint.
    """
    pages = pages.select(F.col(key).cast("bigint").alias("page"), F.col(url).cast("string").alias("url"),
                         F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path = fs.FileSystem.from_uri(folder)
        target.create_dir(path)
        out, name, at = None, "", 0
        try:
            for batch in text_chunks(batches, "payload", 4 << 20):
                found = []
                for page in batch.to_pylist():
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{path}/{uuid.uuid4()}.warc.gz", 0
                        out = target.open_output_stream(name, compression=None)
                    data = _record(page, written)
                    out.write(data)
                    found.append((reversed_key(page["url"], page["page"]), name, at, len(data)))
                    at += len(data)
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["key", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    refers = F.when(F.col("page").isNull() | (F.col("page") != F.col("first")), F.col("first")).alias("refers_to")
    return pages.join(first, "digest", "left").select("page", "url", "payload", "digest", refers).mapInArrow(run, CAPTURE).checkpoint()


class CaptureIndex:
    """Sorted, compressed blocks of captures, in parts that each have a directory of their own."""

    def __init__(self, captures: DataFrame):
        self.spark = captures.sparkSession
        parts = captures.count() // PART + 1

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: list[dict] = []
            for batch in batches:
                waiting += batch.to_pylist()
                while len(waiting) >= BLOCK:
                    yield block(waiting[:BLOCK])
                    del waiting[:BLOCK]
            if waiting:
                yield block(waiting)

        def block(rows: list[dict]) -> pa.RecordBatch:
            lines = "\n".join(json.dumps([r["key"], r["file"], r["offset"], r["length"]]) for r in rows)
            return pa.record_batch({"first": [rows[0]["key"]], "last": [rows[-1]["key"]], "data": pa.array([zlib.compress(lines.encode())], pa.binary())})

        self.blocks = (captures.repartitionByRange(parts, "key").sortWithinPartitions("key")
                       .mapInArrow(pack, "first string, last string, data binary").withColumn("part", F.spark_partition_id()).checkpoint())
        # One key per part of PART captures: the top of the directory.
        self.tops = sorted((r.first_key.encode(), r.part) for r in self.blocks.groupBy("part").agg(F.min("first").alias("first_key")).collect())

    def find(self, keys: DataFrame) -> DataFrame:
        """All captures under the given keys (column ``key``); a key that is not there gives no row."""
        tops, numbers = [t for t, _ in self.tops], [p for _, p in self.tops]

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch["key"].to_pylist()
                part = [numbers[max(0, bisect_right(tops, k.encode()) - 1)] if numbers else -1 for k in own]
                yield pa.record_batch({"key": batch["key"], "part": pa.array(part, pa.int32())})

        def look_up(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
            rows = sorted(blocks.to_pylist(), key=lambda b: (b["first"].encode(), b["last"].encode()))
            firsts, lasts = [b["first"].encode() for b in rows], [b["last"].encode() for b in rows]
            found, opened, number = [], [], -1
            for key in sorted(wanted["key"].to_pylist(), key=str.encode):
                for i in range(bisect_left(lasts, key.encode()), bisect_right(firsts, key.encode())):
                    if i != number:
                        number, opened = i, [json.loads(line) for line in zlib.decompress(rows[i]["data"]).decode().split("\n")]
                        names = [c[0].encode() for c in opened]
                    found += opened[bisect_left(names, key.encode()):bisect_right(names, key.encode())]
            columns = list(zip(*found)) or [[]] * 4
            return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["key", "file", "offset", "length"])

        wanted = keys.select("key").distinct().mapInArrow(route, "key string, part int")
        return wanted.groupBy("part").cogroup(self.blocks.groupBy("part")).applyInArrow(look_up, CAPTURE)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read records from their ranges of bytes: page, kind, payload and the digest in the header."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = fs.FileSystem.from_uri(folder)
        name, file = None, io.BytesIO()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for capture in batch.slice(at, 256).to_pylist():
                    if capture["file"] != name:
                        file.close()
                        name, file = capture["file"], source.open_input_file(capture["file"])
                    record, response, payload = parse_record(file.read_at(capture["length"], capture["offset"]))
                    page, refers = record["WARC-Page-ID"], record.get("WARC-Refers-To-Page")
                    rows.append((int(page) if page else None, record["WARC-Target-URI"], record["WARC-Type"], int(refers) if refers else None,
                                 int(response["Content-Length"]), record["WARC-Payload-Digest"].partition(":")[2], payload))
                kinds = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return (captures.sortWithinPartitions("file", "offset")
            .mapInArrow(run, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"))
