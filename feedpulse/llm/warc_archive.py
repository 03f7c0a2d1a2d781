"""Write web pages as WARC archives, and index archives by capture history.

Every page becomes a record with its HTML, in UTF-8, as payload.  Of pages
with equal payloads the one with the largest page_id is stored as a
``response``; the others are ``revisit`` records that refer to it and carry
its digest and length, but no payload.  Records are compressed one by one, so
each can be read by its offset.

The index reads archives back.  Each archive gives a run of captures sorted
by URL key (the host from right to left, then the path), time and page.  The
runs are dealt out by ranges of that key, and within a range merged with a
loser tree, so the index as a whole is in order and even one URL with very
many captures is spread over ranges.

A null HTML is an empty payload.  A null URL is written as ``urn:page:`` and
the page_id, and sorts first.  Of repeated rows each is written.  An empty
table gives no archive and an empty index; extra columns are ignored.
"""

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.messages import table_path
from feedpulse.sources.sinks import fresh_target, stored

# A task closes an archive and starts the next one beyond this size.
ARCHIVE_BYTES = 1 << 30

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_COLUMNS = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
                   "record_type string, refers_to long, archive string, offset long")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``com,example)/path?query`` for ``http://www.example.com/path?query``."""
    if not url or "://" not in url:
        return ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One compressed WARC record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = quote(url, safe="%/:?#[]@!$&'()*+,;=~|{}") if url else f"urn:page:{page_id}"
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
               ("WARC-Date", captured), ("WARC-Target-URI", target),
               ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """page_id, url, html and ``refers_to``, the largest page_id with the same payload if it is another one."""
    known = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    copies = known.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return known.join(copies, "digest", "left").selectExpr(
        "page_id", "url", "html", "CASE WHEN kept != page_id THEN kept END AS refers_to")


def write_archives(pages: DataFrame, folder: str, captured: str) -> DataFrame:
    """Write the pages to WARC files in ``folder``; ``archive`` is the path of each.

    Files have names of their own, so one that a lost task has left behind is
    in nobody's way: only those of finished tasks are listed.
    """
    def run(batches):
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        archive, written = None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    archive, written = files.open_output_stream(f"{root}/{name}", compression=None), 0
                record = _record(page_id, url, html.encode(), refers_to, captured)
                archive.write(record)
                written += len(record)
                if written >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(with_first_copies(pages).mapInArrow(run, "archive string"), "archive-list")


def _members(stream) -> Iterator[tuple[int, bytes]]:
    """End offset and content of each separately compressed record."""
    start, member, parts, rest = 0, zlib.decompressobj(31), [], b""
    while data := rest or stream.read(1 << 20):
        parts.append(member.decompress(data))
        rest = member.unused_data
        start += len(data) - len(rest)
        if member.eof:
            yield start, b"".join(parts)
            member, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def read_records(stream, archive: str) -> Iterator[tuple]:
    """The captures of an archive, in the order of :data:`CAPTURE_COLUMNS`."""
    start = 0
    for end, record in _members(stream):
        head, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"{archive}: no WARC record at {start}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = rest[:int(headers["content-length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        response = headers["warc-type"] == "response"
        size = len(payload) if response else int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        digest = payload_digest(payload) if response else headers["warc-payload-digest"].removeprefix("sha1:")
        refers_to = None if response else int(headers["warc-refers-to"].strip("<>").rpartition(":")[2])
        yield (url_key(headers["warc-target-uri"]), headers["warc-date"],
               int(headers["warc-record-id"].strip("<>").rpartition(":")[2]), size, digest, headers["warc-type"], refers_to,
               archive, start)
        start = end


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [part.split() for part in CAPTURE_COLUMNS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


def capture_runs(archives: DataFrame) -> DataFrame:
    """The captures of each archive, sorted within the archive."""
    def run(batches):
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(archive)
                with files.open_input_stream(path, compression=None) as stream:
                    rows = sorted(read_records(stream, archive), key=lambda r: r[:3])
                for k in range(0, len(rows), 10_000):
                    yield _batch(rows[k:k + 10_000])
    return archives.mapInArrow(run, CAPTURE_COLUMNS)


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of captures with a loser tree.

    The leaves are the heads of the runs.  Every inner node keeps the loser of
    its match, so the next capture costs one match on each level.
    """
    iterators = [iter(run) for run in runs]
    size = len(iterators)
    heads = [next(it, None) for it in iterators]

    def wins(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a][:3] <= heads[b][:3])

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(iterators[best], None)
        node = (best + size) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(archives: DataFrame) -> DataFrame:
    """The captures of all archives in order of URL key, time and page."""
    def run(batches):
        runs: list[list[tuple]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Rows of one run arrive in order; a step back begins another run.
                if not runs or row[:3] < runs[-1][-1][:3]:
                    runs.append([])
                runs[-1].append(row)
        block = []
        for row in merge_runs(runs):
            block.append(row)
            if len(block) == 10_000:
                yield _batch(block)
                block = []
        if block:
            yield _batch(block)

    runs = stored(capture_runs(archives), "capture-runs")
    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(run, CAPTURE_COLUMNS)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold, as a capture index."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = write_archives(spark.read.parquet(table_path(data_dir, "pages")), fresh_target(spark, "warc"), now)
    return capture_index(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset")
