"""Web archives: write pages as WARC records, read damaged archives as far as they go.

Each record is a gzip member of its own.  The reader checks every member and
record.  Where a check fails, it searches for the next gzip member or version
line at which a whole record starts, also inside a member, goes on from there,
and reports the bytes between as quarantined.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import free_name, stored, table
from shopledger.sources.storage import storage_root

#: Payloads of fewer bytes are always written in full.
LEAST_SHARED = 100
#: An archive is read as a whole by one task, so its size is bounded: records are written
#: in runs of about ``RUN_BYTES``, and so many runs make a file.
RUN_BYTES, RUNS_PER_FILE = 1 << 22, 32

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
PIECE = 1 << 16


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit of the page ``refers_to`` has no payload."""
    revisit = refers_to is not None
    block = HTTP + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as gzip members, the last of which is empty and so ends in a zero byte."""
    return zlib.compress(data, 4, wbits=31) + zlib.compress(b"", wbits=31)


def matches(data: bytes, digest: str | None) -> bool:
    """Whether ``digest``, such as ``sha1:`` and base 32 or hexadecimal digits, is that of ``data``.
    No digest, or one of an unknown kind, tells nothing against it."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm.lower(), data, usedforsecurity=False).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends.  Raises ValueError if a check fails."""
    if not data.startswith(VERSION, at):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("headers don't end")
    lines = data[at:head_end].decode(errors="replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start = head_end + 4
    end = start + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut short or has a wrong length")
    block = data[start:end]
    http, _, body = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block)
    if not matches(block, headers.get("warc-block-digest")):
        raise ValueError("block doesn't match its digest")
    # The digest of a chunked payload may be that of the joined chunks; a revisit has that of another record's payload.
    comparable = headers.get("warc-type") != "revisit" and b"\ntransfer-encoding:" not in http.lower()
    if comparable and not matches(body, headers.get("warc-payload-digest")):
        raise ValueError("payload doesn't match its digest")
    return {"headers": headers, "payload": body}, end + 4


def inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at``, where it ends, and what is
    wrong with it.  Of a damaged member, what comes before the damage."""
    start, step, failed = at, PIECE, None
    unzip, content, view = zlib.decompressobj(wbits=31), [], memoryview(data)
    while not unzip.eof:
        if at >= len(data):
            return b"".join(content), at, "member is cut short"
        piece = view[at : at + (step if failed is None or at + step <= failed else 1)]
        try:
            content.append(unzip.decompress(piece))
        except zlib.error as error:
            if failed is not None:
                return b"".join(content), at, str(error)
            # A piece that fails gives nothing, so go through it again byte by byte.
            unzip, content, at, failed = zlib.decompressobj(wbits=31), [], start, at
            continue
        at += len(piece) - len(unzip.unused_data)
    return b"".join(content), at, None


def records_inside(content: bytes) -> tuple[list[dict], list[tuple[int, int, str]]]:
    """The whole records of a member's content, and the gaps between as (start, end, problem)."""
    found, gaps, at, gap = [], [], 0, None
    while at < len(content):
        try:
            one, end = parse(content, at)
        except ValueError as error:
            gap = gap or (at, str(error))
            following = content.find(VERSION, at + 1)
            at = following if following >= 0 else len(content)
            continue
        if gap:
            gaps.append((gap[0], at, gap[1]))
            gap = None
        found.append(one)
        at = end
    if gap:
        gaps.append((gap[0], len(content), gap[1]))
    return found, gaps


def salvage(data: bytes) -> Iterator[dict]:
    """Every whole record of an archive, and each gap as a row with ``problem``.

    Records and gaps inside a gzip member have the offset and length of the member.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        gaps, broken = [], None
        if data.startswith(MEMBER, at):
            content, end, broken = inflate(data, at)
            found, gaps = records_inside(content)
            if broken and gaps and gaps[-1][1] == len(content):
                gaps.pop()  # part of the gap that the damage leaves
            if not broken and gaps and not found:
                broken, gaps = gaps[0][2], []
        else:
            try:
                one, end = parse(data, at)
                found = [one]
            except ValueError as error:
                found, end, broken = [], at, str(error)
        if gap is not None and not broken:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for one in found:
            yield {"offset": at, "length": end - at, **one}
        for start, stop, what in gaps:
            yield {"offset": at, "length": end - at, "problem": f"{what} (bytes {start} to {stop} of the member's content)"}
        if not broken:
            at = end
            continue
        if gap is None:
            gap, problem = at, broken
        # Version lines up to the damage belong to records already read, if there are any.
        following = START.search(data, at + 1)
        while found and following and following.start() < end and following[0] == VERSION:
            following = START.search(data, following.end())
        at = following.start() if following else len(data)
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


SCHEMA = pa.schema(
    [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()), ("page", pa.int64())]
    + [("url", pa.string()), ("type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("payload", pa.binary())]
)
RECORDS = "file string, offset long, length long, problem string, page long, url string, type string, refers_to long, digest string, payload binary"


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch["path"], batch["content"]):
            rows, size = [], 0
            for found in salvage(content.as_py()):
                headers = found.pop("headers", {})
                rows.append(
                    {"file": file.as_py(), **found, "page": _page(headers.get("warc-record-id")), "url": headers.get("warc-target-uri")}
                    | {"type": headers.get("warc-type"), "refers_to": _page(headers.get("warc-refers-to"))}
                    | {"digest": headers.get("warc-payload-digest")}
                )
                size += len(found.get("payload", b""))
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", run_bytes: int = RUN_BYTES) -> None:
    """Write a record per row of ``pages`` to archives in the new folder ``path``.

    Of the pages with an equal payload of ``LEAST_SHARED`` bytes or more, that
    with the smallest key holds it and the others refer to it.  A NULL payload
    counts as empty.  Rows that repeat the holder's key hold the payload too.
    An empty table gives archives without records.
    """
    digest, first = free_name(pages, "digest"), free_name(pages, "first")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    hashed = pages.withColumn(digest, F.when(F.octet_length(payload) >= LEAST_SHARED, F.unhex(F.sha2(payload, 256))))
    holders = stored(
        hashed.where(F.col(digest).isNotNull())
        .groupBy(digest)
        .agg(F.min(F.col(key).cast("long")).alias(first), F.count(F.lit(1)).alias("n"))
        .where(f"n > 1 AND `{first}` IS NOT NULL")
        .drop("n"),
        "shared-payloads",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The text writer ends each row with one zero byte: the last one of the run's last member.
        row = lambda run: pa.RecordBatch.from_arrays([pa.array([b"".join(run)[:-1]], pa.binary())], ["value"])
        run, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                run.append(member(record(date=date, **batch.slice(i, 1).to_pylist()[0])))
                size += len(run[-1])
                if size >= run_bytes:
                    yield row(run)
                    run, size = [], 0
        if run:
            yield row(run)

    refers_to = F.when(F.col(first) != F.coalesce(F.col(key), F.lit(None)), F.col(first))
    rows = hashed.join(holders, digest, "left").select(
        F.col(key).cast("long").alias("key"), F.col(url).alias("url"), payload.alias("payload"), refers_to.alias("refers_to")
    )
    (
        rows.mapInArrow(runs, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", RUNS_PER_FILE)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in the folder ``path``, gzipped or plain,
    and every quarantined gap: a row with its ``problem``, offset and length."""
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read_files, RECORDS)


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record as read back from the archives, with the size and digest of its payload."""
    path = f"{storage_root(spark)}/shopledger/llm/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, data_dir, "pages"), path)
    records = stored(
        read_archives(spark, path)
        .where("problem IS NULL")
        .select("page", "type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest")),
        "archive-records",
    )
    held = records.where("type = 'response'").select(F.col("page").alias("refers_to"), F.col("bytes").alias("held_bytes"), F.col("digest").alias("held_digest"))
    revisits = records.where("type = 'revisit'").join(stored(held.dropDuplicates(["refers_to"]), "held-payloads"), "refers_to")
    found = records.where("type = 'response'").unionByName(revisits, allowMissingColumns=True)
    return found.select(
        F.col("page").alias("page_id"),
        F.coalesce("held_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("held_digest", "digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
