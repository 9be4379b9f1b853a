"""Web archives (WARC 1.1): written with segmented records, and read back whole.

A page is stored as an HTTP response in chunked transfer framing. A response longer than a segment
is cut into a first record and continuation records, which may stand in other files. Reading groups
these by their origin's identifier, orders them by segment number, verifies the total length and
takes the chunk framing off. Pages with an equal payload are stored once: the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.runtime import fresh_dir, materialize
from forumops.sources.tables import read_table

#: Bytes of one segment's block, of one transfer chunk, and of the rows handed back at once.
SEGMENT, CHUNK, AT_ONCE = 32 << 10, 8 << 10, 4 << 20
_ID = "urn:x-record:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: bytes) -> bytes:
    parts = [payload[at: at + CHUNK] for at in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload in chunked transfer framing; None if the framing is damaged or cut off."""
    at, parts = 0, []
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at: max(at, end)])
        if not size:
            return None
        n = int(size[0], 16)
        if not n:
            return b"".join(parts)
        if body[end + 2 + n: end + 4 + n] != b"\r\n":
            return None
        parts.append(body[end + 2: end + 2 + n])
        at = end + 4 + n


def _record(kind: str, number: int | str, block: bytes, date: str, **more: str | None) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{_ID}{number}>", "WARC-Date": date, "Content-Length": str(len(block))}
    head |= {k.replace("_", "-"): v for k, v in more.items() if v is not None}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def records(number: int, url: str | None, payload: bytes, refers_to: int | None, date: str, segment: int) -> Iterator[bytes]:
    """The records that store one page."""
    url = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    about = {"WARC_Target_URI": url, "WARC_Payload_Digest": digest, "Content_Type": "application/http;msgtype=response"}
    if refers_to is not None:
        about |= {"WARC_Refers_To": f"<{_ID}{refers_to}>", "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record("revisit", number, _HTTP, date, **about)
        return
    block = _HTTP + chunked(payload)
    if len(block) <= segment:
        yield _record("response", number, block, date, **about)
        return
    yield _record("response", number, block[:segment], date, WARC_Segment_Number="1", **about)
    for k, at in enumerate(range(segment, len(block), segment), 2):
        total = str(len(block)) if at + segment >= len(block) else None
        yield _record("continuation", f"{number}:{k}", block[at: at + segment], date, WARC_Segment_Origin_ID=f"<{_ID}{number}>",
                      WARC_Segment_Number=str(k), WARC_Segment_Total_Length=total, WARC_Target_URI=url)


def write_archive(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least: int = 1000, segment: int = SEGMENT) -> None:
    """Write every page into gzip-compressed archive files in the new folder ``path``.

    ``date`` is the time of capture. Of equal payloads of at least ``least`` bytes, the page with the
    largest id is stored and the others revisit it. A null payload is empty; a null address is left
    out. Ids must be distinct longs.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    long = pages.where(F.octet_length("payload") >= least).select("id", F.sha2("payload", 256).alias("key"))
    stored = long.groupBy("key").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = long.join(stored, "key").where("id <> refers_to").select("id", "refers_to")

    def run(batches):
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                for record in records(row["id"], row["url"], row["payload"], row["refers_to"], date, segment):
                    # The text writer adds the last byte, a line feed.
                    out.append(record[:-1])
                    size += len(record)
                if size > AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    written = pages.join(revisits, "id", "left").mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    written.write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", 20_000).text(path)


def parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of an archive file. Records without a
    usable length, and one that is cut off at the end, are passed over."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    file = io.BufferedReader(file, 1 << 18)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        if head.get("content-length", "").isdecimal():
            block = file.read(int(head["content-length"]))
            if len(block) == int(head["content-length"]):
                yield head, block


_FIELDS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to",
           "origin_id": "warc-segment-origin-id"}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, target_uri, refers_to, payload) for each response and revisit.

    Identifiers come without their brackets. ``payload`` is null for a revisit, and for a response
    whose segments are incomplete, differ from the total length or have damaged framing. A segment
    that occurs twice counts once.
    """
    def run(batches):
        for batch in batches:
            rows, size = [], 0
            for content in batch["content"]:
                for head, block in parse(content.as_py()):
                    row = {k: head.get(v, "").strip("<>") or None for k, v in _FIELDS.items()}
                    numbers = {k: int(v) if (v := head.get(f"warc-segment-{name}", "")).isdecimal() else None for k, name in (("segment", "number"), ("total", "total-length"))}
                    rows.append(row | numbers | {"block": block})
                    size += len(block)
                    if size > AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([*((k, pa.string()) for k in _FIELDS), ("segment", pa.int64()), ("total", pa.int64()), ("block", pa.binary())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    found = files.mapInArrow(run, ", ".join(f"{k} string" for k in _FIELDS) + ", segment long, total long, block binary")
    found = found.where(F.col("record_type").isin("response", "revisit", "continuation"))
    about = ["record_id", "record_type", "target_uri", "refers_to"]
    part = F.struct("segment", "total", "block")
    whole = found.where("segment is null").select(*about, F.array(part).alias("parts"))
    origin = F.when(F.col("record_type") == "continuation", F.col("origin_id")).otherwise(F.col("record_id"))
    first = lambda name: F.max(F.when(F.col("record_type") != "continuation", F.col(name))).alias(name)
    joined = found.where("segment is not null").groupBy(origin.alias("origin")).agg(*map(first, about[1:]), F.collect_list(part).alias("parts"))
    joined = joined.where("record_type is not null").select(F.col("origin").alias("record_id"), *about[1:], "parts")

    def payload(kind: str, parts: list[dict]) -> bytes | None:
        blocks = {p["segment"]: p["block"] for p in parts}
        block = b"".join(blocks[k] for k in sorted(blocks, key=lambda k: k or 0))
        totals = {p["total"] for p in parts} - {None}
        if kind == "revisit" or None not in blocks and (sorted(blocks) != list(range(1, len(blocks) + 1)) or totals != {len(block)}):
            return None
        head, _, body = block.partition(b"\r\n\r\n")
        return unchunked(body) if re.search(rb"(?i)\ntransfer-encoding:[^\r\n]*chunked", head) else body

    def assemble(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                payloads = [payload(k, p) for k, p in zip(rows["record_type"].to_pylist(), rows["parts"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in about), pa.array(payloads, pa.binary())], [*about, "payload"])

    return whole.unionByName(joined).mapInArrow(assemble, ", ".join(f"{c} string" for c in about) + ", payload binary")


def archived_pages(spark: SparkSession, data_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, read the archive back, and report each page's record and payload."""
    path = fresh_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), path, date)
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    records_read = materialize(read_archive(spark, path).select(
        number("record_id").alias("page_id"), "record_type", number("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")))
    stored = records_read.where("record_type = 'response'").select(F.col("page_id").alias("source"), "payload_bytes", "payload_digest")
    return records_read.drop("payload_bytes", "payload_digest").withColumn("source", F.coalesce("refers_to", "page_id")).join(stored, "source", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
