"""Web archives: writes pages as WARC records, and reads archives back even where they are damaged.

Each record is a gzip member of its own. The reader checks every member and record. After a failed check it looks for the next
member or version line from which a valid record can be read, goes on from there, and reports the bytes in between. A damaged member
that holds several records loses only those that the damage reaches.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercata.session import ensure_checkpoint_dir

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
#: Bytes that are inflated at a time.
STEP = 1 << 16

SCHEMA = (
    "file string, start long, end long, problem string, page_id long, url string, record_type string, "
    "refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page `refers_to`, which has the same payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": SAME_PAYLOAD}
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member that ends with a zero byte, as that of any record below 16 MB does; larger ones get an empty member behind them."""
    def pack(data: bytes) -> bytes:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        return packer.compress(data) + packer.flush()

    packed = pack(data)
    return packed if packed[-1] == 0 else packed + pack(b"")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = 4000) -> None:
    """Writes a record for each page (page_id, url, html) to archive files under `path`, which must not exist.

    Of pages with equal payloads of at least `min_bytes` bytes the one with the largest page_id is written whole and the others refer to it.
    Null html is an empty payload. A null page_id is left empty, and such a page never stands for others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = pages.filter(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes).select("page_id", F.sha1(payload).alias("sha1"))
    last = keys.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1")
    copies = keys.join(last, "sha1").filter("page_id < refers_to").select("page_id", "refers_to").dropDuplicates(["page_id"])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = zip(*(batch.slice(at, 500)[k] for k in ("page_id", "url", "payload", "refers_to")))
                packed = [member(record(*(x.as_py() for x in row), date))[:-1] for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    rows = pages.select("page_id", "url", payload.alias("payload")).join(copies, "page_id", "left")
    # The text writer puts the line separator behind each value, here the zero byte that was cut off.
    lines = rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def inflate(data: memoryview, at: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at a place, where it ends, and what is wrong with it, if anything.

    Of a damaged or cut member, the content is what comes before the damage.
    """
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), at, "the member is cut short"
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at : at + STEP]))
        except zlib.error as error:
            # A failed step gives nothing, so it is taken again byte by byte.
            for k in range(at, min(at + STEP, len(data))):
                try:
                    parts.append(before.decompress(data[k : k + 1]))
                except zlib.error:
                    break
            return b"".join(parts), at, str(error)
        at = min(at + STEP, len(data))
    return b"".join(parts), at - len(unpacker.unused_data), ""


def parse_record(data: bytes | memoryview, at: int) -> tuple[dict, int]:
    """The record at a place, and where it ends. Raises ValueError if it is not whole."""
    window = bytes(data[at : at + STEP])
    end = window.find(b"\r\n\r\n")
    if not VERSION.match(window) or end < 0:
        raise ValueError("no record header")
    fields = {}
    for line in window[:end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    size = fields.get("content-length", "")
    if not size.isdigit():
        raise ValueError("no content length")
    start, stop = at + end + 4, at + end + 4 + int(size)
    if bytes(data[stop : stop + 4]) != b"\r\n\r\n":
        raise ValueError("the record is cut short")
    block = bytes(data[start:stop])
    if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{digest(block)}":
        raise ValueError("the block does not match its digest")
    return fields | {"block": block}, stop + 4


def page_of(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def describe(fields: dict) -> dict:
    head, _, payload = fields["block"].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
    return {
        "page_id": page_of(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": page_of(fields.get("warc-refers-to")),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(size[1]) if size else len(payload),
        "payload": None if fields.get("warc-type") == "revisit" else payload,
    }


def read_member(content: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """The valid records in the content of a member in order, with where they begin and end, and between them the first problem of each gap."""
    at, gap, problem = 0, None, ""
    while at < len(content):
        try:
            fields, end = parse_record(content, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            following = VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if gap is not None:
            yield gap, at, problem
            gap = None
        yield at, end, describe(fields)
        at = end
    if gap is not None:
        yield gap, len(content), problem


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and the gaps between them with the first problem met in each.

    Gaps are given by their bytes in the archive. One inside a sound gzip member has the bytes of the member, and its problem tells which part of the content is lost.
    """
    view, at, gap, problem = memoryview(data), 0, None, ""
    while at < len(data):
        found, failed = [], ""
        if data.startswith(MEMBER, at):
            content, end, failed = inflate(view, at)
            for start, stop, row in read_member(content):
                if isinstance(row, dict):
                    found.append(row)
                elif not failed or stop < len(content):
                    found.append({"problem": f"{row}, in bytes {start} to {stop} of the content"})
        else:
            try:
                fields, end = parse_record(view, at)
                found.append(describe(fields))
            except ValueError as error:
                failed = str(error)
        if gap is not None and (found or not failed):
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        yield from ({"start": at, "end": at if failed else end} | row for row in found)
        if failed:
            if gap is None:
                gap, problem = at, failed
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
        else:
            at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files under `path`, and a row with `problem` for each gap of unreadable bytes from start to end.

    Records may lie in gzip members or bare. A revisit has the digest and size of the full payload but no payload. Empty files give no rows.
    """
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(k, types[t]) for k, t in (x.split() for x in SCHEMA.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"file": file.as_py()} | row)
                    size += len(row.get("payload") or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page of a folder that holds `pages`, reads the archives back and lists the records."""
    path = f"{ensure_checkpoint_dir(spark)}/{uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = read_archives(spark, path)
    # These archives were written just now. Damage in them has to be seen, as it would lose pages.
    damage = F.raise_error(F.concat_ws(" ", F.lit("damaged archive:"), "file", "start", "problem"))
    page = F.when(F.col("problem").isNull(), F.col("page_id")).otherwise(damage.cast("long"))
    return records.select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
