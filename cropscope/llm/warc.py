"""WARC archives: a writer that stores equal payloads once, and a reader that survives damage.

The writer makes one gzip member per record, as archive tools expect. Of pages with the same payload,
one is a ``response`` and the others are ``revisit`` records that refer to it.

The reader checks every record: compression, lengths, and the payload's digest. Where a check
fails it searches for the next gzip member or version line that starts a sound record, goes on from
there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.llm.storage import prepare
from cropscope.session import work_path

#: A complete, empty gzip member: harmless between others, and it ends in a zero byte.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.I)
_ID = "urn:record:"
_RECORDS = "path string, offset long, size long, gap string, type string, record_id string, refers_to string, uri string, payload_digest string, full_length long, payload binary"


def _member(record: str) -> bytes:
    """A gzip member without its last byte, which is zero and which the text sink adds."""
    data = gzip.compress(record.encode("utf-8", "surrogatepass"), 6, mtime=0)
    return (data if data[-1] == 0 else data + _EMPTY_MEMBER)[:-1]


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_bytes: int = 1000, file_bytes: int = 64_000_000,
) -> None:
    """Write one record per row to ``path``, in files of at most about ``file_bytes`` before compression.

    Payloads of at least ``least_bytes`` are stored once, by the row with the largest key; shorter
    ones always are. A null page is an empty payload. Record ids are made from the keys.
    """
    prepare(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload")})
    groups = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("key").alias("holder"), F.count("*").alias("n")).where("n > 1")
    copies = rows.select("key", "digest").join(groups, "digest").where("key < holder").select("key", "holder").distinct()
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    # With fewer partitions than the session's setting, Spark would shuffle the pages again for the join.
    files = max(-(-total // file_bytes), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]+", "%20")
    revisit = F.col("holder").isNotNull()
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    block = F.concat(head, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Date: {now}\r\nWARC-Record-ID: <{_ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), uri, F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(
            F.lit(f"\r\nWARC-Refers-To: <{_ID}"), F.col("holder").cast("string"),
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit("\r\n\r\n"), "block", F.lit("\r\n\r\n"),
    )

    @F.pandas_udf("binary")
    def compressed(records: pd.Series) -> pd.Series:
        return pd.Series([_member(r) for r in records], dtype=object)

    placed = rows.repartition(files, "key").join(copies.repartition(files, "key"), "key", "left").withColumn("block", block)
    placed.select(compressed(record).cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and size of the record at the start of ``data``; None if it isn't sound."""
    end = data.find(b"\r\n\r\n")
    if not re.match(rb"WARC/1\.[01]\r\n", data) or end < 0:
        return None
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        return None
    stop = end + 4 + int(headers["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None
    return headers, data[end + 4 : stop], stop + 4


def _sound(headers: dict[str, str], block: bytes) -> tuple[int | None, bytes | None] | None:
    """Length of the full payload and the payload held here; None if its digest is wrong."""
    if "application/http" not in headers.get("content-type", ""):
        return len(block), block
    head, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"\r\ncontent-length: *(\d+)", head, re.I)
    full = int(length[1]) if length else None
    if headers.get("warc-type") == "revisit":
        return full, None
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1" and len(digest) == 40 and hashlib.sha1(payload).hexdigest() != digest.lower():
        return None
    return len(payload), payload


def _record_at(data: bytes, at: int) -> tuple[dict | None, int] | None:
    """The sound record at ``at`` and where it ends; no record for an empty gzip member; None if damaged."""
    if data.startswith(b"\x1f\x8b\x08", at):
        unzip, parts, pos = zlib.decompressobj(31), [], at
        try:
            while not unzip.eof and pos < len(data):
                parts.append(unzip.decompress(data[pos : pos + 65536]))
                pos += 65536
        except zlib.error:
            return None
        if not unzip.eof:
            return None
        content, end = b"".join(parts), min(pos, len(data)) - len(unzip.unused_data)
        if not content:
            return None, end
        parsed = _parse(content)
        if parsed is None or parsed[2] != len(content):
            return None
    else:
        head = max(data.find(b"\r\n\r\n", at), at)
        line = _LENGTH.search(data, at, head)
        parsed = _parse(data[at : head + 8 + int(line[1])]) if line else None
        if parsed is None:
            return None
        end = at + parsed[2]
    headers, block, _ = parsed
    payload = _sound(headers, block)
    if payload is None:
        return None
    names = {"type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to", "uri": "warc-target-uri", "payload_digest": "warc-payload-digest"}
    return {k: headers.get(v) for k, v in names.items()} | {"full_length": payload[0], "payload": payload[1]}, end


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive in order, and a row with ``gap`` set for each damaged stretch."""
    at = 0
    while at < len(data):
        found, start = _record_at(data, at), at
        while found is None:
            later = _START.search(data, at + 1)
            at = later.start() if later else len(data)
            found = _record_at(data, at) if later else (None, at)
        if at > start:
            yield {"offset": start, "size": at - start, "gap": "no sound record starts here"}
        record, end = found
        if record:
            yield {"offset": at, "size": end - at, **record}
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all files in ``path``, compressed by record or not at all.

    ``gap`` is null for records. Other rows log a quarantined stretch of bytes by ``path``, ``offset``
    and ``size``. A revisit has no ``payload``, but keeps ``full_length`` and ``payload_digest``. One task
    holds one file at a time, so archives should be well below its memory.
    """
    prepare(spark)
    columns = [c.split()[0] for c in _RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                held, size = [], 0
                for row in salvage(content):
                    held.append({"path": path, **row})
                    size += len(row.get("payload") or b"")
                    if size > 16_000_000:
                        yield pd.DataFrame(held, columns=columns, dtype=object)
                        held, size = [], 0
                yield pd.DataFrame(held, columns=columns, dtype=object)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, _RECORDS)


def archived(pages: DataFrame, key: str = "page_id", **options) -> DataFrame:
    """Write ``pages`` to new archives in the workspace and read all of them back."""
    spark = pages.sparkSession
    path = work_path(spark, "llm", f"archives-{uuid.uuid4().hex}")
    write_archives(pages, path, key, **options)
    return read_archives(spark, path)


def key_of(record_id: str, kind: str = "string"):
    """The page key that a column of record ids of this writer holds, as type ``kind``."""
    text = F.regexp_extract(record_id, f"^<{_ID}(.*)>$", 1)
    return F.when(text != "", text).cast(kind)
