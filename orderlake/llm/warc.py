"""Web archives of pages with an index, and reads of selected records through it.

Every task writes archives of its own, one gzip member per record, and an index row
for each record: file, offset, length, URL and digest. Readers pick records
from the index first; neighbouring records are then fetched in one read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import tokens
from orderlake.llm.storage import file_system, kept
from orderlake.operators.joins import broadcast_if_small

INDEX = "key long, url string, digest string, record_type string, file string, offset long, length long"
RECORDS = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_ID = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def with_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html", least: int = 1000) -> DataFrame:
    """``key, url, payload, digest, refers_to``: of equal payloads of ``least`` bytes or more, all but that with the largest key refer to it."""
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col("url").cast("string").alias("url"), body.alias("payload"), F.sha1(body).alias("digest")
    )
    originals = (
        rows.where(F.octet_length("payload") >= least).groupBy("digest")
        .agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    joined = rows.join(broadcast_if_small(kept(originals, "repeated-pages"), 1_000_000), "digest", "left")
    return joined.select("key", "url", "payload", "digest", F.when(F.col("key") != F.col("original"), F.col("original")).alias("refers_to"))


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header only."""
    block = _HTTP.format(len(payload)).encode()
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{'' if key is None else key}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Truncated: length",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of ``RECORDS`` of one record; a response's length and digest are those of its payload as stored."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    own, original = (fields.get(k, "<>")[1 + len(_ID) : -1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "key": int(own) if own else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(original) if original else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, most: int = 1 << 30) -> DataFrame:
    """Writes ``pages`` (as ``with_revisits`` returns them) to archives of up to about ``most`` bytes; returns their index."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, inner = file_system(folder)
        out, name, at = None, "", most
        try:
            for batch in tokens.slices(batches, "payload"):
                rows = []
                for row in batch.to_pylist():
                    if at >= most:
                        if out:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = where.open_output_stream(f"{inner}/{name}", compression=None)
                    data = record(row["key"], row["url"], row["payload"].encode(), row["digest"], row["refers_to"], date)
                    data = gzip.compress(data, 6, mtime=0)
                    out.write(data)
                    rows.append((row["key"], row["url"], row["digest"], "response" if row["refers_to"] is None else "revisit", name, at, len(data)))
                    at += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=_INDEX)
        finally:
            if out:
                out.close()

    return kept(pages.mapInArrow(write, INDEX), "warc-index")


_INDEX = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (f.split() for f in INDEX.split(", "))])


def read_records(index: DataFrame, folder: str, payloads: bool = True, gap: int = 1 << 16, most: int = 4 << 20) -> DataFrame:
    """The ``RECORDS`` that the rows of ``index`` name.

    Records of a file that are at most ``gap`` bytes apart are fetched in one read of up to ``most`` bytes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, inner = file_system(folder)
        source, opened = None, None
        for batch in batches:
            for file, start, end, records in ranges(batch.to_pylist()):
                if file != opened:
                    source, opened = where.open_input_file(f"{inner}/{file}"), file
                data = source.read_at(end - start, start)
                found = [parse(gzip.decompress(data[a - start : a - start + n])) for a, n in records]
                if not payloads:
                    found = [r | {"payload": None} for r in found]
                yield pa.RecordBatch.from_pylist(found, _RECORDS)

    def ranges(rows: list[dict]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
        file, start, end, records = None, 0, 0, []
        for row in rows:
            if row["file"] != file or row["offset"] - end > gap or row["offset"] + row["length"] - start > most:
                if records:
                    yield file, start, end, records
                file, start, records = row["file"], row["offset"], []
            records.append((row["offset"], row["length"]))
            end = row["offset"] + row["length"]
        if records:
            yield file, start, end, records

    part = F.floor(F.col("offset") / (64 << 20))  # tasks may share a large file
    # index rows are tiny beside what they name, so their own size must not decide on the number of tasks
    tasks = max(1, index.select("file", part).distinct().count())
    chosen = index.select("file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions("file", "offset")
    return chosen.mapInArrow(read, RECORDS)


_RECORDS = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (f.split() for f in RECORDS.split(", "))])
