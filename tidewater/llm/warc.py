"""Web archives of Zstandard frames: one frame per record, the dictionary in front.

An archive starts with a skippable frame that holds the dictionary all its
records are compressed with. Pages whose payload another record already holds
become revisit records, which name that record and carry no payload.

Archives are written with Spark's text writer, so they can lie in any store
Spark writes to. It puts a line break behind each row; a skippable frame of one
byte announces it, so the file stays a valid sequence of frames.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.session import run_dir
from tidewater.sources.tables import table_path

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
LINE_BREAK_FRAME = struct.pack("<II", SKIPPABLE[0], 1)
MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 1 << 16
SAMPLE_PAGES = 400
MAX_SAMPLE_BYTES = 50_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, url string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary, error string")


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str,
                 refers_to: str | None, date: str) -> bytes:
    """One archive record; a revisit if ``refers_to`` names the record with its payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": refers_to and f"<urn:{refers_to}>",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes) -> dict:
    """The record in one frame's bytes; raises ValueError if it isn't a whole, valid one."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    if length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(rest) - 4} bytes, header says {length}")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    if not found:
        raise ValueError("no HTTP header")
    size = int(_fields(http).get("content-length", -1))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("payload differs from its length or digest")
    urn = lambda name: fields[name].removeprefix("<urn:").removesuffix(">") if name in fields else None
    return {"record_id": urn("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"),
            "refers_to": urn("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None, "error": None}


def read_archive(data: bytes) -> Iterator[dict]:
    """Every record of an archive; a damaged one gives a row with ``error`` alone.

    Behind a frame that can't be decoded, reading goes on at the next frame.
    """
    view, at, dictionary = memoryview(data), 0, None
    while at < len(data):
        magic, size = struct.unpack("<II", data[at:at + 8].ljust(8, b"\0"))
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC and not at:
                dictionary = zstandard.ZstdCompressionDict(data[8:8 + size])
            at += 8 + size
            continue
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, end = [], at
        try:
            while not frame.eof:
                if end >= len(data):
                    raise ValueError("frame is cut off")
                parts.append(frame.decompress(view[end:end + (1 << 16)]))
                end = min(end + (1 << 16), len(data))
            at = end - len(frame.unused_data)
            yield parse_record(b"".join(parts))
        except (ValueError, KeyError, zstandard.ZstdError) as error:
            if not frame.eof:
                following = data.find(zstandard.FRAME_HEADER, at + 4)
                at = following if following > 0 else len(data)
            yield {"error": f"{type(error).__name__}: {error}"}


def _frames(dictionary: bytes, date: str):
    """One row per frame of the partition's archive, the dictionary first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary + LINE_BREAK_FRAME]
        for batch in batches:
            ids, urls, payloads, digests, targets = batch.columns
            for i in range(len(batch)):
                record = record_bytes(ids[i].as_py(), urls[i].as_py(), payloads[i].as_py(),
                                      digests[i].as_py(), targets[i].as_py(), date)
                frames.append(compressor.compress(record) + LINE_BREAK_FRAME)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
            frames = []
    return run


def _train_dictionary(pages: DataFrame, html: str) -> bytes:
    """A compression dictionary from a sample of at most SAMPLE_PAGES shorter pages."""
    sample = (pages.select(F.col(html).cast("binary")).where(F.octet_length(html) <= MAX_SAMPLE_BYTES)
              .limit(SAMPLE_PAGES).collect())
    records = [record_bytes("page:0", "https://example.org/", bytes(row[0]), "00" * 20, None, "")
               for row in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:  # too few samples: their plain bytes serve as well
        plain = b"".join(records)[-DICTIONARY_BYTES:]
        return plain or record_bytes("page:0", None, b"", "00" * 20, None, "")


def write_archives(pages: DataFrame, path: str, html: str = "html", key: str = "page_id",
                   url: str = "url", date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages`` to archives in the folder ``path``.

    Of rows with equal payloads of at least MIN_REVISIT_BYTES, the one with the
    largest ``key`` keeps it; the others revisit that one. Rows that share
    the largest key all keep theirs. A null payload is empty, a null url is
    left out. Each shuffle partition gives one archive.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    thin = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("key", "digest")
    shared = stored(thin.groupBy("digest").agg(F.max("key").alias("target"), F.count("*").alias("n"))
                    .where("n > 1 and target is not null").drop("n"), "shared-payloads")
    revisits = stored(thin.join(shared, "digest").where(~F.col("key").eqNullSafe(F.col("target")))
                      .select(F.xxhash64("key", "digest").alias("row"), "target").distinct(), "revisits")
    urn = lambda name: F.concat(F.lit("page:"), F.coalesce(F.col(name).cast("string"), F.lit("")))
    (rows.withColumn("row", F.xxhash64("key", "digest")).join(revisits, "row", "left")
     .select(urn("key"), "url", "payload", "digest", F.when(F.col("target").isNotNull(), urn("target")))
     .mapInArrow(_frames(_train_dictionary(pages, html), date), "frame binary")
     .select(F.col("frame").cast("string")).write.text(path, lineSep="\n"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (field.split() for field in RECORD.split(", "))])
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for record in read_archive(archive.as_py()):
                rows.append(record)
                size += len(record.get("payload") or b"")
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``; ``error`` says why one can't be used."""
    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to archives and lists the records read back from them."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    number = lambda name: F.expr(f"try_cast(substring({name}, 6) AS bigint)")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "error")
