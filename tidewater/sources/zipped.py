"""Scan of CSV files shipped inside zip archives.

A zip archive cannot be split, so each archive is read whole by one task:
``binaryFile`` lists the archives and hands each one's bytes to a
``mapInArrow`` step that opens it, picks the members whose names match, and
splits them into CSV records. Members are unpacked as they are read, so a task
holds the packed archive and one batch of records. Typing and validation then happen in Spark, as
for a plain CSV scan. Archives that cannot be opened are reported, not fatal.
"""

from __future__ import annotations

import codecs
import csv
import fnmatch
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.posts import ARCHIVE_ENCODING

RECORD_SCHEMA = ("archive string, member string, ok boolean, n_fields int, "
                 "f0 string, f1 string, f2 string, f3 string, f4 string, f5 string")
ARROW_SCHEMA = pa.schema([("archive", pa.string()), ("member", pa.string()), ("ok", pa.bool_()),
                          ("n_fields", pa.int32())]
                         + [(f"f{i}", pa.string()) for i in range(6)])
FIELD_COUNT = 6
CHUNK_BYTES = 1 << 20
#: Records, and characters in them, that a task holds at once.
BATCH_RECORDS = 5000
BATCH_CHARS = 4_000_000


def _check_member(zf: zipfile.ZipFile, name: str, encoding: str) -> None:
    """Reads a member to its end; a damaged or wrongly encoded one raises an error."""
    decoder = codecs.getincrementaldecoder(encoding)()
    with zf.open(name) as member:
        while chunk := member.read(CHUNK_BYTES):
            decoder.decode(chunk)
    decoder.decode(b"", True)


def _records(archive: str, content: pa.Buffer, member_pattern: str, encoding: str) -> Iterator[dict]:
    try:
        zf = zipfile.ZipFile(pa.BufferReader(content))
        names = [n for n in zf.namelist() if fnmatch.fnmatch(n.rsplit("/", 1)[-1], member_pattern)]
    except (zipfile.BadZipFile, OSError, ValueError):
        yield {"archive": archive, "member": None, "ok": False, "n_fields": None}
        return
    csv.field_size_limit(sys.maxsize)
    for name in names:
        try:
            _check_member(zf, name, encoding)
        except (zipfile.BadZipFile, zlib.error, OSError, ValueError, NotImplementedError, RuntimeError):
            yield {"archive": archive, "member": name, "ok": False, "n_fields": None}
            continue
        with zf.open(name) as member:
            for fields in csv.reader(io.TextIOWrapper(member, encoding, newline=""), doublequote=True,
                                     quoting=csv.QUOTE_NOTNULL):
                row = {"archive": archive, "member": name, "ok": True, "n_fields": len(fields)}
                if len(fields) == FIELD_COUNT:
                    row.update({f"f{i}": v for i, v in enumerate(fields)})
                yield row


def _explode_archives(member_pattern: str, encoding: str):
    """Records of archives in batches of bounded size, however large a member is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in _records(path.as_py(), content.as_buffer(), member_pattern, encoding):
                    rows.append(row)
                    size += sum(len(row.get(f"f{i}") or "") for i in range(FIELD_COUNT))
                    if len(rows) == BATCH_RECORDS or size > BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
    return run


@dataclass
class ZipScan:
    records: DataFrame       # label int, tweet_id bigint, date, query, user, tweet
    bad_archives: DataFrame  # archive paths that could not be opened
    malformed: DataFrame     # archive, member, n_fields of dropped records


def read_zipped_csv(spark: SparkSession, archive_glob: str, member_pattern: str = "*.csv",
                    encoding: str = ARCHIVE_ENCODING) -> ZipScan:
    """One row per record of every matching member of every matching archive.

    Records are decoded and validated as the archive CSV: exactly six
    fields, the label and id integers; a quoted empty field is '', an
    unquoted empty field is NULL.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    archives = spark.read.format("binaryFile").load(archive_glob).select("path", "content")
    raw = archives.mapInArrow(_explode_archives(member_pattern, encoding), RECORD_SCHEMA)
    label = F.col("f0").try_cast("int")
    tweet_id = F.col("f1").try_cast("bigint")
    good = (F.col("ok") & (F.col("n_fields") == FIELD_COUNT)
            & label.isNotNull() & tweet_id.isNotNull())

    records = raw.where(good).select(label.alias("label"), tweet_id.alias("tweet_id"),
                                     F.col("f2").alias("date"), F.col("f3").alias("query"),
                                     F.col("f4").alias("user"), F.col("f5").alias("tweet"))
    bad = raw.where(~F.col("ok")).select("archive")
    malformed = raw.where(F.col("ok") & ~good).select("archive", "member", "n_fields")
    return ZipScan(records, bad, malformed)
