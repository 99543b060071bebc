"""Convert legacy ARC web archives to WARC.

An ARC file is a row of records: a header line whose fields depend on the
file's version, as many bytes as the line declares, and a line end. Its first
record describes the file. Each of the others becomes a WARC record with a
made-up but repeatable identifier, an ISO time stamp, a type, and digests.
Payloads that another record has already are not stored again: such a record
is a ``revisit`` that refers to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields after the URL in a record's header line: address, time, type, and length last.
FIELDS = {b"1": 4, b"2": 9}
END = "\r\n\r\n"
#: Payload bytes of a batch (times four), and records that one WARC file holds at most.
FILE_BYTES, FILE_RECORDS = 32 << 20, 2_000

_ARC = ("record_id string, url string, address string, date string, media_type string, "
        "http string, payload binary, payload_bytes long, payload_digest string")
_WARC = ("record_id string, record_type string, url string, date string, refers_to string, "
         "http string, payload binary, payload_bytes long, payload_digest string")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_time(stamp: str) -> str:
    """``20010203040506`` as ``2001-02-03T04:05:06Z``; parts that are missing are the earliest."""
    full = stamp + "00000101000000"[len(stamp):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def arc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, plain or gzipped, without the one that describes the file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, fields = 0, 0
    while at < len(data):
        if data[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].rstrip(b"\r")
        if line.startswith(b"filedesc://"):
            version = data[end + 1:end + 2]
            if version not in FIELDS:
                raise ValueError(f"{name}: unknown ARC version {version!r}")
            fields = FIELDS[version]
        parts = line.rsplit(b" ", fields or 4)    # a URL may hold spaces
        if len(parts) != (fields or 4) + 1 or not parts[-1].isdigit() or end < 0:
            raise ValueError(f"{name}: no ARC header line at byte {at}")
        begin, size = end + 1, int(parts[-1])
        body = data[begin:begin + size]
        if len(body) < size:
            raise ValueError(f"{name}: the record at byte {at} is cut off")
        if not line.startswith(b"filedesc://"):
            url, address, date, media = (p.decode("utf-8", "replace") for p in parts[:4])
            http, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
            identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{at}")
            yield (f"<urn:uuid:{identity}>", url, address, iso_time(date), media,
                   http.decode("latin-1"), payload, len(payload), digest(payload))
        at = begin + size


def _parsed(files: DataFrame, parse, ddl: str) -> DataFrame:
    """``parse(path, content)`` of every file, in batches of bounded size."""
    names = [f.split()[0] for f in ddl.split(", ")]

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in parse(path.as_py() or "", content.as_py() or b""):
                    rows.append(row)
                    held += len(row[6] or b"")
                    if held > FILE_BYTES // 4:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    return files.select("path", "content").mapInArrow(run, ddl)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds.get(name, pa.string())) for name, column in zip(names, zip(*rows))], names)


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files given as (path, content), the columns of Spark's binary file source.

    Null or empty contents have no records. A file of an unknown version, a
    broken header line or a record that is cut off is an error that names the
    file. Other columns are passed over.
    """
    return _parsed(files, arc_records, _ARC)


def mark_revisits(records: DataFrame, order: str, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``record_type`` and ``refers_to``.

    Of records with equal payloads, of ``least_bytes`` at least, the first in
    the order of column ``order`` (then of record id) is the response; the
    others are revisits that refer to its id, and lose their payload. Records
    are joined with repeated digests only; Spark splits the partition of a
    digest that very many records share.
    """
    first = (records.where(F.col("payload_bytes") >= least_bytes)
             .groupBy(F.col("payload_digest").alias("__digest"))
             .agg(F.min(F.struct(order, "record_id")).alias("__first"), F.count("*").alias("__n"))
             .where("__n > 1").select("__digest", F.col("__first.record_id").alias("__to")))
    again = (F.col("__to") != F.col("record_id")) & (F.col("payload_bytes") >= least_bytes)
    joined = records.join(first, records["payload_digest"] == first["__digest"], "left")
    return joined.select(*[c for c in records.columns if c != "payload"],
                         F.when(again, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
                         F.when(again, "revisit").otherwise("response").alias("record_type"),
                         F.when(again, F.col("__to")).alias("refers_to"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write gzipped WARC files to ``folder``, which must not exist.

    Revisits keep their HTTP header. As their payload is not there to be
    measured, every record has a field ``WARC-Payload-Length``.
    """
    utf8 = lambda c: F.encode(c, "UTF-8")
    http = F.when(F.col("http") != "", F.concat(F.encode("http", "ISO-8859-1"), utf8(F.lit(END))))
    block = F.concat(F.coalesce(http, utf8(F.lit(""))), F.coalesce("payload", utf8(F.lit(""))))
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    same = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        optional("WARC-Refers-To", F.col("refers_to")),
        optional("WARC-Profile", F.when(F.col("refers_to").isNotNull(), same)),
        line("Content-Type", F.when(F.col("http") != "", "application/http; msgtype=response")
             .otherwise(F.col("media_type"))),
        line("Content-Length", F.octet_length("__block").cast("string")), F.lit("\r\n"))
    text = F.concat(utf8(header), F.col("__block")).cast("string")
    # A record ends with two line ends, which is how the text writer ends its lines.
    (records.withColumn("__block", block).select(text.alias("value")).write
     .option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def warc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file, plain or gzipped, found by their declared lengths."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"{name}: no WARC record at byte {at}")
        lines = data[at:end].decode("utf-8").split("\r\n")[1:]
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        begin, size = end + 4, int(fields["content-length"])
        block = data[begin:begin + size]
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        kind = fields["warc-type"]
        if kind == "response" and digest(payload) != fields["warc-payload-digest"].removeprefix("sha1:"):
            raise ValueError(f"{name}: the payload at byte {begin} has another digest")
        yield (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields["warc-date"],
               fields.get("warc-refers-to"), http.decode("latin-1"),
               payload if kind == "response" else None, int(fields["warc-payload-length"]),
               fields["warc-payload-digest"].removeprefix("sha1:"))
        at = begin + size + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the WARC files that :func:`write_warc` wrote to ``folder``.

    A payload that does not have its declared digest is an error.
    """
    return _parsed(spark.read.format("binaryFile").load(folder), warc_records, _WARC)
