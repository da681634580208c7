"""Web archives (WARC 1.1): a deduplicating writer and a splittable reader.

Every record is a gzip member of its own. The writer hands the members to
Spark's text writer, whose commit protocol leaves no partial files behind when
a task is retried; the line separator is an empty gzip member, which adds
nothing to the unpacked archive.

The reader cuts archives into byte ranges. A task looks for gzip magic in its
range, accepts a candidate only if it unpacks to a WARC header, and owns the
records that start inside its range; the last one is read past its end.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.session import checkpoint_dir
from fundrecon.sources.tables import parquet_path

MAGIC = b"\x1f\x8b\x08"
#: A complete gzip member without content.
EMPTY_MEMBER = MAGIC + bytes(6) + b"\xff\x03" + bytes(9)
#: Bytes of an archive that one task reads.
RANGE_BYTES = 32 << 20
_BLOCK = 1 << 20
_ID = "urn:page:"
RECORD_FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _record(row: dict) -> bytes:
    """One WARC record; a revisit carries no payload."""
    first = row["refers_to"] is None
    body = row["payload"] if first else b""
    url = " ".join((row["url"] or "about:blank").split())
    headers = [("WARC-Type", "response" if first else "revisit"), ("WARC-Record-ID", f"<{_ID}{row['page_id']}>"),
               ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"),
               ("X-Payload-Length", row["payload_bytes"])]
    if not first:
        headers += [("WARC-Refers-To", f"<{_ID}{row['refers_to']}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers += [("Content-Type", "text/html"), ("Content-Length", len(body))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``page_id, url, payload, payload_digest, payload_bytes, refers_to`` for every row of ``pages``.

    Of equal payloads of at least ``least_bytes`` bytes the smallest
    ``page_id`` is the original and the others refer to it. A null html is the
    empty payload. Rows without a ``page_id`` are originals unless another row
    has their payload.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("payload"), F.sha2(html, 256).alias("payload_digest"),
                        F.length(html).cast("long").alias("payload_bytes"))
    originals = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                 .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1).drop("copies"))
    return rows.join(originals, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", "payload_bytes",
        F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to archives under ``path``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([_member(_record(r)) for r in batch.to_pylist()], pa.binary())], ["member"])

    (with_revisits(pages, least_bytes).mapInArrow(pack, "member binary")
     .select(F.col("member").cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path))


class _Source:
    """A window over a file that grows forward and forgets what lies behind."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def until(self, end: int) -> bool:
        """Have the bytes before offset ``end`` at hand; false if the file is shorter."""
        while self.at + len(self.data) < end:
            more = self.file.read(_BLOCK)
            if not more:
                return False
            self.data += more
        return True

    def drop(self, at: int) -> None:
        if at - self.at > _BLOCK:
            self.data, self.at = self.data[at - self.at:], at


def _begins_record(member: bytes) -> bool:
    """Whether the beginning of a member that cannot be unpacked as a whole is that of a WARC record."""
    unpacker, out = zlib.decompressobj(31), b""
    try:
        for i in range(len(member)):
            out += unpacker.decompress(member[i:i + 1])
            if len(out) >= 5:
                break
    except zlib.error:
        pass
    return out.startswith(b"WARC/")


def _unpack(source: _Source, at: int) -> tuple[bytes, int] | None:
    """The WARC record whose member starts at ``at`` and where the member ends; None if there is none.

    A record that is damaged or cut off is an error.
    """
    unpacker, out, place, size = zlib.decompressobj(31), [], at, 1 << 12
    head = b""
    while not unpacker.eof:
        source.until(place + 1)
        chunk = source.data[place - source.at:place - source.at + size]
        size = min(2 * size, _BLOCK)
        head = head or chunk
        try:
            if not chunk:
                raise zlib.error("the file ends within the member")
            out.append(unpacker.decompress(chunk))
        except zlib.error as e:
            if _begins_record(head):
                raise ValueError(f"the WARC record at byte {at} cannot be unpacked: {e}") from e
            return None
        place += len(chunk) - len(unpacker.unused_data)
        if len(out) == 1 and out[0] and not out[0].startswith(b"WARC/"[:len(out[0])]):
            return None
    record = b"".join(out)
    return (record, place) if record.startswith(b"WARC/") else None


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records of the gzip members that start at an offset from ``start`` up to ``end``."""
    source, at = _Source(file, start), start
    while at < end:
        source.until(at + _BLOCK)
        found = source.data.find(MAGIC, at - source.at)
        if found < 0:
            # Magic may lie across the edge of what was read.
            at = max(at + 1, source.at + len(source.data) - len(MAGIC) + 1)
            if not source.until(at + len(MAGIC)):
                return
            source.drop(at)
            continue
        at = source.at + found
        if at >= end:
            return
        source.drop(at)
        unpacked = _unpack(source, at)
        if unpacked is None:
            at += 1
        else:
            yield unpacked[0]
            at = unpacked[1]


def _number(value: str | None) -> int | None:
    text = (value or "").strip("<>").removeprefix(_ID)
    return int(text) if text.lstrip("-").isdigit() else None


def _fields(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    h = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    payload = rest[:int(h.get("content-length", 0))]
    if h.get("warc-type") == "revisit":
        # The payload is in the record referred to.
        digest = h.get("warc-payload-digest", "").removeprefix("sha256:")
        size = int(h.get("x-payload-length", h.get("content-length", 0)))
    else:
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    return {"page_id": _number(h.get("warc-record-id")), "url": h.get("warc-target-uri"),
            "record_type": h.get("warc-type"), "refers_to": _number(h.get("warc-refers-to")),
            "payload_digest": digest, "payload_bytes": size, "payload": payload}


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the gzip-compressed archives under ``path``, with the columns of ``RECORD_FIELDS``.

    Executors open the files through Arrow's file systems (local or mounted
    folders, HDFS, S3, GCS). Archives of other writers are read too; fields
    they lack are null, and their record identifiers only if they are numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, name = fs.FileSystem.from_uri(row["path"])
            held, size = [], 0
            with system.open_input_file(name) as file:
                for record in records_in_range(file, row["start"], min(row["start"] + range_bytes, row["length"])):
                    held.append(_fields(record))
                    size += len(record)
                    if size > 8 * _BLOCK:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_replace("path", "^file:/+", "file:///").alias("path"), "length")
    ranges = files.where(F.col("length") > 0).select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                               F.lit(range_bytes).cast("long"))).alias("start"))
    return ranges.repartition(F.col("path"), F.col("start")).mapInArrow(read, RECORD_FIELDS)


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list every page's record."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(parquet_path(folder, "pages")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
