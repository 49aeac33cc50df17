"""Web archives as seekable Zstandard bundles: any record can be read without the rest.

A bundle is a ``.warc.zst`` file. Its WARC records are grouped into frames that unpack
alone. Behind the frames stand two skippable frames: a map from record ids to a frame and
an offset in it, and the seek table that seekable Zstandard ends with. Any Zstandard tool
unpacks a bundle whole; ``read_records`` unpacks only the frames that hold what it is asked for.

A payload is stored once. Records with a payload that a smaller key has are ``revisit``
records, which name that record and hold no payload.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of records in a frame, and of frames in a bundle, from which the next begins.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 16 << 20
# Numbers of the Zstandard format: skippable frames for the record map and the seek table, and the table's end.
_MAP_MAGIC, _TABLE_MAGIC, _SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes | None, date: str, size: int, digest: str,
                refers_to: int | None = None) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit if ``payload`` is None."""
    head = {"WARC-Type": "revisit" if payload is None else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if payload is None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(refers_to)}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"".join([b"WARC/1.1\r\n", *[f"{k}: {v}\r\n".encode("utf-8", "surrogatepass") for k, v in head.items()], b"\r\n", block, b"\r\n\r\n"])


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode("utf-8", "surrogatepass").split("\r\n") if ": " in line)


def parse_record(data: bytes) -> dict:
    """What ``warc_record`` wrote. Raises ``ValueError`` if a payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload_digest": digest, "payload": payload if kind == "response" else None}


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class Bundle:
    """Bytes of a bundle that grows record by record."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes, self.frames, self.sizes = frame_bytes, [], []
        self.places: list[tuple[int | None, int, int, int]] = []
        self.open = bytearray()

    def add(self, page_id: int | None, record: bytes) -> int:
        """Append a record; returns the bytes of the finished frames so far."""
        self.places.append((page_id, len(self.frames), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._close_frame()
        return sum(packed for packed, _ in self.sizes)

    def _close_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.frames.append(packed)
        self.sizes.append((len(packed), len(self.open)))
        self.open.clear()

    def close(self) -> bytes:
        """The whole bundle, with its record map and seek table."""
        if self.open:
            self._close_frame()
        table = _skippable(_MAP_MAGIC, zstandard.ZstdCompressor().compress(json.dumps(self.places).encode()))
        entries = [*self.sizes, (len(table), 0)]
        footer = _FOOTER.pack(len(entries), 0, _SEEKABLE)
        seek = _skippable(_TABLE_MAGIC, b"".join(struct.pack("<II", *e) for e in entries) + footer)
        return b"".join([*self.frames, table, seek])


def seek_table(data: bytes | memoryview) -> list[tuple[int, int]]:
    """Start and end of every frame of a bundle, the record map last."""
    count, _, magic = _FOOTER.unpack(data[-_FOOTER.size:])
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    at, out = 0, []
    for packed, _ in struct.iter_unpack("<II", data[-_FOOTER.size - 8 * count:-_FOOTER.size]):
        out.append((at, at + packed))
        at += packed
    return out


def record_map(data: bytes | memoryview) -> list[list]:
    """Key, frame, offset in the frame and length of every record, read from the bundle's end alone."""
    start, end = seek_table(data)[-1]
    return json.loads(zstandard.ZstdDecompressor().decompress(data[start + 8:end]))


def records_at(data: bytes | memoryview, places: Iterable[tuple[int, int, int]]) -> Iterator[dict]:
    """Records at (frame, offset, length), unpacking each frame that holds one once."""
    frames, open_, unpacked = seek_table(data), None, b""
    for frame, offset, length in sorted(places):
        if frame != open_:
            start, end = frames[frame]
            open_, unpacked = frame, zstandard.ZstdDecompressor().decompress(data[start:end])
        yield parse_record(unpacked[offset:offset + length])


def _bundles(date: str, frame_bytes: int, bundle_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle(frame_bytes)
        for batch in batches:
            for page_id, url, payload, size, sha1, refers in zip(*[batch.column(c) for c in ("page_id", "url", "payload", "size", "sha1", "refers_to")], strict=True):
                digest = base64.b32encode(sha1.as_py()).decode()
                record = warc_record(page_id.as_py(), url.as_py(), payload.as_py(), date, size.as_py(), digest, refers.as_py())
                if bundle.add(page_id.as_py(), record) >= bundle_bytes:
                    yield pa.RecordBatch.from_pydict({"bundle": pa.array([bundle.close()])})
                    bundle = Bundle(frame_bytes)
        if bundle.places:
            yield pa.RecordBatch.from_pydict({"bundle": pa.array([bundle.close()])})
    return write


def _write_bundles(records: DataFrame, path: str, date: str, frame_bytes: int, bundle_bytes: int) -> None:
    """One file for each bundle, through Spark's own writer, so that retried tasks leave no half or second file.

    The text writer puts out bytes as they are and ends each row with a separator. The last
    three bytes of every bundle are also the letter U+A48F in UTF-8, so that letter is the separator.
    """
    bundles = records.mapInArrow(_bundles(date, frame_bytes, bundle_bytes), "bundle binary")
    cut = F.expr("substring(bundle, 1, length(bundle) - 3)").cast("string")
    (bundles.select(cut.alias("value")).write.mode("append").option("maxRecordsPerFile", 1)
     .option("lineSep", "꒏").text(path))


def _payload(html: Column) -> Column:
    return F.encode(F.coalesce(html, F.lit("")), "UTF-8")


def write_archives(pages: DataFrame, path: str, date: datetime | None = None, least_bytes: int = 0,
                   frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as bundles into the new folder ``path``.

    A null ``html`` is an empty payload. Of pages with equal payloads of at least
    ``least_bytes``, that with the smallest ``page_id`` is the response and others revisit it.
    Repeated rows of the response are responses too. A null ``page_id`` never is the smallest;
    payloads that only such pages have are all responses. Payloads are never shuffled unless
    the revisits are too many to be sent to every task.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = _payload(F.col("html"))
    narrow = pages.select(F.col("page_id").cast("long"), "url", F.octet_length(payload).cast("long").alias("size"),
                          F.unhex(F.sha1(payload)).alias("sha1"))
    narrow.write.parquet(f"{path}.digests")
    narrow = spark.read.parquet(f"{path}.digests")
    first = (narrow.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1 and refers_to is not null").drop("n"))
    (narrow.join(first, "sha1").where("page_id is null or page_id <> refers_to")
     .select("page_id", "url", F.lit(None).cast("binary").alias("payload"), "size", "sha1", "refers_to").write.parquet(f"{path}.revisits"))
    # Stored, so that Spark knows their size before it chooses how to join.
    revisits = spark.read.parquet(f"{path}.revisits")
    _write_bundles(revisits, path, stamp, frame_bytes, bundle_bytes)
    again = revisits.select(F.col("page_id").alias("id"), F.col("sha1").alias("digest")).distinct()
    full = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload").cast("long"), "sha1": F.unhex(F.sha1("payload")), "refers_to": F.lit(None).cast("long")})
    _write_bundles(full.join(again, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha1") == F.col("digest")), "left_anti"),
                   path, stamp, frame_bytes, bundle_bytes)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the bundles in ``path``, each payload held against its digest.

    Columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, if wanted, ``payload``; both figures of a revisit are those of the full payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = memoryview(content.as_buffer())
                yield from _in_batches(records_at(data, [p[1:] for p in record_map(data)]), payloads)
    found = _files(spark, path).select("content").mapInArrow(read, _RECORD)
    return found if payloads else found.drop("payload")


_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _in_batches(records: Iterator[dict], payloads: bool, size: int = 500) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    for record in records:
        rows.append(record if payloads else record | {"payload": None})
        if len(rows) == size:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``path`` of the bundle, ``frame``, ``offset`` and ``length`` of every record; no frame is unpacked."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                keys, frames, offsets, lengths = zip(*record_map(memoryview(content.as_buffer())), strict=True)
                yield pa.RecordBatch.from_pydict({"page_id": pa.array(keys, pa.int64()), "path": pa.array([name] * len(keys)), "frame": pa.array(frames, pa.int32()),
                                                  "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})
    return _files(spark, path).mapInArrow(places, "page_id long, path string, frame int, offset long, length long")


def read_records(spark: SparkSession, index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Records of the pages in ``wanted`` (page_id), as ``read_archives`` gives them.

    Only bundles that hold one are opened, and only the frames around them unpacked. The names of
    these bundles pass through the driver; ask for a share of the records, not for all.
    """
    found = index.join(wanted.select("page_id").distinct(), "page_id", "left_semi")
    places = found.groupBy("path").agg(F.collect_list(F.struct("frame", "offset", "length")).alias("places"))
    paths = [r["path"] for r in places.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], _RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, own in zip(batch.column("content"), batch.column("places"), strict=True):
                yield from _in_batches(records_at(memoryview(content.as_buffer()), [tuple(p.values()) for p in own.as_py()]), True)
    bundles = spark.read.format("binaryFile").load(paths).select("path", "content")
    return bundles.join(places, "path").select("content", "places").mapInArrow(read, _RECORD)
