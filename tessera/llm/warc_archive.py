"""Web archives (WARC) compressed record by record with a Zstandard dictionary of their own.

Each archive starts with a skippable frame that holds a dictionary built from its first records;
then every record is a frame of its own, compressed with it. Small pages thus compress well and
any record can be read alone. Payloads seen before are written as ``revisit`` records that refer
to the one copy kept.

Tasks write archives under unique names and return them as rows; only archives named in the returned
table count, so files of failed or repeated attempts are never read.

Defined results: a null html is an empty payload; a null url has no target header; rows with a null
id are always full records; repeated rows with the largest id of their payload are each full; an
empty table gives no archive; an archive with too few records for a dictionary has none.
"""

from __future__ import annotations

import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import small_side

#: Magic number of the skippable frame that carries a dictionary in .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
#: An archive is closed when the texts in it reach this size.
ARCHIVE_BYTES = 256 << 20
CHUNK = 16 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record_id string, target_uri string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Append ``digest`` (SHA-1, hex) and ``refers_to``: the page that keeps the payload, null for itself.

    Only payloads of several pages are looked up. They are sent to every task if they are few; otherwise
    the join reads them from a checkpoint, so that a payload most pages share can be split over tasks.
    """
    pages = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("digest", F.sha1("html"))
    shared = (
        pages.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    kept = small_side(shared.select("digest", "keeper"))
    refers = F.when(F.col("keeper") != F.col("page_id"), F.col("keeper"))
    large = F.octet_length("html") >= least_bytes
    return pages.join(kept, "digest", "left").withColumn("refers_to", F.when(large, refers)).drop("keeper")


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid4()}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the samples, or nothing if they are too few."""
    try:
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 16))
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


class _Archive:
    """One archive being written; the first records are held back until the dictionary is built."""

    def __init__(self, folder: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid4().hex}.warc.zst"
        self.path = f"{folder.rstrip('/')}/{name}"
        self.out = files.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)
        self.held: list[bytes] | None = []
        self.records = self.bytes = 0

    def add(self, record: bytes) -> None:
        self.records += 1
        self.bytes += len(record)
        if self.held is None:
            self.out.write(self.compressor.compress(record))
            return
        self.held.append(record)
        if self.bytes >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        held, self.held = self.held, None
        dictionary = build_dictionary([record[:CHUNK] for record in held])
        if dictionary:
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=data)
        for record in held:
            self.out.write(self.compressor.compress(record))

    def close(self) -> tuple[str, int, int]:
        if self.held is not None:
            self._start()
        self.out.close()
        return self.path, self.records, self.bytes


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive pages (page_id, url, html) below ``folder``; returns one row per archive written.

    ``folder`` is a path or URI that all executors share. Of pages with equal payloads of
    ``least_bytes`` or more, the one with the largest id keeps the payload.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                archive = archive or _Archive(folder)
                archive.add(_record(*row, date))
                if archive.bytes >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path", "records", "bytes"])

    rows = with_revisits(pages.select("page_id", "url", "html"), least_bytes)
    rows = rows.select("page_id", "url", F.encode("html", "UTF-8").alias("html"), "digest", "refers_to")
    return rows.mapInArrow(write, "path string, records long, bytes long").checkpoint()


def archive_records(path: str) -> Iterator[bytes]:
    """The decompressed records of one archive, one at a time."""
    files, inner = FileSystem.from_uri(path)
    with files.open_input_stream(inner, compression=None) as source:
        ahead = source.read(8)
        dictionary = None
        if len(ahead) == 8 and struct.unpack("<II", ahead)[0] == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", ahead)[1]))
            ahead = b""
        reader = zstandard.ZstdDecompressor(dict_data=dictionary)
        while ahead := ahead or source.read(CHUNK):
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                if not ahead and not (ahead := source.read(CHUNK)):
                    raise ValueError(f"{path} ends inside a record")
                parts.append(frame.decompress(ahead))
                ahead = frame.unused_data if frame.eof else b""
            yield b"".join(parts)


def parse_record(record: bytes) -> dict[str, object]:
    """The fields named in RECORDS of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "target_uri": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives listed in ``archives`` (column path)."""
    spark = archives.sparkSession
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for record in archive_records(path):
                    rows.append(parse_record(record))
                    size += len(record) if payloads else 512
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("path").repartition(tasks).mapInArrow(read, schema)


def archive_report(pages: DataFrame, folder: str) -> DataFrame:
    """Archive the pages, read the archives back and return one row per page without its payload."""
    records = read_archives(write_archives(pages, folder), payloads=False)
    return records.select(
        F.expr("try_cast(regexp_extract(record_id, '^urn:page:(-?[0-9]+)$', 1) AS long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", r"^urn:page:(-?\d+)$", 1).cast("long")).alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
