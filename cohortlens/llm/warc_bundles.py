"""Write web pages as seekable Zstandard WARC archives and read them back.

Every task writes one archive. Records are grouped into frames that decompress
on their own, and a skippable last frame holds the seek table: the compressed
and the plain size of each frame. A record is found by its archive, its frame
and its offset within the frame, which the index table holds for every page, so
one record costs one frame.

Pages with equal payloads are stored once: the page with the largest id is the
response and the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_uri(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> str | None:
    return (uri or "").removeprefix("<urn:page:").removesuffix(">") or None


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, and with it the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", page_uri(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", "".join((url or "").split()) or page_uri(page_id)[1:-1]),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", page_uri(refers_to)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n").encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields and block of the record at ``offset``, and where the next one begins."""
    body = data.index(b"\r\n\r\n", offset) + 4
    fields = dict(line.split(": ", 1) for line in data[offset:body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    return fields, data[body:end], end + 4


class Archive:
    """An archive being written."""

    def __init__(self, folder: str):
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        files, path = open_folder(folder)
        self.file = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.pack, self.sizes, self.records, self.plain = zstandard.ZstdCompressor(level=3).compress, [], [], 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame and offset at which ``data`` will stand."""
        if self.records and self.plain + len(data) > FRAME_BYTES:
            self.end_frame()
        place = len(self.sizes), self.plain
        self.records.append(data)
        self.plain += len(data)
        return place

    def end_frame(self) -> None:
        packed = self.pack(b"".join(self.records))
        self.file.write(packed)
        self.sizes.append((len(packed), self.plain))
        self.records, self.plain = [], 0

    def close(self) -> None:
        if self.records:
            self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


@lru_cache(maxsize=64)
def seek_table(path: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, read from the end of the archive."""
    files, name = open_folder(path)
    with files.open_input_file(name) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = file.read_at(8 * count, size - 9 - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        frames.append((start, packed))
        start += packed
    return frames


def read_frame(path: str, frame: int) -> bytes:
    start, size = seek_table(path)[frame]
    files, name = open_folder(path)
    with files.open_input_file(name) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, start))


def read_record(path: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of one record."""
    return parse(read_frame(path, frame), offset)[:2]


def payload_column() -> Column:
    """A page's payload: its html in UTF-8."""
    return F.coalesce("html", F.lit("")).cast("binary")


def digest_column() -> Column:
    return F.unhex(F.sha1(payload_column())).alias("digest")


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, digest and refers_to of the pages whose payload a page with a larger id has too."""
    narrow = pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload_column()) >= least_bytes)).select(
        "page_id", digest_column())
    shared = (narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
              .where("least < refers_to").drop("least"))
    return narrow.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return their index.

    The index (page_id, archive, frame, offset) is a Parquet table in
    ``folder``/index. It names only archives of tasks that ended well; a task
    that is run again writes a new archive. ``folder`` must be shared by all
    executors. A null html is an empty payload and a null url the page's own
    name. Rows with a null page_id are responses. Rows that repeat a page_id all
    get their record, and each refers only to a page with its own payload.
    """
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    # Ids travel as text: pandas would turn a column with nulls into floats and round large ids.
    rows = (pages.select("page_id", "url", "html", digest_column()).join(find_revisits(pages, least_bytes), ["page_id", "digest"], "left")
            .select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for frame in frames:
            archive = archive or Archive(folder)
            places = []
            for page_id, url, html, refers_to in zip(*(frame[name] for name in ("page_id", "url", "html", "refers_to"))):
                payload = html.encode("utf-8", "surrogatepass") if isinstance(html, str) else b""
                places.append((page_id, archive.name, *archive.add(record(page_id, url, payload, refers_to, date))))
            yield pd.DataFrame(places, columns=["page_id", "archive", "frame", "offset"])
        if archive:
            archive.close()

    rest = "archive string, frame int, offset long"
    index = rows.mapInPandas(write, f"page_id string, {rest}").withColumn("page_id", F.col("page_id").cast("long"))
    index.write.mode("overwrite").parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(f"page_id long, {rest}").parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archives of ``folder``.

    page_id, payload_bytes, payload_digest (base32 SHA-1), record_type (response
    or revisit) and refers_to. A response's length and digest are taken from its
    payload, a revisit's from its header.
    """
    index = spark.read.schema("archive string, frame int").parquet(f"{folder}/index").distinct()
    parts = max(spark.sparkContext.defaultParallelism, index.count() // 16)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in frames:
            for name, frame in zip(part["archive"], part["frame"]):
                data, at, rows = read_frame(f"{folder}/{name}", int(frame)), 0, []
                while at < len(data):
                    fields, block, at = parse(data, at)
                    header, _, payload = block.partition(b"\r\n\r\n")
                    whole = fields["WARC-Type"] == "response"
                    rows.append((page_of(fields["WARC-Record-ID"]),
                                 len(payload) if whole else int(header.rpartition(b"Content-Length: ")[2]),
                                 payload_digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 fields["WARC-Type"], page_of(fields.get("WARC-Refers-To"))))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    records = index.repartition(parts).mapInPandas(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})
