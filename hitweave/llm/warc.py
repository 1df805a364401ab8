"""Write and read WARC archives compressed with a Zstandard dictionary.

Every archive file begins with a skippable frame that holds a dictionary
trained on the file's own records. Each record is a Zstandard frame of its
own, so it can be read alone. Empty skippable frames stand between records;
decoders pass over them.

Pages with the same payload are stored once: the one with the largest id is a
``response`` record with the payload, the others are ``revisit`` records that
refer to it and carry the payload's length in their HTTP header.

Defined cases: a NULL payload is empty; pages without an id are left out; a
NULL URL becomes ``urn:page:<id>``. Repeated rows with one id are written
each, all as responses if the id is the largest. Extra columns are ignored.
An empty table gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.llm.text import staged
from hitweave.llm.tokens import write_binary
from hitweave.session import workspace

DICTIONARY_FRAME = 0x184D2A5D
BETWEEN = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 1 << 16
# Bytes of records, evenly spread over the file, that train its dictionary.
TRAINING_BYTES = 100 * DICTIONARY_BYTES
ARCHIVE_BYTES = 16_000_000


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, sha1: str, length: int, refers_to: int | None) -> bytes:
    """One WARC record with an HTTP response header as the head of its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or f'urn:page:{page_id}').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{sha1}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one record."""
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    head, _, rest = data.partition(b"\r\n\r\n")
    header = fields(head)
    http, _, payload = rest[: int(header["Content-Length"])].partition(b"\r\n\r\n")
    return header, fields(http), payload


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from records spread evenly over the list; empty if they are too few or too short."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def first_copies(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the largest page id with the same payload, NULL for that page itself."""
    same = F.sha2("payload", 256)
    largest = staged(
        pages.groupBy(same.alias("same")).agg(F.max("page_id").alias("largest"), F.count("*").alias("n"))
        .where("n > 1").drop("n"),
        "shared_payloads",
    )
    joined = pages.join(largest, same == largest["same"], "left").drop("same")
    return joined.withColumn("refers_to", F.when(F.col("largest") > F.col("page_id"), F.col("largest"))).drop("largest")


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> None:
    """Write a record per page to archive files of about ``ARCHIVE_BYTES`` of payload below ``path``."""
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).where(F.col("page_id").isNotNull())
    total = rows.agg(F.sum(F.length("payload"))).first()[0] or 0

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                kept = payload if refers_to is None else b""
                records.append(record(page_id, url, kept, digest(payload), len(payload), refers_to))
        if records:
            trained = train_dictionary(records)
            known = zstandard.ZstdCompressionDict(trained) if trained else None
            compress = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True).compress
            frames = [struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained, *map(compress, records)]
            for at in range(0, len(frames), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(frames[at : at + 1000], pa.binary())], ["frame"])

    stored = first_copies(rows).select("page_id", "url", "payload", "refers_to")
    dealt = stored.repartition(total // ARCHIVE_BYTES + 1, "page_id").sortWithinPartitions("page_id")
    write_binary(dealt.mapInArrow(archive, "frame binary"), path, BETWEEN)


def records_of(content: bytes) -> Iterator[bytes]:
    """The records of one archive file, decompressed one at a time."""
    if not content:
        return
    kind, size = struct.unpack_from("<II", content)
    if kind != DICTIONARY_FRAME:
        raise ValueError("an archive begins with its dictionary")
    trained = content[8 : 8 + size]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    data = memoryview(content)[8 + size :]
    while len(data):
        if data[: len(BETWEEN)] == BETWEEN:
            data = data[len(BETWEEN) :]
            continue
        frame = reader.decompressobj()
        parts = [frame.decompress(data[: 1 << 16])]
        at = 1 << 16
        while not frame.eof:
            parts.append(frame.decompress(data[at : at + (1 << 16)]))
            at += 1 << 16
        yield b"".join(parts)
        data = data[min(at, len(data)) - len(frame.unused_data) :]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    The digest of each stored payload is computed anew and compared with its header.
    """
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
        "payload binary"
    )
    number = lambda name: int(name.removesuffix(">").rpartition(":")[2])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for data in records_of(content):
                    header, http, payload = parse_record(data)
                    sha1 = header["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = header["WARC-Type"] == "response"
                    if stored and digest(payload) != sha1:
                        raise ValueError(f"record {header['WARC-Record-ID']} does not match its digest")
                    refers_to = None if stored else number(header["WARC-Refers-To"])
                    rows.append((
                        number(header["WARC-Record-ID"]), header["WARC-Target-URI"], header["WARC-Type"], refers_to,
                        sha1, int(http["Content-Length"]), payload if stored else None,
                    ))
                    if len(rows) == 1000:
                        yield frame(rows)
                        rows = []
                yield frame(rows)

    columns = [part.split()[0] for part in schema.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").repartition(F.col("path")).mapInPandas(read, schema)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record's type, payload length and digest."""
    path = workspace(spark, "page_archive")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = read_archives(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
