"""Token files compressed with a static range asymmetric numeral system (rANS).

A file is a run of segments. A segment holds whole documents, about sixteen
million tokens at most unless one document is longer: a header, then blocks.
The header has the document ids and lengths, the frequency table that all
blocks of the segment share, and a checkpoint for each block (its first token
and its place in the file), so that any block can be decoded alone. A block
interleaves up to 1024 coder states and carries a checksum of its tokens.

Layout, little-endian: ``TRNS``, header length, lengths of all blocks, header
(zlib), blocks. A line feed follows every segment.

Defined cases: a NULL or empty text is its end token. Repeated rows are
written each. Extra columns are ignored. An empty table gives files without
segments.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitweave.llm.text import staged
from hitweave.llm.tokens import encoded, in_id_order, tokenizer_file, write_binary
from hitweave.session import workspace

MAGIC = b"TRNS"
SCALE = 20  # frequencies add up to 2 ** SCALE
LANES = 1024
BLOCK = 1 << 18
SEGMENT = 1 << 24
# Coder states stay in [2 ** 20, 2 ** 52) between tokens, so that 64-bit floats hold them exactly.
LOW = float(1 << 20)
TOTAL = float(1 << SCALE)
WORD = float(1 << 32)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` (all positive) to whole numbers, at least 1, that add up to 2 ** SCALE."""
    room = (1 << SCALE) - len(counts)
    scaled = counts.astype("float64") * room / counts.sum()
    result = np.floor(scaled).astype("int64")
    rest = room - int(result.sum())
    result[np.argsort(result - scaled, kind="stable")[:rest]] += 1
    return result + 1


def encode_block(codes: np.ndarray, freq: np.ndarray, base: np.ndarray) -> bytes:
    """Encode one block of positions in the frequency table, from its end to its start."""
    lanes = min(LANES, len(codes))
    state = np.full(lanes, LOW)
    freq, base = freq[codes].astype("float64"), base[codes].astype("float64")
    limit, words = freq * WORD, []
    for at in range((len(codes) - 1) // lanes * lanes, -1, -lanes):
        f = freq[at : at + lanes]
        x = state[: len(f)]
        full = np.flatnonzero(x >= limit[at : at + lanes])
        if len(full):
            high = np.floor(x[full] / WORD)
            words.append((x[full] - high * WORD).astype("<u4"))
            x[full] = high
        whole = np.floor(x / f)
        x += whole * (TOTAL - f) + base[at : at + lanes]
    stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
    return state.astype("<u8").tobytes() + stream.tobytes()


def decode_block(data: bytes, n: int, freq: np.ndarray, base: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``n`` table positions of one block; ``slots`` maps each slot to its position."""
    lanes = min(LANES, n)
    state = np.frombuffer(data, "<u8", lanes).astype("float64")
    stream = np.frombuffer(data, "<u4", offset=8 * lanes).astype("float64")
    freq, base = freq.astype("float64"), base.astype("float64")
    codes, used = np.empty(n, "int64"), 0
    for at in range(0, n, lanes):
        x = state[: min(lanes, n - at)]
        whole = np.floor(x / TOTAL)
        slot = x - whole * TOTAL
        code = slots[slot.astype("int64")]
        codes[at : at + lanes] = code
        x[:] = freq[code] * whole + slot - base[code]
        low = np.flatnonzero(x < LOW)
        if len(low):
            x[low] = x[low] * WORD + stream[used : used + len(low)]
            used += len(low)
    return codes


def encode_segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment of whole documents."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    freq = frequencies(counts[symbols])
    base = np.cumsum(freq) - freq
    place = np.zeros(len(counts), "int64")
    place[symbols] = np.arange(len(symbols))
    blocks = []
    for at in range(0, len(ids), BLOCK):
        part = ids[at : at + BLOCK]
        blocks.append(struct.pack("<I", zlib.crc32(part.astype("<u4"))) + encode_block(place[part], freq, base))
    points = [(i * BLOCK, size) for i, size in enumerate(np.cumsum([0, *map(len, blocks[:-1])]).tolist())]
    header = b"".join(
        [
            struct.pack("<QQQQ", len(doc_ids), len(ids), len(symbols), len(points)),
            doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), symbols.astype("<u4").tobytes(),
            freq.astype("<u4").tobytes(), np.array(points, "<u8").tobytes(),
        ]
    )
    packed = zlib.compress(struct.pack("<I", zlib.crc32(header)) + header, 6)
    return MAGIC + struct.pack("<QQ", len(packed), sum(map(len, blocks))) + packed + b"".join(blocks)


class Segment:
    """A segment opened for reading: its documents, and blocks to decode one by one."""

    def __init__(self, data: memoryview):
        if data[:4] != MAGIC:
            raise ValueError("not a segment of a token file")
        packed, blocks = struct.unpack_from("<QQ", data, 4)
        head = zlib.decompress(data[20 : 20 + packed])
        if zlib.crc32(head[4:]) != struct.unpack_from("<I", head)[0]:
            raise ValueError("the header does not match its checksum")
        docs, self.tokens, symbols, points = struct.unpack_from("<QQQQ", head, 4)
        at = 36

        def column(kind: str, n: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(head, kind, n, at)
            at += values.nbytes
            return values

        self.doc_ids, self.lengths = column("<i8", docs), column("<i8", docs)
        self.symbols, self.freq = column("<u4", symbols), column("<u4", symbols).astype("int64")
        self.points = column("<u8", 2 * points).reshape(-1, 2).astype("int64")
        self.base = np.cumsum(self.freq) - self.freq
        self.slots = np.repeat(np.arange(symbols), self.freq)
        self.blocks = data[20 + packed : 20 + packed + blocks]
        self.size = 20 + packed + blocks

    def block(self, k: int) -> np.ndarray:
        """Token ids of block ``k``, decoded from its checkpoint."""
        first, start = self.points[k]
        end = self.points[k + 1][1] if k + 1 < len(self.points) else len(self.blocks)
        data = self.blocks[start:end]
        codes = decode_block(data[4:], min(BLOCK, self.tokens - first), self.freq, self.base, self.slots)
        ids = self.symbols[codes]
        if zlib.crc32(ids) != struct.unpack_from("<I", data)[0]:
            raise ValueError(f"block {k} does not match its checksum")
        return ids

    def ids(self) -> np.ndarray:
        return np.concatenate([self.block(k) for k in range(len(self.points))])


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of one file."""
    data = memoryview(content)
    while len(data):
        segment = Segment(data)
        yield segment
        data = data[segment.size + 1 :]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Tokenize ``docs`` and write token files below ``path``, documents in ascending id order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def segment() -> pa.RecordBatch:
            data = encode_segment(*[np.concatenate(column) for column in zip(*held, strict=True)])
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["segment"])

        for doc_ids, ids, lengths in encoded(batches, tokenizer, end_id):
            held.append((doc_ids.to_numpy(zero_copy_only=False), lengths, ids))
            if sum(len(part[2]) for part in held) >= SEGMENT:
                yield segment()
        if held:
            yield segment()

    ordered = in_id_order(docs.where(F.col(id_column).isNotNull()), id_column, text_column)
    write_binary(ordered.mapInArrow(encode, "segment binary"), path, b"\n")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the files below ``path``: file, doc_id, start_in_file, n_tokens, ids_crc32, ids.

    ``file`` numbers the files in document order. Each task decodes one file,
    segment by segment, and checks every checksum.
    """
    schema = "file long, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, content in zip(batch["file"], batch["content"], strict=True):
                before = 0
                for segment in segments(content):
                    ids, ends = segment.ids(), np.cumsum(segment.lengths)
                    starts, raw = ends - segment.lengths, memoryview(ids).cast("B")
                    spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
                    rows = {
                        "file": number, "doc_id": segment.doc_ids, "start_in_file": before + starts,
                        "n_tokens": segment.lengths, "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in spans],
                    }
                    yield pd.DataFrame(rows | ({"ids": [ids[a:b].view("<i4") for a, b in spans]} if with_ids else {}))
                    before += len(ids)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file")
    one_by_one = files.select(number, "content").repartition(F.col("file"))
    return one_by_one.mapInPandas(decode, schema + (", ids array<int>" if with_ids else ""))


def token_positions(documents: DataFrame) -> DataFrame:
    """Add ``start``, the tokens of all documents before, to rows of ``read_token_files``."""
    documents = staged(documents, "token_documents")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))  # one row per file
    files = staged(files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("first")), "files")
    return documents.join(files, "file").withColumn("start", F.col("first") + F.col("start_in_file"))


def token_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to compressed files, read them back and report place, length and checksum."""
    path = workspace(spark, "token_archive")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    documents = token_positions(read_token_files(spark, path, with_ids=False))
    return documents.select("doc_id", "start", "n_tokens", "ids_crc32")
