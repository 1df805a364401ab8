"""Group texts whose SimHash fingerprints differ in a few bits.

A fingerprint bit is set if it is set in more than half of the hashes (XXH64)
of the text's word shingles, repeats included. Fingerprints are compared
exactly, by exclusive-or and bit counts over tiles:

1. Equal fingerprints are one, whatever the number of documents.
2. A tile holds the fingerprints with the same population count in each of
   their parts. Counts that differ by more than the radius, summed over the
   parts, rule a pair of tiles out. Every fingerprint goes to its own tile and
   to those one count away, so that any two within a radius of two meet.
3. Each tile is compared with numpy, block by block. A fingerprint is linked
   with one other of each group that a tile finds, not with all its neighbours.

More fingerprints are cut into more parts, so tiles stay small as the corpus grows.

Words are runs of characters other than ASCII white space, A-Z in lower case.
Defined cases: a text with fewer words than a shingle is one shingle; one
without words, or NULL, has the fingerprint zero, which links like any other.
Repeated rows are kept. Rows without an id have a fingerprint and count for no
group's smallest id. Extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hitweave.llm.components import connected_components
from hitweave.llm.text import staged

SEED = 42
RADIUS = 2
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles whose bits are counted at a time, and fingerprints compared with as many others at a time.
COUNTED = 1 << 16
COMPARED = 2048


def simhash(text: bytes, words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text."""
    own = text.translate(LOWER).split()
    if not own:
        return 0
    shingles = map(b" ".join, zip(*(own[i:] for i in range(words)))) if len(own) > words else [b" ".join(own)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    counts = np.zeros(64, "int64")
    for a in range(0, len(hashes), COUNTED):
        part = hashes[a : a + COUNTED].view("uint8").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            prints = np.fromiter((simhash(text.as_py() or b"", words) for text in texts), "uint64", len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("int64"))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(measure, "doc_id long, fingerprint long")


def tiles(prints: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Tile keys and fingerprints: each in its own tile and in those one count away in one part."""
    bits = np.unpackbits(prints.view("uint8").reshape(-1, 8), axis=1).reshape(len(prints), parts, -1)
    counts = bits.sum(axis=2, dtype="uint64")
    scale = np.uint64(67) ** np.arange(parts, dtype="uint64")  # wraps around, but keeps near tiles apart
    own = (counts * scale).sum(axis=1, dtype="uint64")
    keys = np.concatenate([own, *(own + s for s in scale), *(own - s for s in scale)])
    return keys, np.tile(prints, 1 + 2 * parts)


def linked(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each distinct fingerprint of a tile, the first one that it is connected with."""
    root = np.arange(len(prints))
    starts = range(0, len(prints), COMPARED)
    for a, b in ((a, b) for a in starts for b in starts if a <= b):
        near = np.bitwise_count(prints[a : a + COMPARED, None] ^ prints[None, b : b + COMPARED]) <= radius
        i, j = np.nonzero(near)
        i, j = i + a, j + b
        while (apart := root[i] != root[j]).any():
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
            while (root != root[root]).any():
                root = root[root]
    return root


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within the radius of each other."""
    count = prints.count()
    parts = next((n for n in (4, 8) if count < 1 << (5 * n)), 16)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, copies = tiles(batch.column(0).to_numpy().view("uint64"), parts)
            yield pa.RecordBatch.from_pydict({"tile": keys.view("int64"), "fingerprint": copies.view("int64")})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            tile, own = rows["tile"].to_numpy(), rows["fingerprint"].to_numpy()
            cuts = np.flatnonzero(np.diff(tile)) + 1
            found = [(part, part[linked(part.view("uint64"))]) for part in np.split(own, cuts) if len(part) > 1]
            a, b = map(np.concatenate, zip(*found)) if found else (own[:0], own[:0])
            return pd.DataFrame({"a": a, "b": b})[a != b]

        rest = None
        for rows in batches:  # the last tile of a batch may go on in the next
            rows = rows if rest is None else pd.concat([rest, rows])
            last = np.searchsorted(rows["tile"], rows["tile"].iloc[-1]) if len(rows) else 0
            yield links(rows.iloc[:last])
            rest = rows.iloc[last:]
        if rest is not None:
            yield links(rest)

    dealt = prints.select("fingerprint").mapInArrow(spread, "tile long, fingerprint long")
    ordered = dealt.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return ordered.mapInPandas(compare, "a long, b long")


def similar_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3) -> DataFrame:
    """One row per document row: doc_id, fingerprint (hexadecimal), component_id (smallest id reachable by links)."""
    measured = staged(fingerprints(docs, id_column, text_column, words), "simhashes")
    prints = staged(measured.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_simhashes")
    groups = connected_components(staged(near_fingerprints(prints), "simhash_links"))
    named = prints.join(groups, prints["fingerprint"] == groups["node"], "left")
    named = staged(named.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("grp")), "simhash_groups")
    # Few fingerprints stand in a group with others; all rows of the other ones have their own smallest id.
    smallest = named.groupBy("grp").agg(F.min("first").alias("component_id"))
    named = staged(named.join(smallest, "grp").select("fingerprint", "component_id"), "simhash_components")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return measured.join(named, "fingerprint").select("doc_id", digits, "component_id")


def similar_simhashes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near fingerprints."""
    return similar_fingerprints(spark.read.parquet(f"{tables}/documents.parquet"))
