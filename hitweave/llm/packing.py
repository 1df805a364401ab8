"""Pack token pieces into sequences of a fixed length.

Bounded-space online best-fit: a fixed number of sequences is open at a time,
found through a bitset of their free space. A piece goes where it leaves the
least space; when too many sequences are open, the fullest one is closed.
Pieces come in waves, the longest of each wave first, so that the short ones
fill what the long ones leave.

Defined cases: a NULL or empty text is a document of its end token only.
Repeated rows are packed as often as they occur. Extra columns are ignored. An
empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.llm.text import staged
from hitweave.llm.tokens import PIECES, token_pieces, tokenizer_file

# Pieces that one task packs, if they are dealt out first. Each task leaves a few sequences part-filled.
PIECES_PER_TASK = 100_000
# Pieces sorted by length at a time, and sequences open at a time.
WAVE = 4_000
OPEN_LIMIT = 2_048


class OpenSequences:
    """Sequences with free space, at most ``limit`` of them."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free_sizes = 0  # bit f is set while a sequence with f free places is open
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open, self.made = 0, 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        self.open -= 1
        return sequence

    def _least(self, length: int) -> int:
        """The least free space of at least ``length``."""
        fitting = self.free_sizes >> length
        return length + (fitting & -fitting).bit_length() - 1

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of the next piece."""
        if self.free_sizes >> length:
            free = self._least(length)
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.made
            self.made += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take(self._least(0))
        return sequence, self.capacity - free


def pack_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int, open_limit: int = OPEN_LIMIT
) -> Iterator[pa.RecordBatch]:
    """Add ``sequence_id`` and ``offset`` to one task's pieces (length, ...) of at most ``capacity``."""
    sequences, waiting = OpenSequences(capacity, open_limit), []
    first = TaskContext.get().partitionId() << 33

    def placed() -> list[pa.RecordBatch]:
        wave = pa.Table.from_batches(waiting)
        waiting.clear()
        wave = wave.take(np.argsort(-wave["length"].to_numpy(), kind="stable"))
        places = np.array([sequences.place(n) for n in wave["length"].to_pylist()], "int64").reshape(-1, 2)
        wave = wave.append_column("sequence_id", pa.array(places[:, 0] + first))
        return wave.append_column("offset", pa.array(places[:, 1])).to_batches(max_chunksize=WAVE // 8)

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= WAVE:
            yield from placed()
    if waiting:
        yield from placed()


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False, **columns
) -> DataFrame:
    """Tokenize ``docs`` and place every piece in a sequence.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset, and with ``with_ids`` the piece's token ids. Ids are packed in the
    task that made them, so they are never shuffled; without ids, the pieces of
    all tasks are dealt out anew, which leaves fewer sequences part-filled.
    """
    pack = partial(pack_pieces, capacity=capacity)
    places = ", sequence_id long, offset long"
    if with_ids:
        return token_pieces(docs, tokenizer, end_id, capacity, then=pack, schema=PIECES + places, **columns)
    pieces = staged(token_pieces(docs, tokenizer, end_id, capacity, **columns).drop("ids"), "token_pieces")
    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition(pieces.count() // PIECES_PER_TASK + 1, order).sortWithinPartitions(order, "length", "ids_crc32")
    return dealt.mapInArrow(pack, PIECES.replace("ids array<int>, ", "") + places)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as token pieces packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    placed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
