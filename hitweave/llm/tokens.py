"""Tokenize texts inside Spark tasks, and write and read binary rows.

``encoder`` wraps a tokenizer file of the ``tokenizers`` library. Byte-level
BPE never joins a space with the word before it, so a text's ids are the ids
of its space-led words in order; words seen before are looked up instead of
tokenized again. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words remembered per Python worker; about 200 bytes each.
REMEMBERED = 1_000_000
# Text tokenized at a time.
BATCH_BYTES = 4_000_000
# A word of Latin letters with the punctuation that follows it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,:;!?|]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR variable)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Ids, as bytes, of words with ``lead`` before them; tokenized when first asked for."""

    def __init__(self, encoder: TextEncoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            if marks:  # put together anew each time, since every word occurs with many marks
                return self[letters] + self.encoder.bare[marks]
            ids = self.encoder.letters(self.lead + letters)
        else:
            line, newline, rest = word.partition("\n")
            if newline and line and rest and not line[-1].isspace() and not rest[0].isspace():
                ids = self[line] + self.encoder.newline + self.encoder.bare[rest]
            else:
                ids = self.encoder.tokenize(self.lead + word)
        if len(word) < 64:
            self[word] = ids
        return ids


class TextEncoder:
    """Text to token ids (little-endian unsigned 32-bit), without special tokens."""

    def __init__(self, contents: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(contents)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        spec = json.loads(contents)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            spec["model"].get("type", "BPE") == "BPE"
            and not spec.get("normalizer")
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        # Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.characters = {b: b if b in printable else next(others) for b in range(256)}
        self.newline = self.tokenize("\n")
        self.spaced, self.bare = _Words(self, " "), _Words(self, "")

    def tokenize(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters(self, word: str) -> bytes:
        """Ids of one unbroken word, straight from the BPE model."""
        symbols = word.encode().decode("latin-1").translate(self.characters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of one text, white space of any kind between its words."""
        if not self.by_word:
            return self.tokenize(text)
        first, *words = re.split(r"(?= \S)", text)
        return self.tokenize(first) + b"".join(self.spaced[word[1:]] for word in words)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has. NULL has none.

        Each distinct word of the batch is looked up once; the ids of the texts
        are then gathered from those of the words.
        """
        if not self.by_word:
            ids = [self.tokenize(text or "") for text in texts.to_pylist()]
            return np.frombuffer(b"".join(ids), "<u4"), np.array([len(i) // 4 for i in ids], "int64")
        if len(self.spaced) + len(self.bare) > REMEMBERED:
            self.spaced.clear()
            self.bare.clear()
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(split).to_numpy().astype("int64")
        first = np.cumsum(counts) - counts
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype("int64")
        # Two spaces, or a space before other white space, belong together: such texts go word by word.
        blank = np.fromiter((not word or word[0].isspace() for word in words), bool, len(words))
        in_run = blank[codes]
        in_run[first] = False
        uneven = np.logical_or.reduceat(in_run, first)
        heads = [
            self.encode(texts[i].as_py()) if odd else self.bare[words[code]]
            for i, (odd, code) in enumerate(zip(uneven.tolist(), codes[first].tolist(), strict=True))
        ]
        known = [b"" if skip else self.spaced[word] for skip, word in zip(blank.tolist(), words, strict=True)]
        codes[np.repeat(uneven, counts)] = len(known)
        codes[first] = len(known) + 1 + np.arange(len(first))
        known = [*known, b"", *heads]
        pool = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), "int64", len(known)) // 4
        places = np.cumsum(sizes) - sizes
        sizes, places = sizes[codes], places[codes]
        shift = places - (np.cumsum(sizes) - sizes)
        return pool[np.arange(sizes.sum()) + np.repeat(shift, sizes)], np.add.reduceat(sizes, first)


@lru_cache(maxsize=2)
def encoder(contents: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return TextEncoder(contents)


def encoded(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize batches of (id, text): ids of the rows, token ids with ``end_id`` after each text, and lengths."""
    encode = encoder(tokenizer).encode_all
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
        cuts = np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if b > a:
                ids, lengths = encode(batch.column(1).slice(a, b - a))
                ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
                yield batch.column(0).slice(a, b - a), ids, lengths + 1
    # The worker outlives its task; what Arrow keeps for later would be missing elsewhere on the machine.
    pa.default_memory_pool().release_unused()


def piece_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, max_length: int | None
) -> Iterator[pa.RecordBatch]:
    """Tokenize batches of (id, text) and cut the ids into pieces, as ``token_pieces`` returns them."""
    for doc_ids, ids, lengths in encoded(batches, tokenizer, end_id):
        size = max_length or max(lengths.max(), 1)
        counts = -(-lengths // size)
        doc = np.repeat(np.arange(len(lengths)), counts)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        left = np.repeat(lengths - (counts - 1) * size, counts)  # length of the first piece
        start = np.where(piece > 0, left + (piece - 1) * size, 0)
        length = np.where(piece > 0, size, left)
        offsets = np.concatenate([[0], np.cumsum(length)])
        raw = memoryview(ids).cast("B")
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in pairwise(offsets.tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(doc)), pa.array(piece.astype("int32")), pa.array(start), pa.array(length),
                pa.ListArray.from_arrays(pa.array(offsets.astype("int32")), pa.array(ids.view("<i4"))),
                pa.array(crc, pa.int64()),
            ],
            ["doc_id", "piece", "start", "length", "ids", "ids_crc32"],
        )


PIECES = "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    max_length: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    schema: str = PIECES,
) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of ``max_length``.

    All pieces but a document's first are full. Columns: doc_id, piece, start
    (ids before it), length, ids, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers). ``tokenizer`` is the contents of a tokenizer
    file. ``then`` works on the pieces in the same process and gives rows of ``schema``.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(lambda batches: then(piece_batches(batches, tokenizer, end_id, max_length)), schema)


def in_id_order(docs: DataFrame, id_column: str, text_column: str, part_bytes: int = 16_000_000) -> DataFrame:
    """(doc_id, text) in ascending id order, over partitions of about ``part_bytes`` of text.

    Ties are ordered by text, NULL first, so that a repeated run gives the same order.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = rows.repartitionByRange(total // part_bytes + 1, "doc_id")
    return spread.sortWithinPartitions("doc_id", "text")


def write_binary(df: DataFrame, path: str, after: bytes) -> None:
    """Write the only column of ``df``, binary, as one plain file per partition.

    Spark's text writer puts down each row's bytes and then the line
    separator, here ``after``. So the files go through Spark's commit of
    finished tasks to any file system that Spark can write to.
    """
    column = F.col(df.columns[0]).cast("string")
    writer = df.select(column).write.option("encoding", "ISO-8859-1").option("lineSep", after.decode("latin-1"))
    writer.text(path)
