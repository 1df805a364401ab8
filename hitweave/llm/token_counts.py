"""Count the tokens of each document in flat token files.

A flat file is nothing but token ids of fixed width; an end-of-document id
closes each document. The files are cut into blocks that tasks read and
search independently. A running sum over the blocks of a file then gives
every block its position and the tokens carried into it from the last
separator before.

Defined cases: an empty document counts 0 tokens. Tokens after the last
separator of a file are a document without an end (``closed`` is false). An
empty file has no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitweave.llm.text import staged
from hitweave.llm.tokens import encoded, tokenizer_file, write_binary
from hitweave.session import workspace

KINDS = {2: "<u2", 4: "<u4"}  # by bytes of an id


def write_flat_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, width: int = 4, id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write ``docs`` as flat files of little-endian ids of ``width`` bytes, one file per partition.

    Documents stand in the order of the rows, so sort ``docs`` where another
    order is wanted. Ids that ``width`` cannot hold are an error.
    """
    kind = KINDS[width]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, lengths in encoded(batches, tokenizer, end_id):
            if ids.max() > np.iinfo(kind).max:
                raise ValueError(f"token id {ids.max()} does not fit in {width} bytes")
            ends, raw = np.cumsum(lengths).tolist(), ids.astype(kind).tobytes()
            rows = [raw[width * a : width * (b - 1)] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])

    # Each row is a document's own ids; the writer puts the end id after it.
    rows = docs.select(id_column, text_column).mapInArrow(encode, "ids binary")
    write_binary(rows, path, np.array([end_id], kind).tobytes())


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 4, block: int = 1 << 20) -> DataFrame:
    """Documents of the flat files below ``path``: file, document (from 0), start, n_tokens, closed.

    ``width`` is the bytes of an id and ``block`` the ids that are searched at
    a time. Positions count ids from the start of the file. Executors read
    byte ranges through pyarrow, which opens local, HDFS, S3 and GCS paths.
    """
    kind = KINDS[width]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, number in zip(batch["file"], batch["block"], strict=True):
                system, name = pafs.FileSystem.from_uri(file)
                with system.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(block * width, int(number) * block * width), kind)
                ends = np.flatnonzero(ids == end_id)
                # The last row stands for the ids after the block's last separator.
                at = np.append(ends, len(ids))
                yield pd.DataFrame({
                    "file": file, "block": number, "nth": np.arange(len(at)), "at": at,
                    "length": np.diff(at, prepend=-1) - 1, "is_end": np.arange(len(at)) < len(ends),
                })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    last = F.floor((F.col("length") - 1) / (block * width))
    blocks = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    found = staged(
        blocks.repartition(F.col("file"), F.col("block")).mapInPandas(
            search, "file string, block long, nth long, at long, length long, is_end boolean"
        ),
        "separators",
    )
    # Per block: its ids, its separators, and the ids after the last of them.
    tails = found.where(~F.col("is_end")).select("file", "block", F.col("at").alias("size"), "nth", "length")
    so_far = Window.partitionBy("file").orderBy("block")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    summed = tails.withColumns({
        "first": F.coalesce(F.sum("size").over(before), F.lit(0)),
        "documents": F.coalesce(F.sum("nth").over(before), F.lit(0)),
        "is_last": F.lead("block").over(so_far).isNull(),
    })
    # Where the document that is open at a block's start began.
    opened = F.last(F.when(F.col("nth") > 0, F.col("first") + F.col("size") - F.col("length")), ignorenulls=True)
    carried = summed.withColumn("opened", F.coalesce(opened.over(before), F.lit(0)))
    carried = staged(carried.select("file", "block", "first", "documents", "is_last", "opened"), "token_blocks")
    joined = found.withColumnRenamed("nth", "i").join(carried, ["file", "block"])
    end = F.col("first") + F.col("at")
    start = F.when(F.col("i") == 0, F.col("opened")).otherwise(end - F.col("length"))
    documents = joined.withColumns({"start": start, "n_tokens": end - start, "document": F.col("documents") + F.col("i")})
    kept = documents.where(F.col("is_end") | (F.col("is_last") & (F.col("n_tokens") > 0)))
    return kept.select("file", "document", "start", "n_tokens", F.col("is_end").alias("closed"))


def flat_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as flat token files and count each document's tokens from the files alone."""
    path = workspace(spark, "flat_tokens")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    end_id, width = 50256, 2  # the vocabulary has fewer than 65,536 ids
    write_flat_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id, width)
    counts = count_tokens(spark, path, end_id, width)
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    return counts.select(number.alias("file"), "document", "start", "n_tokens", "closed")
