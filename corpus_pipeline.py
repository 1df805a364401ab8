"""Prepare a document corpus for language-model training, stage by stage.

Documents of poor quality go, one of each group of near copies stays, secrets
are blanked out, the sources are mixed to target weights, and the rest is
packed into token sequences. Every stage works on all that the one before
kept; its output is written as Parquet and read again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitweave.llm.host_quality import keep_good_documents
from hitweave.llm.mixing import mix_documents
from hitweave.llm.ngram_join import one_of_each
from hitweave.llm.packing import pack_documents
from hitweave.llm.secrets import redact_secrets
from hitweave.llm.text import staged
from hitweave.llm.tokens import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with similar five-word shingles."""
    return one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the sources weigh 3, 1 and 2 in turn, twice at most."""
    return mix_documents(docs, weights=(3, 1, 2), share=1.5)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces, with their ids, and their places in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mix", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
