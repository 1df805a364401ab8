"""Word rules and staging shared by the corpus operators.

A word is a run of characters other than ASCII white space. All functions
here are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitweave.session import workspace

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_array(text: Column) -> Column:
    """The words in order; empty for NULL or blank text."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(bare) > 0, F.split(bare, GAP)).otherwise(F.array().cast("array<string>"))


def row_key(id_column: Column, text: Column) -> Column:
    """A 64-bit key of one document row, never NULL, equal for repeated rows."""
    return F.xxhash64(id_column, F.isnull(text), text)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The rows are then computed once, survive lost executors, and their size
    is known to the planner, which can broadcast small tables and split
    skewed join keys.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
