"""Scans of day-sharded exports.

An export lands as one shard per day (``shard`` = ``yyyyMMdd``). Filters on
``shard`` are plain comparisons of text, so they reach the Parquet scan as
pushed filters, or as partition filters when the export is laid out as
``shard=yyyyMMdd`` folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitweave.functions.timekeys import shard_suffix


def scan_shard_range(df: DataFrame, start: str, as_of: dt.date | str) -> DataFrame:
    """Rows whose shard lies from ``start`` to the ``as_of`` day, both inclusive."""
    end = shard_suffix(as_of, 0)
    return df.where((F.col("shard") >= F.lit(start)) & (F.col("shard") <= F.lit(end)))


def scan_lagged_shard(df: DataFrame, as_of: dt.date | str, lag_days: int = 2) -> DataFrame:
    """Rows of the one shard ``lag_days`` before ``as_of``."""
    return df.where(F.col("shard") == F.lit(shard_suffix(as_of, lag_days)))


def shard_landed(df: DataFrame, day: str) -> bool:
    """True if any row of shard ``day`` exists (reads at most one row)."""
    return not df.where(F.col("shard") == F.lit(day)).limit(1).isEmpty()


def shard_counts(df: DataFrame, days: list[str]) -> DataFrame:
    """Per requested day: ``landed``, ``rows`` and ``purchases`` (0 when not landed)."""
    spark = df.sparkSession
    wanted = spark.createDataFrame([(d,) for d in days], "day string")
    counts = (
        df.where(F.col("shard").isin(days))
        .groupBy(F.col("shard").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("event_name") == F.lit("purchase")).alias("purchases"),
        )
    )
    joined = wanted.join(F.broadcast(counts), "day", "left")
    return joined.select(
        "day",
        F.col("rows").isNotNull().alias("landed"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
    )
