"""Serving-database tables over JDBC: replace a table's rows, read it back in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def truncate_and_load(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    writers: int | None = None,
) -> int:
    """Empty ``table`` and bulk-insert ``df``; returns the number of rows loaded.

    ``truncate`` keeps the table definition (indexes, grants) and only removes
    rows. Rows are sent in batches of ``batch_size`` from ``writers`` parallel
    connections; the count is observed during the write.
    """
    observation = Observation("loaded")
    rows = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if writers is not None:
        rows = rows.repartition(writers)
    (
        rows.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties)
    )
    return int(observation.get["rows"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    readers: int = 8,
) -> DataFrame:
    """Read ``table``; with ``partition_column`` split into ``readers`` ranged queries.

    ``lower`` and ``upper`` only set the stride of the ranges; rows outside
    them are still read by the first and last range.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=readers,
        properties=properties,
    )


def serve_and_read_back(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str,
    readers: int = 8,
) -> DataFrame:
    """Load ``df`` into the serving table and read it back split on ``partition_column``.

    The bounds of the split are the column's range in ``df`` (one small
    aggregate), so the ranged readers get similar shares.
    """
    bounds = df.agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")).first()
    truncate_and_load(df, url, table, properties)
    spark = df.sparkSession
    if bounds["lo"] is None:
        return read_jdbc(spark, url, table, properties)
    return read_jdbc(
        spark, url, table, properties, partition_column, int(bounds["lo"]), int(bounds["hi"]) + 1, readers
    )
