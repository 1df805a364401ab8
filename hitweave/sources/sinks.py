"""Table sinks: replace, append, and day-partitioned writes that rerun cleanly.

Tables are Parquet folders. Plain Parquet has no DELETE or MERGE, so a job
that changes a table writes the next version to a new folder; see
``hitweave.sources.state`` for versioned state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered_days(
    df: DataFrame,
    path: str,
    date_column: str = "date",
    cluster_by: list[str] | None = None,
    whole: bool = False,
    tie_breakers: list[str] | None = None,
    observation=None,
    metrics: list | None = None,
    drop_after_observe: list[str] | None = None,
) -> None:
    """Write rows into a ``date``-partitioned table, replacing the days they touch.

    Rows are range-partitioned and sorted by ``date`` and ``cluster_by`` so
    each file covers a narrow key range and readers can skip files by
    min/max statistics. ``tie_breakers`` extend the range key so that one hot
    clustering value is still spread over several tasks.

    Dynamic partition overwrite replaces only the partitions present in
    ``df``. With ``whole``, everything at ``path`` is replaced, dates that
    ``df`` no longer has included: use it with one folder per load (say
    ``shard=<day>``), so that a rerun of a load replaces exactly that load.

    ``observation`` with ``metrics`` collects aggregates of the written rows
    in the same pass. It is attached after the range exchange, whose
    sampling pass would otherwise count every row twice; columns in
    ``drop_after_observe`` are then left out of the files.
    """
    cluster_by = list(cluster_by or [])
    keys = [date_column, *cluster_by, *(tie_breakers or [])]
    arranged = df.repartitionByRange(*[F.col(k) for k in keys])
    if observation is not None:
        arranged = arranged.observe(observation, *metrics)
    if drop_after_observe:
        arranged = arranged.drop(*drop_after_observe)
    arranged = arranged.sortWithinPartitions(*[date_column, *cluster_by])
    (
        arranged.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(date_column)
        .parquet(path)
    )
