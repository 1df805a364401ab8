"""Mix sources to target weights without repeating any source too often.

Each source gets a share of the mix in proportion to its weight, at most
``max_epochs`` times its own size. What a capped source cannot take is
shared again by weight among the others until no target is above its cap.
Documents are then repeated: every document the whole number of times its
source needs, and a seeded random part of them once more.

Defined cases: a NULL text has size 0; a NULL source is a source of its own,
and one without a weight takes nothing. Repeated rows count as often as they
occur. If all sources together cannot fill the mix, each is used
``max_epochs`` times. Extra columns are ignored by ``mix_sizes`` and kept by
``mix_documents``. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitweave.llm.text import row_key, staged, word_count

# Parts of a source, each ordered by one task when the fractional repetition is drawn.
SLICES = 1024


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with NULL last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights)))


def capped_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight) by capped water-filling.

    Each pass clamps the sources whose share reaches their cap and shares the
    rest of ``total`` among the others; only two sums leave the cluster.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.coalesce(F.col("weight"), F.lit(0.0))
    level, clamped = 0.0, -1
    while True:
        full = (weight > 0) & (cap <= level * weight)
        sums = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("weight"),
            F.sum(full.cast("long")).alias("clamped"),
        ).first()
        if not sums["weight"]:
            level = float("inf")
            break
        if sums["clamped"] == clamped:
            break
        clamped = sums["clamped"]
        level = (total - sums["taken"]) / sums["weight"]
    share = F.lit(level) * weight if level != float("inf") else cap
    return sources.withColumn("target", F.when(weight > 0, F.least(cap, share)).otherwise(0.0).cast("double"))


def mix_sizes(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per document row: size, source_size, target and how many times it is taken.

    ``share`` is the size of the mix as a multiple of all words. Within a
    source, documents stand in a random order fixed by ``seed``; those in the
    leading part, as long as the fraction left over from whole repetitions,
    are taken once more. The order is computed in slices, so a source with a
    third of all documents is no task's burden.
    """
    rows = staged(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            row_key(F.col(id_column), F.col(text_column)).alias("row_key"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "row_key")),
        "mix_sizes",
    ).withColumn("slice", F.pmod(F.col("draw"), F.lit(SLICES)))

    slices = staged(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix_slices")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = staged(repeating_weights(sizes, weights), "mix_sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = staged(capped_targets(sources, total, max_epochs), "mix_targets")

    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    plan = staged(
        starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "slice", "slice_start", "source_size", "target"),
        "mix_plan",
    )
    order = Window.partitionBy("source", "slice").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("in_slice", F.coalesce(F.sum("size").over(order), F.lit(0)))
    joined = placed.alias("r").join(
        plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.slice") == F.col("p.slice"))
    )
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(epochs)
    middle = F.col("slice_start") + F.col("in_slice") + F.col("size") / 2
    once_more = (middle < (epochs - whole) * F.col("source_size")).cast("long")
    return joined.select(
        "doc_id", F.col("r.source").alias("source"), "row_key", "size", "source_size", "target",
        (whole + once_more).alias("times"),
    ).withColumn("taken", F.col("times") * F.col("size"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float, **options) -> DataFrame:
    """``docs``, all columns, each row repeated as often as the mix takes it."""
    times = staged(
        mix_sizes(docs, weights, share, **options).groupBy("row_key").agg(F.max("times").alias("times")), "mix_times"
    )
    key = row_key(docs[options.get("id_column", "doc_id")], docs[options.get("text_column", "text")])
    chosen = docs.join(times.where("times > 0"), key == times["row_key"])
    copies = chosen.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), times["times"])))
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to half as many words again, sources weighing 3, 1 and 2 in turn."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = mix_sizes(docs, weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "times")
