"""Quality rules with a verdict per host.

Every document is measured by text rules. Rule failures are then added up per
host, each host's failure rate is shrunk towards the corpus by a beta prior
estimated from all hosts, and a host whose shrunk rate is too high is rejected
with all its documents. A host with few documents therefore needs more
evidence than a large one.

Defined cases: a NULL or blank text has no words and fails. Documents without
a host are judged by their own text only. Repeated rows are judged, and
counted, once each. Only the columns named in the arguments are read, so
further columns of any name do no harm. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.llm.text import WORD, row_key, staged, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules; a document fails a rule when it is beyond the limit."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.5
    max_repeated_lines: float = 0.5
    max_host_failure_rate: float = 0.6


def text_measures(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with word, symbol and repetition counts of column ``text``.

    Added columns: n_words, word_chars, n_symbols, n_lines (lines with a
    word), n_dup_lines (of those, equal to an earlier line) and
    n_repeat_words (words inside five-word windows that the text holds at
    least twice, the first occurrence included). Windows are compared by
    64-bit hash.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    gone = lambda characters: F.length(t) - F.length(F.translate(t, characters, ""))
    measured = docs.withColumns({
        "words_": word_array(t),
        "lines_": F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD)),
        "word_chars": (F.length(t) - gone(" \t\n\x0b\f\r")).cast("long"),
        "n_symbols": gone(SYMBOLS).cast("long"),
    })
    at = lambda i, k: F.get(F.col("words_"), i + k)
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words_") - WINDOW),
        lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)]),
    )
    measured = measured.withColumns({
        "n_words": F.size("words_").cast("long"),
        "n_lines": F.size("lines_").cast("long"),
        "n_dup_lines": (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"),
        "windows_": F.when(F.size("words_") > WINDOW, windows),
    })
    # Only texts that repeat a window pay for sorting their windows.
    placed = F.array_sort(F.transform("windows_", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    measured = measured.withColumn(
        "sorted_", F.when(F.size(F.array_distinct("windows_")) < F.size("windows_"), placed)
    )

    def repeated(x: Column, i: Column) -> Column:
        near = [F.get(F.col("sorted_"), i + step)["h"] == x["h"] for step in (-1, 1)]
        return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

    starts = F.array_sort(F.transform(F.filter("sorted_", repeated), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"),
            (acc["total"] + i + WINDOW - F.greatest(acc["end"], i)).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "words_", "lines_", "windows_", "sorted_"
    )


def host_verdicts(judged: DataFrame, limits: QualityLimits) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and the verdict.

    The beta prior has the mean and, beyond binomial noise, the variance of
    the failure rates of all hosts (method of moments).
    """
    hosts = staged(
        judged.where(F.col("host").isNotNull()).groupBy("host").agg(
            F.count("*").alias("host_documents"), F.sum(F.col("failed").cast("long")).alias("host_failures")
        ),
        "host_failures",
    )
    rate = F.col("host_failures") / F.col("host_documents")
    moments = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("host_documents")).alias("noise")
    ).first()
    mean = min(max(moments["mean"] or 0.0, 1e-3), 1 - 1e-3)
    between = max((moments["spread"] or 0.0) - mean * (1 - mean) * (moments["noise"] or 0.0), 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0)
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_documents") + strength)
    return hosts.withColumn("host_failure_rate", shrunk).withColumn(
        "host_rejected", F.col("host_failure_rate") > limits.max_host_failure_rate
    )


def judge_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """One row per document row: its measures, its host's verdict and ``kept``.

    ``base_failed`` is the document's own verdict on length and repetition;
    symbol-heavy and line-repeating documents count against their host only.
    ``row_key`` identifies the row for joins back to ``docs``.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), F.col(text_column).alias("text")
    ).withColumn("row_key", row_key(F.col("doc_id"), F.col("text")))
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    measured = text_measures(rows, "text").drop("text").withColumn("base_failed", base_failed)
    judged = staged(
        measured.withColumn(
            "failed",
            F.col("base_failed")
            | (F.col("n_symbols") > limits.max_symbols_per_word * F.col("n_words"))
            | (F.col("n_dup_lines") > limits.max_repeated_lines * F.col("n_lines")),
        ),
        "quality_measures",
    )
    verdicts = staged(host_verdicts(judged, limits), "host_verdicts")
    return judged.join(verdicts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(F.col("host_rejected"), F.lit(False))
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs``, all columns, without the rows that ``judge_documents`` rejects."""
    rejected = judge_documents(docs, **options).where(~F.col("kept")).select("row_key").distinct()
    key = row_key(docs[options.get("id_column", "doc_id")], docs[options.get("text_column", "text")])
    rejected = staged(rejected, "rejected_documents")
    return docs.join(rejected, key == rejected["row_key"], "left_anti")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    verdicts = judge_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_documents", "host_failures", "host_failure_rate",
    )
