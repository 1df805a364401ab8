"""Current-day cart metrics: newest exports, upsert by key, and date trimming.

Each property re-exports its running cart totals about every two hours. A
sync takes each property's newest export beyond its mark, merges it into the
current table by key (replacing every row whose key a batch row has), and
then keeps only each listed country's newest ``Date``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitweave.operators.common import any_null

CART_COLUMNS = [
    "Product_Category", "Date", "Device_Category", "Product_Detail_Views", "Country",
    "ProductSKU", "Product_Name", "Product_Adds_to_Cart", "Quantity_Added_to_Cart",
    "Product_Removes_From_Cart", "Quantity_Removed_From_cart", "view_date",
]
EXPORT_COLUMNS = ["property", "export_id", *CART_COLUMNS]
STAGING_COLUMNS = ["export_id", *CART_COLUMNS]
# The merge key of the cart table.
UPSERT_KEYS = [
    "Date", "Country", "Product_Category", "ProductSKU", "Product_Name", "Device_Category", "view_date",
]
# Countries whose rows are cut to their newest Date on every sync.
RETENTION_COUNTRIES = ["ar", "br", "cl", "co", "mx", "pe", "cn", "hk", "in", "id", "kr", "my", "sg", "th", "au"]
PROPERTIES = ["APJ", "LAM"]

CART_SCHEMA = (
    "Product_Category string, Date int, Device_Category string, Product_Detail_Views bigint, "
    "Country string, ProductSKU string, Product_Name string, Product_Adds_to_Cart bigint, "
    "Quantity_Added_to_Cart bigint, Product_Removes_From_Cart bigint, "
    "Quantity_Removed_From_cart bigint, view_date date"
)
STAGING_SCHEMA = f"export_id bigint, {CART_SCHEMA}"
EXPORT_SCHEMA = f"property string, export_id bigint, {CART_SCHEMA}"


def fill_quantity_added(df: DataFrame) -> DataFrame:
    """Missing ``Quantity_Added_to_Cart`` becomes 0; nothing else changes."""
    return df.withColumn("Quantity_Added_to_Cart", F.coalesce("Quantity_Added_to_Cart", F.lit(0).cast("bigint")))


def row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row (NULLs equal) with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def newest_exports(exports: DataFrame) -> dict[str, int]:
    """Newest export id per property (one small row per property)."""
    rows = exports.groupBy("property").agg(F.max("export_id").alias("newest")).collect()
    return {r["property"]: r["newest"] for r in rows}


def exports_of(exports: DataFrame, chosen: dict[str, int]) -> DataFrame:
    """Rows of the given (property, export id) pairs; an empty mapping gives no rows.

    The pairs become literal filters, which reach the Parquet scan.
    """
    if not chosen:
        return exports.limit(0)
    cond = reduce(
        lambda a, b: a | b,
        [(F.col("property") == F.lit(p)) & (F.col("export_id") == F.lit(e)) for p, e in chosen.items()],
    )
    return exports.where(cond)


def newest_batches(exports: DataFrame, marks: dict[str, int] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Distinct rows of each property's newest export newer than its mark.

    Exports between the mark and the newest are skipped. Returns the union of
    the batches (with ``property`` and ``export_id``) and the ids taken.
    """
    marks = marks or {}
    newest = newest_exports(exports)
    taken = {p: e for p, e in newest.items() if e is not None and e > marks.get(p, -1)}
    return exports_of(exports, taken).distinct(), taken


def replaced_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows whose key equals a batch row's key; a NULL key part never matches."""
    keys = batch.select(*UPSERT_KEYS).distinct()
    return target.join(keys, UPSERT_KEYS, "left_semi").select(*target.columns)


def upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace target rows by key and insert every batch row.

    Not a MERGE: several batch rows with one key all stay, and rows with a
    NULL key part are never replaced, so they accumulate.
    """
    keys = batch.select(*UPSERT_KEYS).distinct()
    kept = target.select(*CART_COLUMNS).join(keys, UPSERT_KEYS, "left_anti").select(*CART_COLUMNS)
    return kept.unionByName(batch.select(*CART_COLUMNS))


def newest_dates(frames: list[DataFrame], countries: list[str] = RETENTION_COUNTRIES) -> DataFrame:
    """Newest ``Date`` per listed country over all ``frames`` (one row per country)."""
    per_frame = [
        f.where(F.col("Country").isin(countries)).groupBy("Country").agg(F.max("Date").alias("_newest"))
        for f in frames
    ]
    union = reduce(lambda a, b: a.unionByName(b), per_frame)
    return union.groupBy(F.col("Country").alias("_country")).agg(F.max("_newest").alias("_newest"))


def keep_latest_date(
    df: DataFrame, countries: list[str] = RETENTION_COUNTRIES, newest: DataFrame | None = None
) -> DataFrame:
    """Drop rows of listed countries older than that country's newest ``Date``.

    Other countries and NULL dates stay; a listed country without rows is
    simply absent. The newest dates are broadcast: they are at most one row per
    listed country. ``newest`` may give them precomputed (see ``newest_dates``)
    so that ``df`` is not computed twice.
    """
    if newest is None:
        newest = newest_dates([df], countries)
    joined = df.join(F.broadcast(newest), F.col("Country") == F.col("_country"), "left")
    older = F.col("Date") < F.col("_newest")
    return joined.where(~F.coalesce(older, F.lit(False))).drop("_country", "_newest")


def latest_date_per_country(df: DataFrame) -> DataFrame:
    """Per country: newest ``Date``, rows, and rows older than the newest date.

    Rows are first counted per (country, date), so the second step sees one
    row per date rather than every cart row.
    """
    per_day = df.groupBy("Country", "Date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("Country").agg(
        F.max("Date").alias("latest_date"),
        F.sum("n").alias("rows"),
        (F.sum("n") - F.max_by("n", "Date")).alias("older_rows"),
    ).select("Country", "latest_date", F.col("rows").cast("bigint"), F.col("older_rows").cast("bigint"))


def merge_runs(state: DataFrame, batches: DataFrame, run: str = "export_id") -> DataFrame:
    """The table after merging batches run by run, in ascending ``run`` order.

    A row survives the merges if no batch of a later run has its key: each
    key keeps only the rows of its last run (all of them), and state rows
    survive only keys no batch has. Rows with a NULL key part are never
    replaced. Computed as one aggregate of the last run per key and one join,
    instead of one job per run.
    """
    keyed = batches.where(~any_null(UPSERT_KEYS))
    last = keyed.groupBy(*UPSERT_KEYS).agg(F.max(run).alias("_last"))
    candidates = state.select(*CART_COLUMNS, F.lit(None).cast("bigint").alias("_run")).unionByName(
        batches.select(*CART_COLUMNS, F.col(run).cast("bigint").alias("_run"))
    )
    merged = candidates.join(last, UPSERT_KEYS, "left")
    alive = F.col("_last").isNull() | (F.col("_run").isNotNull() & (F.col("_run") >= F.col("_last")))
    return merged.where(alive).select(*CART_COLUMNS)


def replay_syncs(
    state: DataFrame,
    exports: DataFrame,
    marks: dict[str, int] | None = None,
    until: int | None = None,
    countries: list[str] = RETENTION_COUNTRIES,
) -> tuple[DataFrame, dict[str, int]]:
    """The cart table after a sync at every export time beyond the marks, in order.

    Each export is one property's batch (its distinct rows) at its own run;
    exports of both properties with the same id form one run. Trimming after
    every run leaves the same rows as trimming once at the end: a country's
    newest date never decreases, because a merge only deletes rows whose key
    (including country and date) an inserted row repeats. Returns the new
    table and the new marks; with nothing new the state is returned as is.
    """
    marks = dict(marks or {})
    pending = exports
    for prop, mark in marks.items():
        pending = pending.where((F.col("property") != F.lit(prop)) | (F.col("export_id") > F.lit(mark)))
    if until is not None:
        pending = pending.where(F.col("export_id") <= F.lit(until))
    taken = {r["property"]: r["m"] for r in pending.groupBy("property").agg(F.max("export_id").alias("m")).collect()}
    if not taken:
        return state.select(*CART_COLUMNS), marks
    merged = merge_runs(state, pending.distinct())
    marks.update(taken)
    # A merge deletes only rows whose key (country and date included) it inserts
    # again, so the newest date per country is that of the state and batches.
    newest = newest_dates([state, pending], countries)
    return keep_latest_date(merged, countries, newest), marks


def merge_one_run(state: DataFrame, batch: DataFrame, countries: list[str] = RETENTION_COUNTRIES) -> DataFrame:
    """One sync: upsert the whole batch at once, then trim old dates."""
    newest = newest_dates([state, batch], countries)
    return keep_latest_date(upsert(state, batch), countries, newest)
