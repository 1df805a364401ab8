"""Unnesting of visit exports and the column specification that drives it.

A visit row holds ``hits``; each hit holds ``customDimensions``, ``product``,
``promotion`` and ``experiment`` arrays. A flat table is one ``select`` over
the grain its requested columns imply: any hit-level column unnests hits,
and each requested child array is unnested in turn, so sibling arrays
multiply. Hits or children with NULL or empty arrays give no rows.

The specification maps an output name to a level and a builder of its
``Column``. Users extend it with their own entries (for instance a column
written as SQL text); unknown names are an error rather than silently
skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitweave.functions import timekeys
from hitweave.functions.params import first_entry
from hitweave.operators.sessions import zone_lookup

SESSION = "session"
HIT = "hit"
PRODUCT = "product"
PROMOTION = "promotion"
EXPERIMENT = "experiment"

# Child arrays of a hit, in the order they are unnested.
CHILD_ARRAYS = {PRODUCT: "product", PROMOTION: "promotion", EXPERIMENT: "experiment"}

# Custom dimension numbers with a fixed meaning.
COUNTRY_DIMENSION = 1
SITE_SUB_TYPE_DIMENSION = 2
ENVIRONMENT_DIMENSION = 3

# Levels of a product category path that get their own columns.
CATEGORY_LEVELS = 6


@dataclass(frozen=True)
class ColumnSpec:
    """One output column: the level it lives at and how to build it.

    ``build`` receives nothing and returns a ``Column`` over the working
    frame, whose columns are the visit fields plus ``hit``, ``product``,
    ``promotion``, ``experiment`` (one element each) and ``time_zone``.
    ``sql`` may be given instead of ``build``. ``session_fields`` lists the
    visit columns the builder reads and ``hit_fields`` the top-level hit
    fields; only those are read from storage. ``needs_zone`` asks for the
    time zone of the hit's country.
    """

    name: str
    level: str
    build: Callable[[], Column] | None = None
    sql: str | None = None
    session_fields: tuple[str, ...] = ()
    hit_fields: tuple[str, ...] = ()
    needs_zone: bool = False

    def column(self) -> Column:
        if self.build is not None:
            return self.build().alias(self.name)
        if self.sql is not None:
            return F.expr(self.sql).alias(self.name)
        raise ValueError(f"column {self.name!r} has neither a builder nor SQL")


def custom_dimension(index: int, dims: Column | None = None) -> Column:
    """Value of the hit's first custom dimension with ``index``, else NULL."""
    dims = dims if dims is not None else F.col("hit.customDimensions")
    return first_entry(dims, "index", index)["value"]


def dimension_repeated(index: int, dims: Column | None = None) -> Column:
    dims = dims if dims is not None else F.col("hit.customDimensions")
    n = F.size(F.filter(dims, lambda d: d["index"] == F.lit(index)))
    return F.coalesce(n > 1, F.lit(False))


def category_level(category: Column, level: int) -> Column:
    """The ``level``-th '/'-separated part of a category path, NULL past its end."""
    return F.get(F.split(category, "/"), level - 1)


def _session(field: str, name: str | None = None) -> ColumnSpec:
    return ColumnSpec(name or field, SESSION, lambda: F.col(field), session_fields=(field,))


def _at(level: str, path: str, name: str, scale: float | None = None) -> ColumnSpec:
    def build() -> Column:
        c = F.col(f"{level}.{path}")
        return c / F.lit(scale) if scale else c

    hit_field = path.split(".")[0] if level == HIT else CHILD_ARRAYS[level]
    return ColumnSpec(name, level, build, hit_fields=(hit_field,))


def _dimension(name: str, index: int) -> ColumnSpec:
    return ColumnSpec(name, HIT, lambda: custom_dimension(index), hit_fields=("customDimensions",))


def _local(name: str, fn) -> ColumnSpec:
    return ColumnSpec(
        name,
        HIT,
        lambda: fn(F.col("visitStartTime"), F.col("time_zone")),
        session_fields=("visitStartTime", "region"),
        hit_fields=("customDimensions",),
        needs_zone=True,
    )


PAGE_PATH_LEVELS = 4


def path_without_query(path: Column) -> Column:
    return F.substring_index(path, "?", 1)


def page_path_level(path: Column, level: int) -> Column:
    """Text of the ``level``-th part of a path, its query string and leading slash removed; NULL beyond its depth."""
    parts = F.split(F.regexp_replace(path_without_query(path), "^/", ""), "/")
    return F.get(parts, F.lit(level - 1))


def _standard_spec() -> dict[str, ColumnSpec]:
    specs = [
        _session("session_id"),
        _session("date"),
        _session("region"),
        _session("fullVisitorId", "full_visitor_id"),
        _session("visitStartTime", "visit_start_time"),
        _session("visitId", "visit_id"),
        _session("clientId", "client_id"),
        ColumnSpec("device_category", SESSION, lambda: F.col("device.deviceCategory"), session_fields=("device",)),
        ColumnSpec("device_browser", SESSION, lambda: F.col("device.browser"), session_fields=("device",)),
        _at(HIT, "time", "hit_time"),
        _at(HIT, "hitNumber", "hit_number"),
        _at(HIT, "type", "hit_type"),
        _at(HIT, "hour", "hit_hour"),
        _at(HIT, "minute", "hit_minute"),
        _at(HIT, "page.pagePath", "page_path"),
        _at(HIT, "page.hostname", "hostname"),
        _at(HIT, "transaction.transactionId", "transaction_id"),
        _at(HIT, "transaction.transactionRevenue", "transaction_revenue", 1e6),
        _at(HIT, "eCommerceAction.action_type", "ecommerce_action_type"),
        _dimension("country", COUNTRY_DIMENSION),
        _dimension("site_sub_type", SITE_SUB_TYPE_DIMENSION),
        _dimension("environment", ENVIRONMENT_DIMENSION),
        _local("local_date", timekeys.local_date),
        _local("local_datetime", timekeys.local_datetime),
        _at(PRODUCT, "productSKU", "product_sku"),
        _at(PRODUCT, "productName", "product_name"),
        _at(PRODUCT, "productCategory", "product_category"),
        _at(PRODUCT, "productPrice", "product_price", 1e6),
        _at(PRODUCT, "productQuantity", "product_quantity"),
        _at(PRODUCT, "isClick", "product_isclick"),
        _at(PRODUCT, "isImpression", "product_is_impression"),
        _at(PROMOTION, "promoId", "promo_id"),
        _at(PROMOTION, "promoName", "promo_name"),
        _at(PROMOTION, "promoCreative", "promo_creative"),
        _at(PROMOTION, "promoPosition", "promo_position"),
        _at(EXPERIMENT, "experimentId", "experiment_id"),
        _at(EXPERIMENT, "experimentVariant", "experiment_variant"),
    ]
    path = lambda: F.col("hit.page.pagePath")
    url = lambda: F.concat(F.col("hit.page.hostname"), path_without_query(path()))
    specs.append(ColumnSpec("url_no_query_string", HIT, url, hit_fields=("page",)))
    for level in range(1, PAGE_PATH_LEVELS + 1):
        build = lambda level=level: page_path_level(path(), level)
        specs.append(ColumnSpec(f"page_path_level{level}", HIT, build, hit_fields=("page",)))
    for level in range(1, CATEGORY_LEVELS + 1):
        specs.append(
            ColumnSpec(
                f"product_category_l{level}",
                PRODUCT,
                lambda level=level: category_level(F.col("product.productCategory"), level),
                hit_fields=("product",),
            )
        )
    return {s.name: s for s in specs}


STANDARD_SPEC: dict[str, ColumnSpec] = _standard_spec()


def narrow_hits(hit_fields: list[str]) -> Column:
    """``hits`` cut down to ``hit_fields``, written so the Parquet scan prunes the rest.

    ``arrays_zip`` over ``hits.<field>`` arrays lets the optimizer read only
    those fields of the nested hits, while a plain ``explode(hits)`` reads
    every hit field, child arrays included.
    """
    return F.arrays_zip(*[F.col(f"hits.{f}").alias(f) for f in hit_fields])


def explode_hits(visits: DataFrame, keep: list[str], hit_fields: list[str] | None = None) -> DataFrame:
    """One row per hit, with visit columns ``keep`` and the hit as ``hit``.

    With ``hit_fields`` only those hit fields are read and kept.
    """
    hits = narrow_hits(hit_fields) if hit_fields else F.col("hits")
    return visits.select(*keep, F.explode(hits).alias("hit"))


def flatten(
    visits: DataFrame,
    columns: list[str],
    zones: DataFrame | None = None,
    spec: dict[str, ColumnSpec] | None = None,
) -> DataFrame:
    """Flatten visits to the grain and columns ``columns`` request, in that order."""
    spec = spec or STANDARD_SPEC
    unknown = [c for c in columns if c not in spec]
    if unknown:
        raise KeyError(f"columns not in the specification: {unknown}")
    chosen = [spec[c] for c in columns]
    levels = {s.level for s in chosen}
    needs_zone = any(s.needs_zone for s in chosen)
    if needs_zone and zones is None:
        raise ValueError("local date columns need the country zone table")
    fields = sorted({f for s in chosen for f in s.session_fields} | ({"region"} if needs_zone else set()))

    if levels == {SESSION}:
        frame = visits
    else:
        hit_fields = sorted({f for s in chosen for f in s.hit_fields})
        frame = explode_hits(visits, fields, hit_fields or ["hitNumber"])
        if needs_zone:
            lookup = zone_lookup(zones)
            frame = frame.withColumn("_hit_country", custom_dimension(COUNTRY_DIMENSION))
            cond = (F.col("region") == F.col("_zone_region")) & (
                F.col("_hit_country") == F.col("_zone_country")
            )
            frame = frame.join(lookup, cond, "left")
        for level, field in CHILD_ARRAYS.items():
            if level in levels:
                frame = frame.withColumn(level, F.explode(F.col(f"hit.{field}")))
    return frame.select(*[s.column() for s in chosen])


# Column lists of the three standard flat tables.
SHARED_LEADING = [
    "session_id", "date", "full_visitor_id", "visit_start_time", "hit_time", "hit_number",
    "country", "site_sub_type", "environment", "local_date", "local_datetime",
]
HIT_TABLE = SHARED_LEADING + [
    "hit_type", "hit_hour", "hit_minute", "page_path", "hostname", "transaction_id",
    "transaction_revenue", "ecommerce_action_type", "device_category", "region", "client_id",
]
PRODUCT_TABLE = SHARED_LEADING + [
    "product_sku", "product_name", "product_category", "product_price", "product_quantity",
    "product_isclick", "product_is_impression", "transaction_id",
    *[f"product_category_l{i}" for i in range(1, CATEGORY_LEVELS + 1)],
    "client_id",
]
PROMOTION_TABLE = SHARED_LEADING + [
    "page_path", "promo_id", "promo_name", "promo_creative", "promo_position", "client_id",
]
FLAT_TABLES = {"hit": HIT_TABLE, "product": PRODUCT_TABLE, "promotion": PROMOTION_TABLE}
