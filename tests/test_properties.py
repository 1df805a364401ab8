"""Properties of the ledger and cart operators on generated inputs with NULLs and repeats."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from table_checks import spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hitweave.operators import cart as ct

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ledger_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.sampled_from(["2024030110", "2024030111"]),
        st.integers(0, 2),
        st.sampled_from(["us", "in", None]),
        st.sampled_from(["T1", "T2", None]),
        st.sampled_from([Decimal("0"), Decimal("5"), Decimal("-5"), None]),
    ),
    min_size=1,
    max_size=25,
)


def _first_seen_by_hand(rows):
    best = {}
    for r in rows:
        key = (r[1], r[2], r[3], r[4], r[5] if r[5] is not None else Decimal(0))
        rank = (r[0], r[5] is None)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return Counter(
        (float(r[0]), r[1], float(r[2]), r[3], r[4], None if r[5] is None else r[5].normalize())
        for _, r in best.values()
    )


def _simple(df):
    return Counter(
        (float(r[0]), r[1], float(r[2]), r[3], r[4], None if r[5] is None else r[5].normalize())
        for r in df.collect()
    )


cart_rows = st.lists(
    st.tuples(
        st.sampled_from(["c1", None]),
        st.sampled_from([20240101, 20240102, 20240103]),
        st.sampled_from(["mobile", "desktop"]),
        st.integers(0, 9),
        st.sampled_from(["in", "au", "us"]),
        st.sampled_from(["007", "7"]),
        st.sampled_from(["n", "NA", None]),
    ),
    min_size=1,
    max_size=20,
)


def _cart(rows):
    return [(c, d, dev, v, country, sku, name, 1, None, 0, None, dt.date(2024, 1, 1)) for c, d, dev, v, country, sku, name in rows]


@SETTINGS
@given(cart_rows)
def test_trim_is_idempotent_and_keeps_unlisted(spark, rows):
    df = spark.createDataFrame(_cart(rows), ct.CART_SCHEMA)
    once = ct.keep_latest_date(df)
    assert spark_rows(ct.keep_latest_date(once)) == spark_rows(once)
    assert sum(1 for r in rows if r[4] == "us") == once.where("Country = 'us'").count()


@SETTINGS
@given(cart_rows, cart_rows)
def test_upsert_matches_definition(spark, state_rows, batch_rows):
    state = _cart(state_rows)
    batch = [("LAM", 1, *r) for r in _cart(batch_rows)]
    key = lambda r: (r[1], r[4], r[0], r[5], r[6], r[2], r[11])
    batch_keys = {key(r[2:]) for r in batch if None not in key(r[2:])}
    want = Counter(tuple(r) for r in state if key(r) not in batch_keys) + Counter(tuple(r[2:]) for r in batch)
    merged = ct.upsert(spark.createDataFrame(state, ct.CART_SCHEMA), spark.createDataFrame(batch, ct.EXPORT_SCHEMA))
    assert Counter(tuple(r) for r in merged.collect()) == want
