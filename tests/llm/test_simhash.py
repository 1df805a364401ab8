"""SimHash groups against a plain comparison of all fingerprints, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from hitweave.llm import simhash

COLUMNS = ["doc_id", "fingerprint", "component_id"]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """The smallest position connected with each one by steps of at most two bits."""
    group = list(range(len(prints)))
    for a, b in ((a, b) for a in range(len(prints)) for b in range(a)):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts():
    """Long texts with one word changed, exact copies, blanks, ties and a very long text."""
    draw = random.Random(11)
    words = [f"Wörd{n}" for n in range(300)]
    made = []
    for size in (3, 40, 400, 900):
        text = draw.choices(words, k=size)
        made += [" ".join(text)] + [" ".join([*text[:i], "other", *text[i + 1 :]]) for i in draw.choices(range(size), k=9)]
    repeated = [made[0], made[0].upper().replace("Ö", "ö"), "a b a b a b a b", "b a"]
    return [*made, *repeated, None, "", " \t\n\v\f\r", "one", "one two", "ab\x85cd\xa0ef", "x " * 150_000]


def test_groups_equal_a_comparison_of_all_fingerprints(spark, texts):
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, fingerprint string, first int")
    prints = [plain_fingerprint(t) for t in texts]
    want = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, smallest_reachable(prints), strict=True))]
    found = simhash.similar_fingerprints(docs)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == sorted([*want, want[2]])
    assert len({g for _, _, g in want}) < len(want) - 10


@pytest.mark.parametrize("parts", [4, 8, 16])
def test_fingerprints_within_the_radius_share_a_tile(parts):
    draw = random.Random(parts)
    prints = [draw.getrandbits(64) for _ in range(300)] + [0, (1 << 64) - 1]
    near = [p ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for p in prints]
    keys, copies = simhash.tiles(np.array(prints + near, "uint64"), parts)
    own = {}
    for key, value in zip(keys.tolist(), copies.tolist(), strict=True):
        own.setdefault(value, set()).add(key)
    assert all(own[a] & own[b] for a, b in zip(prints, near, strict=True))


def test_a_dense_tile_is_compared_across_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED", 7)
    draw = random.Random(1)
    prints = sorted({draw.getrandbits(64) & 0xFFF for _ in range(150)})
    assert simhash.linked(np.array(prints, "uint64")).tolist() == smallest_reachable(prints)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.similar_fingerprints(none).collect() == []
