"""Join documents whose word n-gram sets have a high Jaccard similarity.

The join is exact: two documents link when their sets of five-word shingles
overlap in at least 80 % of their union, and every linked pair of different
texts is either found or already connected through others.

1. Documents with equal sets form a class; one of them stands for it.
2. Shingles are put in one order, common ones last. Linked sets share a
   shingle among the first fifth of each, so only these are compared. The first one that they
   share is among the first ninth of the smaller set; shingles that no two sets can share first are left out.
3. The class with the smallest hash leads a shingle. Classes are compared with
   the leader that they share most of these shingles with. This connects most
   of a large group of near copies without comparing its pairs.
4. The token-group matrix: classes that share many leading shingles with the same
   leader are similar, linked or not, and form groups of bounded size; others
   stand alone, so that a group's union is not much larger than its members. The matrix holds the union of each
   group's shingles, as bits. A class that shares a leading shingle with a group
   where others are connected is held against that union, which bounds its
   overlap with every member. Pairs whose first shared shingle comes too late
   in either set are left out. Only groups that can reach the threshold are
   opened: their members' sets are read and compared.

Words are runs of characters other than ASCII white space, A-Z in lower case.
Defined cases: a text with fewer than five words is one shingle; one without
words, or NULL, has none and links with nothing. Repeated rows are in one
class. Rows without an id are left out of the join and kept by
``one_of_each``. Extra columns are ignored by the join and kept by
``one_of_each``. Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitweave.llm.components import connected_components
from hitweave.llm.text import staged

WORDS = 5
# Link threshold as a whole-number ratio: 5 * overlap >= 4 * union.
PART, WHOLE = 4, 5
BATCH_BYTES = 4_000_000
# A shingle counts as common from this many among COUNTED shingles of one task; the most common ones go last.
COMMON = 3
COUNTED = 4_000_000
MOST_COMMON = 500_000
# Most members, on average, and shingles of one row of the token-group matrix.
GROUP_PART = 256
PART_SHINGLES = 1 << 20
# A class joins its leader's group if they share this part of as many leading shingles as may be the first shared one.
SIMILAR = 0.25
# Places of the bit map that tells which texts to read again: 8 MB, whatever the number of documents.
ID_PLACES = 1 << 26
# Classes that one task holds against the union and against the members of one group, on average.
BOUNDED, COMPARED = 64, 256


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (multiply and shift)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = _mixed(np.arange(1, 257, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
BYTES[65:91] = BYTES[97:123]  # A-Z as a-z
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTES[SPACE] = 0
PLACES = _mixed(np.arange(1, WORDS + 1, dtype="uint64")) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_binary())])
    lengths = pc.binary_length(texts).to_numpy().astype("int64")
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts.to_pylist()), "uint8")
    word = ~SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = (ends - lengths)[lengths > 0]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return [np.empty(0, "uint64")] * len(texts)
    sizes = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, "uint64"))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    hashes = _mixed(np.add.reduceat(BYTES[data[starts[0] :]] * powers[within], starts - starts[0]))
    spread = np.zeros(len(hashes), "uint64")
    for k in range(min(WORDS, len(hashes))):
        spread[: len(hashes) - k] += hashes[k:] * PLACES[k]
    spread = _mixed(spread)
    bounds = np.searchsorted(starts, np.concatenate([[0], ends])).tolist()
    sets = []
    for a, b in pairwise(bounds):
        if b - a >= WORDS:
            sets.append(np.unique(spread[a : b - WORDS + 1]))
        elif b > a:
            few = (hashes[a:b] * PLACES[: b - a]).sum(dtype="uint64") + np.uint64(b - a)
            sets.append(_mixed(np.array([few], "uint64")))
        else:
            sets.append(np.empty(0, "uint64"))
    return sets


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and shingle sets of (doc_id, text) batches, a few megabytes of text at a time."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
        cuts = np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if b > a:
                yield batch.column(0).slice(a, b - a).to_pylist(), shingle_sets(batch.column(1).slice(a, b - a))


def _print(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole set."""
    return int(_mixed(shingles + np.uint64(len(shingles))).sum(dtype="uint64").astype("int64"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n, print and token bits of each document's set; also rows of common shingles (doc_id NULL)."""

    def common(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate([np.empty(0, "uint64"), *sets])
        sets.clear()
        shingles.sort()
        # One that stands again COMMON - 1 places later is common; only these are counted.
        shingles = shingles[np.isin(shingles, shingles[COMMON - 1 :][shingles[COMMON - 1 :] == shingles[: 1 - COMMON]])]
        shingles, counts = np.unique(shingles, return_counts=True)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(len(shingles), pa.int64()), "n": pa.array(counts, pa.int64()),
            "print": pa.array(shingles.view("int64")), "bits": pa.nulls(len(shingles), pa.binary()),
        })

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids, sets in _sets(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n": pa.array(map(len, sets), pa.int64()),
                "print": pa.array(map(_print, sets), pa.int64()),
                "bits": pa.array([token_bits(s).tobytes() for s in sets], pa.binary()),
            })
            held.append(np.concatenate(sets))
            size += len(held[-1])
            if size > COUNTED:
                yield common(held)
                size = 0
        yield common(held)

    return docs.mapInArrow(measure, "doc_id long, n long, print long, bits binary")


def leading_shingles(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The shingles of each set that a linked set must share one of: shingle, print, n, and how many are ``left`` from it on.

    ``common`` holds the most common shingles, sorted by hash, with their
    counts. Of the copies of one set that a task reads, one has rows.
    """
    hashes, counts = common

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {_print(np.empty(0, "uint64"))}
        for _, sets in _sets(batches):
            fresh = {p: s for s in sets if (p := _print(s)) not in seen}
            seen |= fresh.keys()
            chosen = []
            for own in fresh.values():
                n = len(own) - -(-PART * len(own) // WHOLE) + 1
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                    weight = np.where(hashes[at] == own, counts[at], 0)
                    # Sets are sorted by hash already; a stable sort puts the common shingles last.
                    own = own[np.argsort(weight, kind="stable")] if weight.any() else own
                chosen.append(own[:n])
            if chosen:
                left = [np.arange(len(s), len(s) - len(c), -1) for s, c in zip(fresh.values(), chosen, strict=True)]
                rows = list(map(len, chosen))
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate(chosen).view("int64"), "print": np.repeat(list(fresh), rows),
                    "n": np.repeat(list(map(len, fresh.values())), rows), "left": np.concatenate(left).astype("int32"),
                })

    return docs.mapInArrow(lead, "shingle long, print long, n long, left int")


def token_bits(shingles: np.ndarray) -> np.ndarray:
    """A set as a bit map of at least four bits a shingle, its length a power of two."""
    bits = np.zeros(1 << max(int(4 * len(shingles) - 1).bit_length(), 6), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype("int64")] = True
    return np.packbits(bits, bitorder="little")


def _resized(union: np.ndarray, size: int) -> np.ndarray:
    """A bit map brought to ``size`` bytes so that it still has a bit for every shingle it had one for."""
    if len(union) > size:
        return np.bitwise_or.reduce(union.reshape(-1, size), axis=0)
    return np.tile(union, size // len(union))


def most_shared(n: int, own: np.ndarray, union: np.ndarray) -> int:
    """Upper bound on how many of a set's ``n`` shingles, with bits ``own``, are in a union of sets."""
    return n - int(np.bitwise_count(own & ~_resized(union, len(own))).sum())


def likely_rows(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is among ``classes`` (cls), and few others.

    Ids are hashed to places of one bit map of fixed size, which is broadcast,
    so that most other texts are dropped where they are read, before a shuffle.
    The more classes there are, the more other texts pass.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(ID_PLACES)) + 1

    maps = classes.select(place("cls").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    maps = maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("places"))
    placed = texts.select(
        "*", F.bitmap_bucket_number(place("doc_id")).alias("bucket"), F.bitmap_bit_position(place("doc_id")).alias("bit")
    )
    marked = F.expr("getbit(cast(conv(hex(substring(places, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) = 1")
    return placed.join(F.broadcast(maps), "bucket").where(marked).select(*texts.columns)


def class_sets(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """cls and shingles (64-bit hashes) of the documents that stand for ``classes`` (cls)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches):
            yield pa.RecordBatch.from_pydict({
                "cls": pa.array(ids, pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
            })

    classes = staged(classes.distinct(), "compared_classes")
    # An inner join, since a semi-join would be moved ahead of the bit map.
    wanted = likely_rows(texts, classes).join(classes, F.col("doc_id") == F.col("cls")).select("doc_id", "text")
    # A repeated id may also have a row without words.
    return staged(wanted.mapInArrow(hashed, "cls long, shingles binary").where("octet_length(shingles) > 0"), "ngram_sets")


def group_matrix(parts: DataFrame, bits: DataFrame) -> DataFrame:
    """The token-group matrix: part and token_union (bits) of the members (part, cls)."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            unions = []
            for members in rows["members"]:
                maps = [np.frombuffer(m, "uint8") for m in members]
                size = max(map(len, maps))
                unions.append(np.bitwise_or.reduce([_resized(m, size) for m in maps]).tobytes())
            yield pd.DataFrame({"part": rows["part"], "token_union": unions})

    # A part has few members, so its list is short.
    members = parts.join(bits, "cls").groupBy("part").agg(F.collect_list("shingles").alias("members"))
    return members.mapInPandas(merge, "part string, token_union binary")


def _dealt(asked: DataFrame, groups: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``block``: asked rows of one part in blocks of about ``size``, and the part's own rows in each."""
    counts = staged(asked.groupBy("part").agg(F.expr(f"count(*) div {size} + 1").alias("blocks")), "asked_blocks")
    dealt = asked.join(counts, "part").withColumn("block", F.pmod(F.xxhash64("cls"), "blocks")).drop("blocks")
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    copied = groups.join(counts, "part").select("*", each).drop("blocks")
    return dealt, copied.toDF(*copied.columns)  # columns of its own, since both sides may come from one table


def overlaps(own: np.ndarray, tokens: np.ndarray, owners: np.ndarray, members: int) -> np.ndarray:
    """How many shingles a set shares with each of ``members`` sets, given all their shingles in order and whose they are."""
    first, last = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
    counts = last - first
    at = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    return np.bincount(owners[at], minlength=members)


def open_groups(asked: DataFrame, parts: DataFrame, bits: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between each asked class and the members of each group part asked for: (cls, part, grp).

    ``parts`` has the members (part, cls, grp). A part is opened only if its
    token union may hold enough of the class's shingles. Of members that are
    connected already (grp), one link is returned.
    """

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            able = [
                WHOLE * most_shared(n, np.frombuffer(own, "uint8"), np.frombuffer(union, "uint8")) >= PART * n
                for n, own, union in zip(rows["n"], rows["shingles"], rows["token_union"], strict=True)
            ]
            yield rows.loc[able, ["cls", "part", "grp"]]

    def compare(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(rows) and len(members):
            sets = [np.frombuffer(s, "uint64") for s in members["shingles"]]
            sizes, ids, groups = np.array([len(s) for s in sets]), members["cls"].to_numpy(), members["grp"].to_numpy()
            tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(tokens)
            tokens, owners = tokens[order], owners[order]
            for cls, grp, own in zip(rows["cls"], rows["grp"], rows["shingles"], strict=True):
                own = np.frombuffer(own, "uint64")
                both = overlaps(own, tokens, owners, len(sets))
                near = np.flatnonzero((WHOLE * both >= PART * (sizes + len(own) - both)) & (groups != grp))
                links += [(cls, b) for b in ids[near[np.unique(groups[near], return_index=True)[1]]].tolist()]
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    matrix = staged(group_matrix(parts.join(asked.select("part").distinct(), "part", "left_semi"), bits), "group_matrix")
    held, unions = _dealt(asked.join(bits, "cls"), matrix, BOUNDED)
    able = staged(held.join(unions, ["part", "block"]).mapInPandas(bound, "cls long, part string, grp long"), "able_groups")
    opened = staged(parts.join(able.select("part").distinct(), "part", "left_semi").select("part", "cls", "grp"), "opened_groups")
    sets = class_sets(texts, able.select("cls").union(opened.select("cls")))
    rows, members = _dealt(able.join(sets, "cls"), opened.join(sets, "cls"), COMPARED)
    both = rows.groupBy("part", "block").cogroup(members.groupBy("part", "block"))
    return staged(both.applyInPandas(compare, "a long, b long"), "ngram_links")


def _near(n: Column, least: Column, most: Column) -> Column:
    """Whether a set of ``n`` can link with one of between ``least`` and ``most`` shingles, by size alone."""
    return (WHOLE * n >= PART * least) & (WHOLE * most >= PART * n)


def _reachable(n: Column, least: Column, left: Column) -> Column:
    """Whether a set of ``n`` can link with one of at least ``least`` shingles if they share none before the last ``left``.

    All sets have their shingles in the same order, so this holds at the first one that two linked sets share.
    """
    smallest = F.greatest(WHOLE * least, PART * n)  # times WHOLE
    return (WHOLE + PART) * WHOLE * left.cast("long") >= PART * (WHOLE * n + smallest)


def first_shared(leads: DataFrame) -> DataFrame:
    """The rows of ``leads`` (shingle, print, n, left) at which two linked sets may share their first shingle.

    The smaller of the two must have it early, and some set next in size must be near in size.
    """
    sized = Window.partitionBy("shingle").orderBy("n")
    same = sized.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # one order, so one sort
    n, left = F.col("n"), F.col("left")
    marked = leads.select(
        "*", F.lag("n").over(sized).alias("below"), F.lead("n").over(sized).alias("above"), F.min("n").over(same).alias("least"),
        F.max(_reachable(n, n, left)).over(same).alias("early"),
        F.min("print").over(same).alias("lo"), F.max("print").over(same).alias("hi"),
    )
    near = _near(n, F.col("below"), F.col("below")) | _near(n, F.col("above"), F.col("above"))
    return marked.where(F.col("early") & near & _reachable(n, F.col("least"), left) & (F.col("lo") < F.col("hi")))


def nearest_leaders(leads: DataFrame) -> DataFrame:
    """cls, leader (the class of near size that leads most of its leading shingles) and whether it is ``similar``.

    ``leads`` has columns shingle, cls and n.
    """
    # Hashes decide, so that leaders vary between shingles, but similar classes have few.
    order = F.struct(F.xxhash64("cls"), F.col("cls").alias("leader"), F.col("n").alias("leader_n"))
    first = leads.groupBy("shingle").agg(F.min(order).alias("first")).select("shingle", "first.leader", "first.leader_n")
    near = (F.col("cls") != F.col("leader")) & _near(F.col("n"), F.col("leader_n"), F.col("leader_n"))
    rows = leads.join(first, "shingle").where(near).groupBy("cls", "n", "leader").count()
    most = F.max(F.struct("count", "leader")).alias("most")
    similar = F.col("most.count") >= SIMILAR * F.col("n") * (WHOLE - PART) / (WHOLE + PART)
    return rows.groupBy("cls", "n").agg(most).select("cls", "most.leader", similar.alias("similar"))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document row: doc_id, n_shingles, component_id (the smallest id reachable by links)."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.where(F.col("doc_id").isNotNull())
    measured = staged(fingerprints(texts), "fingerprints")
    prints = measured.where(F.col("doc_id").isNotNull())

    counted = measured.where(F.col("doc_id").isNull()).groupBy("print").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.col("n").desc(), "print").limit(MOST_COMMON).toPandas()
    hashes, counts = top["print"].to_numpy("int64").view("uint64"), top["n"].to_numpy("int64")
    order = np.argsort(hashes)
    classes = prints.where("n > 0").groupBy("print", "n").agg(F.min("doc_id").alias("cls"), F.count("*").alias("copies"))
    classes = staged(classes, "ngram_classes")

    # Shingles that lead in more than one class. All leading shingles are shuffled once.
    leads = first_shared(leading_shingles(texts, (hashes[order], counts[order])))
    leads = staged(leads.select("shingle", "print", "left").distinct(), "shared_shingles")
    leads = staged(leads.join(classes.drop("copies"), "print").select("shingle", "cls", "n", "left"), "class_leads")
    bits = prints.where("n > 0").select(F.col("doc_id").alias("cls"), "n", F.col("bits").alias("shingles"))
    bits = staged(bits.join(leads.select("cls").distinct(), "cls", "left_semi"), "ngram_bits")

    nearest = staged(nearest_leaders(leads), "nearest_leaders")
    leader = F.col("leader").cast("string").alias("part")
    leaders = nearest.select(leader, F.col("leader").alias("cls"), F.col("leader").alias("grp")).distinct()
    groups = connected_components(open_groups(nearest.select("cls", leader, F.col("cls").alias("grp")), leaders, bits, texts))

    # Similar classes with the same leader stand in one group, cut into parts of bounded size.
    members = leads.select("cls", "n").distinct().join(nearest, "cls", "left")
    members = members.select("cls", "n", F.when(F.col("similar"), F.col("leader")).otherwise(F.col("cls")).alias("leader"))
    count = F.ceil(F.greatest(F.count("*") / GROUP_PART, F.sum("n") / PART_SHINGLES))
    counts = staged(members.groupBy("leader").agg(count.alias("parts")), "group_sizes")
    part = F.concat_ws("/", "leader", F.pmod(F.xxhash64("cls"), "parts")).alias("part")
    # Of two sets of connected classes, the smaller one's members ask for the groups of the larger one's.
    sizes = staged(groups.groupBy("component").agg(F.count("*").alias("size")), "component_sizes")
    grouped = groups.join(sizes, "component").withColumnRenamed("node", "cls")
    rank = F.struct(F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("component", "cls").alias("grp")).alias("rank")
    parts = members.join(counts, "leader").join(grouped, "cls", "left").select("cls", part, rank)
    parts = staged(parts.select("*", "rank.grp"), "group_parts")

    rows = staged(leads.join(parts, "cls"), "grouped_leads")
    index = rows.groupBy("shingle", "part").agg(
        F.max("rank").alias("largest"), F.min("n").alias("least"), F.max("n").alias("most"),
        F.max("left").alias("room"),
    )
    probe = rows.select("shingle", "cls", "rank", "grp", "n", "left")
    near = _near(F.col("n"), F.col("least"), F.col("most")) & _reachable(F.col("n"), F.col("least"), F.least("left", "room"))
    asked = staged(index, "shingle_groups").join(probe, "shingle").where((F.col("rank") < F.col("largest")) & near)
    asked = staged(asked.select("cls", "part", "grp").distinct(), "asked_groups")
    linked = connected_components(open_groups(asked, parts, bits, texts).union(groups))
    linked = classes.join(linked, classes["cls"] == linked["node"], "left")
    named = linked.select("print", "n", F.coalesce("component", "cls").alias("component"), "copies", "node")
    named = staged(named.where("copies > 1 or node is not null").drop("copies", "node"), "ngram_components")
    result = prints.join(named, ["print", "n"], "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs``, all columns, with only the smallest id of every group of linked documents."""
    extra = similar_documents(docs, id_column, text_column).where("component_id <> doc_id")
    extra = staged(extra.select(F.col("doc_id").alias("extra_id")).distinct(), "extra_documents")
    return docs.join(extra, docs[id_column] == extra["extra_id"], "left_anti")


def similar_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
