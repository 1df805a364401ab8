"""Exact search for the vectors with the largest inner products, by M-trees.

Vectors gain one component that gives all of them the same length. The
largest inner product is then the smallest distance, and distances obey the
triangle inequality. Vectors are dealt out to trees of bounded size. A tree
keeps its vectors in pages: each node has a routing vector, a covering radius
and its distance to the parent's routing vector, and each entry its distance
to its node's. A query opens nodes in the order of their best possible score
and skips nodes and entries whose stored distances rule them out.

Vectors of very unequal length stand in trees of their own. Components are
whole numbers, so scores are exact, and ties go to the smaller id. Defined
cases: scores beyond 64 bits count as the largest 64-bit number of their sign; vectors that are NULL or hold a NULL or non-finite
component take no part, neither do rows without an id. Vectors of each length
are searched by themselves, and an id with vectors of several lengths has a
ranking for each. Repeated rows are candidates each. Extra columns are
ignored. Fewer candidates than ``k`` give fewer rows, an empty table none.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitweave.llm.text import staged

TREE_VECTORS = 16_384
PAGE = 128
QUERY_BLOCK = 2_048
SLACK = 1e-6  # for the rounding of square roots, with a part of the numbers rounded
ROUNDING = 1e-12
EXACT = 2.0**53  # whole numbers up to here are exact as 64-bit floats


def quantized(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as integers; NULL unless all are finite."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(wide) > 0), F.transform(wide, lambda x: F.floor(F.lit(scale) * x)))


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as floats."""
    found = vectors @ query
    if (np.abs(vectors) @ np.abs(query)).max(initial=0) < EXACT:
        return found.astype("int64")
    whole = vectors.astype("int64") @ query.astype("int64")  # wraps around beyond 64 bits
    return np.where(np.abs(found) < 2.0**62, whole, np.where(found > 0, np.iinfo("int64").max, np.iinfo("int64").min))


def build_tree(ids: np.ndarray, vectors: np.ndarray, length2: float) -> list[dict]:
    """Nodes of one tree, the root first. ``length2`` is the common squared length.

    A node with more than a page of vectors deals them to the nearest of up
    to ``PAGE`` routing vectors; vectors that these cannot tell apart are cut by id.
    """
    vectors = vectors.astype("float64")
    points = np.column_stack([vectors, np.sqrt(np.maximum(length2 - (vectors**2).sum(axis=1), 0))])
    order = np.argsort(ids, kind="stable")
    nodes: list[dict] = []
    waiting = [(order, points[order[0]], 0.0, -1)]
    while waiting:
        members, centre, to_parent, parent = waiting.pop()
        far = _distance(points[members], centre)
        node = {
            "centre": centre, "radius": far.max(), "to_parent": to_parent, "first_id": ids[members].min(),
            "children": [],
        }
        if parent >= 0:
            nodes[parent]["children"].append(len(nodes))
        if len(members) <= PAGE:
            near = np.argsort(far, kind="stable")
            members = members[near]
            node |= {"ids": ids[members], "vectors": vectors[members], "far": far[near]}
        else:
            count = min(PAGE, -(-2 * len(members) // PAGE))
            routes = np.unique(points[members[:: len(members) // count][:count]], axis=0)
            gaps = (routes**2).sum(axis=1) - 2 * points[members] @ routes.T
            nearest = gaps.argmin(axis=1)
            if len(np.unique(nearest)) == 1:
                parts = [(part, centre) for part in np.array_split(members, count)]
            else:
                parts = [(members[nearest == r], routes[r]) for r in np.unique(nearest)]
            waiting += [(part, route, float(_distance(route[None], centre)[0]), len(nodes)) for part, route in parts]
        nodes.append(node)
    return nodes


def search_tree(nodes: list[dict], query_id: int, query: np.ndarray, length2: float, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of one tree for one query, by best-first search."""
    point = np.append(query, 0.0)
    own2 = float(point @ point)
    slack = SLACK + ROUNDING * np.sqrt(own2 + length2)
    slack2 = SLACK + ROUNDING * (own2 + length2)

    def best_score(distance: np.ndarray | float) -> np.ndarray | float:
        """Largest whole inner product at no less than ``distance``."""
        return np.floor((own2 + length2 - np.maximum(distance - slack, 0.0) ** 2) / 2 + slack2)

    scores, found = np.empty(0, "int64"), np.empty(0, "int64")
    worst, worst_id = -np.inf, 0
    root = float(_distance(nodes[0]["centre"][None], point)[0])
    queue = [(-best_score(max(root - nodes[0]["radius"], 0.0)), nodes[0]["first_id"], 0, root)]
    while queue:
        bound, first_id, number, distance = heapq.heappop(queue)
        if -bound < worst:
            break
        if -bound == worst and first_id > worst_id:
            continue
        node = nodes[number]
        if node["children"]:
            children = [nodes[c] for c in node["children"]]
            # By the stored distance to this node, a child may be ruled out before its own is computed.
            radius = node["child_radius"]
            possible = np.flatnonzero(best_score(np.abs(distance - node["child_far"]) - radius) >= worst)
            gaps = _distance(node["child_centres"][possible], point)
            bounds = best_score(np.maximum(gaps - radius[possible], 0.0))
            for c, gap, top in zip(possible.tolist(), gaps.tolist(), bounds.tolist(), strict=True):
                if top >= worst:
                    heapq.heappush(queue, (-top, children[c]["first_id"], node["children"][c], gap))
            continue
        a, b = 0, len(node["ids"])
        if worst > -np.inf:  # entries stand by distance: only a ring of them can be near enough
            reach = np.sqrt(max(own2 + length2 - 2.0 * worst, 0.0) + 2 * slack2) + 2 * slack
            a, b = np.searchsorted(node["far"], [distance - reach, distance + reach])
        own = products(node["vectors"][a:b], query)
        ids = node["ids"][a:b]
        good = (own >= worst) & (ids != query_id)
        if good.any():
            scores, found = np.append(scores, own[good]), np.append(found, ids[good])
            top = np.lexsort((found, ~scores))[:k]
            scores, found = scores[top], found[top]
            if len(top) == k:
                worst, worst_id = int(scores[-1]), int(found[-1])
    return list(zip(scores.tolist(), found.tolist(), strict=True))


def index_vectors(vectors: DataFrame) -> DataFrame:
    """Deal (vec_id, vector, size, level, length2, trees) out to ``trees`` trees for each size and level.

    They are built and stored: size, level, tree, length2, nodes.
    """

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        length2 = float(rows["length2"].iloc[0])
        nodes = build_tree(rows["vec_id"].to_numpy(), np.stack(rows["vector"]), length2)
        for node in nodes:
            if node["children"]:
                children = [nodes[c] for c in node["children"]]
                node["child_centres"] = np.stack([c["centre"] for c in children])
                node["child_radius"] = np.array([c["radius"] for c in children])
                node["child_far"] = np.array([c["to_parent"] for c in children])
        names = ["size", "level", "tree", "length2", "nodes"]
        return pd.DataFrame([(*key, length2, pickle.dumps(nodes))], columns=names)

    dealt = vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id", "vector"), "trees"))
    built = dealt.groupBy("size", "level", "tree").applyInPandas(
        build, "size int, level int, tree long, length2 double, nodes binary"
    )
    return staged(built, "metric_trees")


def largest_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows of its length with the largest inner products.

    Columns: query_id, rank, vec_id, score. Queries are searched in blocks,
    each block in each tree by a task of its own; only the best ``k`` of each
    query and tree are shuffled.
    """
    norm2 = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        quantized(F.col(vector_column), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where("vec_id is not null and vector is not null")
    rows = rows.withColumns({"size": F.size("vector"), "norm2": norm2})
    # Vectors of one level differ in length by a factor of 32 at most.
    rows = staged(rows.withColumn("level", F.floor(F.log2(F.col("norm2") + 1) / 10).cast("int")), "metric_vectors")
    levels = rows.groupBy("size", "level").agg(
        F.max("norm2").alias("length2"), F.expr(f"count(*) div {TREE_VECTORS} + 1").alias("trees")
    )
    blocks = rows.groupBy("size").agg(F.expr(f"count_if(is_query) div {QUERY_BLOCK} + 1").alias("blocks"))
    levels = F.broadcast(staged(levels.join(blocks, "size"), "metric_levels"))
    trees = index_vectors(rows.join(levels, ["size", "level"]).drop("is_query", "blocks"))

    queries = rows.where("is_query").select("size", F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = queries.join(levels, "size").withColumn("block", F.pmod(F.xxhash64("query_id", "query"), "blocks"))
    asked = asked.select("size", "level", "block", each("trees").alias("tree"), "query_id", "query")
    counts = levels.select("size", "level", "blocks")
    opened = trees.join(counts, ["size", "level"]).select("size", "level", each("blocks").alias("block"), "tree", "length2", "nodes")

    def search(asked: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(tree):
            nodes, length2 = pickle.loads(tree["nodes"].iloc[0]), float(tree["length2"].iloc[0])
            for query_id, query in zip(asked["query_id"], asked["query"], strict=True):
                best = search_tree(nodes, query_id, query.astype("float64"), length2, k)
                found += [(len(query), query_id, vec_id, score) for score, vec_id in best]
        return pd.DataFrame(found, columns=["size", "query_id", "vec_id", "score"], dtype="int64")

    keys = ["size", "level", "block", "tree"]
    best = asked.groupBy(*keys).cogroup(opened.groupBy(*keys)).applyInPandas(
        search, "size long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id", "size").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return largest_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
