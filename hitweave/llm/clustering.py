"""Cluster vectors of whole numbers around centroids, with exact distances.

The 64 components of a vector are stored as bit planes: plane p packs bit p of
every component into one 64-bit word, the last plane being the sign. The inner
product of two vectors is then the weighted sum of the bit counts of their
planes' conjunctions, and a cluster's sum is the weighted number of set bits
in each place. All results are whole numbers, so a rerun or a retried task
gives the same clusters.

A round reads the planes once and shuffles one row of sums per task and cluster.

Defined cases: vectors that are NULL, do not have 64 components or hold a NULL
or non-finite one take no part. Whole numbers beyond 2^27 either way count as
2^27, so that distances fit into 64 bits. Repeated rows count each; of equal
ids, the smaller vector comes first as a centroid. Fewer vectors than centroids
give fewer centroids, an empty table none. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.llm.metric_search import quantized
from hitweave.llm.text import staged

COMPONENTS = 64
LARGEST = 1 << 27
# Vectors compared at a time.
BLOCK = 8192


def bit_planes(vectors: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` bit planes of 64-component vectors, a row of words each."""
    bits = (vectors[:, None, :] >> np.arange(count)[None, :, None]) & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(count: int) -> np.ndarray:
    """What a bit of each plane counts: powers of two, negative for the sign."""
    weights = np.left_shift(1, np.arange(count, dtype="int64"))
    weights[-1] *= -1
    return weights


def products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of all vectors with all ``others``, both given by their planes."""
    weights = plane_weights(planes.shape[1])
    total = np.zeros((len(planes), len(others)), "int64")
    for p, weight in enumerate(weights):
        for q, other_weight in enumerate(weights):
            shared = np.bitwise_count(planes[:, p, None] & others[None, :, q])
            total += shared * (weight * other_weight)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller of equally near ones), and its squared distance."""
    count = planes.shape[1]
    own = np.empty(len(planes), "int64")
    for a in range(0, len(planes), BLOCK):
        bits = np.unpackbits(planes[a : a + BLOCK].view("uint8").reshape(-1, count, 8), axis=2, bitorder="little")
        own[a : a + BLOCK] = (np.tensordot(bits, plane_weights(count), (1, 0)) ** 2).sum(axis=1)
    distances = own[:, None] - 2 * products(planes, bit_planes(centroids, count)) + (centroids**2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of the vectors, component by component."""
    bits = np.unpackbits(planes.view("uint8").reshape(len(planes), -1, 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype="int64")


def _planes(batch: pa.RecordBatch) -> np.ndarray:
    data = b"".join(batch.column("planes").to_pylist())
    return np.frombuffer(data, "<u8").reshape(batch.num_rows, -1)


def clusters(
    vectors: DataFrame,
    first: Column,
    k: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of every vector (vec_id, cluster, distance), and the final centroids.

    The centroids start as the ``k`` vectors with the smallest ``first``, an
    expression over ``id_column``.
    """
    whole = quantized(F.col(vector_column), scale)
    bounded = F.transform(whole, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = vectors.select(F.col(id_column).alias("vec_id"), bounded.alias("vector"), first.alias("first"))
    rows = staged(rows.where(F.size("vector") == COMPONENTS), "whole_vectors")
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0
    planes = int(largest).bit_length() + 1
    start = rows.orderBy("first", "vector").limit(k).select("vector").collect()
    centroids = np.array([r["vector"] for r in start], "int64").reshape(-1, COMPONENTS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = bit_planes(batch.column("vector").flatten().to_numpy().reshape(-1, COMPONENTS), planes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([row.tobytes() for row in own], pa.binary())], ["vec_id", "planes"]
            )

    packed = staged(rows.drop("first").mapInArrow(pack, "vec_id long, planes binary"), "bit_planes")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), "int64"), np.zeros(centroids.shape, "int64")
        for batch in batches:
            own = _planes(batch)
            cluster, _ = nearest(own, centroids)
            for c in np.unique(cluster):
                count[c] += (cluster == c).sum()
                total[c] += component_sums(own[cluster == c])
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(range(len(count)), pa.int32()), "n": count, "total": pa.array(list(total), pa.list_(pa.int64())),
        })

    for _ in range(rounds if len(centroids) else 0):
        parts = packed.mapInArrow(sums, "cluster int, n long, total array<long>").where("n > 0")
        totals = [F.sum(F.col("total")[i]).alias(str(i)) for i in range(COMPONENTS)]
        moved = centroids.copy()
        for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("total")).collect():
            moved[r["cluster"]] = [t // r["n"] for t in r["total"]]
        if (moved == centroids).all():
            break  # further rounds change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_planes(batch), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype("int32")), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    return staged(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in eight clusters, with the inertia of each cluster and a digest of its centroid."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    found, centroids = clusters(vectors, F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    inertia = {r["cluster"]: r["inertia"] for r in sums}
    named = [
        (c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
        for c, row in enumerate(centroids.tolist())
    ]
    named = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
