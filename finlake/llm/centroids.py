"""Cluster vectors around centroids, exactly, while most distances are never computed again.

Vectors are integers, so sums, centroids and distances are exact, and every cluster is the same as if
each round compared each vector with each centroid.  What saves the work:

* Every vector keeps its last computed distance to each centroid, and the round it dates from.
* The centroids of all rounds are kept.  A distance from an earlier round, less (or plus) the *length
  of the total way* its centroid has moved since, bounds the distance of today.  A centroid that moved
  forth and back loosens its bounds by little, where adding up the ways of single rounds would not.
* Only where these bounds leave another centroid possible are distances computed, exactly.

A round reads the vectors with their bounds and writes them anew.  The last row that a task writes holds
what its vectors add to and take from each cluster's sum; only the totals of these reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.lake import checkpoint

#: Larger components could make squared distances leave the range of 64-bit integers.
LARGEST = 1 << 26
#: Bounds are double-precision estimates; they are trusted only beyond this share of error.
SLACK = 1e-9
#: A vector, its cluster (-1: none yet), its last distances and their rounds; or, with a null ``x``, changes of the sums.
STATE_SCHEMA = "id long, x binary, cluster int, distance binary, age binary, moves binary"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of each vector to its centroid."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def assign(vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray, age: np.ndarray, history: np.ndarray) -> int:
    """Give each vector its nearest centroid of the last round in ``history`` (ties: the smaller number).

    ``distance`` and ``age`` hold each vector's last computed distance to each centroid and its round
    (-1: none yet); all three arrays are brought up to date.  Returns how many distances were computed.
    """
    now, (n, k) = len(history) - 1, distance.shape
    # How far each centroid has moved since each round; nothing bounds a distance that was never computed.
    moved = np.linalg.norm((history[-1] - history).astype(np.float64), axis=2)
    moved = np.vstack([moved, np.full(k, np.inf)])
    slack, rows = moved[age, np.arange(k)], np.arange(n)
    low = distance * (1 - SLACK) - slack * (1 + SLACK) - SLACK
    upper = (distance[rows, cluster] + slack[rows, cluster]) * (1 + SLACK) + SLACK
    low[rows, cluster] = np.inf
    failing = np.flatnonzero(low.min(axis=1, initial=np.inf) <= upper)
    computed = len(failing)
    best = np.full(n, np.iinfo(np.int64).max)
    best[failing] = squared_distances(vectors[failing], history[-1][cluster[failing]])
    distance[failing, cluster[failing]], age[failing, cluster[failing]] = np.sqrt(best[failing]), now
    upper = np.sqrt(best[failing]) * (1 + SLACK) + SLACK
    own = cluster[failing].copy()
    for j in range(k):
        some = failing[(low[failing, j] <= upper) & (own != j)]
        found = squared_distances(vectors[some], history[-1][j])
        distance[some, j], age[some, j] = np.sqrt(found), now
        nearer = (found < best[some]) | ((found == best[some]) & (j < cluster[some]))
        cluster[some[nearer]], best[some[nearer]] = j, found[nearer]
        computed += len(some)
    return computed


def packed(numbers: np.ndarray) -> pa.Array:
    """Each row of ``numbers`` as a binary value."""
    width = numbers.itemsize * numbers.shape[1]
    ends = np.arange(len(numbers) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(numbers))])


def unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The rows that :func:`packed` made binary."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def integer_vectors(vectors: DataFrame, scale: int, *, id_col: str, vector_col: str) -> DataFrame:
    """``id, x``: the vectors of finite components, each times ``scale`` and rounded down.

    Left out are vectors that are null, empty, or hold a null, non-finite or huge (``LARGEST``) component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    fits = F.forall("v", lambda c: F.coalesce(F.abs(c * scale) < LARGEST, F.lit(False)))
    return rows.where((F.size("v") > 0) & fits).select("id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def cluster_vectors(vectors: DataFrame, *, n_dims: int = 64, n_clusters: int = 8, n_rounds: int = 10, scale: int = 1024, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable vector.

    Components become ``floor(scale * c)``.  Left out are vectors that are null, have another length than
    ``n_dims``, or hold a null, non-finite or huge component (2**26 or more after scaling).  The first centroids
    are the vectors whose ``seed:id`` hashes lowest (of repeated ids, the smaller vector first); there are
    fewer if there are fewer vectors with an id.  Each of ``n_rounds`` rounds gives every vector its nearest
    centroid (squared distance; ties: the smaller number), then moves each centroid to its vectors' mean,
    rounded down; one without vectors stays.  Then vectors get their nearest centroid once more.
    Rounds end early when no centroid moves, as all further ones would give the same.  Repeated rows and null
    ids are vectors of their own.  ``distance`` is squared; the inertias sum it over a cluster and over all.
    """
    spark = vectors.sparkSession
    usable = integer_vectors(vectors, scale, id_col=id_col, vector_col=vector_col).where(F.size("x") == n_dims)
    first = usable.where("id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "x").limit(n_clusters)
    history = np.array([r.x for r in first.collect()], np.int64).reshape(1, -1, n_dims)
    k = history.shape[1]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int32).reshape(n, n_dims)
            yield pa.RecordBatch.from_arrays([batch.column(0), packed(x), pa.array(np.full(n, -1, np.int32)), packed(np.zeros((n, k))),
                                              packed(np.full((n, k), -1, np.int16)), pa.nulls(n, pa.binary())], names=names)

    def one_round(history: np.ndarray):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            moves = np.zeros((k, n_dims + 1), np.int64)
            for batch in batches:
                x, before = unpacked(batch.column(1), np.int32, n_dims).astype(np.int64), batch.column(2).to_numpy()
                cluster = np.maximum(before, 0)
                distance, age = unpacked(batch.column(3), np.float64, k).copy(), unpacked(batch.column(4), np.int16, k).copy()
                assign(x, cluster, distance, age, history)
                changed = np.flatnonzero(cluster != before)
                gained = np.hstack([x[changed], np.ones((len(changed), 1), np.int64)])
                np.add.at(moves, cluster[changed], gained)
                old = before[changed] >= 0
                np.subtract.at(moves, before[changed][old], gained[old])
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cluster), packed(distance), packed(age), batch.column(5)], names=names)
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()),
                                              pa.nulls(1, pa.binary()), packed(moves.reshape(1, -1))], names=names)

        return task

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * (n_dims + 1), np.int64)
        for batch in batches:
            for moves in batch.column(0).to_pylist():
                total += np.frombuffer(moves, np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "change"])

    names = [f.split()[0] for f in STATE_SCHEMA.split(", ")]
    state, sums, settled = usable.mapInArrow(start, STATE_SCHEMA), np.zeros(k * (n_dims + 1), np.int64), k == 0
    while not settled:
        written = checkpoint(state.mapInArrow(one_round(history), STATE_SCHEMA))
        state, moves = written.where("x is not null"), written.where("moves is not null").select("moves")
        # One row for each centroid and dimension.
        for r in moves.mapInArrow(summed, "at long, change long").groupBy("at").agg(F.sum("change").alias("change")).collect():
            sums[r["at"]] += r["change"]
        totals = sums.reshape(k, n_dims + 1)
        after = np.where(totals[:, -1:] > 0, totals[:, :-1] // np.maximum(totals[:, -1:], 1), history[-1])
        settled = len(history) > n_rounds or bool((after == history[-1]).all())
        if not settled:
            history = np.concatenate([history, after[None]])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, cluster = unpacked(batch.column(1), np.int32, n_dims).astype(np.int64), batch.column(2)
            yield pa.RecordBatch.from_arrays([batch.column(0), cluster, pa.array(squared_distances(x, history[-1][cluster.to_numpy()]))],
                                             names=["vec_id", "cluster", "distance"])

    state = state if k else state.limit(0)
    found = checkpoint(state.select("id", "x", "cluster").mapInArrow(measured, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # a row a cluster
    told = spark.createDataFrame([(j, inertia[j], sum(inertia.values()), history[-1][j].tolist()) for j in sorted(inertia)],
                                 "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each stored embedding, with a digest of the cluster's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
