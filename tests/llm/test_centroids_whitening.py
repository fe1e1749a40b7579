import hashlib

import numpy as np
import pytest

from finlake.llm.centroids import assign, cluster_vectors, embedding_clusters
from finlake.llm.whitening import principal_components, whiten_vectors, whitened_embeddings

ODD = [None, [], [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [float("inf")] * 64, [1e300] * 64]


def vectors(spark, values, odd=ODD):
    """Vectors beside odd ones, a repeated row, a null id and columns whose names an operator might use."""
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(values)]
    rows += [rows[3], (None, rows[4][1], 1), *((1000 + i, v, None) for i, v in enumerate(odd))] if rows else []
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(4)


def plain_clusters(ids, x, k=8, rounds=10):
    order = sorted((i for i in range(len(x)) if ids[i] is not None), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]]
    for step in range(rounds + 1):
        apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[nearest == j].sum(axis=0) // max(1, (nearest == j).sum()) if (nearest == j).any() else c for j, c in enumerate(centroids)])
    return nearest, apart.min(axis=1), centroids


@pytest.mark.parametrize(("n", "spread"), [(400, 0.3), (400, 0.002), (5, 1.0)])  # the second has many ties and empty clusters
def test_clusters_match_a_plain_version(spark, tmp_root, n, spread):
    table = vectors(spark, np.random.default_rng(n).normal(size=(n, 64)) * spread)
    table.write.parquet(f"{tmp_root}/embeddings.parquet")
    rows = [r for r in table.collect() if r.vec_id is None or r.vec_id < 1000]
    x = np.floor(1024 * np.array([r.embedding for r in rows])).astype(np.int64)
    nearest, distance, centroids = plain_clusters([r.vec_id for r in rows], x)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    expected = [(r.vec_id, int(j), int(d), int(distance[nearest == j].sum()), int(distance.sum()), digests[j]) for r, j, d in zip(rows, nearest, distance, strict=True)]
    assert sorted(map(tuple, embedding_clusters(spark, tmp_root).collect()), key=str) == sorted(expected, key=str)


def test_later_rounds_compute_few_distances():
    rng = np.random.default_rng(1)
    x = (rng.integers(0, 9, (8, 64))[rng.integers(0, 8, 2000)] * 500 + rng.integers(0, 300, (2000, 64))).astype(np.int64)
    centroids, history = x[:8], [x[:8]]
    cluster, distance, age = np.zeros(2000, np.int32), np.zeros((2000, 8)), np.full((2000, 8), -1, np.int16)
    work = []
    for _ in range(8):
        work.append(assign(x, cluster, distance, age, np.array(history)))
        assert (cluster == ((x[:, None] - history[-1]) ** 2).sum(axis=2).argmin(axis=1)).all()
        centroids = np.array([x[cluster == j].mean(axis=0) if (cluster == j).any() else history[-1][j] for j in range(8)]).astype(np.int64)
        history.append(centroids)
    assert work[0] == 16_000 and work[-1] < 2000


def test_tables_without_usable_vectors(spark):
    for table in (vectors(spark, []), vectors(spark, [[0.0] * 3] * 5)):
        assert cluster_vectors(table).count() == 0
        assert whiten_vectors(table).count() == 0


def test_components_match_a_plain_eigensolver():
    rng = np.random.default_rng(3)
    for n, rank in ((1, 1), (6, 6), (33, 33), (20, 5)):
        half = rng.normal(size=(n, rank))
        values, columns = principal_components(half @ half.T)
        assert values == pytest.approx(np.linalg.eigvalsh(half @ half.T)[::-1][:rank])
        assert columns.T @ columns == pytest.approx(np.eye(rank), abs=1e-12)
        assert columns * values @ columns.T == pytest.approx(half @ half.T)
    assert len(principal_components(np.zeros((4, 4)))[0]) == 0


def test_whitened_vectors_match_a_plain_version(spark, tmp_root):
    rng = np.random.default_rng(8)
    table = vectors(spark, rng.normal(size=(300, 64)) * np.linspace(0.1, 2, 64) + 3, [*ODD, [0.5, 1.0], [0.0, 1.0]])
    table.write.parquet(f"{tmp_root}/embeddings.parquet")
    found = whitened_embeddings(spark, tmp_root).collect()
    rows = [r for r in table.collect() if r.vec_id is None or r.vec_id < 1000]
    x = np.floor(1024 * np.array([r.embedding for r in rows])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    deviation = ((n * x - total) ** 2).sum(axis=1)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = (x - total / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    expected = sorted(((r.vec_id, k + 1, int(d), round(abs(w), 6)) for r, d, row in zip(rows, deviation, whitened, strict=True) for k, w in enumerate(row)), key=str)
    own = [r for r in found if r.n == n]
    assert sorted(((r.vec_id, r.component, r.deviation, round(abs(r.whitened), 6)) for r in own), key=str) == expected
    assert {r.component: r.explained for r in own} == pytest.approx({k + 1: v / values.sum() for k, v in enumerate(values[::-1][:8])})
    assert max(r.identity_error for r in found) < 1e-9
    # The two short vectors have a fit of their own, with one component.
    assert sorted((r.vec_id, r.component, r.n, abs(round(r.whitened, 9)), r.explained) for r in found if r.n != n) == [(1006, 1, 2, 1.0, 1.0), (1007, 1, 2, 1.0, 1.0)]
