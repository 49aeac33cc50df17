"""Clusters against a plain k-means that computes every distance."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from shopflow.llm import clusters


def plain_kmeans(rows: list[tuple[int, list[float]]], k: int, rounds: int, scale: float) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    data = {i: [int(np.floor(scale * x)) for x in v] for i, v in rows}
    centres = [data[i] for i in sorted(data, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        own = [[v for v in data.values() if nearest(v)[1] == j] for j in range(len(centres))]
        centres = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centres, strict=True)]
    return {i: nearest(v)[::-1] for i, v in data.items()}, centres


@pytest.mark.parametrize(("k", "scale", "spread"), [(8, 1024.0, 1.0), (5, 4.0, 0.4), (1, 8.0, 1.0), (40, 64.0, 2.0)])
def test_equals_plain_kmeans(spark, k, scale, spread):
    """Coarse scales make many ties and equal vectors; 40 centroids over 300 vectors leave some empty."""
    draw = np.random.default_rng(k)
    rows = [(i, (draw.normal(size=4) * spread + draw.integers(0, 3)).round(1).tolist()) for i in range(300)]
    found, centres = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3),
                                              k=k, rounds=6, width=4, scale=scale)
    wanted, wanted_centres = plain_kmeans(rows, k, 6, scale)
    assert centres.tolist() == wanted_centres
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == wanted
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("clusters_")]


def test_bounds_spare_distances():
    """Once centroids hardly move, few vectors of well-parted groups are looked at again."""
    draw = np.random.default_rng(1)
    data = np.concatenate([draw.normal(c, 1, size=(500, 8)) for c in (0, 50, 100, 150)]).round().astype(np.int64)
    centres = data[[0, 500, 1000, 1500]]
    bounds = [np.zeros(2000, np.int32), np.ones(2000, np.int32), np.full(2000, np.inf), np.zeros(2000)]
    assert clusters.Centroids(centres).assign(data, *bounds) >= 2000
    assert clusters.Centroids(centres + 1, centres).assign(data, *bounds) == 0
    assert (bounds[0] == np.repeat(np.arange(4), 500)).all()


def test_odd_rows(spark):
    """Unfit vectors take no part; repeated rows and null ids are assigned; clashing names do no harm."""
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0], 7), (1, [0.0, 0.0], 7), (None, [9.0, 9.0], 7), (2, [9.0, 8.0], None), (3, None, 1),
            (4, [1.0], 1), (5, [1.0, None], 1), (6, [nan, 1.0], 1), (7, [inf, 1.0], 1), (8, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").withColumnRenamed("cluster", "block")
    found, centres = clusters.cluster_vectors(df, k=8, rounds=2, width=2, scale=1.0)
    assert len(centres) == 4
    ends = clusters.with_inertia(found, centres).collect()
    assert sorted((r["vec_id"] or -1, r["distance"], r["inertia"]) for r in ends) == [(-1, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0)]
    found, centres = clusters.cluster_vectors(df.where("vec_id = 3"), k=8, rounds=2, width=2)
    assert clusters.with_inertia(found, centres).count() == 0
