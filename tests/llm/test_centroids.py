"""Centroid clustering against a version that measures every distance, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from clickcart.llm import centroids


def plain_clusters(rows, count, rounds):
    """Number, distance and final centroid of each usable vector, in exact integers."""
    kept = [(i, [min(max(math.floor(256 * x), -2**27), 2**27) if abs(x) < 1e300 else 0 for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in kept], dtype=object)
    order = sorted(range(len(kept)), key=lambda n: (hashlib.sha256(f"2:{kept[n][0]}".encode()).hexdigest(), kept[n][1]))
    centres = [list(kept[n][1]) for n in order[:count]]
    for step in range(rounds + 1):
        distances = [[int(((p - np.array(c, dtype=object)) ** 2).sum()) for c in centres] for p in points]
        nearest = [d.index(min(d)) for d in distances]
        if step < rounds:
            for k in set(nearest):
                own = [kept[n][1] for n in range(len(kept)) if nearest[n] == k]
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((kept[n][0], nearest[n], distances[n][nearest[n]]) for n in range(len(kept))), centres


def test_clusters_match_exhaustive_search(spark):
    rng = random.Random(6)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(n, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)]) for n in range(300)]
    rows += [(n, rows[0][1]) for n in range(300, 360)]  # copies, so distances tie
    rows += [(5, rows[7][1]), (400, None), (401, []), (402, [1.0] * 63), (403, [None] + [1.0] * 63),
             (404, [math.nan] * 64), (405, [math.inf] * 64), (406, [1e30] + [0.5] * 63), (407, [-3e38] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    rows = [(r[0], r[1]) for r in table.collect()]
    placed, centres = centroids.cluster_vectors(centroids.integer_vectors(table, "vec_id", "embedding"), count=12, rounds=3)
    expected, expected_centres = plain_clusters(rows, 12, 3)
    assert sorted(tuple(r) for r in placed.collect()) == expected
    assert centres.tolist() == expected_centres


def test_few_or_no_vectors(spark, tmp_path):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/two/embeddings.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    two = centroids.embedding_clusters(spark, f"{tmp_path}/two").collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in two} == {(1, 0, 0), (2, 0, 0)} and len({r.cluster for r in two}) == 2
    assert centroids.embedding_clusters(spark, f"{tmp_path}/none").collect() == []
