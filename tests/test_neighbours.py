"""Similar items against a search among all pairs, on made-up vectors."""

import math
import random

import numpy as np

from clickcart.operators import neighbours


def exact(rows, n):
    ids = np.array([i for i, v in rows])
    unit = np.array([np.array(v) / np.linalg.norm(v) for i, v in rows])
    scores = unit @ unit.T
    np.fill_diagonal(scores, -np.inf)
    return {i: [(ids[k], s[k]) for k in np.lexsort((ids, -np.round(s, 12)))[:n]] for i, s in zip(ids.tolist(), scores)}


def test_most_true_neighbours_are_found(spark):
    rng = random.Random(3)
    rows = [(i, [float(np.float32(rng.gauss(0, 1))) for _ in range(8)]) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 1560)]  # a crowd of equal vectors
    bad = [(2000, [math.nan] * 8), (2001, [0.0] * 8), (2002, [math.inf] + [1.0] * 7), (2003, None), (2004, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows + bad, "itemid long, factors array<float>")
    got = neighbours.similar_items(table, cell_items=50).toPandas()
    expected = exact(rows, 10)
    assert set(got["itemid"]) == set(expected) and (got.groupby("itemid")["rank"].apply(sorted).map(
        lambda ranks: ranks == list(range(1, 11)))).all()
    assert not got.duplicated(["itemid", "similar_itemid"]).any() and (got["itemid"] != got["similar_itemid"]).all()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    assert all(abs(unit[r.itemid] @ unit[r.similar_itemid] - r.similarity) < 1e-9 for r in got.itertuples())
    # Among equal similarities any choice counts as right.
    recall = np.mean([sum(s >= expected[i][-1][1] - 1e-9 for s in own) / 10 for i, own in got.groupby("itemid")["similarity"]])
    assert recall >= 0.95


def test_small_catalogues_are_complete(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)]
    table = spark.createDataFrame(rows, "itemid long, factors array<float>")
    got = {(r.itemid, r.rank): r.similar_itemid for r in neighbours.similar_items(table).collect()}
    assert got == {(i, k + 1): j for i, own in exact(rows, 4).items() for k, (j, _) in enumerate(own)}
    assert neighbours.similar_items(table.limit(1)).collect() == []
