"""Top lists by factors when visitors and items are dealt into many blocks."""

import numpy as np

from clickcart.operators.factors import TILE_COLUMNS, TILE_ROWS, best_products, factor_top_n


def test_blocks_meet_when_each_lies_in_its_own_partition(spark):
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(30, 4)), rng.normal(size=(40, 4))
    u = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "visitorid long, factors array<double>")
    i = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(items)], "itemid long, factors array<double>")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")  # small partitions would be joined, as large ones are not
    try:
        got = factor_top_n(u.select("visitorid"), u, i, 5, user_block=10, item_block=10).collect()
    finally:
        spark.conf.unset(name)
    best = np.argsort(-(users @ items.T), axis=1)[:, :5]
    assert {(r.visitorid, r.rank, r.itemid) for r in got} == {(v, k + 1, int(x)) for v, row in enumerate(best) for k, x in enumerate(row)}


def test_scores_made_in_tiles_rank_like_a_full_sort():
    rng = np.random.default_rng(8)
    left = rng.integers(-3, 4, (2 * TILE_ROWS + 7, 3)).astype(float)  # whole numbers, so many scores are equal
    right = rng.integers(-3, 4, (3 * TILE_COLUMNS + 5, 3)).astype(float)
    right = right[np.argsort(np.abs(right).sum(axis=1), kind="stable")]  # the best ones come last
    right[4], right[-4], left[9] = np.nan, np.inf, np.nan
    hidden = rng.integers(0, len(left), 5000), rng.integers(len(right) - 300, len(right), 5000)
    with np.errstate(invalid="ignore"):
        rows, columns, scores = best_products(left, right, 20, hidden)
        full = left @ right.T
    full[hidden] = np.nan
    expected = [(r, c) for r, own in enumerate(full)
                for c in np.lexsort((np.arange(len(own)), -np.where(np.isfinite(own), own, -np.inf)))[:20] if np.isfinite(own[c])]
    assert list(zip(rows.tolist(), columns.tolist())) == expected
    assert (scores == full[rows, columns]).all()
