"""Operators over latent-factor tables ``(id, factors array<float>)``.

Scores are plain dot products computed in double, with no bias term; a score
is null when a vector is missing, lengths differ, or the result is not finite.

``factor_top_n`` scores visitors against the whole catalogue without turning
visitor-item pairs into rows: visitors and items are hashed into blocks of
bounded size, each (visitor block, item block) meets in one ``cogroup`` task
that multiplies the two blocks with NumPy and keeps ``n`` items per visitor,
and a per-visitor top-``n`` merges the block winners.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcart.functions.columns import dot
from clickcart.operators.joins import join_dimension
from clickcart.session import ship_package

# Block sizes: every visitor row is copied once per item block and every item
# row once per visitor block, and each item block returns its own best items, so
# larger blocks mean less shuffled data. A group holds at most about this many
# vectors per side (a few hundred megabytes in a task).
USER_BLOCK = 65_536
ITEM_BLOCK = 524_288
# With few blocks, visitors are dealt into smaller ones, so that all cores have work.
LEAST_USER_BLOCK = 2_048
# Scores that a task holds at once: so many rows of so many columns, which fit a processor's cache.
TILE_ROWS, TILE_COLUMNS = 256, 1_024


# Factor rows carry a vector, so fewer of them may be shipped to every task.
VECTOR_BROADCAST_MAX_ROWS = 500_000


def factor_scores(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``mf_score`` to (visitorid, itemid) pairs.

    The item table is broadcast when proven small, so pairs on a hot item
    are never gathered into one task; the visitor table grows with the data
    and joins by shuffle.
    """
    u = user_factors.select("visitorid", F.col("factors").alias("_u"))
    i = item_factors.select("itemid", F.col("factors").alias("_i"))
    out = join_dimension(pairs, i, "itemid", "left", VECTOR_BROADCAST_MAX_ROWS)
    out = join_dimension(out, u, "visitorid", "left", VECTOR_BROADCAST_MAX_ROWS)
    return out.select(*pairs.columns, dot("_u", "_i").alias("mf_score"))


def factor_health(factors: DataFrame, matrix: str) -> DataFrame:
    """Vectors, cells, NaN and infinite cells, bad vectors and rank range of one matrix."""
    f = F.col("factors")
    nan = F.size(F.filter(f, lambda x: F.isnan(x)))
    inf = F.size(F.filter(f, lambda x: F.abs(x) == F.lit(float("inf"))))
    return factors.agg(
        F.count(F.lit(1)).alias("vectors"),
        F.coalesce(F.sum(F.size(f)), F.lit(0)).cast("bigint").alias("total_cells"),
        F.coalesce(F.sum(nan), F.lit(0)).cast("bigint").alias("nan_cells"),
        F.coalesce(F.sum(inf), F.lit(0)).cast("bigint").alias("infinite_cells"),
        F.count_if((nan + inf) > 0).alias("bad_vectors"),
        F.min(F.size(f)).cast("int").alias("rank_min"),
        F.max(F.size(f)).cast("int").alias("rank_max"),
    ).select(F.lit(matrix).alias("matrix"), "*")


_TOP_SCHEMA = T.StructType([
    T.StructField("visitorid", T.LongType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _empty_top() -> pd.DataFrame:
    return pd.DataFrame({"visitorid": pd.Series([], dtype="int64"), "itemid": pd.Series([], dtype="int64"),
                         "score": pd.Series([], dtype="float64")})


def _first_n(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, n: int):
    """The best ``n`` entries of each row, in rank order, ties by column."""
    order = np.lexsort((columns, -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][:len(rows)])
    position = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    keep = position < n
    return rows[keep], columns[keep], scores[keep], rows[position == n - 1], scores[position == n - 1]


def best_products(left: np.ndarray, right: np.ndarray, n: int, hidden: tuple[np.ndarray, np.ndarray] | None = None):
    """The ``n`` rows of ``right`` with the greatest dot product for each row of ``left``.

    Returns (left row, right row, score) arrays in rank order; of equal scores the first row of ``right``
    wins. Non-finite scores never rank, nor do the ``hidden`` (left row, right row) pairs. Scores are made
    tile by tile. Each row remembers its n-th best score so far, and only greater ones are looked at again.
    """
    hidden_rows, hidden_columns = hidden if hidden is not None else (np.empty(0, np.int64), np.empty(0, np.int64))
    order = np.lexsort((hidden_columns, hidden_rows // TILE_ROWS))
    hidden_rows, hidden_columns = hidden_rows[order], hidden_columns[order]
    space, out = np.empty(TILE_ROWS * TILE_COLUMNS), []
    for top in range(0, len(left), TILE_ROWS):
        block = left[top:top + TILE_ROWS]
        low, high = np.searchsorted(hidden_rows // TILE_ROWS, [top // TILE_ROWS, top // TILE_ROWS + 1])
        own_rows, own_columns = hidden_rows[low:high] - top, hidden_columns[low:high]
        bar, found, waiting = np.full(len(block), -np.inf), [], 0
        for first in range(0, len(right), TILE_COLUMNS):
            tile = right[first:first + TILE_COLUMNS]
            scores = np.matmul(block, tile.T, out=space[:len(block) * len(tile)].reshape(len(block), len(tile)))
            low, high = np.searchsorted(own_columns, [first, first + len(tile)])
            scores[own_rows[low:high], own_columns[low:high] - first] = np.nan
            if first == 0 and len(tile) > n:
                finite = np.where(np.isfinite(scores), scores, -np.inf)
                bar = np.nextafter(np.partition(finite, -n, axis=1)[:, -n], -np.inf)
            rows, columns = np.divmod(np.flatnonzero(scores > bar[:, None]), len(tile))
            values = scores[rows, columns]
            finite = np.isfinite(values)
            found.append((rows[finite], columns[finite] + first, values[finite]))
            waiting += len(found[-1][0])
            if waiting > n * len(block) or first + TILE_COLUMNS >= len(right):
                *best, full, least = _first_n(*map(np.concatenate, zip(*found)), n)
                bar[full] = least
                found, waiting = [tuple(best)], 0
        if found:
            out.append((found[0][0] + top, *found[0][1:]))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _matrix(vectors: np.ndarray) -> np.ndarray:
    """One row for each of several vectors of equal length."""
    return np.concatenate(vectors, dtype=np.float64).reshape(len(vectors), -1)


def _positions(excluded: np.ndarray, item_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(visitor row, item row) of the items that each visitor must not get."""
    lists = [np.empty(0, np.int64) if ex is None else np.asarray(ex, np.int64) for ex in excluded]
    rows, ids = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists)
    columns = np.minimum(np.searchsorted(item_ids, ids), len(item_ids) - 1)
    known = item_ids[columns] == ids
    return rows[known], columns[known]


def _block_top_n(n: int):
    """Best ``n`` items per visitor within one (visitor block, item block) group."""

    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return _empty_top()
        out = []
        items = items.sort_values("itemid", kind="stable")
        ilen = items["factors"].map(len).to_numpy()
        ulen = users["factors"].map(len).to_numpy()
        # Vectors of different lengths never score against each other.
        for rank in np.intersect1d(ulen, ilen):
            item_ids = items["itemid"].to_numpy(np.int64)[ilen == rank]
            imat = _matrix(items["factors"].to_numpy()[ilen == rank])
            usub = users[ulen == rank]
            umat = _matrix(usub["factors"].to_numpy())
            hidden = _positions(usub["exclude"].to_numpy(), item_ids) if "exclude" in users.columns else None
            rows, columns, scores = best_products(umat, imat, n, hidden)
            out.append(pd.DataFrame({"visitorid": usub["visitorid"].to_numpy(np.int64)[rows],
                                     "itemid": item_ids[columns], "score": scores}))
        return pd.concat(out) if out else _empty_top()

    return run


def factor_top_n(users: DataFrame, user_factors: DataFrame, item_factors: DataFrame, n: int = 50,
                 exclude: DataFrame | None = None,
                 user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Best ``n`` items per visitor by score, then itemid: (visitorid, rank, itemid, score).

    ``users`` lists the visitors to serve; visitors without a vector get no
    rows, and items with a non-finite score are never listed. ``exclude``
    (visitorid, itemid) pairs are removed before the top ``n`` is taken, so
    lists are refilled from further down.
    """
    ship_package(users.sparkSession)
    uf = user_factors.join(users.select("visitorid").distinct(), "visitorid", "left_semi")
    if exclude is not None:
        ex = exclude.select("visitorid", "itemid").distinct().groupBy("visitorid").agg(
            F.collect_list("itemid").alias("exclude"))
        uf = uf.join(ex, "visitorid", "left")
    n_users = uf.count()
    n_items = item_factors.count()
    ib = max(1, math.ceil(n_items / item_block))
    busy = min(math.ceil(2 * users.sparkSession.sparkContext.defaultParallelism / ib), n_users // LEAST_USER_BLOCK)
    ub = max(1, math.ceil(n_users / user_block), busy)
    # Each visitor row is copied once per item block and each item row once per
    # visitor block; a (visitor block, item block) group holds at most about
    # user_block visitors and item_block items. Both sides' keys need one type:
    # equal numbers of different types are shuffled to different partitions.
    extra = ["exclude"] if exclude is not None else []
    u = uf.select(
        "visitorid", "factors", *extra,
        F.pmod(F.xxhash64("visitorid"), F.lit(ub)).cast("int").alias("ub"),
        F.explode(F.sequence(F.lit(0), F.lit(ib - 1))).alias("ib"),
    )
    i = item_factors.select(
        "itemid", "factors",
        F.pmod(F.xxhash64("itemid"), F.lit(ib)).cast("int").alias("ib"),
        F.explode(F.sequence(F.lit(0), F.lit(ub - 1))).alias("ub"),
    )
    winners = (
        u.groupBy("ub", "ib")
        .cogroup(i.groupBy("ub", "ib"))
        .applyInPandas(_block_top_n(n), _TOP_SCHEMA)
    )
    w = Window.partitionBy("visitorid").orderBy(F.col("score").desc(), F.col("itemid"))
    ranked = winners.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("visitorid", F.col("rank").cast("int"), "itemid", "score")


def drop_and_rerank(lists: DataFrame, exclude: DataFrame) -> DataFrame:
    """Remove excluded (visitorid, itemid) pairs from ranked lists and renumber, without refill."""
    kept = lists.join(exclude.select("visitorid", "itemid"), ["visitorid", "itemid"], "left_anti")
    w = Window.partitionBy("visitorid").orderBy("rank")
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).select("visitorid", "rank", "itemid", "score")
