"""Nearest neighbours among factor vectors, by cosine, with an index of cells.

Vectors are scaled to length one and dealt to the nearest of a number of centres. An
item's neighbours are searched in the cells nearest to it. How many cells that takes is
measured, not guessed: for a bounded sample of items the exact neighbours are found
among all items, and the number of cells is the smallest that holds the wanted share of
them. Within a cell all pairs of two bounded blocks are multiplied at once, so a crowded
cell is split over many tasks. Items whose cells hold too few others are searched for
everywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.operators.factors import best_products
from clickcart.session import materialize, ship_package

CELL_ITEMS = 2_000
MAX_CELLS = 4_096
CENTRE_SAMPLE = 65_536  # vectors from which the centres are learned
RECALL_SAMPLE = 1_000  # items whose exact neighbours are found
RECALL = 0.98
BLOCK = 16_384  # vectors of one side that meet in one group


def unit_vectors(factors: DataFrame) -> DataFrame:
    """``itemid`` and the vector at length one; vectors with a missing, NaN or infinite number or only zeros are left out."""
    x = F.transform("factors", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda a, v: a + v * v))
    rows = factors.select("itemid", x.alias("_x"), norm.alias("_norm"))
    # A NaN is greater than infinity; a missing number makes the norm null.
    return rows.where((F.col("_norm") > 0) & (F.col("_norm") < float("inf"))).select(
        "itemid", F.transform("_x", lambda v: v / F.col("_norm")).alias("vector"))


def _sampled(vectors: DataFrame, rows: int, seed: int) -> pd.DataFrame:
    """A random sample that doesn't depend on the partitions."""
    return vectors.orderBy(F.xxhash64("itemid", F.lit(seed)), "itemid").limit(rows).toPandas()


def learn_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of length one, moved to the mean direction of their vectors in each round."""
    centres = sample[:count].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(sample[k:k + 4096] @ centres.T).argmax(axis=1) for k in range(0, len(sample), 4096)])
        sums = np.stack([np.bincount(nearest, weights=column, minlength=count) for column in sample.T], axis=1)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centres


def _best(queries: pd.DataFrame, items: pd.DataFrame, n: int) -> pd.DataFrame:
    """The best ``n`` items of each query, never itself, ties by item id."""
    items = items.sort_values("itemid")
    ids, own = items["itemid"].to_numpy(), queries["itemid"].to_numpy()
    at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
    itself = np.flatnonzero(ids[at] == own)
    rows, columns, scores = best_products(np.vstack(queries["vector"].to_numpy()), np.vstack(items["vector"].to_numpy()), n,
                                          (itself, at[itself]))
    return pd.DataFrame({"itemid": own[rows], "similar_itemid": ids[columns], "similarity": scores})


def _ranked(found: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("itemid").orderBy(F.col("similarity").desc(), "similar_itemid")
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def exact_neighbours(vectors: DataFrame, queries: pd.DataFrame, n: int) -> DataFrame:
    """The true neighbours of a bounded number of queries, which go to every task."""

    def scan(batches):
        for items in batches:
            if len(items):
                yield _best(queries, items, n)

    ship_package(vectors.sparkSession)
    return _ranked(vectors.mapInPandas(scan, "itemid long, similar_itemid long, similarity double"), n)


def _cells_needed(vectors: DataFrame, centres: np.ndarray, n: int, recall: float) -> int:
    """How many cells, nearest first, hold the wanted share of the true neighbours."""
    queries = _sampled(vectors, RECALL_SAMPLE, 2)
    found = exact_neighbours(vectors, queries, n).join(
        vectors.select(F.col("itemid").alias("similar_itemid"), "vector"), "similar_itemid").toPandas()
    if not len(found):
        return len(centres)
    cells = (np.vstack(found["vector"]) @ centres.T).argmax(axis=1)
    order = (-(np.vstack(queries["vector"]) @ centres.T)).argsort(axis=1).argsort(axis=1)
    at = pd.Series(np.arange(len(queries)), queries["itemid"])[found["itemid"]].to_numpy()
    return int(np.quantile(order[at, cells], recall, method="higher")) + 1


def _search(queries: DataFrame, members: DataFrame, centres: np.ndarray, probes: int, n: int) -> DataFrame:
    """The best ``n`` members of the ``probes`` nearest cells for each query."""

    def probe(batches):
        for rows in batches:
            if len(rows):
                cells = np.argsort(-(np.vstack(rows["vector"]) @ centres.T), axis=1, kind="stable")[:, :probes]
                yield rows.assign(cell=list(cells.astype(np.int32)))

    asked = queries.select("itemid", "vector").mapInPandas(probe, "itemid long, vector array<double>, cell array<int>")
    asked = asked.withColumn("cell", F.explode("cell"))
    # At most MAX_CELLS rows. A query meets every member block of its cell, and a member every query block.
    sizes = materialize(members.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("member_blocks"))
                        .join(asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks")),
                              "cell"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(F.broadcast(sizes), "cell")
        return rows.select("cell", "itemid", "vector", F.pmod(F.xxhash64("itemid"), F.col(f"{own}_blocks")).alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks").cast("long") - 1)).alias(f"{other}_block"))

    keys = ["cell", "member_block", "query_block"]
    empty = pd.DataFrame({"itemid": pd.Series([], dtype="int64"), "similar_itemid": pd.Series([], dtype="int64"),
                          "similarity": pd.Series([], dtype="float64")})
    found = dealt(asked, "query", "member").groupBy(*keys).cogroup(dealt(members, "member", "query").groupBy(*keys)).applyInPandas(
        lambda a, b: _best(a, b, n) if len(a) and len(b) else empty, "itemid long, similar_itemid long, similarity double")
    return _ranked(found, n)


def similar_items(factors: DataFrame, n: int = 10, recall: float = RECALL, cell_items: int = CELL_ITEMS) -> DataFrame:
    """The ``n`` items with the most similar vectors, for every item: ``rank``, ``similar_itemid`` and the cosine.

    On average at least about ``recall`` of the true neighbours are found. Every item gets ``n`` rows,
    or all others if there are fewer.
    """
    ship_package(factors.sparkSession)
    vectors = materialize(unit_vectors(factors))
    total = vectors.count()
    if total < 2:
        return vectors.select("itemid", F.lit(1).alias("rank"), F.col("itemid").alias("similar_itemid"),
                              F.lit(1.0).alias("similarity")).where(F.lit(False))
    sample = np.vstack(_sampled(vectors, CENTRE_SAMPLE, 1)["vector"])
    centres = learn_centres(sample, min(MAX_CELLS, max(1, total // cell_items), len(sample)))
    probes = _cells_needed(vectors, centres, n, recall)

    def place(batches):
        for rows in batches:
            if len(rows):
                yield rows.assign(cell=(np.vstack(rows["vector"]) @ centres.T).argmax(axis=1).astype(np.int32))

    members = materialize(vectors.mapInPandas(place, "itemid long, vector array<double>, cell int"))
    found = materialize(_search(members, members, centres, probes, n))
    full = found.groupBy("itemid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min(n, total - 1))
    short = materialize(members.join(full, "itemid", "left_anti"))
    if short.limit(1).count():
        everywhere = _search(short, members, centres, len(centres), n)
        found = found.join(short.select("itemid"), "itemid", "left_anti").unionByName(everywhere)
    return found.select("itemid", "rank", "similar_itemid", "similarity")
