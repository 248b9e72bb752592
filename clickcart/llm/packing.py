"""Pack documents into training sequences of fixed length, tightest fit first.

A sequence holds no two documents of one source and no two of one duplicate
cluster. Open sequences stand in order of the room they have left, each with a
bitmap of its sources and one of its clusters. A document takes the first sequence,
from its own length upwards, whose bitmaps don't conflict with it: the tightest
compatible one. Documents are spread over groups of bounded size by a hash of their
id, and groups are packed in parallel.

A source with more documents than there would be sequences forces at least as many
sequences as it has documents; their rest stays free rather than breaking the rule.

Defined results: documents longer than a sequence fill whole sequences and their
rest is packed like a document; null and empty texts take one place, that of their
end mark; a null source or cluster conflicts with nothing; nothing is dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.session import materialize, ship_package

CAPACITY = 2048  # words, with one end mark for each document
GROUP_ROWS = 20_000


def _marks(values: pd.Series) -> np.ndarray:
    """A number of its own for each value that occurs twice or more; -1 for others and nulls."""
    codes, distinct = pd.factorize(values)
    repeated = np.bincount(codes[codes >= 0], minlength=len(distinct)) > 1
    return np.append(np.where(repeated, np.cumsum(repeated) - 1, -1), -1)[codes]


class Bitmaps:
    """One bitmap of marks for each bin, stored word by word: a mark is looked up in one word of each bin."""

    def __init__(self, marks: int, most: int):
        self.words = np.zeros((marks // 64 + 1, most), dtype=np.uint64)

    def hold(self, mark: int, bins: np.ndarray) -> np.ndarray:
        if mark < 0:
            return np.zeros(len(bins), dtype=bool)
        return (self.words[mark >> 6, bins] & np.uint64(1 << (mark & 63))) != 0

    def add(self, mark: int, name: int) -> None:
        if mark >= 0:
            self.words[mark >> 6, name] |= np.uint64(1 << (mark & 63))


class Bins:
    """Open bins in order of their free room; among equals, the one changed last comes first."""

    def __init__(self, most: int, sources: int, clusters: int):
        self.free = np.zeros(most, dtype=np.int64)
        self.names = np.zeros(most, dtype=np.int64)
        self.sources, self.clusters = Bitmaps(sources, most), Bitmaps(clusters, most)
        self.open = 0

    def place(self, size: int, source: int, cluster: int, capacity: int) -> tuple[int, int]:
        """Put an item into the tightest compatible bin, or a new one; returns the bin and the room taken before."""
        at = int(np.searchsorted(self.free[:self.open], size))
        step = 32
        while at < self.open:
            stop = min(at + step, self.open)
            names = self.names[at:stop]
            fits = ~(self.sources.hold(source, names) | self.clusters.hold(cluster, names))
            first = int(fits.argmax())
            if fits[first]:
                at += first
                break
            at, step = stop, step * 2
        if at >= self.open:
            at = self.open
            self.free[at], self.names[at] = capacity, self.open
            self.open += 1
        name, before = int(self.names[at]), int(capacity - self.free[at])
        self.sources.add(source, name)
        self.clusters.add(cluster, name)
        left = self.free[at] - size
        to = int(np.searchsorted(self.free[:at], left))
        for column, value in ((self.free, left), (self.names, name)):
            column[to + 1:at + 1] = column[to:at].copy()
            column[to] = value
        return name, before


def _pack_group(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "piece"], ascending=[False, True, True]).reset_index(drop=True)
        sources, clusters = _marks(rows["source"]), _marks(rows["cluster"])
        bins = Bins(len(rows), int(sources.max()) + 1, int(clusters.max()) + 1)
        placed = [bins.place(*item, capacity) for item in zip(rows["size"].tolist(), sources.tolist(), clusters.tolist())]
        rows["bin_id"] = rows["pack_group"].astype("int64") * 2**32 + np.array([p[0] for p in placed], dtype=np.int64)
        rows["position"] = np.array([p[1] for p in placed], dtype=np.int64)
        return rows[["doc_id", "piece", "size", "bin_id", "position"]]

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place rows of ``doc_id``, ``size``, ``source`` and ``cluster`` into bins of ``capacity``.

    Returns ``doc_id``, ``piece`` (0 for whole documents), ``size``, ``bin_id`` and
    ``position``, the room taken before it in its bin.
    """
    ship_package(docs.sparkSession)
    pieces = materialize(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.col("cluster").cast("long").alias("cluster"),
        F.greatest(F.col("size").cast("long"), F.lit(1)).alias("whole")).select(
        "doc_id", "source", "cluster", "whole",
        F.explode(F.expr(f"sequence(0L, (whole - 1) div {capacity})")).alias("piece")).select(
        "doc_id", "piece", "source", "cluster",
        F.least(F.lit(capacity), F.col("whole") - F.col("piece") * capacity).alias("size")))
    groups = max(1, -(-pieces.count() // group_rows))
    schema = docs.select("doc_id").schema.add("piece", "long").add("size", "long").add("bin_id", "long").add(
        "position", "long")
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(_pack_group(capacity), schema))


def measured(docs: DataFrame) -> DataFrame:
    """Documents as items to pack: length in words and one end mark; equal texts are a cluster."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", (F.coalesce(words, F.lit(0)) + 1).alias("size"),
                       F.when(F.length("text") > 0, F.xxhash64("text")).alias("cluster"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and position of every document."""
    return pack_documents(measured(spark.read.parquet(f"{data_dir}/documents.parquet")))
