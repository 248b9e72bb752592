"""Statistics of items, categories and visitors that grow by one day at a time.

A day's counts are partial aggregates: adding them to the statistics before that day
gives those after it, so a new day never rescans the history. Only an item's rows of the
last seven days need events, and those are at most eight days old.

``DailyStats`` keeps two tables in its folder. ``results`` has a row for each day and id
with rows on that day, holding the totals up to its end. ``current`` has the latest
totals of every id. Every write is a new version in a folder of its own, and readers
take a day's latest version. So a day that is added again replaces itself, and a job
that stopped halfway leaves nothing behind that counts.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.functions.columns import WEEK_MS, safe_ratio
from clickcart.session import materialize
from clickcart.sources.storage import entries

KINDS = {"item": "itemid", "category": "category_id", "visitor": "visitorid"}
DAY_MS = 86_400_000
SCHEMA = "day date, kind string, id bigint, popularity bigint, purchases bigint, recent_popularity bigint"


def daily_counts(rows: DataFrame) -> DataFrame:
    """Per day, kind and id: ``n`` rows, ``bought`` of them purchases, and ``tail``.

    ``tail`` are the rows that still count as recent on the same weekday a week later, which
    depends on that day's latest event. The days' latest events are a small table.
    """
    day = F.to_date("ts").alias("day")
    latest = rows.groupBy(day).agg((F.max("timestamp") - WEEK_MS).alias("_from"))
    week_before = latest.select(F.date_sub("day", 7).alias("day"), "_from")
    keyed = rows.select(day, "timestamp", "label", *KINDS.values()).join(F.broadcast(week_before), "day", "left")
    keys = list(KINDS.values())
    counts = keyed.groupingSets([["day", k] for k in keys], "day", *keys).agg(
        *(F.grouping(k).alias(f"_g_{k}") for k in keys), F.count(F.lit(1)).alias("n"),
        F.sum("label").cast("long").alias("bought"), F.count_if(F.col("timestamp") >= F.col("_from")).alias("tail"))
    kind, name = F.lit(None), F.lit(None)
    for k, column in KINDS.items():
        kind = F.when(F.col(f"_g_{column}") == 0, k).otherwise(kind)
        name = F.when(F.col(f"_g_{column}") == 0, F.col(column)).otherwise(name)
    return counts.select("day", kind.alias("kind"), name.alias("id"), "n", "bought", "tail")


def totals_by_day(counts: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Totals up to the end of each day, for the ids with rows on it.

    ``before`` holds the ``popularity`` and ``purchases`` of every id before the first day, if the
    counts don't begin with the history; days that only complete the last week may be in both.
    """
    own = Window.partitionBy("kind", "id").orderBy(F.datediff("day", F.lit(dt.date(1970, 1, 1))))
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    recent = F.sum("n").over(own.rangeBetween(-6, 0)) + F.coalesce(F.sum("tail").over(own.rangeBetween(-7, -7)), F.lit(0))
    totals = counts.select("day", "kind", "id", F.sum("n").over(so_far).alias("popularity"),
                           F.sum("bought").over(so_far).alias("purchases"),
                           F.when(F.col("kind") == "item", recent).alias("recent_popularity"), "n", "bought")
    if before is not None:
        old = before.select("kind", "id", F.col("popularity").alias("_n"), F.col("purchases").alias("_bought"))
        # Here a day stands alone: its own rows come on top of the totals before it.
        totals = totals.join(old, ["kind", "id"], "left").withColumns({
            "popularity": F.col("n") + F.coalesce("_n", F.lit(0)),
            "purchases": F.col("bought") + F.coalesce("_bought", F.lit(0))})
    return totals.select("day", "kind", "id", "popularity", "purchases", "recent_popularity")


class DailyStats:
    """Daily statistics kept in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _write(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(os.path.join(self.folder, table, f"version={time.time_ns()}"))

    def _finished(self, table: str) -> list[str]:
        """Versions that were written to the end, oldest first."""
        return [e.path for e in entries(self.spark, os.path.join(self.folder, table))
                if any(f.name == "_SUCCESS" for f in entries(self.spark, e.path))]

    def results(self) -> DataFrame:
        """All days, each in its latest version."""
        versions = self._finished("results")
        if not versions:
            return self.spark.createDataFrame([], SCHEMA)
        rows = self.spark.read.option("basePath", os.path.join(self.folder, "results")).parquet(*versions)
        latest = rows.groupBy("day").agg(F.max("version").alias("version"))  # one row for each day
        return rows.join(F.broadcast(latest), ["day", "version"]).drop("version")

    def current(self) -> DataFrame:
        """The latest totals of every id; ``day`` is the last one with rows of it."""
        versions = self._finished("current")
        return self.spark.read.parquet(versions[-1]) if versions else self.spark.createDataFrame([], SCHEMA)

    @staticmethod
    def _latest(totals: DataFrame) -> DataFrame:
        columns = ["day", "popularity", "purchases", "recent_popularity"]
        return totals.groupBy("kind", "id").agg(F.max_by(F.struct(*columns), "day").alias("_last")).select(
            "_last.day", "kind", "id", *(f"_last.{c}" for c in columns[1:]))

    def load(self, rows: DataFrame) -> None:
        """Take in a whole history of category rows at once."""
        self._write("results", totals_by_day(daily_counts(rows)))
        self._write("current", self._latest(self.results()))

    def add_day(self, rows: DataFrame, day: dt.date) -> None:
        """Add a day, or replace it. Of ``rows``, only those of this day and the seven before are read.

        Days after a replaced one are brought up to date too, each in the same way.
        """
        later = [r.day for r in self.results().where(F.col("day") > day).select("day").distinct().orderBy("day").collect()]
        for d in [day, *later]:
            start = (d - dt.date(1970, 1, 1)).days * DAY_MS
            window = rows.where(F.col("timestamp").between(start - 7 * DAY_MS, start + DAY_MS - 1))
            before = self._latest(self.results().where(F.col("day") < d)) if later else self.current().where(F.col("day") < d)
            if not later and self.current().where(F.col("day") >= d).limit(1).count():  # the last day again
                before = self._latest(self.results().where(F.col("day") < d))
            today = materialize(totals_by_day(daily_counts(window), before).where(F.col("day") == d))
            self._write("results", today)
            self._write("current", self._latest(before.select(today.columns).unionByName(today)))


def with_rate(totals: DataFrame) -> DataFrame:
    return totals.select("day", "kind", "id", "popularity", "purchases",
                         safe_ratio("purchases", "popularity").alias("conversion_rate"), "recent_popularity")
