"""Cleaning, categorising and splitting the clickstream.

Semantics worth knowing:

* A row is clean when its timestamp is present; repeated deliveries stay.
* ``label`` is 1 only for the exact string ``'transaction'``.
* An item may carry several categories; each of its events then becomes one
  *category row* per category (one row with category -1 when it has none).
  Every count, rate and weight downstream sees those copies.
* The 80/20 split keeps ``ts <= cutoff`` in train, where the cutoff is the
  clean time at zero-based position ``floor(0.8 * (n - 1))``. The cutoff is an
  exact order statistic computed by bounded histograms, and it is returned as
  a literal so that split filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcart.functions.columns import epoch_ms_from_text, ntz_from_epoch_ms, purchase_label
from clickcart.operators.joins import join_dimension
from clickcart.operators.ranks import value_at_rank, value_stats

NO_CATEGORY = -1


def clean_events(raw: DataFrame) -> DataFrame:
    """Drop rows without a timestamp, parse it as zone-less UTC time and derive the label.

    Keeps the raw epoch-millisecond ``timestamp`` column alongside ``ts`` so
    that time filters can be pushed into the scan. A string ``timestamp``
    (date-time text, as in some CSV exports) is parsed first; malformed text
    raises rather than silently becoming null.
    """
    if isinstance(raw.schema["timestamp"].dataType, T.StringType):
        raw = raw.withColumn("timestamp", epoch_ms_from_text("timestamp"))
    return raw.where(F.col("timestamp").isNotNull()).select(
        "timestamp",
        ntz_from_epoch_ms("timestamp").alias("ts"),
        "visitorid",
        "event",
        "itemid",
        purchase_label("event").alias("label"),
    )


def item_categories(props: DataFrame) -> DataFrame:
    """Distinct (itemid, category_id) over every shard's 'categoryid' rows.

    The snapshot time is ignored, so an item that changed category keeps one
    row per category it ever had. Values of other properties are never cast.
    """
    return (
        props.where(F.col("property") == F.lit("categoryid"))
        .select("itemid", F.col("value").cast("bigint").alias("category_id"))
        .distinct()
    )


def attach_category(events: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per event and category of its item; -1 when the item has none."""
    joined = join_dimension(events, categories, "itemid", "left")
    return joined.withColumn("category_id", F.coalesce(F.col("category_id"), F.lit(NO_CATEGORY).cast("bigint")))


@dataclass(frozen=True)
class Split:
    """An exact 80/20 time split: counts and the cutoff, both as literals."""

    n: int
    first_ms: int | None
    last_ms: int | None
    cutoff_ms: int | None

    @property
    def cutoff(self) -> dt.datetime | None:
        return None if self.cutoff_ms is None else ms_to_datetime(self.cutoff_ms)

    @property
    def last(self) -> dt.datetime | None:
        return None if self.last_ms is None else ms_to_datetime(self.last_ms)

    @property
    def first(self) -> dt.datetime | None:
        return None if self.first_ms is None else ms_to_datetime(self.first_ms)

    def is_train(self, ts_ms: str = "timestamp") -> Column:
        if self.cutoff_ms is None:
            return F.lit(False)
        return F.col(ts_ms) <= F.lit(self.cutoff_ms)

    def is_test(self, ts_ms: str = "timestamp") -> Column:
        if self.cutoff_ms is None:
            return F.lit(False)
        return F.col(ts_ms) > F.lit(self.cutoff_ms)

    def label(self, ts_ms: str = "timestamp") -> Column:
        return F.when(self.is_train(ts_ms), F.lit("train")).otherwise(F.lit("test"))

    def cutoff_lit(self) -> Column:
        return ts_literal(self.cutoff_ms)

    def last_lit(self) -> Column:
        return ts_literal(self.last_ms)


def ts_literal(ms: int | None) -> Column:
    """A zone-less timestamp literal from epoch milliseconds (session zone ignored)."""
    if ms is None:
        return F.lit(None).cast("timestamp_ntz")
    return ntz_from_epoch_ms(F.lit(int(ms)))


def ms_to_datetime(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))


def split_cutoff(clean: DataFrame, q: float = 0.8, stats: tuple | None = None) -> Split:
    """Exact cutoff of the time split over clean events (raw ``timestamp`` in ms).

    ``stats`` may pass (count, min, max) of the timestamps, computed on the
    raw table: those aggregates ignore nulls, so they need no filter and
    Parquet aggregate pushdown can answer them from file footers.
    """
    n, lo, hi = stats if stats is not None else value_stats(clean, "timestamp")
    if n == 0:
        return Split(0, None, None, None)
    rank = math.floor(q * (n - 1))
    cutoff = value_at_rank(clean, "timestamp", rank, stats=(n, lo, hi))
    return Split(n, int(lo), int(hi), int(cutoff))


def temporal_split(clean: DataFrame, split: Split) -> DataFrame:
    """Tag every clean event 'train' or 'test' and repeat the cutoff on each row."""
    return clean.withColumn("split", split.label()).withColumn("cutoff", split.cutoff_lit())


def select_events(events: DataFrame, users: DataFrame | None = None, label: int | None = None) -> DataFrame:
    """Events of the given visitors (a table with ``visitorid``) and/or of one label."""
    out = events
    if users is not None:
        out = out.join(users.select("visitorid").distinct(), "visitorid", "left_semi")
    if label is not None:
        out = out.where(F.col("label") == F.lit(label))
    return out
