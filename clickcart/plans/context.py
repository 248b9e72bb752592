"""One data directory of the shop and the shared derived tables every job starts from."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.operators.events import (
    Split,
    attach_category,
    clean_events,
    item_categories,
    split_cutoff,
)
from clickcart.operators.features import TrainStats, event_features, feature_table, fit_stats
from clickcart.operators.ranks import value_stats
from clickcart.session import materialize
from clickcart.sources.storage import files
from clickcart.sources.tables import ShopTables


# Tables behind the event features.
EVENT_TABLES = ("visitor_events", "item_properties_1", "item_properties_2")

# Derived values shared by the jobs of one session, keyed by the session, the
# data directory and a signature of its input files (so changed input is
# never served from here).
_SHARED: dict[tuple, dict] = {}


def _signature(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    """(path, size, modification time) of every input file of the named tables."""
    return tuple((f.path, f.size, f.modified_ms)
                 for name in names for f in files(spark, os.path.join(data_dir, f"{name}.parquet")))


class ShopData:
    """Lazily derived views of one data directory.

    The exact split, the event time span and the category table are computed
    once per session and input version; the split is a pair of literals, so
    ``train_rows``/``test_rows`` filter the raw ``timestamp`` column right in
    the Parquet scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = ShopTables(spark, data_dir)

    def shared_values(self, names: tuple[str, ...]) -> dict:
        """Values derived from the named tables, shared by this session's jobs."""
        return self._shared(names)

    def _shared(self, names: tuple[str, ...]) -> dict:
        signature = _signature(self.spark, self.data_dir, names)
        if not signature:  # unknown input: derive anew rather than share what may be stale
            return {}
        return _SHARED.setdefault((self.spark.sparkContext.applicationId, names, signature), {})

    # ------------------------------------------------------------ events
    @cached_property
    def clean(self) -> DataFrame:
        return clean_events(self.tables.events())

    @cached_property
    def split(self) -> Split:
        shared = self._shared(("visitor_events",))
        if "split" not in shared:
            shared["split"] = split_cutoff(self.clean, stats=value_stats(self.tables.events(), "timestamp"))
        return shared["split"]

    @cached_property
    def span(self) -> tuple[int, int | None, int | None]:
        """(clean rows, first ms, last ms)."""
        shared = self._shared(("visitor_events",))
        if "span" not in shared:
            s = shared.get("split")
            shared["span"] = (s.n, s.first_ms, s.last_ms) if s else value_stats(self.clean, "timestamp")
        return shared["span"]

    def train(self) -> DataFrame:
        return self.clean.where(self.split.is_train())

    def test(self) -> DataFrame:
        return self.clean.where(self.split.is_test())

    # -------------------------------------------------------- categories
    @cached_property
    def categories(self) -> DataFrame:
        """Distinct (itemid, category_id), written once: it is read by most jobs."""
        shared = self._shared(("item_properties_1", "item_properties_2"))
        if "categories" not in shared:
            shared["categories"] = materialize(item_categories(self.tables.properties()))
        return shared["categories"]

    def category_rows(self, events: DataFrame | None = None) -> DataFrame:
        return attach_category(self.clean if events is None else events, self.categories)

    def train_rows(self) -> DataFrame:
        return self.category_rows(self.train())

    def test_rows(self) -> DataFrame:
        return self.category_rows(self.test())

    def _fitted(self, train_rows: DataFrame) -> TrainStats:
        shared = self._shared(EVENT_TABLES)
        if "train_stats" not in shared:
            shared["train_stats"] = fit_stats(train_rows, self.split.cutoff_ms)
        return shared["train_stats"]

    @cached_property
    def train_stats(self) -> TrainStats:
        return self._fitted(self.train_rows())

    def feature_plans(self) -> tuple[DataFrame, DataFrame, TrainStats]:
        """Unwritten train and test feature plans and the fitted statistics."""
        # Statistics, counts and ratios each read the rows, and with many items attaching
        # categories shuffles every event. So it is done once.
        train, test = materialize(self.train_rows()), materialize(self.test_rows())
        stats = self._fitted(train)
        return feature_table(event_features(train, stats)), feature_table(event_features(test, stats)), stats

    @cached_property
    def features(self) -> tuple[DataFrame, DataFrame, TrainStats]:
        """Train and test feature tables (ids, 16 features, label, ts), written once, and the statistics."""
        shared = self._shared(EVENT_TABLES)
        if "features" not in shared:
            train, test, stats = self.feature_plans()
            shared["features"] = (materialize(train), materialize(test), stats)
        return shared["features"]

    # ----------------------------------------------------------- factors
    def user_factor_ids(self) -> DataFrame:
        return self.tables.user_factors().select("visitorid")

    def item_factor_ids(self) -> DataFrame:
        return self.tables.item_factors().select("itemid")

    def test_buyers(self) -> DataFrame:
        """Visitors with a test purchase, with the time of their first one."""
        return (
            self.test().where(F.col("label") == 1)
            .groupBy("visitorid")
            .agg(F.min("ts").alias("first_purchase_ts"))
        )
