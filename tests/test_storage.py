"""Jobs on URIs, reruns into one folder, and keys that cross Arrow batches."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clickcart.plans import exploration, preparation, served, streams
from comparison import assert_same, check_against_sql, data_dir, duck


@pytest.fixture()
def as_uri():
    """A private copy of the small tables, as a URI."""
    folder = tempfile.mkdtemp(prefix="clickcart-uri-")
    for name in os.listdir(data_dir("sf0.001")):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), name), os.path.join(folder, name))
    return folder, f"file://{folder}"


def test_stream_tables_are_read_back_from_uris(spark, as_uri):
    folder, uri = as_uri
    got = streams.stream_item_activity(spark, uri, run_dir=f"{uri}/run").toPandas()
    assert_same(got, duck(data_dir("sf0.001")).execute(streams.STREAM_ITEM_ACTIVITY_SQL).df())


def test_split_follows_new_data_on_a_uri(spark, as_uri):
    folder, uri = as_uri
    rows = lambda: preparation.temporal_split(spark, uri).agg(F.max("ts")).first()[0]
    before = rows()
    path = os.path.join(folder, "visitor_events.parquet")
    events = pq.read_table(path)
    later = events.set_column(0, "timestamp", pc.add(events["timestamp"], 10 * 86_400_000))
    pq.write_table(pa.concat_tables([events, later]), path)
    assert rows() > before


def test_features_can_be_prepared_twice_into_one_folder(spark):
    out = tempfile.mkdtemp(prefix="clickcart-features-")
    first = preparation.prepare_features(spark, data_dir("sf0.001"), out).toPandas()
    second = preparation.prepare_features(spark, data_dir("sf0.001"), out).toPandas()
    assert_same(first, second)
    assert len(first) == 2


def test_distinct_counts_stay_within_two_percent(spark):
    for seed in range(12):
        n = 3000 + 2711 * seed
        row = spark.range(n).select(F.xxhash64("id", F.lit(seed)).alias("v")).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("v", F.lit(exploration.SKETCH_BITS)))).first()
        assert abs(row[0] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["served_click_through", "served_list_audit"])
def test_served_reports_match_sql(spark, name, folder):
    check_against_sql(spark, getattr(served, name), getattr(served, name.upper() + "_SQL"), data_dir(folder))
