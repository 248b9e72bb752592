"""Readers and writers: CSV columns by header name, Parquet round trips, overwrite on rerun."""

import os
import tempfile

from clickcart.sources.sinks import read_features, write_table
from clickcart.sources.tables import read_events, read_item_properties


def test_event_csv_columns_match_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "events.csv")
    with open(path, "w") as f:
        # Columns in another order than the declared schema, plus one extra column.
        f.write("visitorid,itemid,event,timestamp,extra,transactionid\n")
        f.write("7,42,view,1433149199000,x,\n")
        f.write("8,43,transaction,,y,5\n")
    from clickcart.operators.events import clean_events

    raw = read_events(spark, path, fmt="csv")
    assert raw.columns == ["timestamp", "visitorid", "event", "itemid", "transactionid"]
    rows = clean_events(raw).collect()
    assert [(r["timestamp"], r["visitorid"], r["event"], r["itemid"]) for r in rows] == [(1433149199000, 7, "view", 42)]


def test_event_csv_with_date_time_text(spark):
    from clickcart.operators.events import clean_events

    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "events.csv")
    with open(path, "w") as f:
        f.write("timestamp,visitorid,event,itemid,transactionid\n2015-06-01 08:59:59,7,view,42,\n")
    rows = clean_events(read_events(spark, path, fmt="csv")).collect()
    assert [r["timestamp"] for r in rows] == [1433149199000]


def test_property_csv_shards_union(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    paths = []
    for k, body in enumerate(["timestamp,itemid,property,value\n1,10,categoryid,3\n",
                              "itemid,timestamp,property,value\n10,2,888,n1.000 2\n"]):
        p = os.path.join(folder, f"part{k}.csv")
        with open(p, "w") as f:
            f.write(body)
        paths.append(p)
    got = sorted(tuple(r) for r in read_item_properties(spark, paths, fmt="csv").collect())
    assert got == [(1, 10, "categoryid", "3"), (2, 10, "888", "n1.000 2")]


def test_parquet_round_trip_and_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    path = os.path.join(folder, "t")
    df = spark.createDataFrame([(1, [0.5, 0.25])], "id long, factors array<float>")
    write_table(df, path)
    write_table(df, path)
    back = read_features(spark, path).collect()
    assert [(r["id"], list(r["factors"])) for r in back] == [(1, [0.5, 0.25])]
