"""Streaming jobs: stopping and resuming from the checkpoint neither loses nor repeats rows."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickcart.plans import streams as ST
from comparison import assert_same, data_dir, duck

TABLES = ["item_properties_1", "item_properties_2", "user_factors", "item_factors", "recommend_requests"]


def _chunked_copy(spark, folder, parts):
    """A data folder whose event table is split into ``parts`` files, as a log delivered over time."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    for t in TABLES:
        shutil.copy(os.path.join(folder, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    ev = pq.read_table(os.path.join(folder, "visitor_events.parquet"))
    step = (ev.num_rows + parts - 1) // parts
    chunks = [ev.slice(k * step, step) for k in range(parts)]
    os.makedirs(os.path.join(out, "visitor_events.parquet"))
    return out, chunks


def _deliver(out, chunk):
    """Add one file of rows to the event table, as the log's writer would."""
    n = len(os.listdir(os.path.join(out, "visitor_events.parquet")))
    pq.write_table(chunk, os.path.join(out, "visitor_events.parquet", f"part-{n:05d}.parquet"))


@pytest.mark.parametrize("name", ["stream_item_activity", "stream_hourly_event_counts",
                                  "stream_user_stats_upsert", "stream_dedup_events", "stream_candidate_refresh"])
def test_resume_after_stop(spark, name, monkeypatch):
    # Snapshot after every micro-batch, so the merge of snapshot and changes is exercised.
    monkeypatch.setattr("clickcart.streaming.incremental.COMPACT_EVERY", 1)
    folder = data_dir("odd")
    out, chunks = _chunked_copy(spark, folder, 3)
    run = tempfile.mkdtemp(prefix="stream-run-")
    job = getattr(ST, name)
    _deliver(out, chunks[0])
    _deliver(out, chunks[1])
    job(spark, out, run_dir=run, max_files=1)          # first run, then the query stops
    _deliver(out, chunks[2])
    result = job(spark, out, run_dir=run, max_files=1)  # restart from the checkpoint
    expected = duck(folder).execute(getattr(ST, name.upper() + "_SQL")).df()
    assert_same(result.toPandas(), expected)


def test_request_status_matches_batch(spark):
    folder = data_dir("odd")
    got = ST.stream_request_status(spark, folder).toPandas()
    assert_same(got, duck(folder).execute(ST.STREAM_REQUEST_STATUS_SQL).df())


def test_request_status_resumes_without_repeats(spark):
    folder = data_dir("odd")
    out, events = _chunked_copy(spark, folder, 1)
    _deliver(out, events[0])
    requests = pq.read_table(os.path.join(folder, "recommend_requests.parquet"))
    half = requests.num_rows // 2
    source, run = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-run-")
    for t in [*TABLES[:4], "visitor_events"]:
        os.symlink(os.path.join(out, f"{t}.parquet"), os.path.join(source, f"{t}.parquet"))
    log = os.path.join(source, "recommend_requests.parquet")
    os.makedirs(log)
    pq.write_table(requests.slice(0, half), os.path.join(log, "part-0.parquet"))
    assert ST.stream_request_status(spark, source, run_dir=run).count() == half
    pq.write_table(requests.slice(half), os.path.join(log, "part-1.parquet"))
    got = ST.stream_request_status(spark, source, run_dir=run).toPandas()
    assert_same(got, duck(folder).execute(ST.STREAM_REQUEST_STATUS_SQL).df())


def test_interaction_counts_of_one_batch_match_the_stored_log(spark):
    folder = data_dir("odd")
    assert_same(ST.stream_interaction_counts(spark, folder).toPandas(),
                duck(folder).execute(ST.STREAM_INTERACTION_COUNTS_SQL).df())


def test_interaction_counts_go_on_after_a_stop(spark):
    """Each micro-batch counts on from the ones before, so the expected counts follow delivery order."""
    folder = data_dir("odd")
    out, chunks = _chunked_copy(spark, folder, 3)
    run = tempfile.mkdtemp(prefix="stream-run-")
    _deliver(out, chunks[0])
    _deliver(out, chunks[2])  # the last part of the log comes before the middle one
    first = ST.stream_interaction_counts(spark, out, run_dir=run, max_files=1).toPandas()
    _deliver(out, chunks[1])
    got = ST.stream_interaction_counts(spark, out, run_dir=run, max_files=1).toPandas()
    assert len(first) < len(got)

    categories = duck(folder).execute("""
        SELECT DISTINCT itemid, CAST(value AS BIGINT) AS category_id
        FROM (SELECT * FROM item_properties_1 UNION ALL SELECT * FROM item_properties_2)
        WHERE property = 'categoryid'""").df()
    parts = []
    for n, chunk in enumerate([chunks[0], chunks[2], chunks[1]]):
        events = chunk.to_pandas().dropna(subset=["timestamp"]).merge(categories, "left", "itemid")
        parts.append(events.assign(n=n, category_id=events["category_id"].fillna(-1).astype("int64")))
    rows = pd.concat(parts)
    rows = rows.assign(known=rows["event"].notna()).sort_values(["n", "timestamp", "known", "event", "category_id", "itemid"])
    rows["user_item_interaction_count"] = rows.groupby(["visitorid", "itemid"], dropna=False).cumcount()
    rows["user_category_affinity"] = rows.groupby(["visitorid", "category_id"], dropna=False).cumcount()
    rows["ts"] = pd.to_datetime(rows["timestamp"].astype("int64"), unit="ms")
    # Rows that are equal in all columns may swap their counts, so each count is compared on its own.
    for count in ("user_item_interaction_count", "user_category_affinity"):
        use = ["ts", "visitorid", "event", "category_id", count] + (["itemid"] if "item" in count else [])
        assert_same(got[use], rows[use])
