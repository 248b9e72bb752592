"""Structured Streaming building blocks for the event and request streams.

* ``table_stream`` reads a table's files as a stream, in file order.
* ``upsert_stream`` runs a keyed streaming aggregation in update mode and
  writes each micro-batch's changed rows to ``<table>/changes/batch=<id>``; a
  replayed micro-batch overwrites its own folder, so no change is ever
  applied twice. Every few micro-batches it also writes the current table to
  ``<table>/snapshots/upto=<id>``. ``read_upserted`` merges the latest
  snapshot with the later changes, keeping the newest version of each key.
* ``append_stream`` appends to a Parquet table through the file sink, whose
  commit log makes the output exactly-once across restarts.

Aggregation state and progress live under the checkpoint folder, so a
restarted query resumes where it stopped. State is kept in RocksDB, which spills
to disk, unless the session names another state store.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickcart.sources.storage import entries, is_file


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the files of a table; ``path`` is a folder of files or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


COMPACT_EVERY = 10

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_disk_state(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with state on disk; a query keeps the settings that it started with."""
    if spark.conf.get(STATE_STORE, None) is not None:
        return start()
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return start()
    finally:
        spark.conf.unset(STATE_STORE)


def _batches(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Committed batch numbers of ``prefix=N`` folders (those with a success marker)."""
    return sorted(int(e.name.split("=", 1)[1]) for e in entries(spark, path)
                  if e.name.startswith(prefix + "=") and entries(spark, f"{e.path}/_SUCCESS"))


def _write_changes(table_dir: str, keys: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_dir, "changes", f"batch={batch_id}"))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            # Only from earlier snapshots: a replayed batch must not read the one that it overwrites.
            current = read_upserted(batch.sparkSession, table_dir, keys, batch.schema, before=batch_id)
            current.write.mode("overwrite").parquet(os.path.join(table_dir, "snapshots", f"upto={batch_id}"))

    return write


def upsert_stream(aggregated: DataFrame, table_dir: str, checkpoint: str, keys: list[str],
                  available_now: bool = True, processing_time: str | None = None,
                  compact_every: int | None = None) -> StreamingQuery:
    """Publish the changed rows of a keyed streaming aggregation after every micro-batch.

    Every ``compact_every`` micro-batches the current table is also written as
    a snapshot, so readers merge at most that many change folders.
    """
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_write_changes(table_dir, keys, compact_every or COMPACT_EVERY))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_disk_state(aggregated.sparkSession, writer.start)


def read_upserted(spark: SparkSession, table_dir: str, keys: list[str], schema: StructType,
                  before: int | None = None) -> DataFrame:
    """The current table: the latest snapshot merged with the change folders written after it.

    ``before`` leaves out snapshots of that micro-batch and later ones.
    """
    snaps = [b for b in _batches(spark, os.path.join(table_dir, "snapshots"), "upto") if before is None or b < before]
    changes = _batches(spark, os.path.join(table_dir, "changes"), "batch")
    since = snaps[-1] if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.schema(schema).parquet(os.path.join(table_dir, "snapshots", f"upto={since}"))
                     .withColumn("_batch", F.lit(since)))
    for b in (b for b in changes if b > since):
        parts.append(spark.read.schema(schema).parquet(os.path.join(table_dir, "changes", f"batch={b}"))
                     .withColumn("_batch", F.lit(b)))
    if not parts:
        return spark.createDataFrame([], schema)
    versions = parts[0]
    for p in parts[1:]:
        versions = versions.unionByName(p)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    latest = versions.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return latest.select(*schema.fieldNames())


def append_stream(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_disk_state(stream.sparkSession, lambda: writer.start(table_dir))
