"""Give live rows their running interaction counts as they arrive.

The streaming state holds one total per (visitor, item) and (visitor, category), kept by a
plain aggregation. Each micro-batch carries its rows together with the totals that they
changed. What a total held before is the total less the rows that just arrived; rows within
the micro-batch are numbered like a stored table. So the work of a micro-batch follows its
own size, not that of the history, and a busy visitor's rows are added up before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickcart.operators.stats import running_counts
from clickcart.sources.storage import entries
from clickcart.streaming.incremental import start_with_disk_state

COUNTED = {"user_item_interaction_count": "itemid", "user_category_affinity": "category_id"}


def _totals(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each visitor by what they are counted with: (visitorid, counted, id, ``name``)."""
    ids = F.explode(F.array(*(F.struct(F.lit(count).alias("counted"), F.col(column).alias("id"))
                              for count, column in COUNTED.items())))
    return (rows.select("visitorid", ids.alias("of")).groupBy("visitorid", "of.counted", "of.id")
            .agg(F.count(F.lit(1)).alias(name)))


def count_arrivals(batch: DataFrame) -> DataFrame:
    """Rows of one micro-batch with their counts, given the totals after it (rows with ``total``)."""
    rows = batch.where(F.col("total").isNull()).drop("counted", "id", "total")
    after = batch.where(F.col("total").isNotNull()).select("visitorid", "counted", "id", "total").alias("after")
    new = _totals(rows, "arrived").alias("new")
    same = [F.col(f"after.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("visitorid", "counted", "id")]
    before = after.join(new, same).select(
        "after.*", (F.col("total") - F.col("arrived")).alias("before")).where("before > 0")
    out = running_counts(rows)
    for count, column in COUNTED.items():
        known = before.where(F.col("counted") == count).select(
            F.col("visitorid").alias("_visitor"), F.col("id").alias("_id"), "before")
        out = out.join(known, F.col("visitorid").eqNullSafe(F.col("_visitor")) & F.col(column).eqNullSafe(F.col("_id")),
                       "left")
        out = out.withColumn(count, F.col(count) + F.coalesce("before", F.lit(0))).drop("_visitor", "_id", "before")
    return out


def count_stream(rows: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Write each row of a stream once, with its counts, after its micro-batch.

    A micro-batch that is repeated after a stop starts from the same totals and replaces
    its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = os.path.join(table_dir, "arrived", f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(arrived)  # the state is asked once
        counted = count_arrivals(batch.sparkSession.read.schema(batch.schema).parquet(arrived))
        counted.write.mode("overwrite").parquet(os.path.join(table_dir, "counted", f"batch={batch_id}"))

    both = rows.unionByName(_totals(rows, "total"), allowMissingColumns=True)
    writer = (both.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write).trigger(availableNow=True))
    return start_with_disk_state(rows.sparkSession, writer.start)


def read_counted(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All rows that were given out."""
    path = os.path.join(table_dir, "counted")
    if not entries(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
