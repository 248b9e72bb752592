"""Readers for the shop's raw tables.

A *data directory* holds one Parquet dataset per table name
(``visitor_events.parquet``, ``item_properties_1.parquet`` ...). The readers
also accept the original CSV exports, always with a declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickcart import schemas

TABLE_SCHEMAS = {
    "visitor_events": schemas.VISITOR_EVENTS,
    "item_properties_1": schemas.ITEM_PROPERTIES,
    "item_properties_2": schemas.ITEM_PROPERTIES,
    "user_factors": schemas.USER_FACTORS,
    "item_factors": schemas.ITEM_FACTORS,
    "recommend_requests": schemas.RECOMMEND_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data directory with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV with a declared schema, matching columns by header name.

    Spark applies a CSV schema by position, so the declared fields are first
    arranged in the file's header order; the result has the declared order.
    Columns the schema does not declare are read as strings and dropped.
    """
    header = spark.read.option("header", True).csv(path).columns
    declared = {f.name: f for f in schema.fields}
    missing = [n for n in declared if n not in header]
    if missing:
        raise ValueError(f"{path}: header lacks declared columns {missing}")
    ordered = T.StructType([declared.get(n, T.StructField(n, T.StringType())) for n in header])
    df = spark.read.schema(ordered).option("header", True).option("mode", "FAILFAST").csv(path)
    return df.select(*schema.fieldNames())


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw events (Parquet, or CSV with a header) with the declared schema.

    In CSV the timestamp stays text (epoch milliseconds or a date-time);
    ``clean_events`` parses either form.
    """
    if fmt == "csv":
        text_time = T.StructType([
            T.StructField(f.name, T.StringType()) if f.name == "timestamp" else f
            for f in schemas.VISITOR_EVENTS.fields
        ])
        return read_csv_by_header(spark, path, text_time)
    return spark.read.schema(schemas.VISITOR_EVENTS).parquet(path)


def read_item_properties(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Scan every property shard as one table; repeated rows are kept."""
    if fmt == "csv":
        shards = [read_csv_by_header(spark, p, schemas.ITEM_PROPERTIES) for p in paths]
    else:
        shards = [spark.read.schema(schemas.ITEM_PROPERTIES).parquet(p) for p in paths]
    return union_shards(*shards)


def union_shards(*dfs: DataFrame) -> DataFrame:
    """Concatenate shards by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


class ShopTables:
    """The raw tables of one data directory, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def events(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "visitor_events")

    def properties(self) -> DataFrame:
        return read_item_properties(
            self.spark,
            [table_path(self.data_dir, "item_properties_1"), table_path(self.data_dir, "item_properties_2")],
        )

    def user_factors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "user_factors")

    def item_factors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "item_factors")

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "recommend_requests")
