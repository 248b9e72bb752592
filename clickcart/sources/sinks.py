"""Writers: feature tables, reports, exported recommendations.

Every writer replaces its target (mode ``overwrite``), so rerunning a job after
a stop never appends to half-written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing any earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_features(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write a metric report as CSV with a header (a report is one small row)."""
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def export_json(records: DataFrame, path: str) -> None:
    """Write one JSON record per row (nested arrays and structs kept)."""
    records.write.mode("overwrite").json(path)
