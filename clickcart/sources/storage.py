"""Look at folders on any storage that Spark can read, by path or URI."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int
    modified_ms: int


def entries(spark: SparkSession, path: str) -> list[Entry]:
    """What lies in a folder, by name; a file is its own only entry; nothing if the path doesn't exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(target):
        return []
    found = [Entry(s.getPath().getName(), s.getPath().toString(), s.isDirectory(), s.getLen(), s.getModificationTime())
             for s in system.listStatus(target)]
    return sorted(found)


def files(spark: SparkSession, path: str) -> list[Entry]:
    """All files at or below a path."""
    out = []
    for e in entries(spark, path):
        out += files(spark, e.path) if e.is_folder else [e]
    return out


def is_file(spark: SparkSession, path: str) -> bool:
    found = entries(spark, path)
    return len(found) == 1 and not found[0].is_folder and found[0].name == path.rstrip("/").rsplit("/", 1)[-1]
