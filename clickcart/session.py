"""Session helpers: the shared work folder and materialised intermediate tables.

Jobs that cut lineage or keep state (checkpoints, streaming progress, model
bundles, written feature tables) place them under the folder the session
names in ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local-mode session without it gets a fresh private
folder.
"""

from __future__ import annotations

import itertools
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        path = tempfile.mkdtemp(prefix="clickcart-")
        _LOCAL_DIRS[key] = path
        sc.setCheckpointDir(os.path.join(path, "checkpoints"))
    return _LOCAL_DIRS[key]


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder, unique to this run."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_FREEING = {"blocks": 0, "before": None}
_FREEING_LOCK = threading.Lock()


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes shuffled rows as soon as a job within this block has written its result.

    Blocks of several threads may overlap; the last one to end restores the setting.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _FREEING_LOCK:
        if not _FREEING["blocks"]:
            _FREEING["before"] = spark.conf.get(name, None)
        _FREEING["blocks"] += 1
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        with _FREEING_LOCK:
            _FREEING["blocks"] -= 1
            if not _FREEING["blocks"]:
                before = _FREEING["before"]
                spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes tables and reads them back; they exist until the block ends."""
    folder = new_output_dir(spark, "scratch")
    count = itertools.count()

    def write(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(count)}"
        with free_shuffles(spark):
            df.write.parquet(path)
        return spark.read.parquet(path)

    yield write
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Used for tables read by several later stages (statistics, candidates):
    they are computed once, the lineage is cut, the table survives the loss
    of executors, and later plans see its real size. Unlike an uncached
    ``checkpoint()``, the plan runs only once, and its shuffled rows are
    removed when the table is written.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark), "tables", uuid.uuid4().hex)
    with free_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_session(master: str = "local[*]", app: str = "clickcart", **conf) -> SparkSession:
    """A session with the settings this library relies on (for scripts and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Stages that run Python on executors (grouped-map and map-in-pandas) need
    the package there. The zip is built in a temporary folder of the calling
    process; ``addPyFile`` copies it to every executor. A cluster that installs
    the package on its executors gets an equivalent copy.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="clickcart-python-"), "clickcart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("clickcart", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
