"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every zoneflow job relies on: UTC timestamps and adaptive execution
# (runtime broadcast decisions, partition coalescing, skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "zoneflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with zoneflow's defaults (overridable by ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings zoneflow needs on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints live below it, so they survive
    the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/zoneflow/{name}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of the shared file system that the caller made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def at_once(*jobs: Callable[[], object]) -> None:
    """Run independent Spark jobs side by side, so that small ones do not wait for each other."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(inheritable_thread_target(job)) for job in jobs]:
            done.result()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in a folder of the shared file system; none if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in the shared file system, at once or not at all."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    file.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(file)


class WorkTables:
    """Intermediate tables of one run, written below the shared folder.

    They are computed once, survive the loss of an executor, and later steps read only
    the columns they need.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        self._numbers = itertools.count(1)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write rows as a table and return it."""
        path = f"{self.path}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def clear(self) -> None:
        """Delete all tables of this run; frames that read them can no longer be used."""
        remove_folder(self.spark, self.path)
