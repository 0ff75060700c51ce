"""Intermediate tables in the shared folder, totals along an order, and group lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.session import new_work_dir

#: A group with at least this share of all rows is looked up by broadcast: there are at most as many as its inverse.
HOT_SHARE = 0.001
#: Whether shuffle files go when their query ends, instead of when Spark's driver next collects its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkFolder:
    """Tables that one run writes so that later steps neither recompute nor lose them with an executor."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        self._written: dict[int, str] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write rows as Parquet and read them back."""
        path = f"{self.path}/{len(self._written)}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            rows.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        kept = self.spark.read.schema(rows.schema).parquet(path)
        self._written[len(self._written)] = path
        kept.work_path = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that this run wrote and that no later result reads."""
        path = kept.work_path
        if path not in self._written.values():
            raise ValueError(f"{path} was not written by this run")
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def running_totals(work: WorkFolder, rows: DataFrame, order: Sequence[Column], amounts: Sequence[str]) -> DataFrame:
    """Add before_<amount>: the sum of that column over all rows that come earlier in the order.

    The rows are range-partitioned once; each range adds up its own rows and receives
    the total of the ranges before it, so no task sees more than one range.
    """
    names = [f"_order{i}" for i in range(len(order))]
    ranged = rows.withColumns(dict(zip(names, order, strict=True)))
    ranged = ranged.repartitionByRange(*[F.col(n).asc_nulls_last() for n in names])
    kept = work.keep(ranged.withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("_range").agg(*[F.sum(a).alias(a) for a in amounts])
    starts = starts.select("_range", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_start_{a}") for a in amounts])
    within = (
        Window.partitionBy("_range").orderBy(*[F.col(n).asc_nulls_last() for n in names])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row for each range: never more than there are shuffle partitions.
    added = kept.join(F.broadcast(starts), "_range").withColumns(
        {f"before_{a}": F.col(f"_start_{a}") + F.coalesce(F.sum(a).over(within), F.lit(0)) for a in amounts}
    )
    return added.drop("_range", *names, *[f"_start_{a}" for a in amounts])


def with_groups(rows: DataFrame, groups: DataFrame, key: Sequence[str], total: int) -> DataFrame:
    """Join each row to its group, where one group may hold a large share of all rows.

    groups has one row for each key and its number of rows in group_size. Groups with
    at least HOT_SHARE of all rows number at most 1 / HOT_SHARE and are broadcast; the
    others are joined by their key, where none is large.
    """
    hot = F.col("group_size") >= max(1.0, total * HOT_SHARE)
    few = F.broadcast(groups.where(hot))
    return rows.join(few, list(key)).unionByName(
        rows.join(F.broadcast(groups.where(hot).select(*key)), list(key), "left_anti").join(groups.where(~hot), list(key))
    )


def bound_batches(spark: SparkSession, rows: int = 2000, size: str = "8m") -> None:
    """Hand Python workers small batches, so that very long texts do not fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
