"""Ordered scans per key that stay parallel when one key is huge.

A vehicle's pings form one ordered series, and one series (the shared 'unknown'
vehicle) can hold a large share of all rows. A plain window partitioned by the
key would put that whole series into one task. These helpers partition by the
key *and* a chunk instead, where chunks number the parts of a series in its order:
the scan runs inside each (key, chunk) and the first row of a chunk receives the
carried value of the chunks before it from a small summary table (one row per key
and chunk), which is itself scanned with a window per key. Initial values (state
from an earlier run) enter the summary as a chunk before all others.

``in_segments`` makes chunks of about equal numbers of rows, however they lie in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.times import MICROS
from zoneflow.session import WorkTables

# Chunk number placed before every real chunk; carries state of earlier runs.
FIRST_CHUNK = -(2 ** 62)
# Rows that one task scans in order.
SEGMENT_ROWS = 250_000


def chunk_of(ts: Column, chunk_seconds: int) -> Column:
    """Time chunk of a timestamp: epoch seconds divided by ``chunk_seconds``, floored."""
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * MICROS)).cast("bigint")


def in_segments(rows: DataFrame, tables: WorkTables, keys: list[str], order: list[str]) -> DataFrame:
    """Store rows in ranges of keys and order with about ``SEGMENT_ROWS`` each; ``chunk`` numbers them.

    Only a key with more rows than one range holds is in several. Rows are stored before
    they are divided too, because Spark reads them twice for that.
    """
    stored = tables.keep(rows)
    count = -(-stored.count() // SEGMENT_ROWS)
    if count <= 1:
        return stored.withColumn("chunk", F.lit(0).cast("bigint"))
    ranged = stored.repartitionByRange(count, *keys, *order)
    return tables.keep(ranged.withColumn("chunk", F.spark_partition_id().cast("bigint")))


def previous_value(df: DataFrame, keys: list[str], order: list[str], chunk: str,
                   value: Column, out: str, initial: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``value`` at the previous row of the same key in ``order``.

    The first row of a key gets the ``initial`` value for that key (a frame of
    ``keys`` and ``v``), or null.
    """
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    boxed = F.struct(value.alias("v"))
    d = (df.withColumn("_prev_in", F.lag(boxed).over(w))
         .withColumn("_is_last", F.lead(F.lit(True)).over(w).isNull())
         .withColumn("_box", boxed))
    last = d.where("_is_last").select(*keys, chunk, "_box")
    if initial is not None:
        last = last.unionByName(initial.select(
            *keys, F.lit(FIRST_CHUNK).cast("bigint").alias(chunk), F.struct(F.col("v")).alias("_box")))
    wk = Window.partitionBy(*keys).orderBy(chunk)
    carry = last.select(*keys, chunk, F.lag("_box").over(wk).alias("_carry"))
    return (d.join(carry, [*keys, chunk], "left")
            .withColumn(out, F.coalesce(F.col("_prev_in"), F.col("_carry"))["v"])
            .drop("_prev_in", "_is_last", "_box", "_carry"))


def running_max(df: DataFrame, keys: list[str], order: list[str], chunk: str,
                value: Column, out: str, initial: DataFrame | None = None, own: bool = True) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` of the key up to each row, across
    chunks, that row's ``own`` included or not; ``initial`` (``keys`` and ``v``) counts
    as earlier."""
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    d = (df.withColumn("_in", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumn("_upto", F.col("_in") if own else F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("_is_last", F.lead(F.lit(True)).over(Window.partitionBy(*keys, chunk)
                                                          .orderBy(*order)).isNull()))
    last = d.where("_is_last").select(*keys, chunk, F.col("_in").alias("_m"))
    if initial is not None:
        last = last.unionByName(initial.select(
            *keys, F.lit(FIRST_CHUNK).cast("bigint").alias(chunk), F.col("v").alias("_m")))
    wk = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, chunk, F.max("_m").over(wk).alias("_carry"))
    return (d.join(carry, [*keys, chunk], "left")
            .withColumn(out, F.greatest(F.col("_upto"), F.col("_carry")))
            .drop("_in", "_upto", "_is_last", "_carry"))
