"""Zone density: distinct vehicles and routes per zone in tumbling event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DENSITY_COLUMNS = ["window_end", "zone_id", "zone_name", "vehicle_count", "route_ids"]


def zone_density(pairs: DataFrame, window_seconds: int = 300) -> DataFrame:
    """One row per zone and epoch-aligned window with at least one ping-zone pair.

    ``pairs`` has zone_id, zone_name, vehicle_id, route_id, event_time. The window
    end is exclusive. ``vehicle_count`` counts distinct vehicle ids; ``route_ids``
    lists distinct non-empty routes sorted by code point.
    """
    size = window_seconds * 1_000_000
    end_us = (F.floor(F.unix_micros("event_time") / F.lit(size)) + 1) * F.lit(size)
    return window_density(pairs.withColumn("window_end", F.timestamp_micros(end_us.cast("bigint"))))


def window_density(pairs: DataFrame) -> DataFrame:
    """Density of pairs that carry their ``window_end``.

    Spark first reduces them to one row per zone, window and vehicle, so no task
    holds all vehicles of a busy zone.
    """
    return (pairs.groupBy("window_end", "zone_id")
            .agg(F.first("zone_name").alias("zone_name"), F.count_distinct("vehicle_id").alias("vehicle_count"),
                 F.sort_array(F.collect_set(F.nullif(F.col("route_id"), F.lit("")))).alias("route_ids"))
            .select(*DENSITY_COLUMNS))


def vehicles_in_windows(pairs: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Each vehicle and route once per zone and window, for streams: state holds one
    small row for each, and a window's rows are emitted together when it closes."""
    window = F.window("event_time", f"{window_seconds} seconds").alias("w")
    return (pairs.groupBy(window, "zone_id", "zone_name", "vehicle_id", "route_id").count()
            .select(F.col("w.end").alias("window_end"), "zone_id", "zone_name", "vehicle_id", "route_id"))


ARRIVAL = ["message_time", "topic_partition", "record_offset"]


def closing_arrivals(pings: DataFrame, window_seconds: int = 300, allowance_seconds: int = 10) -> DataFrame:
    """For each window of the pings that a stream would close: ``window_end`` and ``closed``,
    the arrival that closes it.

    Every topic partition has a watermark of its own, its greatest event time so far less
    the allowance, and the slowest one counts. So a window closes when the last partition
    gets its first ping from ``allowance_seconds`` after the window's end or later. That is
    a minimum for each partition and window, and no ping need be scanned in order.
    """
    size = window_seconds * 1_000_000

    def ends(micros):
        return F.floor(micros / F.lit(size)).cast("bigint")

    partitions = [r[0] for r in pings.select("topic_partition").distinct().collect()]
    time, partition = F.unix_micros("event_time"), F.col("topic_partition").alias("partition")
    reached = pings.groupBy(ends(time - allowance_seconds * 1_000_000).alias("end"), partition).agg(F.min(F.struct(*ARRIVAL)).alias("first"))
    asked = pings.select((ends(time) + 1).alias("end")).distinct().select(
        "end", F.explode(F.array(*[F.lit(p) for p in partitions])).alias("partition"), F.lit(True).alias("asked"))
    later = Window.partitionBy("partition").orderBy(F.desc("end"))
    passed = (reached.join(asked, ["end", "partition"], "full").withColumn("first", F.min("first").over(later.rangeBetween(Window.unboundedPreceding, 0)))
              .where("asked AND first IS NOT NULL"))
    closed = passed.groupBy("end").agg(F.count(F.lit(1)).alias("n"), F.max("first").alias("closed")).where(F.col("n") == len(partitions))
    return closed.select(F.timestamp_micros(F.col("end") * size).alias("window_end"), "closed")


def streamed_density(pairs: DataFrame, closed: DataFrame, window_seconds: int = 300) -> DataFrame:
    """The density that a stream stores: closed windows only, without pings that arrived after the closing."""
    size = window_seconds * 1_000_000
    end = (F.floor(F.unix_micros("event_time") / F.lit(size)) + 1).cast("bigint") * size
    on_time = pairs.withColumn("window_end", F.timestamp_micros(end)).join(closed, "window_end").where(F.struct(*ARRIVAL) <= F.col("closed"))
    return window_density(on_time)
