"""Reports over the stored (or freshly computed) result tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.times import day_key, floor_seconds_between
from zoneflow.operators.density import zone_density
from zoneflow.operators.geofence import ORDER, Geofence
from zoneflow.operators.scan import chunk_of, previous_value, running_max
from zoneflow.operators.spatial import name_zones

HISTORY_COLUMNS = ["event_time", "vehicle_id", "zone_name", "event_type", "dwell_seconds"]


def vehicle_history(events: DataFrame, vehicle: str) -> DataFrame:
    """Zone events of one vehicle (exact id match) in time order."""
    return (events.where(F.col("vehicle_id") == F.lit(vehicle))
            .select(*HISTORY_COLUMNS).orderBy("event_time"))


def last_exited_vehicle(events: DataFrame) -> DataFrame:
    """One row (``vehicle_id``) naming the vehicle of the latest EXIT; ties go to the
    smallest id. Empty when there is no EXIT."""
    return (events.where(F.col("event_type") == "EXIT")
            .orderBy(F.desc("event_time"), F.asc("vehicle_id")).limit(1).select("vehicle_id"))


def last_exited_history(events: DataFrame) -> DataFrame:
    """History of the vehicle that made the most recent exit."""
    chosen = F.broadcast(last_exited_vehicle(events))  # one row at most
    return (events.join(chosen, "vehicle_id", "left_semi")
            .select(*HISTORY_COLUMNS).orderBy("event_time"))


def latest_alerts(events: DataFrame, n: int = 10, with_processing_time: bool = True) -> DataFrame:
    """The ``n`` most recent ALERT rows, all columns."""
    alerts = events.where(F.col("event_type") == "ALERT")
    if with_processing_time:
        order = [F.desc("event_time"), F.desc("processing_time"), F.asc("vehicle_id"),
                 F.asc("zone_id")]
    else:
        order = [F.desc("event_time"), F.asc("vehicle_id"), F.asc("zone_id"),
                 F.desc("dwell_seconds")]
    return alerts.orderBy(*order).limit(n)


def latest_density(density: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent density rows over all zones."""
    return density.orderBy(F.desc("window_end"), F.asc("zone_id"), F.desc("vehicle_count")).limit(n)


def latest_density_per_zone(density: DataFrame) -> DataFrame:
    """Every row of each zone's most recent window (repeats included).

    The latest window per zone is a grouped maximum (one row per zone, reduced
    map-side), joined back on zone and window, so a busy zone never lands in one
    task the way a per-zone ranking window would put it.
    """
    latest = density.groupBy("zone_id").agg(F.max("window_end").alias("window_end"))
    return density.join(latest, ["zone_id", "window_end"], "left_semi").select(*density.columns)


def top_transitions(transitions: DataFrame) -> DataFrame:
    """Count and mean travel time per pair of zone names, most frequent first."""
    return (transitions.groupBy("from_zone_name", "to_zone_name")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.avg(F.col("travel_time_seconds").cast("double")).alias("avg_time"))
            .orderBy(F.desc("cnt"), F.asc("from_zone_name"), F.asc("to_zone_name")))


def dwells_per_day(events: DataFrame) -> DataFrame:
    """Stored DWELL rows per zone and UTC day, to find where vehicles overstay."""
    return (events.where("event_type = 'DWELL'").groupBy("zone_id", day_key(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("dwell_events")))


def ranked(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add to distinct values with their number ``n`` how many rows of the group don't exceed
    them (``upto``) and how many it has (``total``), for ``percentile``."""
    group = Window.partitionBy(*keys)
    return counted.withColumn("upto", F.sum("n").over(group.orderBy(value))).withColumn("total", F.sum("n").over(group))


def percentile(value: str, p: int) -> Column:
    """Aggregate over ranked values: the smallest that at least ``p`` percent of the rows don't exceed."""
    return F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col(value)))


def dwell_statistics(events: DataFrame) -> DataFrame:
    """Visits per zone with the mean, exact median, 95th percentile and maximum of their
    seconds, to choose thresholds. A percentile is the smallest stored value that enough
    visits do not exceed. Visits of equal length are counted first, so a busy zone is
    ranked over its distinct lengths only."""
    lengths = (events.where("event_type = 'EXIT' AND dwell_seconds IS NOT NULL")
               .groupBy("zone_id", "dwell_seconds").agg(F.count(F.lit(1)).alias("n")))
    return ranked(lengths, ["zone_id"], "dwell_seconds").groupBy("zone_id").agg(
        F.sum("n").alias("visits"), (F.sum(F.col("dwell_seconds").cast("double") * F.col("n")) / F.sum("n")).alias("mean_seconds"),
        percentile("dwell_seconds", 50).alias("median_seconds"), percentile("dwell_seconds", 95).alias("p95_seconds"), F.max("dwell_seconds").alias("max_seconds"))


def route_headways(events: DataFrame) -> DataFrame:
    """Seconds between a vehicle's entry to a zone and the last entry before it by another
    vehicle of the same route. Rows without a vehicle or route id are left out. Days are
    scanned apart and linked, so a busy route never lies in one task."""
    keys, order = ["zone_id", "route_id"], ["event_time", "vehicle_id"]
    entries = (events.where("event_type = 'ENTER' AND vehicle_id <> 'unknown' AND route_id <> ''")
               .select(*keys, *order).distinct().withColumn("chunk", chunk_of(F.col("event_time"), 86_400)))
    stepped = previous_value(entries, keys, order, "chunk", F.struct(*order), "before")
    # The row before a run of one vehicle's entries is the answer for the whole run.
    other = F.when(F.col("before.vehicle_id") != F.col("vehicle_id"), F.col("before"))
    found = running_max(stepped, keys, order, "chunk", other, "other")
    return found.select("zone_id", "route_id", "vehicle_id", "event_time",
                        F.col("other.vehicle_id").alias("previous_vehicle_id"),
                        floor_seconds_between(F.col("event_time"), F.col("other.event_time")).alias("headway_seconds"))


def fleet_status(fence: Geofence) -> DataFrame:
    """Every vehicle's latest position, the zones it is in and since when."""
    last = (fence.stepped().groupBy("vehicle_id")
            .agg(F.max(F.struct(*ORDER, "event_time", "route_id", "latitude", "longitude", "zone_ids")).alias("p"))
            .select("vehicle_id", "p.*"))
    ping = ["vehicle_id", *ORDER]
    inside = fence.changes().where("change <> 'exited'").select(*ping, "start_us")
    since = F.timestamp_micros(F.min("start_us")).alias("inside_since")
    shown = ["vehicle_id", "route_id", "event_time", "latitude", "longitude", "zone_ids"]
    return last.join(inside, ping, "left").groupBy(*shown).agg(since)


def daily_zone_report(fence: Geofence) -> DataFrame:
    """One row per zone and UTC day with its vehicles, visits, overstays, greatest density
    and traffic from and to other zones; figures without rows are 0."""
    pairs = fence.stepped().select("event_time", "vehicle_id", "route_id", F.explode("zone_ids").alias("zone_id"))
    density = zone_density(pairs.withColumn("zone_name", F.lit("")))
    moves = fence.transitions()

    def per_day(rows: DataFrame, figure, name: str, time="event_time", zone: str = "zone_id") -> DataFrame:
        return rows.groupBy(F.col(zone).alias("zone_id"), day_key(F.to_timestamp(time)).alias("day")).agg(figure.alias(name))

    rows = F.count(F.lit(1))
    figures = [
        per_day(pairs, F.count_distinct("vehicle_id"), "vehicles"), per_day(fence.enters(), rows, "visits"),
        per_day(fence.alerts(), rows, "alerts"),
        per_day(density, F.max("vehicle_count"), "peak_vehicles", F.expr("window_end - INTERVAL 5 MINUTES")),
        per_day(moves, rows, "arrivals", "transition_time", "to_zone_id"),
        per_day(moves, rows, "departures", "transition_time", "from_zone_id"),
    ]
    names = [f.columns[-1] for f in figures]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    report = together.groupBy("zone_id", "day").agg(*[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in names])
    return name_zones(report, fence.catalogue, "zone_id", "zone_name").select("zone_id", "day", "zone_name", *names)
