"""Ready-made jobs over a folder of source tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``position_messages``, ``feed_snapshots``, ``zones``,
``zone_event_log``, ``zone_transition_log`` and ``zone_density_log``, and returns
a DataFrame. Jobs that store tables write below the session's shared folder
(``spark.checkpoint.dir``) in a fresh folder per run and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators.density import closing_arrivals, streamed_density, zone_density
from zoneflow.operators.geofence import (COMBINED_COLUMNS, EVENT_COLUMNS, GeofenceParams,
                                         combine)
from zoneflow.operators.spatial import ZoneCatalogue, join_zones, tag_zones
from zoneflow.operators.spatial import zone_distances as distances_to_zones
from zoneflow.plans import planning, reports
from zoneflow.plans.history import PositionHistory
from zoneflow.plans.pipeline import message_geofence, message_zone_pairs
from zoneflow.session import WorkTables, apply_defaults, new_work_dir, shared_dir
from zoneflow.sinks.tables import (POSITION_HISTORY, QUARANTINE, ZONE_DENSITY, ZONE_EVENTS, ZONE_TRANSITIONS,
                                   TableSpec, apply_retention, drop_repeats, read_table, write_geofence_tables, write_table)
from zoneflow.sources.messages import (PARSED_COLUMNS, PING_COLUMNS, distinct_readings, invalid_messages,
                                       normalize_positions, parse_messages, read_messages)
from zoneflow.sources.zones import read_zones
from zoneflow.streaming.ingest import publish_batch

# The unknown-vehicle id that all id-less pings share.
UNKNOWN_VEHICLE = "unknown"
# Retention instant used by the stored-table maintenance jobs.
RETENTION_AS_OF = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)


def _messages(spark: SparkSession, d: str) -> DataFrame:
    apply_defaults(spark)
    return read_messages(spark, f"{d}/position_messages.parquet")


def _catalogue(spark: SparkSession, d: str) -> ZoneCatalogue:
    return ZoneCatalogue(read_zones(spark, f"{d}/zones.parquet"))


def _log(spark: SparkSession, d: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{d}/{name}.parquet")


# -- messages -----------------------------------------------------------------

def parsed_positions(spark: SparkSession, d: str) -> DataFrame:
    return parse_messages(_messages(spark, d)).select(*PARSED_COLUMNS)


def usable_pings(spark: SparkSession, d: str) -> DataFrame:
    return normalize_positions(parse_messages(_messages(spark, d))).select(*PING_COLUMNS)


def quarantined_messages(spark: SparkSession, d: str) -> DataFrame:
    """Messages that the jobs cannot use, stored in a table of their own; returns its rows."""
    return _stored_batch(spark, invalid_messages(_messages(spark, d)), QUARANTINE).drop("day")


def position_history_job(spark: SparkSession, d: str) -> DataFrame:
    """Every usable reading once, stored by day so that jobs can replay the topic after
    its messages have expired; returns the stored rows."""
    return _stored_batch(spark, distinct_readings(_messages(spark, d)), POSITION_HISTORY)


def position_history_updates(spark: SparkSession, d: str) -> DataFrame:
    """The history kept up to date by one run for each day of messages, whose load also holds
    the day before once more; returns what every run changed."""
    messages = _messages(spark, d)
    history = PositionHistory(spark, f"{new_work_dir(spark, 'history_updates')}/{POSITION_HISTORY.name}")
    days = sorted(r.day for r in messages.select(F.to_date("message_time").alias("day")).distinct().collect())
    for before, day in zip(days[:1] + days, days):
        sent = [(F.col("message_time") >= F.lit(x).cast("timestamp")) & (F.col("message_time") < F.lit(x + dt.timedelta(1)).cast("timestamp"))
                for x in (before, day)]
        history.merge(messages.where(sent[0] | sent[1]), day.strftime("%Y%m%d"))
    return history.changes()


def topic_health(spark: SparkSession, d: str) -> DataFrame:
    return planning.topic_health(_messages(spark, d), WorkTables(spark, "topic_health"))


def _stored_batch(spark: SparkSession, rows: DataFrame, spec: TableSpec) -> DataFrame:
    path = f"{new_work_dir(spark, spec.name)}/{spec.name}"
    write_table(rows, path, spec, "batch")
    return read_table(spark, path, spec)


# -- spatial ------------------------------------------------------------------

def ping_zone_distances(spark: SparkSession, d: str) -> DataFrame:
    pings = normalize_positions(parse_messages(_messages(spark, d)))
    return distances_to_zones(pings, _catalogue(spark, d)).select(
        "topic_partition", "record_offset", "zone_id", "vehicle_id", "event_time", "distance_m",
        "inside")


def ping_zone_tags(spark: SparkSession, d: str) -> DataFrame:
    pings = normalize_positions(parse_messages(_messages(spark, d)))
    return tag_zones(pings, _catalogue(spark, d)).select(
        "topic_partition", "record_offset", "vehicle_id", "route_id", "event_time", "zone_ids")


def ping_zone_pairs(spark: SparkSession, d: str) -> DataFrame:
    return message_zone_pairs(_messages(spark, d), _catalogue(spark, d)).select(
        "topic_partition", "record_offset", "zone_id", "zone_name", "vehicle_id", "route_id",
        "event_time")


# -- geofence -----------------------------------------------------------------

def _geofence(spark: SparkSession, d: str, arrival: bool = False):
    return message_geofence(_messages(spark, d), _catalogue(spark, d), GeofenceParams(),
                            arrival=arrival)


def vehicle_zone_changes(spark: SparkSession, d: str) -> DataFrame:
    c = _geofence(spark, d).changes()
    return c.select(F.col("seq_a").cast("int").alias("topic_partition"),
                    F.col("seq_b").alias("record_offset"), "vehicle_id", "event_time", "zone_id",
                    "change", F.timestamp_micros("start_us").alias("visit_start"))


def detected_zone_events(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d).events()


def detected_enters(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d).enters()


def detected_exits(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d).exits()


def detected_dwells(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d).dwells()


def detected_alerts(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d).alerts()


def detected_transitions(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d).transitions()


def detected_visits(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d).visits()


def arrival_order_geofence(spark: SparkSession, d: str) -> DataFrame:
    return _geofence(spark, d, arrival=True).combined()


def geofence_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Geofence over the messages, stored as two day-partitioned tables; returns
    the stored rows of both. A rerun into the same ``out_dir`` replaces its rows."""
    g = _geofence(spark, d)
    work = out_dir or new_work_dir(spark, "geofence_job")
    write_geofence_tables(g.events(), g.transitions(), work, "batch")
    g.release()
    return stored_geofence(spark, work)


def stored_geofence(spark: SparkSession, out_dir: str) -> DataFrame:
    events = read_table(spark, f"{out_dir}/zone_events", ZONE_EVENTS).select(*EVENT_COLUMNS)
    transitions = read_table(spark, f"{out_dir}/zone_transitions", ZONE_TRANSITIONS)
    return combine(events, transitions).select(*COMBINED_COLUMNS)


def daily_incremental_geofence(spark: SparkSession, d: str) -> DataFrame:
    """The geofence run day by day with carried state; returns all stored rows."""
    from zoneflow.plans.incremental import run_daily

    work = new_work_dir(spark, "geofence_daily")
    run_daily(spark, _messages(spark, d), _catalogue(spark, d), work)
    return stored_geofence(spark, work)


def vehicle_history_from_messages(spark: SparkSession, d: str) -> DataFrame:
    fence = message_geofence(_messages(spark, d), _catalogue(spark, d), vehicle=UNKNOWN_VEHICLE)
    return reports.vehicle_history(fence.events(), UNKNOWN_VEHICLE)


def latest_alerts_from_messages(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_alerts(_geofence(spark, d).alerts(), 10, with_processing_time=False)


def top_transitions_from_messages(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_transitions(_geofence(spark, d).transitions())


def fleet_status(spark: SparkSession, d: str) -> DataFrame:
    return reports.fleet_status(_geofence(spark, d))


def daily_zone_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.daily_zone_report(_geofence(spark, d))


def vehicle_mileage(spark: SparkSession, d: str) -> DataFrame:
    return planning.vehicle_mileage(_messages(spark, d), WorkTables(spark, "vehicle_mileage"))


def zone_candidates(spark: SparkSession, d: str) -> DataFrame:
    return planning.zone_candidates(_messages(spark, d), _catalogue(spark, d), WorkTables(spark, "zone_candidates"))


# -- density ------------------------------------------------------------------

def density_job(spark: SparkSession, d: str) -> DataFrame:
    """Five-minute zone density, stored day-partitioned; returns the stored rows."""
    density = zone_density(message_zone_pairs(_messages(spark, d), _catalogue(spark, d)))
    work = new_work_dir(spark, "density_job")
    write_table(density, f"{work}/zone_density", ZONE_DENSITY, "batch")
    return read_table(spark, f"{work}/zone_density", ZONE_DENSITY).drop("day")


def density_by_partition_watermark(spark: SparkSession, d: str) -> DataFrame:
    """The density that a stream with a watermark for each topic partition stores, ping by ping;
    pings that it would drop as late are left out. Returns the stored rows."""
    pings = normalize_positions(parse_messages(_messages(spark, d)), keep=["message_time"])
    pings = WorkTables(spark, "partition_watermark").keep(pings)
    density = streamed_density(join_zones(pings, _catalogue(spark, d)), closing_arrivals(pings))
    return _stored_batch(spark, density, ZONE_DENSITY).drop("day")


# -- streams ------------------------------------------------------------------

def table_glob(d: str, name: str) -> str:
    """A glob naming one table file, as file streams need a folder or pattern."""
    return f"{d}/{name}.parque[t]"


def geofence_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """The streaming geofence over the message table, run until it is caught up;
    returns the stored events and transitions."""
    from zoneflow.sources.messages import read_message_stream
    from zoneflow.streaming.geofence import start_geofence_stream

    apply_defaults(spark)
    work = new_work_dir(spark, "geofence_stream")
    messages = read_message_stream(spark, table_glob(d, "position_messages"), base_path=d)
    query = start_geofence_stream(messages, _catalogue(spark, d), f"{work}/tables",
                                  f"{work}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return stored_geofence(spark, f"{work}/tables")


def density_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """The streaming density job over the message table, run until caught up;
    returns the closed windows it stored."""
    from zoneflow.sources.messages import read_message_stream
    from zoneflow.streaming.density import start_density_stream

    apply_defaults(spark)
    work = new_work_dir(spark, "density_stream")
    messages = read_message_stream(spark, table_glob(d, "position_messages"), base_path=d)
    query = start_density_stream(messages, _catalogue(spark, d), f"{work}/zone_density",
                                 f"{work}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return read_table(spark, f"{work}/zone_density", ZONE_DENSITY).drop("day")


# -- feed snapshots -----------------------------------------------------------


# -- stored tables ------------------------------------------------------------

def _store(spark: SparkSession, d: str, log: str, spec: TableSpec) -> DataFrame:
    rows = _log(spark, d, log)
    path = f"{new_work_dir(spark, 'store_' + spec.name)}/{spec.name}"
    write_table(rows, path, spec, batch_id=log)
    write_table(rows, path, spec, batch_id=log)  # a rerun of the same batch replaces it
    return read_table(spark, path, spec)


def store_zone_events(spark: SparkSession, d: str) -> DataFrame:
    return _store(spark, d, "zone_event_log", ZONE_EVENTS)


def store_zone_transitions(spark: SparkSession, d: str) -> DataFrame:
    return _store(spark, d, "zone_transition_log", ZONE_TRANSITIONS)


def store_zone_density(spark: SparkSession, d: str) -> DataFrame:
    return _store(spark, d, "zone_density_log", ZONE_DENSITY)


def deduplicate_zone_events(spark: SparkSession, d: str) -> DataFrame:
    """Store the event log as a table and repair it, so that each event is stored once."""
    path = f"{new_work_dir(spark, 'deduplicate')}/{ZONE_EVENTS.name}"
    write_table(_log(spark, d, "zone_event_log"), path, ZONE_EVENTS, batch_id="log")
    drop_repeats(spark, path, ZONE_EVENTS)
    return read_table(spark, path, ZONE_EVENTS).drop("day")


def _expire(spark: SparkSession, d: str, log: str, spec: TableSpec) -> DataFrame:
    path = f"{new_work_dir(spark, 'expire_' + spec.name)}/{spec.name}"
    write_table(_log(spark, d, log), path, spec, batch_id=log)
    apply_retention(spark, path, spec, RETENTION_AS_OF)
    return read_table(spark, path, spec).select(*spec.columns)


def expire_zone_events(spark: SparkSession, d: str) -> DataFrame:
    return _expire(spark, d, "zone_event_log", ZONE_EVENTS)


def expire_zone_transitions(spark: SparkSession, d: str) -> DataFrame:
    return _expire(spark, d, "zone_transition_log", ZONE_TRANSITIONS)


def expire_zone_density(spark: SparkSession, d: str) -> DataFrame:
    return _expire(spark, d, "zone_density_log", ZONE_DENSITY)


# -- reports over stored logs -------------------------------------------------

def unknown_vehicle_history(spark: SparkSession, d: str) -> DataFrame:
    return reports.vehicle_history(_log(spark, d, "zone_event_log"), UNKNOWN_VEHICLE)


def last_exited_vehicle_history(spark: SparkSession, d: str) -> DataFrame:
    return reports.last_exited_history(_log(spark, d, "zone_event_log"))


def latest_alerts(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_alerts(_log(spark, d, "zone_event_log"), 10)


def latest_density(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_density(_log(spark, d, "zone_density_log"), 20)


def latest_density_per_zone(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_density_per_zone(_log(spark, d, "zone_density_log"))


def top_transitions(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_transitions(_log(spark, d, "zone_transition_log"))


def dwells_per_day(spark: SparkSession, d: str) -> DataFrame:
    return reports.dwells_per_day(_log(spark, d, "zone_event_log"))


def dwell_statistics(spark: SparkSession, d: str) -> DataFrame:
    return reports.dwell_statistics(_log(spark, d, "zone_event_log"))


def route_headways(spark: SparkSession, d: str) -> DataFrame:
    return reports.route_headways(_log(spark, d, "zone_event_log"))


def route_transfers(spark: SparkSession, d: str) -> DataFrame:
    return planning.route_transfers(_log(spark, d, "zone_event_log"), WorkTables(spark, "route_transfers"))


def travel_time_forecast(spark: SparkSession, d: str) -> DataFrame:
    return planning.travel_time_forecast(_log(spark, d, "zone_transition_log"))
