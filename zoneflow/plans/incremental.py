"""The geofence run once per UTC day, carrying each vehicle's state between runs.

Usable pings are first written once, partitioned by the UTC date of their event
time, so each daily run reads only its own partition. A day's run starts from the
state stored by the previous day (the zone set of each vehicle's last ping, its
open visits with their alert and last-DWELL marks, and its pending exit), appends
its events and transitions to the day-partitioned tables under the day's batch
id, and stores its end state for the next day. A visit open at midnight therefore
continues with its original entry, and a pending exit reaches the next day's
first entry. Each stored state also cuts the lineage between days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators.geofence import Geofence, GeofenceParams, GeofenceState
from zoneflow.operators.spatial import ZoneCatalogue, tag_zones
from zoneflow.plans.pipeline import message_pings
from zoneflow.session import at_once
from zoneflow.sinks.tables import write_geofence_tables
from zoneflow.functions.times import day_key

_STATE_PARTS = ("zone_sets", "visits", "alerted", "last_dwell", "pending")


def stage_pings_by_day(messages: DataFrame, path: str) -> list[str]:
    """Write usable pings partitioned by UTC event date; returns the dates present."""
    pings = message_pings(messages).withColumn("date", day_key(F.col("event_time")))
    pings.write.mode("overwrite").partitionBy("date").parquet(path)
    spark = messages.sparkSession
    dates = set()
    for f in spark.read.parquet(path).inputFiles():
        for part in f.split("/"):
            if part.startswith("date="):
                dates.add(part[5:])
    return sorted(dates)


def save_state(state: GeofenceState, path: str) -> GeofenceState:
    """Store a state and return it read back (lineage cut)."""
    spark = state.zone_sets.sparkSession
    frames = state.frames()
    at_once(*[partial(frames[name].write.mode("overwrite").parquet, f"{path}/{name}") for name in _STATE_PARTS])
    return load_state(spark, path)


def load_state(spark: SparkSession, path: str) -> GeofenceState:
    return GeofenceState(*[spark.read.parquet(f"{path}/{name}") for name in _STATE_PARTS])


def run_day(spark: SparkSession, staged: str, date: str, catalogue: ZoneCatalogue,
            state: GeofenceState | None, out_dir: str,
            params: GeofenceParams = GeofenceParams()) -> GeofenceState:
    """One daily run: events and transitions of ``date`` appended under batch
    ``date``; returns the stored end state."""
    pings = spark.read.parquet(staged).where(F.col("date") == date).drop("date")
    g = Geofence(tag_zones(pings, catalogue), catalogue, params, state=state)
    g.store_results()
    stored = f"{out_dir}/_state/{date}"
    at_once(lambda: write_geofence_tables(g.events(), g.transitions(), out_dir, date),
            lambda: save_state(g.end_state(), stored))
    g.release()
    return load_state(spark, stored)


def run_daily(spark: SparkSession, messages: DataFrame, catalogue: ZoneCatalogue, out_dir: str,
              params: GeofenceParams = GeofenceParams()) -> list[str]:
    """Run every date of ``messages`` in ascending order; returns the dates run."""
    staged = f"{out_dir}/_pings"
    dates = stage_pings_by_day(messages, staged)
    state = None
    for date in dates:
        state = run_day(spark, staged, date, catalogue, state, out_dir, params)
    return dates
