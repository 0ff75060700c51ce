"""Day-partitioned result tables.

Rows go to ``day=yyyyMMdd/batch=<id>/`` folders. A batch id names one logical
write (a micro-batch, a daily run, a replayed file); writing the same batch again
replaces exactly its own rows (dynamic partition overwrite), so reruns never
duplicate rows. Within a day, rows are range-partitioned and sorted by the
table's lookup keys, so a busy day is spread over many tasks and files while each
file stays sorted for data skipping.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.times import day_key
from zoneflow.session import at_once

EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("zone_id", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("dwell_seconds", T.LongType()),
])
TRANSITION_SCHEMA = T.StructType([
    T.StructField("transition_time", T.TimestampType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("from_zone_id", T.StringType()),
    T.StructField("from_zone_name", T.StringType()),
    T.StructField("to_zone_id", T.StringType()),
    T.StructField("to_zone_name", T.StringType()),
    T.StructField("travel_time_seconds", T.LongType()),
])
DENSITY_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("zone_id", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("vehicle_count", T.LongType()),
    T.StructField("route_ids", T.ArrayType(T.StringType())),
])
HISTORY_SCHEMA = (
    T.StructType().add("topic_partition", "integer").add("record_offset", "long").add("message_time", "timestamp")
    .add("event_time", "timestamp").add("entity_id", "string").add("trip_id", "string").add("route_id", "string")
    .add("vehicle_id", "string").add("latitude", "double").add("longitude", "double").add("bearing", "double")
    .add("current_status", "integer").add("stop_id", "string").add("messages", "long"))
QUARANTINE_SCHEMA = (
    T.StructType().add("topic_partition", "integer").add("record_offset", "long").add("message_time", "timestamp")
    .add("key", "string").add("value", "string").add("reason", "string"))


@dataclass(frozen=True)
class TableSpec:
    """Layout of one result table: schema, time column and in-day sort keys."""
    name: str
    schema: T.StructType
    time_col: str
    sort_keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ZONE_EVENTS = TableSpec("zone_events", EVENT_SCHEMA, "event_time",
                        ("zone_id", "vehicle_id", "event_time"))
ZONE_TRANSITIONS = TableSpec("zone_transitions", TRANSITION_SCHEMA, "transition_time",
                             ("from_zone_id", "to_zone_id", "transition_time"))
ZONE_DENSITY = TableSpec("zone_density", DENSITY_SCHEMA, "window_end", ("zone_id", "window_end"))
QUARANTINE = TableSpec("quarantined_messages", QUARANTINE_SCHEMA, "message_time", ("topic_partition", "record_offset"))
POSITION_HISTORY = TableSpec("position_history", HISTORY_SCHEMA, "event_time", ("vehicle_id", "event_time"))


def _partitioned(spec: TableSpec) -> T.StructType:
    return T.StructType(spec.schema.fields + [T.StructField("day", T.StringType()),
                                              T.StructField("batch", T.StringType())])


def _stored(spark: SparkSession, path: str, spec: TableSpec, folders: str = "") -> DataFrame:
    """Stored rows with ``day`` and ``batch``, without the marks of emptied folders."""
    rows = spark.read.schema(_partitioned(spec)).option("basePath", path).parquet(path + folders)
    return rows.where(F.col(spec.time_col).isNotNull() | F.col("day").isNull())


def _replace(rows: DataFrame, path: str, spec: TableSpec, old: DataFrame | None = None) -> None:
    """Write ``rows`` (with day and batch) over their folders and over those that ``old`` names.

    Spark replaces only folders that get rows, so each old folder also gets one row
    without values, which readers skip. All folders change in one commit.
    """
    if old is not None:
        marks = old.select("day", "batch").where("day IS NOT NULL").distinct()
        rows = rows.unionByName(marks, allowMissingColumns=True)
    (rows.repartitionByRange("day", *spec.sort_keys).sortWithinPartitions("day", "batch", *spec.sort_keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(path))


def write_table(df: DataFrame, path: str, spec: TableSpec, batch_id: str) -> None:
    """Write one batch of rows; rewriting the same ``batch_id`` replaces all its rows,
    also those of days that the new rows lack."""
    rows = (df.select(*spec.columns).withColumn("day", day_key(F.col(spec.time_col)))
            .withColumn("batch", F.lit(str(batch_id))))
    try:
        old = _stored(df.sparkSession, path, spec, f"/day=*/batch={batch_id}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        old = None
    _replace(rows, path, spec, old)


def write_geofence_tables(events: DataFrame, transitions: DataFrame, out_dir: str, batch_id: str) -> None:
    """Write a run's events (stamped with processing_time) and transitions to their tables."""
    stamped = events.withColumn("processing_time", F.current_timestamp())
    at_once(lambda: write_table(stamped, f"{out_dir}/zone_events", ZONE_EVENTS, batch_id),
            lambda: write_table(transitions, f"{out_dir}/zone_transitions", ZONE_TRANSITIONS, batch_id))


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A stored table with its columns and ``day``; the batch folder level is hidden."""
    return _stored(spark, path, spec).select(*spec.columns, "day")


def read_batches(spark: SparkSession, path: str, spec: TableSpec, batches: list[str]) -> DataFrame:
    """The rows of the named batches with their ``day`` and ``batch``; other folders aren't read."""
    return _stored(spark, path, spec).where(F.col("batch").isin(batches))


def stored_days(spark: SparkSession, path: str, spec: TableSpec) -> list[str]:
    """Days that hold rows, in order."""
    days = read_table(spark, path, spec).select("day").distinct().where("day IS NOT NULL")
    return sorted(r.day for r in days.collect())


def apply_retention(spark: SparkSession, path: str, spec: TableSpec, as_of: dt.datetime,
                    days: int = 7) -> list[str]:
    """Expire rows whose time plus ``days`` is not later than ``as_of`` (naive = UTC).

    Expired days are emptied and the boundary day is rewritten with its kept rows;
    files of later days stay as they are. Returns the days that changed.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = (as_of - dt.timedelta(days=days)).astimezone(dt.timezone.utc)
    due = _stored(spark, path, spec).where(F.col("day") <= cutoff.strftime("%Y%m%d"))
    alive = F.col(spec.time_col) > F.lit(cutoff)
    changed = sorted(r.day for r in due.where(~alive).select("day").distinct().collect())
    if changed:
        due = due.where(F.col("day").isin(changed))
        _replace(due.where(alive), path, spec, due)
    return changed


def drop_repeats(spark: SparkSession, path: str, spec: TableSpec, inserted: str = "processing_time") -> list[str]:
    """Store each row once where rows agree in all columns but ``inserted``; the one
    inserted first stays. Only days with repeats are rewritten; returns them."""
    same = [c for c in (*spec.columns, "day") if c != inserted]
    stored = _stored(spark, path, spec)
    repeated = stored.groupBy(*same).count().where("count > 1").select("day").distinct()
    changed = sorted(r.day for r in repeated.where("day IS NOT NULL").collect())
    if changed:
        due = stored.where(F.col("day").isin(changed))
        first = due.groupBy(*same).agg(F.min(F.struct(inserted, "batch")).alias("_first"))
        _replace(first.select(*same, "_first.*"), path, spec, due)
    return changed


def compact(spark: SparkSession, path: str, spec: TableSpec, day: str, into: str = "compacted") -> None:
    """Gather the batches of a finished day in one, so that many small writes leave few
    files. Those batches must not be written again."""
    due = _stored(spark, path, spec).where(F.col("day") == day)
    _replace(due.withColumn("batch", F.lit(into)), path, spec, due)
