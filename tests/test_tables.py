"""Stored tables: day folders, rerun safety, retention, repairs and compaction."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from zoneflow.session import new_work_dir
from zoneflow.sinks.tables import (ZONE_EVENTS, apply_retention, compact, drop_repeats, read_table, stored_days,
                                   write_table)


@pytest.fixture
def log(spark, odd):
    return spark.read.parquet(f"{odd}/zone_event_log.parquet")


@pytest.fixture
def path(spark):
    return f"{new_work_dir(spark, 'test_tables')}/zone_events"


def _rows(df):
    return sorted(df.select(*ZONE_EVENTS.columns).collect(), key=str)


def _files(path, first_day):
    return {(f, f.stat().st_mtime_ns) for f in Path(path.removeprefix("file:")).glob("day=*/*/*.parquet")
            if f.parts[-3] >= f"day={first_day}"}


def test_rerun_replaces_the_whole_batch(spark, log, path):
    write_table(log, path, ZONE_EVENTS, "b1")
    write_table(log.limit(10), path, ZONE_EVENTS, "b2")  # another batch adds rows
    assert read_table(spark, path, ZONE_EVENTS).count() == log.count() + 10
    write_table(log.limit(0), path, ZONE_EVENTS, "b2")
    assert _rows(read_table(spark, path, ZONE_EVENTS)) == _rows(log)
    fewer = log.where("event_time >= '2026-03-08'")
    write_table(fewer, path, ZONE_EVENTS, "b1")
    assert _rows(read_table(spark, path, ZONE_EVENTS)) == _rows(fewer)
    assert stored_days(spark, path, ZONE_EVENTS)[0] == "20260308"


def test_retention_touches_only_expired_days(spark, log, path):
    write_table(log, path, ZONE_EVENTS, "b1")
    later = _files(path, "20260306")
    as_of = dt.datetime(2026, 3, 12, 12, tzinfo=dt.timezone.utc)
    changed = apply_retention(spark, path, ZONE_EVENTS, as_of)
    assert changed[-1] == "20260305"
    cutoff = F.lit(dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc))
    assert _rows(read_table(spark, path, ZONE_EVENTS)) == _rows(log.where(F.col("event_time") > cutoff))
    assert later and _files(path, "20260306") == later
    assert apply_retention(spark, path, ZONE_EVENTS, as_of) == []


def test_repeats_are_dropped_once(spark, log, path):
    write_table(log, path, ZONE_EVENTS, "b1")
    write_table(log.limit(50).withColumn("processing_time", F.lit(None).cast("timestamp")), path, ZONE_EVENTS, "b2")
    write_table(log.limit(50).withColumn("processing_time", F.expr("processing_time + INTERVAL 1 HOUR")),
                path, ZONE_EVENTS, "b2")
    assert drop_repeats(spark, path, ZONE_EVENTS)
    same = [c for c in log.columns if c != "processing_time"]
    want = log.groupBy(*same).agg(F.min("processing_time").alias("processing_time"))
    assert _rows(read_table(spark, path, ZONE_EVENTS)) == _rows(want)
    assert drop_repeats(spark, path, ZONE_EVENTS) == []


def test_compaction_keeps_rows(spark, log, path):
    write_table(log, path, ZONE_EVENTS, "b1")
    write_table(log, path, ZONE_EVENTS, "b2")
    before = _rows(read_table(spark, path, ZONE_EVENTS))
    compact(spark, path, ZONE_EVENTS, "20260305")
    assert _rows(read_table(spark, path, ZONE_EVENTS)) == before
