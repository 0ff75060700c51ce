"""Geofence properties: time chunks do not change results, visits agree with the
model, and alerts and dwell reports keep their spacing."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tests import model
from tests.conftest import read_rows
from zoneflow.operators import scan
from zoneflow.operators.geofence import GeofenceParams
from zoneflow.operators.spatial import ZoneCatalogue
from zoneflow.plans.pipeline import message_geofence
from zoneflow.sources.messages import read_messages
from zoneflow.sources.zones import read_zones


def _geofence(spark, d, **params):
    return message_geofence(read_messages(spark, f"{d}/position_messages.parquet"),
                            ZoneCatalogue(read_zones(spark, f"{d}/zones.parquet")),
                            GeofenceParams(**params))


def _rows(df):
    return sorted(tuple((x is None, x) for x in r) for r in df.collect())


def test_chunk_size_does_not_change_results(spark, odd):
    hour = _geofence(spark, odd)
    minute = _geofence(spark, odd, chunk_seconds=60)
    assert _rows(hour.events()) == _rows(minute.events())
    assert _rows(hour.transitions()) == _rows(minute.transitions())


def test_visits_match_model(spark, odd):
    zones = read_rows(f"{odd}/zones.parquet")
    pings = model.message_pings(read_rows(f"{odd}/position_messages.parquet"))
    events, _ = model.run_geofence(pings, zones)
    # rebuild visits from the model's events of each vehicle and zone
    per = defaultdict(list)
    for e in sorted(events, key=lambda e: (e[1], e[3], e[0], ["ENTER", "ALERT", "DWELL", "EXIT"].index(e[4]))):
        per[(e[1], e[3])].append(e)
    want = []
    for (vehicle, zone), evs in per.items():
        cur = None
        for e in evs:
            if e[4] == "ENTER":
                cur = [vehicle, zone, e[0], None, False, 0]
                want.append(cur)
            elif e[4] == "EXIT":
                cur[3] = e[0]
            elif e[4] == "ALERT":
                cur[4] = True
            elif e[4] == "DWELL":
                cur[5] += 1
    got = [[r.vehicle_id, r.zone_id, model.micros(r.enter_time),
            model.micros(r.exit_time) if r.exit_time else None, r.alerted, r.dwell_count]
           for r in _geofence(spark, odd).visits().collect()]
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_alert_and_dwell_spacing(spark, sf001):
    g = _geofence(spark, sf001)
    ev = g.events()
    alerts = ev.where("event_type = 'ALERT'")
    assert alerts.where(F.col("dwell_seconds") < 180).count() == 0
    dwells = ev.where("event_type = 'DWELL'").where(F.col("dwell_seconds") < 120)
    assert dwells.count() == 0
    assert ev.where("event_type = 'ENTER' AND dwell_seconds IS NOT NULL").count() == 0


def test_busy_vehicle_is_scanned_in_many_segments(spark, odd, monkeypatch):
    vehicle = "unknown"
    messages = read_messages(spark, f"{odd}/position_messages.parquet")
    catalogue = ZoneCatalogue(read_zones(spark, f"{odd}/zones.parquet"))
    results = []
    for rows in (10_000_000, 100):
        monkeypatch.setattr(scan, "SEGMENT_ROWS", rows)
        for arrival in (False, True):
            fence = message_geofence(messages, catalogue, arrival=arrival, vehicle=vehicle)
            results.append(_rows(fence.combined()))
    sizes = [r["count"] for r in fence.changes().groupBy("chunk").count().collect()]
    assert len(sizes) > 3 and max(sizes) < sum(sizes) / 2
    assert results[:2] == results[2:] and results[0] != results[1]
