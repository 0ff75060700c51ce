"""Streaming jobs: equality with the sequential model and with batch results,
independence from the micro-batch split, restarts, and watermark behaviour."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import model
from tests.conftest import read_rows
from zoneflow.operators.spatial import ZoneCatalogue
from zoneflow.plans import queries as q
from zoneflow.session import new_work_dir
from zoneflow.sinks.tables import ZONE_DENSITY, read_table
from zoneflow.sources.messages import read_message_stream
from zoneflow.sources.zones import read_zones, zones_frame
from zoneflow.streaming.density import start_density_stream
from zoneflow.streaming.geofence import start_geofence_stream


def _combined(df):
    return sorted(tuple((x is None, x) for x in (
        r.kind, model.micros(r.event_time), r.vehicle_id, r.route_id, r.zone_id, r.event_type,
        r.dwell_seconds, r.from_zone_id, r.to_zone_id, r.travel_time_seconds)) for r in df.collect())


def _model_combined(events, transitions):
    rows = [("zone_event", t, v, rt, z, ty, d, None, None, None)
            for t, v, rt, z, ty, _la, _lo, d in events]
    rows += [("zone_transition", t, v, rt, None, None, None, f, to, tt)
             for t, v, rt, f, to, tt in transitions]
    return sorted(tuple((x is None, x) for x in r) for r in rows)


def test_geofence_stream_matches_model(spark, odd):
    zones = read_rows(f"{odd}/zones.parquet")
    pings = model.message_pings(read_rows(f"{odd}/position_messages.parquet"))
    ev, tr = model.run_geofence(pings, zones, arrival=True, ignore_late=True)
    assert _combined(q.geofence_stream_job(spark, odd)) == _model_combined(ev, tr)


def _split_messages(src, folder, parts):
    """Write the message table as ``parts`` files in arrival order."""
    table = pq.read_table(src).sort_by([("message_time", "ascending"),
                                        ("topic_partition", "ascending"),
                                        ("record_offset", "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        # the file source takes new files in modification-time order
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_geofence_stream_split_and_restart(spark, sf001, tmp_path):
    src = tmp_path / "messages"
    _split_messages(f"{sf001}/position_messages.parquet", str(src), 6)
    cat = ZoneCatalogue(read_zones(spark, f"{sf001}/zones.parquet"))
    work = new_work_dir(spark, "test_stream_restart")
    # first run: two micro-batches only, then stop
    first = start_geofence_stream(
        read_message_stream(spark, str(src), max_files_per_trigger=1), cat, f"{work}/tables",
        f"{work}/ck", trigger={"processingTime": "0 seconds"})
    while len([p for p in first.recentProgress if p["numInputRows"] > 0]) < 2:
        first.awaitTermination(0.5)
    first.stop()
    # restart from the checkpoint and finish
    again = start_geofence_stream(
        read_message_stream(spark, str(src), max_files_per_trigger=2), cat, f"{work}/tables",
        f"{work}/ck", trigger={"availableNow": True})
    again.awaitTermination()
    got = _combined(q.stored_geofence(spark, f"{work}/tables"))
    one_batch = _combined(q.geofence_stream_job(spark, sf001))
    assert got == one_batch


def _write_pings(folder, rows):
    """Write made-up messages (a second, vehicle, in_zone) as one new file."""
    base = 1_772_400_000
    recs = []
    for sec, vehicle, inside in rows:
        lat, lon = (44.329238, -70.982757) if inside else (44.0, -71.5)
        value = ('{"vehicle_id": "%s", "route_id": "L1", "latitude": %r, "longitude": %r, '
                 '"timestamp": %d}' % (vehicle, lat, lon, base + sec))
        recs.append({"topic_partition": 0, "record_offset": sec, "message_time":
                     dt.datetime.fromtimestamp(base + sec, dt.timezone.utc), "topic": "t",
                     "key": vehicle, "value": value})
    schema = pa.schema([("topic_partition", pa.int32()), ("record_offset", pa.int64()),
                        ("message_time", pa.timestamp("us", tz="UTC")), ("topic", pa.string()),
                        ("key", pa.string()), ("value", pa.string())])
    pq.write_table(pa.Table.from_pylist(recs, schema), f"{folder}/{uuid.uuid4().hex}.parquet")


def test_density_stream_watermark(spark, tmp_path):
    # base second 1_772_400_000 is a multiple of 300, so windows start at 0, 300, 600
    zones = zones_frame(spark, [("harbor_terminal", "Harbor Terminal", 44.329238, -70.982757, 210.0)])
    cat = ZoneCatalogue(zones)
    src = tmp_path / "in"
    os.makedirs(src)
    work = new_work_dir(spark, "test_density_wm")
    table = f"{work}/zone_density"

    def run_batch(rows):
        _write_pings(str(src), rows)
        qy = start_density_stream(read_message_stream(spark, str(src)), cat, table,
                                  f"{work}/ck", trigger={"availableNow": True})
        qy.awaitTermination()

    def stored():
        return sorted((int(r.window_end.timestamp()) - 1_772_400_000, r.vehicle_count)
                      for r in read_table(spark, table, ZONE_DENSITY).collect())

    run_batch([(10, "a", True), (309, "b", True)])
    run_batch([(20, "c", True)])  # old, but its window is still open
    run_batch([(310, "b", True)])
    assert stored() == [(300, 2)]
    run_batch([(30, "d", True)])  # its window has closed: dropped as late
    run_batch([(400, "x", False), (700, "e", True)])
    assert stored() == [(300, 2), (600, 1)]


def test_out_of_zone_ping_closes_window(spark, tmp_path):
    zones = zones_frame(spark, [("harbor_terminal", "Harbor Terminal", 44.329238, -70.982757, 210.0)])
    src = tmp_path / "in"
    os.makedirs(src)
    _write_pings(str(src), [(10, "a", True), (400, "z", False)])
    work = new_work_dir(spark, "test_density_oz")
    qy = start_density_stream(read_message_stream(spark, str(src)), ZoneCatalogue(zones),
                              f"{work}/zone_density", f"{work}/ck", trigger={"availableNow": True})
    qy.awaitTermination()
    rows = read_table(spark, f"{work}/zone_density", ZONE_DENSITY).collect()
    assert [(int(r.window_end.timestamp()) - 1_772_400_000, r.vehicle_count) for r in rows] == [(300, 1)]


def test_density_stream_equals_closed_batch_windows(spark, odd):
    batch = q.density_job(spark, odd)
    pings = q.usable_pings(spark, odd)
    watermark = pings.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=10)
    want = sorted(tuple(r) for r in batch.where(F.col("window_end") <= F.lit(watermark))
                  .select("window_end", "zone_id", "vehicle_count", F.array_join("route_ids", ","))
                  .collect())
    got = sorted(tuple(r) for r in q.density_stream_job(spark, odd)
                 .select("window_end", "zone_id", "vehicle_count", F.array_join("route_ids", ","))
                 .collect())
    assert got == want


