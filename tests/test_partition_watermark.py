"""Density with a watermark for each topic partition: a worked example, and whole tables against a plain replay."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import model
from tests.conftest import read_rows
from zoneflow.operators.density import closing_arrivals, streamed_density
from zoneflow.plans import queries as q

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
COLUMNS = "topic_partition int, record_offset long, message_time timestamp, event_time timestamp, vehicle_id string, route_id string, zone_id string, zone_name string"


def test_slow_partition_keeps_a_window_open(spark):
    # Made-up pings as (partition, arrival second, event second, vehicle); windows end at 300 and 600.
    pings = [(0, 1, 10, "a"), (1, 2, 20, "b"), (0, 3, 310, "c"), (0, 4, 30, "late but open"), (1, 5, 309, "d"),
             (1, 6, 40, "still open"), (1, 7, 310, "e"), (0, 8, 50, "too late"), (0, 9, 900, "f")]
    at = lambda s: BASE + dt.timedelta(seconds=s)
    frame = spark.createDataFrame([(p, a, at(a), at(t), v, "", "z", "Z") for p, a, t, v in pings], COLUMNS)
    closed = closing_arrivals(frame)
    assert [(r.window_end.timestamp() - BASE.timestamp(), r.closed.record_offset) for r in closed.collect()] == [(300, 7)]
    assert [r.vehicle_count for r in streamed_density(frame, closed).collect()] == [4]


def replay(pings, zones, size=300_000_000, allowance=10_000_000):
    """One ping after another: dropped if its window has closed, else counted."""
    greatest, seen, kept = {p["a"]: None for p in pings}, 0, []
    for p in sorted(pings, key=lambda p: (p["arrival_us"], p["a"], p["b"])):
        low = -1 if None in greatest.values() else min(greatest.values()) - allowance
        if (p["t_us"] // size + 1) * size > low:
            kept.append(p)
        greatest[p["a"]] = max(greatest[p["a"]] or 0, p["t_us"])
    low = min(greatest.values()) - allowance
    return [row for row in model.density(kept, zones) if row[0] <= low]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_density_equals_a_plain_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pings = model.message_pings(read_rows(f"{d}/position_messages.parquet"))
    expected = replay(pings, read_rows(f"{d}/zones.parquet"))
    found = sorted((model.micros(r.window_end), r.zone_id, r.vehicle_count, r.route_ids) for r in q.density_by_partition_watermark(spark, d).collect())
    assert found == expected and 0 < len(found) < len(model.density(pings, read_rows(f"{d}/zones.parquet")))
