"""The DataFrame geofence against the sequential model on whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import read_rows
from tests import model
from zoneflow.operators.spatial import GRIDS, ZoneCatalogue, join_zones, tag_zones, zone_distances
from zoneflow.plans import queries as q


def _events(df):
    return sorted((model.micros(r.event_time), r.vehicle_id, r.route_id, r.zone_id, r.event_type,
                   r.latitude, r.longitude, r.dwell_seconds) for r in df.collect())


def _transitions(df):
    return sorted((model.micros(r.transition_time), r.vehicle_id, r.route_id, r.from_zone_id,
                   r.to_zone_id, r.travel_time_seconds) for r in df.collect())


def _key(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_and_transitions_match_model(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    zones = read_rows(f"{d}/zones.parquet")
    pings = model.message_pings(read_rows(f"{d}/position_messages.parquet"))
    ev, tr = model.run_geofence(pings, zones)
    assert _key(_events(q.detected_zone_events(spark, d))) == _key(ev)
    assert _key(_transitions(q.detected_transitions(spark, d))) == _key(tr)


def test_arrival_order_matches_model(spark, odd):
    zones = read_rows(f"{odd}/zones.parquet")
    pings = model.message_pings(read_rows(f"{odd}/position_messages.parquet"))
    ev, tr = model.run_geofence(pings, zones, arrival=True)
    got = q.arrival_order_geofence(spark, odd)
    got_ev = [(model.micros(r.event_time), r.vehicle_id, r.route_id, r.zone_id, r.event_type,
               r.latitude, r.longitude, r.dwell_seconds)
              for r in got.where("kind = 'zone_event'").collect()]
    got_tr = [(model.micros(r.event_time), r.vehicle_id, r.route_id, r.from_zone_id, r.to_zone_id,
               r.travel_time_seconds) for r in got.where("kind = 'zone_transition'").collect()]
    assert _key(got_ev) == _key(ev)
    assert _key(got_tr) == _key(tr)


def test_density_matches_model(spark, odd):
    zones = read_rows(f"{odd}/zones.parquet")
    pings = model.message_pings(read_rows(f"{odd}/position_messages.parquet"))
    want = model.density(pings, zones)
    got = sorted((model.micros(r.window_end), r.zone_id, r.vehicle_count, list(r.route_ids))
                 for r in q.density_job(spark, odd).collect())
    assert got == want


def test_zones_match_across_the_date_line(spark):
    # Made-up zones and pings: a full turn changes nothing, nor does going over a pole.
    zones = spark.createDataFrame([("edge", "Edge", 10.0, 179.999, 500.0), ("home", "Home", 5.0, 20.0, 500.0),
                                   ("pole", "Pole", 89.9, 0.0, 50_000.0)],
                                  "zone_id string, zone_name string, lat double, lon double, radius_m double")
    pings = spark.createDataFrame([(0, 10.0, -179.999), (1, 5.0, 380.0), (2, 10.0, 179.0),
                                   (3, 175.0, 200.0), (4, 89.8, 180.0), (5, 90.1, 180.0)], "id int, latitude double, longitude double")
    tagged = tag_zones(pings, ZoneCatalogue(zones)).orderBy("id").collect()
    assert [r.zone_ids for r in tagged] == [["edge"], ["home"], [], ["home"], ["pole"], ["pole"]]


def test_large_zones_keep_small_ones_on_fine_cells(spark):
    # Made-up zones: two stops inside a country.
    zones = spark.createDataFrame([("b", "Stop", 50.0, 8.0, 50.0), ("c", "Stop", 50.0, 8.0005, 50.0), ("a", "Country", 51.0, 9.0, 400_000.0)],
                                  "zone_id string, zone_name string, lat double, lon double, radius_m double")
    catalogue = ZoneCatalogue(zones)
    assert len(catalogue.grids) == 2 and catalogue.grids[0] == GRIDS[0]
    assert catalogue.cells(GRIDS[0]).agg(F.max(F.size("_near"))).first()[0] == 2
    pings = spark.createDataFrame([(0, 50.0, 8.0002), (1, 51.0, 9.0), (2, 10.0, 9.0)], "id int, latitude double, longitude double")
    assert [r.zone_ids for r in tag_zones(pings, catalogue).orderBy("id").collect()] == [["a", "b", "c"], ["a"], []]


def test_many_zones_of_all_sizes(spark):
    # Made-up zones, from a few metres to half the globe, against the distance to every zone.
    zones = spark.range(700).selectExpr(
        "concat('z', id) AS zone_id", "concat('Zone ', id) AS zone_name", "(id * 37) % 181 - 90.0D AS lat",
        "(id * 53) % 361 - 180.0D AS lon", "pow(10.0D, id % 7 + 1) AS radius_m")
    pings = spark.range(400).selectExpr(
        "id", "(id * 37) % 181 - 90.0D + (id % 3) * 1e-4 AS latitude", "(id * 53) % 361 - 180.0D AS longitude")
    catalogue = ZoneCatalogue(zones)
    pairs = zone_distances(pings, catalogue)
    assert pairs.count() == 700 * 400
    want = sorted((r.id, r.zone_id) for r in pairs.where("inside").collect())
    tagged = tag_zones(pings, catalogue).collect()
    assert len(tagged) == 400
    assert sorted((r.id, z) for r in tagged for z in r.zone_ids) == want
    assert sorted((r.id, r.zone_id) for r in join_zones(pings, catalogue).collect()) == want
