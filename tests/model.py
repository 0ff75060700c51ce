"""A plain model of the geofence and density rules, against which whole tables are checked."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from itertools import groupby

R = 6_371_000.0


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(a, 1.0)))


def zones_of(lat, lon, zones):
    return sorted({z["zone_id"] for z in zones
                   if haversine(lat, lon, z["lat"], z["lon"]) <= z["radius_m"]})


def parse_value(value):
    """The JSON object of a message, or None when it is not one complete object."""
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def epoch_seconds(raw):
    if raw is None:
        return None
    try:
        return int(float(raw)) if isinstance(raw, str) else int(raw)
    except ValueError:
        return None


def micros(ts):
    """Epoch microseconds of an aware datetime."""
    return int(round(ts.timestamp() * 1_000_000))


def message_pings(messages):
    """Usable pings of message rows (dicts with the topic layout)."""
    out = []
    for m in messages:
        obj = parse_value(m["value"])
        if obj is None or obj.get("latitude") is None or obj.get("longitude") is None:
            continue
        ts = epoch_seconds(obj.get("timestamp"))
        t_us = ts * 1_000_000 if ts else micros(m["message_time"])
        out.append({
            "vehicle_id": obj.get("vehicle_id") or "unknown",
            "route_id": obj.get("route_id") if obj.get("route_id") is not None else "",
            "latitude": float(obj["latitude"]), "longitude": float(obj["longitude"]),
            "t_us": t_us, "arrival_us": micros(m["message_time"]),
            "a": m["topic_partition"], "b": m["record_offset"],
        })
    return out


def series_of(pings, arrival=False, ignore_late=False):
    """Each vehicle's pings in order; pings older than an earlier one are left out if asked."""
    time = "arrival_us" if arrival else "t_us"
    series = defaultdict(list)
    for p in sorted(pings, key=lambda p: (p[time], p["a"], p["b"])):
        own = series[p["vehicle_id"]]
        if not (ignore_late and own and p["t_us"] < own[-1]["t_us"]):
            own.append(p)
    return series


def visits_of(inside):
    """Visits as (zone, index of the first ping inside, index of the first ping after or None),
    from the zone set of every ping."""
    for zone in sorted(set().union(*inside)):
        for held, run in groupby(range(len(inside)), key=lambda i: zone in inside[i]):
            if held:
                run = list(run)
                yield zone, run[0], run[-1] + 1 if run[-1] + 1 < len(inside) else None


def reports_of(ages, dwell, repeat):
    """Positions of the dwell reports among the ages in microseconds of a visit's later pings."""
    due = dwell * 1_000_000
    for i, age in enumerate(ages):
        if age >= due:
            yield i
            due = age + repeat * 1_000_000
            # With times that go back, a later ping must still have reached the dwell threshold.
            due = max(due, dwell * 1_000_000)


def run_geofence(pings, zones, dwell=120, repeat=60, alert=180, arrival=False,
                 ignore_late=False):
    """Events as (t_us, vehicle, route, zone, type, lat, lon, dwell) and transitions
    as (t_us, vehicle, route, from, to, travel) tuples.

    Visits are found first, each from the whole series of its vehicle; every event is
    then read off its visit, and transitions off the visits' ends.
    """
    events, transitions = [], []
    for vehicle, series in series_of(pings, arrival, ignore_late).items():
        visits = list(visits_of([set(zones_of(p["latitude"], p["longitude"], zones)) for p in series]))
        for zone, first, after in visits:
            later = series[first + 1:after]
            ages = [p["t_us"] - series[first]["t_us"] for p in series[first + 1:None if after is None else after + 1]]
            found = [("ENTER", first, None)]
            found += [("DWELL", first + 1 + i, ages[i]) for i in reports_of(ages[:len(later)], dwell, repeat)]
            found += [("ALERT", first + 1 + i, age) for i, age in enumerate(ages) if age >= alert * 1_000_000][:1]
            found += [("EXIT", after, ages[-1])] if after is not None else []
            for kind, i, age in found:
                p = series[i]
                events.append((p["t_us"], vehicle, p["route_id"], zone, kind, p["latitude"], p["longitude"],
                               None if age is None else age // 1_000_000))
        # A ping's smallest entered zone follows the greatest zone of the last exit, unless an entry came between.
        entered = {i: min(z for z, first, _ in visits if first == i) for i in {first for _, first, _ in visits}}
        left = {i: max(z for z, _, after in visits if after == i) for i in {v[2] for v in visits if v[2] is not None}}
        for previous, i in zip([0, *sorted(entered)], sorted(entered)):
            exits = [j for j in left if previous <= j < i]
            if exits and left[max(exits)] != entered[i]:
                p, j = series[i], max(exits)
                transitions.append((p["t_us"], vehicle, p["route_id"], left[j], entered[i],
                                    (p["t_us"] - series[j]["t_us"]) // 1_000_000))
    return events, transitions


def density(pings, zones, window=300):
    """(window_end_us, zone_id, vehicle_count, sorted routes) per zone and window."""
    size = window * 1_000_000
    groups = defaultdict(lambda: (set(), set()))
    for p in pings:
        for z in zones_of(p["latitude"], p["longitude"], zones):
            end = (p["t_us"] // size + 1) * size
            vs, rs = groups[(end, z)]
            vs.add(p["vehicle_id"])
            if p["route_id"]:
                rs.add(p["route_id"])
    return sorted((end, z, len(vs), sorted(rs)) for (end, z), (vs, rs) in groups.items())
