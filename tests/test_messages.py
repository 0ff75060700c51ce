"""Message parsing and cleaning against plain Python parsing of the same rows."""

from __future__ import annotations

import datetime as dt
from tests import model
from tests.conftest import read_rows
from zoneflow.plans import queries as q
from zoneflow.sources.messages import MESSAGE_SCHEMA, invalid_messages, normalize_positions, parse_messages


def test_parse_matches_python(spark, odd):
    rows = read_rows(f"{odd}/position_messages.parquet")
    want = {}
    for m in rows:
        obj = model.parse_value(m["value"])
        key = (m["topic_partition"], m["record_offset"])
        if obj is None:
            want[key] = (False, None, None, None, None)
        else:
            lat = obj.get("latitude")
            want[key] = (True, obj.get("vehicle_id"), obj.get("route_id"),
                         float(lat) if lat is not None else None,
                         model.epoch_seconds(obj.get("timestamp")))
    got = {(r.topic_partition, r.record_offset):
           (r.valid, r.vehicle_id, r.route_id, r.latitude, r.timestamp)
           for r in q.parsed_positions(spark, odd).collect()}
    assert len(got) == len({(m["topic_partition"], m["record_offset"]) for m in rows})
    assert got == want


def test_quarantine_and_pings_partition_the_messages(spark, odd):
    ids = {(m["topic_partition"], m["record_offset"])
           for m in read_rows(f"{odd}/position_messages.parquet")}
    good = [(r.topic_partition, r.record_offset) for r in q.usable_pings(spark, odd).collect()]
    bad = [(r.topic_partition, r.record_offset) for r in q.quarantined_messages(spark, odd).collect()]
    assert not set(good) & set(bad)
    assert set(good) | set(bad) == ids


def test_valid_means_one_whole_object(spark):
    # Made-up messages: odd field types stay valid, anything beside one object does not.
    good = ['{"latitude": "1.0", "current_status": 2.0, "bearing": "90.5", "longitude": 3}', ' {"a": [1, {"b": 2}]} \n', "{}"]
    bad = ['{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', "{'a': 1}", '{"a": 1', "[]", "5", "null", "", None,
           '{"a": 1}] {}', '{"a": 1}]}', '{"a": 1},"b": {}', '{"a": 1}],[{}', '{"a": 1}],[{}]] {}', '{"a": NaN}']
    rows = [(0, i, dt.datetime(2026, 3, 1), "vehicle-positions", "k", v) for i, v in enumerate(good + bad)]
    parsed = parse_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("record_offset").collect()
    assert [r.valid for r in parsed] == [True] * len(good) + [False] * len(bad)
    assert (parsed[0].latitude, parsed[0].longitude, parsed[0].bearing, parsed[0].current_status) == (1.0, 3.0, 90.5, 2)


def test_impossible_reading_time_falls_back_to_message_time(spark):
    sent = dt.datetime(2026, 3, 1)
    value = '{"latitude": 1, "longitude": 2, "timestamp": 99999999999999}'
    rows = [(0, 0, sent, "vehicle-positions", "k", value)]
    ping = normalize_positions(parse_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))).first()
    assert ping.event_time == sent


def test_every_message_is_a_ping_or_in_quarantine(spark):
    # Made-up messages whose latitude is no number.
    latitudes = ["1", '"1.5"', '"n/a"', "true", "[1]", "NaN", '"NaN"', "null", '""', "{}"]
    values = [f'{{"latitude": {x}, "longitude": 2}}' for x in latitudes] + ['{"latitude": 1, "longitude": 2}] {}', None]
    rows = [(0, i, dt.datetime(2026, 3, 1), "vehicle-positions", "k", v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    pings = {r.record_offset for r in normalize_positions(parse_messages(messages)).collect()}
    reasons = {r.record_offset: (r.reason, r.value) for r in invalid_messages(messages).collect()}
    assert pings == {0, 1} and set(reasons) == set(range(2, len(values)))
    assert {i for i, (reason, _) in reasons.items() if reason == "invalid_json"} == {5, 10, 11}
    assert all(value == values[i] for i, (_, value) in reasons.items())
