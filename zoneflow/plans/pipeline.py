"""From source tables to geofence and density inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.geofence import Geofence, GeofenceParams, GeofenceState
from zoneflow.operators.spatial import ZoneCatalogue, join_zones, tag_zones
from zoneflow.sources.messages import normalize_positions, parse_messages


def message_pings(messages: DataFrame, arrival: bool = False) -> DataFrame:
    """Usable pings of position messages, ready for the geofence.

    Order within a vehicle is event time (or arrival time when ``arrival``), then
    topic partition, then offset.
    """
    pings = normalize_positions(parse_messages(messages), keep=["message_time"])
    order_time = F.col("message_time") if arrival else F.col("event_time")
    return (pings.withColumn("order_time", order_time)
            .withColumn("seq_a", F.col("topic_partition"))
            .withColumn("seq_b", F.col("record_offset")))


def message_geofence(messages: DataFrame, catalogue: ZoneCatalogue,
                     params: GeofenceParams = GeofenceParams(), arrival: bool = False,
                     state: GeofenceState | None = None, vehicle: str | None = None) -> Geofence:
    """The geofence over position messages, of one vehicle if named."""
    pings = message_pings(messages, arrival)
    if vehicle is not None:
        pings = pings.where(F.col("vehicle_id") == vehicle)
    pings = tag_zones(pings, catalogue)
    return Geofence(pings, catalogue, params, ordered=not arrival, state=state)


def message_zone_pairs(messages: DataFrame, catalogue: ZoneCatalogue) -> DataFrame:
    """Usable pings paired with each zone containing them."""
    pings = normalize_positions(parse_messages(messages))
    return join_zones(pings, catalogue)
