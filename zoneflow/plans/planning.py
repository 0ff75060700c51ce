"""Reports for planning and upkeep: topic health, mileage, travel times, transfers and new zones.

Reports that follow a series in order divide it into segments of equal size, so a busy
vehicle, route or topic partition spreads over many tasks. Percentiles are exact: equal
values are counted first, and only distinct ones are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geo import haversine_m
from zoneflow.functions.times import MICROS, day_key, event_time_or, floor_seconds_between
from zoneflow.operators.scan import in_segments, previous_value, running_max
from zoneflow.operators.spatial import ZoneCatalogue, tag_zones
from zoneflow.plans.reports import percentile, ranked
from zoneflow.session import WorkTables
from zoneflow.sources.messages import distinct_readings, normalize_positions, parse_messages, usable

# Order of a vehicle's pings or readings.
PING_ORDER = ["event_time", "topic_partition", "record_offset"]
# Greatest speed in metres a second that a bus is believed to reach.
FASTEST = 40
# Travel times from here on are negative ones that an unsigned column wrapped around.
WRAPPED_SECONDS = 2 ** 31
# Cells in a degree of latitude or longitude, about 200 m wide.
CELLS_PER_DEGREE = 500


def topic_health(messages: DataFrame, tables: WorkTables, allowance_seconds: int = 10) -> DataFrame:
    """Per topic partition and UTC day of arrival: messages, unusable ones by reason, and how far
    readings lie behind the newest one before them, to choose the allowance for late readings.

    ``late`` counts lags above the allowance. Both lags are null on days without a usable message.
    """
    parsed = parse_messages(messages)
    read = F.when(usable(parsed), event_time_or(F.col("timestamp"), F.col("message_time")))
    rows = parsed.select("topic_partition", "record_offset", day_key(F.col("message_time")).alias("day"), "valid", read.alias("event_time"))
    key, order = ["topic_partition"], ["record_offset"]
    newest = running_max(in_segments(rows, tables, key, order), key, order, "chunk", F.col("event_time"), "newest", own=False)
    behind = F.greatest(F.coalesce(floor_seconds_between(F.col("newest"), F.col("event_time")), F.lit(0)), F.lit(0))
    group = ["topic_partition", "day"]
    kinds = newest.groupBy(*group, "valid", F.when(F.col("event_time").isNotNull(), behind).alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    lags = ranked(kinds.where("lag IS NOT NULL"), group, "lag")

    def total(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    return lags.unionByName(kinds.where("lag IS NULL"), allowMissingColumns=True).groupBy(*group).agg(
        F.sum("n").alias("messages"), total("NOT valid").alias("invalid_json"),
        total("valid AND lag IS NULL").alias("missing_coordinates"), total(f"lag > {allowance_seconds}").alias("late"),
        percentile("lag", 99).alias("p99_lag_seconds"), F.max("lag").alias("max_lag_seconds"))


def vehicle_mileage(messages: DataFrame, tables: WorkTables) -> DataFrame:
    """Per vehicle and UTC day: readings, first and last time, metres covered and positioning jumps.

    A leg leads from a vehicle's previous reading to this one and counts for the day of this
    one. Legs faster than ``FASTEST`` are jumps and add no distance. Readings without a
    vehicle id are left out, as many vehicles share them.
    """
    own = distinct_readings(messages).where("vehicle_id NOT IN ('', 'unknown')").select("vehicle_id", *PING_ORDER, "latitude", "longitude")
    segments = in_segments(own, tables, ["vehicle_id"], PING_ORDER)
    legs = previous_value(segments, ["vehicle_id"], PING_ORDER, "chunk", F.struct("event_time", "latitude", "longitude"), "before")
    metres = haversine_m(F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude"))
    seconds = (F.unix_micros("event_time") - F.unix_micros("before.event_time")) / MICROS
    legs = legs.withColumn("metres", metres).withColumn("jump", F.col("metres") > seconds * FASTEST)
    return legs.groupBy("vehicle_id", day_key(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.coalesce(F.sum(F.when(~F.col("jump"), F.col("metres"))), F.lit(0.0)).alias("distance_m"), F.count_if("jump").alias("jumps"))


def travel_time_forecast(transitions: DataFrame, days: int = 7) -> DataFrame:
    """Per zone pair and UTC day: transitions, the median travel time of the ``days`` before as
    the expected one, and the mean distance of the day's travel times from it.

    Repeated rows count once. Without transitions on the days before, both are null.
    """
    pair = ["from_zone_id", "to_zone_id"]
    counted = (transitions.distinct().where(F.col("travel_time_seconds").between(0, WRAPPED_SECONDS - 1))
               .groupBy(*pair, F.to_date("transition_time").alias("date"), "travel_time_seconds").agg(F.count(F.lit(1)).alias("n")))
    # A day's counts serve each of the days after it that has transitions of its own.
    later = F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days))).alias("date")
    before = (counted.select(*pair, later, "travel_time_seconds", "n").groupBy(*pair, "date", "travel_time_seconds").agg(F.sum("n").alias("n"))
              .join(counted.select(*pair, "date").distinct(), [*pair, "date"], "left_semi"))
    expected = (ranked(before, [*pair, "date"], "travel_time_seconds").groupBy(*pair, "date")
                .agg(percentile("travel_time_seconds", 50).alias("expected_seconds")))
    off = F.abs(F.col("travel_time_seconds") - F.col("expected_seconds")) * F.col("n")
    return (counted.join(expected, [*pair, "date"], "left").groupBy(*pair, "date", "expected_seconds")
            .agg(F.sum("n").alias("transitions"), (F.sum(off) / F.sum("n")).alias("mean_error_seconds"))
            .select(*pair, F.date_format("date", "yyyyMMdd").alias("day"), "transitions", "expected_seconds", "mean_error_seconds"))


def route_transfers(events: DataFrame, tables: WorkTables) -> DataFrame:
    """Per zone and pair of routes: transfers with the median and 95th percentile of their waits.

    Whoever arrives takes the other route's first departure from the zone at that time or later.
    """
    known = events.where("route_id <> '' AND event_type IN ('ENTER', 'EXIT')")
    known = known.select("zone_id", "route_id", "vehicle_id", "event_time", "event_type").distinct()
    # Looking back from the latest time, the next departure is the last one seen.
    at = (-F.unix_micros("event_time")).alias("back")
    arrivals = known.where("event_type = 'ENTER'").groupBy("zone_id", F.col("route_id").alias("from_route_id"), at).agg(F.count(F.lit(1)).alias("n"))
    departures = known.where("event_type = 'EXIT'").select("zone_id", F.col("route_id").alias("to_route_id"), at).distinct()
    routes = departures.select("zone_id", "to_route_id").distinct()
    asked = arrivals.join(routes, "zone_id").where("from_route_id <> to_route_id")
    rows = asked.unionByName(departures, allowMissingColumns=True).withColumn("arrives", F.col("n").isNotNull())
    key, order = ["zone_id", "to_route_id"], ["back", "arrives"]
    departure = F.when(~F.col("arrives"), F.col("back"))
    met = running_max(in_segments(rows, tables, key, order), key, order, "chunk", departure, "next").where("arrives AND next IS NOT NULL")
    group = ["zone_id", "from_route_id", "to_route_id"]
    waits = met.groupBy(*group, F.floor((F.col("back") - F.col("next")) / MICROS).alias("wait")).agg(F.sum("n").alias("n"))
    return ranked(waits, group, "wait").groupBy(*group).agg(
        F.sum("n").alias("transfers"), percentile("wait", 50).alias("median_wait_seconds"), percentile("wait", 95).alias("p95_wait_seconds"))


def zone_candidates(messages: DataFrame, catalogue: ZoneCatalogue, tables: WorkTables, least_seconds: int = 120) -> DataFrame:
    """Cells outside every zone where vehicles stand for at least ``least_seconds``, with the stays,
    vehicles and seconds there and the mean position as the proposed centre.

    A stay is an unbroken run of a vehicle's pings in one cell; silence doesn't end it.
    """
    pings = tag_zones(normalize_positions(parse_messages(messages)).where("vehicle_id <> 'unknown'"), catalogue)
    cell = F.struct(*[F.floor(F.col(c) * CELLS_PER_DEGREE).alias(f"cell_{c[:3]}") for c in ("latitude", "longitude")])
    placed = pings.select("vehicle_id", *PING_ORDER, "latitude", "longitude", F.when(F.size("zone_ids") == 0, cell).alias("cell"))
    segments = in_segments(placed, tables, ["vehicle_id"], PING_ORDER)
    stepped = previous_value(segments, ["vehicle_id"], PING_ORDER, "chunk", F.col("cell"), "before")
    start = F.when(~F.col("cell").eqNullSafe(F.col("before")), F.struct(*PING_ORDER))
    runs = running_max(stepped, ["vehicle_id"], PING_ORDER, "chunk", start, "start").where("cell IS NOT NULL")
    lasted = F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))
    stays = runs.groupBy("vehicle_id", "start", "cell").agg(
        lasted.alias("lasted"), F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))
    return stays.where(F.col("lasted") >= least_seconds * MICROS).groupBy("cell").agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum(F.floor(F.col("lasted") / MICROS)).alias("standing_seconds"),
        (F.sum("lat") / F.sum("n")).alias("latitude"), (F.sum("lon") / F.sum("n")).alias("longitude"),
    ).select("cell.cell_lat", F.col("cell.cell_lon"), "stays", "vehicles", "standing_seconds", "latitude", "longitude")
