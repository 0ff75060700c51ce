"""Position messages: read the topic (or its archived table), parse and clean them.

A message carries one position reading as a JSON object. Parsing uses an explicit
schema; numbers that arrive quoted or fractional are read as text and converted,
because a typed ``long`` field would silently turn them into nulls.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.times import event_time_or

TOPIC = "vehicle-positions"
# Stands after each message's value while it is parsed.
END_MARK = uuid.uuid4().hex

# Layout of a message as read from the topic or its archive.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("message_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# JSON value of a message. All fields are read as text, so that one of an unexpected
# type becomes null and the message stays valid.
VALUE_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("bearing", T.StringType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])

PARSED_COLUMNS = [
    "topic_partition", "record_offset", "message_time", "key", "valid", "entity_id",
    "trip_id", "route_id", "vehicle_id", "latitude", "longitude", "bearing",
    "current_status", "timestamp", "stop_id", "ingested_at",
]

PING_COLUMNS = [
    "topic_partition", "record_offset", "vehicle_id", "route_id", "trip_id",
    "latitude", "longitude", "event_time",
]

# Messages that agree in these columns carry the same reading.
READING = ["event_time", "entity_id", "trip_id", "route_id", "vehicle_id", "latitude", "longitude", "bearing",
           "current_status", "stop_id"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Archived messages (Parquet) with the topic layout."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, path: str | None = None,
                        kafka_options: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None,
                        base_path: str | None = None) -> DataFrame:
    """Messages as a stream: from Kafka when ``kafka_options`` is given, else from
    Parquet files arriving in ``path``. Both give the topic layout."""
    if kafka_options:
        raw = (spark.readStream.format("kafka")
               .option("subscribe", TOPIC)
               .option("startingOffsets", "latest")
               .options(**kafka_options).load())
        return raw.select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("message_time"),
            F.col("topic"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _parsed_lists(value: str = "value"):
    """The JSON values in ``value`` as one list, and a second list that holds the end mark.

    A parser stops once what it reads is complete, whatever follows. The mark comes last
    and no message can know it, so it is found only if the message did not end the lists.
    """
    inside = F.concat(F.lit("[["), value, F.lit(f'],[{{"entity_id":"{END_MARK}"}}]]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(inside, T.ArrayType(T.ArrayType(VALUE_SCHEMA)), strict)


def _with_parsed(messages: DataFrame) -> DataFrame:
    """Add the parsed value as ``_j``, evaluated once per message; null unless it is one object.

    The parse and the check of its end sit in one-element generators: filters on parsed
    fields cannot be pushed below them, so the optimizer does not copy this work on the
    whole value into every expression that reads a field.
    """
    parsed = messages.withColumn("_all", F.explode(F.array(_parsed_lists())))
    alone = F.expr(f"size(_all) = 2 AND size(_all[0]) = 1 AND get(_all[1], 0).entity_id = '{END_MARK}'")
    return parsed.withColumn("_j", F.explode(F.array(F.when(alone, F.expr("get(_all[0], 0)"))))).drop("_all")


def _valid_json():
    return F.col("_j").isNotNull()


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed position columns from each message's JSON value, and the columns to ``keep``.

    ``valid`` is false when the value is not one complete JSON object; all parsed
    columns are then null. Message coordinates (partition, offset, time, key) are kept.
    ``timestamp`` accepts a JSON number or numeric text and truncates any fraction.
    """
    out = _with_parsed(messages)
    valid = _valid_json()

    def field(name, expr=None):
        value = F.col(f"_j.{name}") if expr is None else expr
        return F.when(valid, value).alias(name)

    return out.select(
        "topic_partition", "record_offset", "message_time", "key",
        valid.alias("valid"),
        field("entity_id"), field("trip_id"), field("route_id"), field("vehicle_id"),
        *[field(name, F.expr(f"try_cast(_j.{name} AS DOUBLE)")) for name in ("latitude", "longitude", "bearing")],
        field("current_status", F.expr("try_cast(try_cast(_j.current_status AS DECIMAL(38, 9)) AS INT)")),
        field("timestamp", F.expr(
            "try_cast(try_cast(trim(_j.timestamp) AS DECIMAL(38, 9)) AS BIGINT)")),
        field("stop_id"),
        field("ingested_at", F.expr("try_cast(_j.ingested_at AS TIMESTAMP)")),
        *(keep or []))


def usable(parsed: DataFrame):
    """Predicate of messages the jobs can use: valid JSON with a number for both coordinates."""
    given = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    return F.col("valid") & given[0] & given[1]


def normalize_positions(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Usable pings: drop messages without coordinates, default the ids
    (vehicle: null or '' -> 'unknown'; route: null -> '') and derive the event time
    (reading time unless null or 0, else the message time)."""
    extra = [F.col(c) for c in (keep or [])]
    return parsed.where(usable(parsed)).select(
        "topic_partition", "record_offset",
        F.coalesce(F.nullif(F.col("vehicle_id"), F.lit("")), F.lit("unknown")).alias("vehicle_id"),
        F.coalesce(F.col("route_id"), F.lit("")).alias("route_id"),
        "trip_id", "latitude", "longitude",
        event_time_or(F.col("timestamp"), F.col("message_time")).alias("event_time"),
        *extra)


def first_message():
    """Aggregate ``first``: the coordinates of a reading's earliest message."""
    return F.min(F.struct("message_time", "topic_partition", "record_offset")).alias("first")


def distinct_readings(messages: DataFrame) -> DataFrame:
    """Each reading of the usable messages once, with its first message's coordinates and
    the number of messages that carried it. Ids stay as they were sent."""
    parsed = parse_messages(messages)
    return (parsed.where(usable(parsed)).withColumn("event_time", event_time_or(F.col("timestamp"), F.col("message_time")))
            .groupBy(*READING).agg(first_message(), F.count(F.lit(1)).alias("messages")).select("first.*", *READING, "messages"))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Messages the jobs drop, with the reason: 'invalid_json' when the value is not
    one complete JSON object, else 'missing_coordinates'. Together with
    ``normalize_positions`` this accounts for every message exactly once."""
    parsed = parse_messages(messages, keep=["value"])
    reason = F.when(F.col("valid"), F.lit("missing_coordinates")).otherwise(F.lit("invalid_json"))
    return (parsed.where(~usable(parsed)).withColumn("reason", reason)
            .select("topic_partition", "record_offset", "message_time", "key", "value", "reason"))
