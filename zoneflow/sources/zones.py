"""The zone catalogue: named circles, a centre in degrees and a radius in metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("radius_m", T.DoubleType()),
])


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """A zone table with the catalogue schema (Parquet)."""
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def zones_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A zone table from ``(zone_id, zone_name, lat, lon, radius_m)`` tuples."""
    return spark.createDataFrame(rows, ZONE_SCHEMA)
