"""Matching pings to circular zones.

A ping is inside a zone when its haversine distance to the centre is at most the
radius. Each zone is stored in the cells of the finest grid on which it covers few
of them, so a country-sized zone does not coarsen the cells of small stops. For
every grid in use, a table holds one row per cell with its candidate zones. A ping
joins its one cell of each grid and keeps the candidates that pass the exact
distance test. Pings are never regrouped, the plan is alike for catalogues of every
size and for streams, and Spark broadcasts cell tables when they are small.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geo import EARTH_RADIUS_M, haversine_m

# Cells around the globe, finest first.
GRIDS = (36000, 7200, 1800, 360, 36, 4)
# A zone's cells on its grid; only the coarsest grid takes zones with more.
CELLS_PER_ZONE = 128
# Widens a zone's box in degrees, so that rounding cannot lose a cell.
MARGIN_DEG = 1e-6
# Zones in one row of the blocks that pair every ping with every zone.
BLOCK_ZONES = 256

_ZONE = ("zone_id", "zone_name", "lat", "lon", "radius_m")


def _on_globe(lat: Column, lon: Column) -> tuple[Column, Column]:
    """The same point with a latitude in -90..90; past a pole, the longitude turns by half."""
    turned = F.pmod(lat + 90, F.lit(360.0))
    beyond = turned > 180
    return F.when(beyond, 270 - turned).otherwise(turned - 90), F.when(beyond, lon + 180).otherwise(lon)


def _cell(degrees: Column, grid: int) -> Column:
    return F.floor(degrees * (grid / 360))


class ZoneCatalogue:
    """A zone table prepared for point tests."""

    def __init__(self, zones: DataFrame):
        self.zones = zones.select(*_ZONE)

    def _boxes(self) -> DataFrame:
        """Zones with the centre and half-sizes in degrees of a box around each circle."""
        lat, lon = _on_globe(F.col("lat"), F.col("lon"))
        reach = F.col("radius_m") / EARTH_RADIUS_M
        boxes = (self.zones.where("radius_m >= 0").withColumn("at_lat", lat).withColumn("at_lon", lon)
                 .withColumn("high", F.least(F.degrees(reach), F.lit(180.0)) + MARGIN_DEG))
        wide = F.degrees(F.asin(F.sin(reach) / F.cos(F.radians("at_lat")))) + MARGIN_DEG
        return boxes.withColumn("wide", F.when(F.abs("at_lat") + F.col("high") >= 90, 180.0).otherwise(wide))

    def _placed(self) -> DataFrame:
        """The boxes with ``grid``, the finest grid on which each covers few cells."""
        fits = [F.when((F.col("high") * (2 * n / 360) + 2) * (F.col("wide") * (2 * n / 360) + 2) <= CELLS_PER_ZONE, n)
                for n in GRIDS]
        return self._boxes().withColumn("grid", F.coalesce(*fits, F.lit(GRIDS[-1])))

    @cached_property
    def grids(self) -> list[int]:
        """The grids that hold zones, finest first."""
        return sorted((r.grid for r in self._placed().select("grid").distinct().collect()), reverse=True)

    def cells(self, grid: int) -> DataFrame:
        """One row per cell that a zone of this grid touches, with its zones."""
        def span(at, half):
            return F.sequence(_cell(F.col(at) - F.col(half), grid), _cell(F.col(at) + F.col(half), grid))

        around = F.array_distinct(F.transform(span("at_lon", "wide"), lambda x: F.pmod(x, F.lit(grid))))
        return (self._placed().where(F.col("grid") == grid).withColumn("cell_lat", F.explode(span("at_lat", "high")))
                .withColumn("cell_lon", F.explode(around))
                .groupBy("cell_lat", "cell_lon").agg(F.collect_list(F.struct(*_ZONE)).alias("_near")))

    def blocks(self) -> tuple[DataFrame, int]:
        """All zones in numbered rows of about ``BLOCK_ZONES``, and how many numbers there are."""
        count = -(-self.zones.count() // BLOCK_ZONES)
        number = F.pmod(F.xxhash64("zone_id"), F.lit(max(count, 1))).cast("int")
        return self.zones.groupBy(number.alias("_block")).agg(F.collect_list(F.struct(*_ZONE)).alias("_zones")), count


def with_zones(pings: DataFrame, catalogue: ZoneCatalogue, out: str = "_zones") -> DataFrame:
    """Add ``out``: the zones containing each ping as structs sorted by id ([] if none)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    at_lat, at_lon = _on_globe(lat, lon)
    found, near = pings, [F.array().cast("array<struct<zone_id:string,zone_name:string,lat:double,lon:double,radius_m:double>>")]
    for grid in catalogue.grids:
        cells = catalogue.cells(grid).withColumnRenamed("_near", f"_near{grid}")
        found = (found.withColumn("cell_lat", _cell(at_lat, grid))
                 .withColumn("cell_lon", F.pmod(_cell(at_lon, grid), F.lit(grid)))
                 .join(cells, ["cell_lat", "cell_lon"], "left").drop("cell_lat", "cell_lon"))
        inside = F.filter(f"_near{grid}", lambda z: haversine_m(lat, lon, z["lat"], z["lon"]) <= z["radius_m"])
        near.append(F.coalesce(inside, F.array()))
    return found.select(*pings.columns, F.sort_array(F.concat(*near)).alias(out))


def tag_zones(pings: DataFrame, catalogue: ZoneCatalogue, out: str = "zone_ids") -> DataFrame:
    """Add ``out``: the sorted ids of all zones containing each ping ([] if none).

    No ping is dropped.
    """
    return with_zones(pings, catalogue).withColumn(out, F.col("_zones.zone_id")).drop("_zones")


def join_zones(pings: DataFrame, catalogue: ZoneCatalogue) -> DataFrame:
    """One row per ping and containing zone, with ``zone_id`` and ``zone_name``.

    Pings in no zone give no row. The outer form of explode keeps the filter on the
    zone above the match, so that a stream's watermark still sees every ping.
    """
    pairs = with_zones(pings, catalogue).withColumn("_zone", F.explode_outer("_zones")).where("_zone IS NOT NULL")
    return pairs.select(*pings.columns, "_zone.zone_id", "_zone.zone_name")


def zone_distances(pings: DataFrame, catalogue: ZoneCatalogue) -> DataFrame:
    """One row per ping and zone (every pair) with ``distance_m`` and ``inside``."""
    blocks, count = catalogue.blocks()
    numbers = F.array(*[F.lit(i) for i in range(count)]).cast("array<int>")
    pairs = (pings.withColumn("_block", F.explode(numbers)).join(blocks, "_block")
             .withColumn("_zone", F.explode("_zones")))
    distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("_zone.lat"), F.col("_zone.lon"))
    return (pairs.select(*pings.columns, F.col("_zone.zone_id"), F.col("_zone.radius_m").alias("_radius"),
                         distance.alias("distance_m"))
            .withColumn("inside", F.col("distance_m") <= F.col("_radius")).drop("_radius"))


def name_zones(df: DataFrame, catalogue: ZoneCatalogue, id_col: str, name_col: str) -> DataFrame:
    """Add ``name_col`` looked up from ``id_col``; unknown ids keep the id as name."""
    names = catalogue.zones.select(F.col("zone_id").alias(id_col), F.col("zone_name").alias("_name"))
    return (df.join(names, id_col, "left")
            .select(*df.columns, F.coalesce("_name", id_col).alias(name_col)))
