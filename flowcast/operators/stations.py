"""Station resolution: requested stations to river reaches.

A station takes its reach from the registry when it has one. Otherwise its
first surface-water catalog row gives a location, and the nearest reach within
a radius is looked up. Stations that fail are reported with a status instead
of stopping the run. Station ids are compared exactly: case, spaces and
Unicode matter.

The nearest-reach search is an equi join on grid cells: each station lists
the few cells around it, each reach sits in one cell, and only pairs sharing a
cell have their distance computed. No station is paired with every reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.flow import is_missing
from flowcast.functions.geo import Grid, haversine_km, rounded_metres

SURFACE_WATER = "SW"
DEFAULT_MAX_DISTANCE_KM = 10.0

RESOLVED_STATUSES = ("registry", "nearest")


def requested_stations(stations: DataFrame) -> DataFrame:
    """The requested station ids, once each."""
    return stations.select("station_id").distinct()


def _one_reach() -> Column:
    """True where a station's lowest and highest reach agree; fails the job elsewhere."""
    message = F.concat(F.lit("station "), F.col("station_id"), F.lit(" has several registry reaches"))
    return F.when(F.col("_lo") != F.col("_hi"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))


def registry_reaches(registry: DataFrame) -> DataFrame:
    """One reach per registry station; a station with two reaches fails the job.

    The check covers the whole registry, requested or not, and is a filter, so it
    runs even if only rows are counted. A pair repeated verbatim counts once.
    """
    per_station = registry.groupBy("station_id").agg(
        F.min("reach_id").alias("_lo"), F.max("reach_id").alias("_hi")
    )
    return per_station.filter(_one_reach()).select("station_id", F.col("_lo").cast("long").alias("reach_id"))


def reach_registry_scan(stations: DataFrame, registry: DataFrame) -> DataFrame:
    """Every requested station with its registry reach, or null; fails if any station has two reaches.

    One grouping of both tables, whose rows pass the check on their way: where
    only rows are counted, Spark would drop a left join with the registry, and the check with it.
    """
    requested = stations.select("station_id", F.lit(True).alias("requested"), F.lit(None).cast("long").alias("reach_id"))
    registered = registry.select("station_id", F.lit(None).cast("boolean").alias("requested"), F.col("reach_id").cast("long").alias("reach_id"))
    return (
        requested.unionByName(registered)
        .groupBy("station_id")
        .agg(F.max("requested").alias("requested"), F.min("reach_id").alias("_lo"), F.max("reach_id").alias("_hi"))
        .filter(_one_reach() & F.col("requested").isNotNull())
        .select("station_id", F.col("_lo").alias("reach_id"))
    )


def known_reach_lookup(stations: DataFrame, registry: DataFrame) -> DataFrame:
    """Requested stations that the registry assigns to a reach."""
    return requested_stations(stations).join(registry_reaches(registry), "station_id", "inner")


def station_catalog_scan(stations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Surface-water catalog rows of requested stations, columns unchanged."""
    return (
        catalog.filter(F.col("category") == SURFACE_WATER)
        .join(requested_stations(stations), "station_id", "left_semi")
        .select("catalog_row", "dbkey", "station_id", "param", "latitude", "longitude")
    )


def first_row_per_station(stations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each requested station's surface-water row with the lowest catalog_row.

    ``min`` over a struct led by the unique catalog_row picks that row and
    aggregates partially before the shuffle; coordinates come with it even
    when null.
    """
    rows = station_catalog_scan(stations, catalog)
    first = F.min(F.struct("catalog_row", "dbkey", "latitude", "longitude"))
    return rows.groupBy("station_id").agg(first.alias("_first")).select(
        "station_id",
        "_first.catalog_row",
        "_first.dbkey",
        "_first.latitude",
        "_first.longitude",
    )


def station_locations(stations: DataFrame, catalog: DataFrame) -> DataFrame:
    """One latitude and longitude per requested station with a surface-water row."""
    return first_row_per_station(stations, catalog).select(
        "station_id", "latitude", "longitude"
    )


def stations_missing_location(
    stations: DataFrame, registry: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Requested stations with neither a registry reach nor a surface-water row."""
    sw = catalog.filter(F.col("category") == SURFACE_WATER).select("station_id")
    return (
        requested_stations(stations)
        .join(registry.select("station_id"), "station_id", "left_anti")
        .join(sw, "station_id", "left_anti")
    )


def stations_needing_lookup(
    stations: DataFrame, registry: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Located stations without a registry reach, with their first-row coordinates."""
    return (
        station_locations(stations, catalog)
        .join(registry.select("station_id"), "station_id", "left_anti")
    )


def reaches_within(
    located: DataFrame,
    reaches: DataFrame,
    max_distance_km: float = DEFAULT_MAX_DISTANCE_KM,
) -> DataFrame:
    """All reaches within ``max_distance_km`` of each located station: station_id, reach_id, metres.

    Distances are haversine on a 6371 km sphere, rounded to whole metres. Stations
    lacking a coordinate are skipped.
    """
    grid = Grid(max_distance_km + 0.0005)  # distances up to half a metre more round down to the limit
    limit_m = int(round(max_distance_km * 1000))
    probes = (
        located.filter(~is_missing(F.col("latitude")) & ~is_missing(F.col("longitude")))
        .select(
            "station_id",
            F.col("latitude").alias("s_lat"),
            F.col("longitude").alias("s_lon"),
            F.explode(grid.neighbour_cells(F.col("latitude"), F.col("longitude"))).alias(
                "cell"
            ),
        )
        .select("station_id", "s_lat", "s_lon", "cell.lat_cell", "cell.lon_cell")
    )
    placed = reaches.select(
        "reach_id",
        F.col("latitude").alias("r_lat"),
        F.col("longitude").alias("r_lon"),
        grid.lat_cell(F.col("latitude")).alias("lat_cell"),
        grid.lon_cell(F.col("longitude")).alias("lon_cell"),
    )
    metres = rounded_metres(
        haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("r_lat"), F.col("r_lon"))
    )
    return (
        probes.join(placed, ["lat_cell", "lon_cell"])
        .select("station_id", "reach_id", metres.alias("metres"))
        .filter(F.col("metres") <= F.lit(limit_m))
    )


def nearest_reach(
    located: DataFrame,
    reaches: DataFrame,
    max_distance_km: float = DEFAULT_MAX_DISTANCE_KM,
) -> DataFrame:
    """Nearest reach within ``max_distance_km`` of each located station.

    Ties (in whole metres) go to the lowest reach_id. Input: station_id,
    latitude, longitude. Output: station_id, reach_id, distance_km.
    """
    best = F.min(F.struct("metres", "reach_id"))
    return reaches_within(located, reaches, max_distance_km).groupBy("station_id").agg(best.alias("_best")).select(
        "station_id",
        F.col("_best.reach_id").alias("reach_id"),
        (F.col("_best.metres") / F.lit(1000.0)).alias("distance_km"),
    )


def resolve_station_reaches(
    stations: DataFrame,
    registry: DataFrame,
    catalog: DataFrame,
    reaches: DataFrame,
    max_distance_km: float = DEFAULT_MAX_DISTANCE_KM,
) -> DataFrame:
    """Every requested station with status, reach_id and distance_km.

    status is 'registry' (registry reach, kept even when unknown to the reach
    table), 'nearest' (looked up), 'no_location' (no surface-water catalog
    row) or 'no_reach' (no coordinates, or no reach within range).
    """
    registered = reach_registry_scan(stations, registry).withColumnRenamed(
        "reach_id", "registry_reach"
    )
    located = first_row_per_station(stations, catalog).select(
        "station_id", F.lit(True).alias("has_sw_row"), "latitude", "longitude"
    )
    lookup = stations_needing_lookup(stations, registry, catalog)
    found = nearest_reach(lookup, reaches, max_distance_km).withColumnRenamed(
        "reach_id", "nearest_reach"
    )
    joined = registered.join(located, "station_id", "left").join(found, "station_id", "left")
    status = (
        F.when(F.col("registry_reach").isNotNull(), F.lit("registry"))
        .when(F.col("has_sw_row").isNull(), F.lit("no_location"))
        .when(F.col("nearest_reach").isNull(), F.lit("no_reach"))
        .otherwise(F.lit("nearest"))
    )
    return joined.select(
        "station_id",
        status.alias("status"),
        F.coalesce("registry_reach", "nearest_reach").alias("reach_id"),
        F.when(F.col("registry_reach").isNull(), F.col("distance_km")).alias(
            "distance_km"
        ),
    )


def resolved_stations(resolution: DataFrame) -> DataFrame:
    """Stations that have a reach: station_id, reach_id."""
    return resolution.filter(F.col("status").isin(*RESOLVED_STATUSES)).select(
        "station_id", "reach_id"
    )


def shared_reach_stations(resolution: DataFrame) -> DataFrame:
    """Reaches serving two or more resolved stations, with the sorted station ids."""
    return (
        resolved_stations(resolution)
        .groupBy("reach_id")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.array_sort(F.collect_list("station_id")).alias("station_ids"),
        )
        .filter(F.col("n_stations") >= 2)
    )
