"""Great-circle distance and the grid that turns a radius search into an equi join."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for haversine distances, in km.
EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def rounded_metres(distance_km: Column) -> Column:
    """Distance rounded to whole metres, so that ties are decided alike everywhere."""
    return F.round(distance_km * F.lit(1000.0)).cast("long")


class Grid:
    """Square-degree cells at least ``radius_km`` high and wide.

    A point within ``radius_km`` of a station lies in the station's latitude
    cell or one of its two neighbours, and within a longitude span that widens
    towards the poles. Longitude cells wrap at +-180 degrees.
    """

    def __init__(self, radius_km: float):
        if radius_km <= 0:
            raise ValueError("radius_km must be positive")
        self.radius_km = float(radius_km)
        self.cell_deg = min(self.radius_km / KM_PER_DEGREE, 180.0)
        self.n_lon = max(1, int(math.floor(360.0 / self.cell_deg)))
        self.lon_width = 360.0 / self.n_lon

    def lat_cell(self, lat: Column) -> Column:
        return F.floor((lat + F.lit(90.0)) / F.lit(self.cell_deg))

    def lon_cell(self, lon: Column) -> Column:
        return F.pmod(
            F.floor(F.pmod(lon + F.lit(180.0), F.lit(360.0)) / F.lit(self.lon_width)),
            F.lit(self.n_lon),
        )

    def lon_reach(self, lat: Column) -> Column:
        """Number of longitude cells to search on each side of a station.

        From the haversine bound sin^2(dlon/2) <= sin^2(r/2R) / (cos p1 cos p2),
        with p2 at most one cell further from the equator. One cell of margin
        covers the narrower last cell before the wrap. Near a pole every cell
        is searched.
        """
        half_angle = math.sin(self.radius_km / (2 * EARTH_RADIUS_KM))
        far_lat = F.least(F.abs(lat) + F.lit(self.cell_deg), F.lit(90.0))
        denom = F.sqrt(F.cos(F.radians(lat)) * F.cos(F.radians(far_lat)))
        ratio = F.lit(half_angle) / denom
        dlon_deg = F.degrees(F.lit(2.0) * F.asin(F.least(ratio, F.lit(1.0))))
        cells = F.ceil(dlon_deg / F.lit(self.lon_width)).cast("int") + F.lit(1)
        all_cells = F.lit(self.n_lon)
        return F.when((denom <= F.lit(0.0)) | (ratio >= F.lit(1.0)), all_cells).otherwise(
            F.least(cells, all_cells)
        )

    def neighbour_cells(self, lat: Column, lon: Column) -> Column:
        """Array of (lat_cell, lon_cell) structs to search around a point."""
        lat_c = self.lat_cell(lat)
        lon_c = self.lon_cell(lon)
        k = self.lon_reach(lat)
        lon_cells = F.array_distinct(
            F.transform(
                F.sequence(-k, k), lambda off: F.pmod(lon_c + off, F.lit(self.n_lon))
            )
        )
        lat_cells = F.sequence(lat_c - 1, lat_c + 1)
        return F.flatten(
            F.transform(
                lat_cells,
                lambda la: F.transform(
                    lon_cells,
                    lambda lo: F.struct(la.alias("lat_cell"), lo.alias("lon_cell")),
                ),
            )
        )
