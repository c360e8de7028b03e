"""Readers for the stored input tables.

Each table is one Parquet dataset named after it under a tables folder. The
readers return lazy DataFrames: Catalyst prunes the columns a job never uses
and pushes its filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "stations",
    "reach_registry",
    "station_catalog",
    "reaches",
    "forecast_ensembles",
    "forecast_stats",
    "observed_flow",
    "simulated_flow",
)


@dataclass(frozen=True)
class Tables:
    """The input tables of one data set, read from ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(f"unknown table {name!r}")
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def stations(self) -> DataFrame:
        return self.read("stations")

    def reach_registry(self) -> DataFrame:
        return self.read("reach_registry")

    def station_catalog(self) -> DataFrame:
        return self.read("station_catalog")

    def reaches(self) -> DataFrame:
        return self.read("reaches")

    def forecast_ensembles(self) -> DataFrame:
        return self.read("forecast_ensembles")

    def forecast_stats(self) -> DataFrame:
        return self.read("forecast_stats")

    def observed_flow(self) -> DataFrame:
        return self.read("observed_flow")

    def simulated_flow(self) -> DataFrame:
        return self.read("simulated_flow")
