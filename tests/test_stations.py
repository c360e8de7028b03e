"""Station resolution: exact id matching, first rows, registry precedence, nearest reach."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from flowcast.operators import stations

CATALOG_SCHEMA = (
    "catalog_row bigint, dbkey string, station_id string, category string, param string, "
    "latitude double, longitude double"
)


def frames(spark, requested, registry, catalog, reaches):
    return (
        spark.createDataFrame([(s,) for s in requested], "station_id string"),
        spark.createDataFrame(registry, "station_id string, reach_id bigint"),
        spark.createDataFrame(catalog, CATALOG_SCHEMA),
        spark.createDataFrame(reaches, "reach_id bigint, latitude double, longitude double"),
    )


def test_first_surface_water_row_wins_even_without_coordinates(spark):
    req, reg, cat, _ = frames(
        spark,
        ["A_S"],
        [],
        [
            (5, "k5", "A_S", "SW", "FLOW", None, None),
            (9, "k9", "A_S", "SW", "FLOW", 27.0, -81.0),
            (1, "k1", "A_S", "GW", "HEAD", 26.0, -80.0),
        ],
        [],
    )
    row = stations.first_row_per_station(req, cat).first()
    assert (row["catalog_row"], row["dbkey"], row["latitude"]) == (5, "k5", None)


def test_ids_match_exactly(spark):
    req, reg, cat, _ = frames(
        spark,
        ["A_S", "a_s", "A_S "],
        [("A_S", 7)],
        [(1, "k1", "A_S", "SW", "FLOW", 27.0, -81.0)],
        [],
    )
    known = {r["station_id"]: r["reach_id"] for r in stations.reach_registry_scan(req, reg).collect()}
    assert known == {"A_S": 7, "a_s": None, "A_S ": None}
    missing = {r["station_id"] for r in stations.stations_missing_location(req, reg, cat).collect()}
    assert missing == {"a_s", "A_S "}


def test_two_registry_reaches_fail_the_job(spark):
    req, reg, _, _ = frames(spark, ["A_S"], [("A_S", 7), ("A_S", 8)], [], [])
    with pytest.raises((PySparkException, Py4JJavaError)):
        stations.reach_registry_scan(req, reg).collect()


@pytest.mark.parametrize("requested", ["A_S", "B_S", "C_S"])
def test_a_registry_conflict_fails_the_job_even_when_only_counted(spark, requested):
    req, reg, _, _ = frames(spark, [requested], [("A_S", 7), ("A_S", 8), ("B_S", 9)], [], [])
    with pytest.raises((PySparkException, Py4JJavaError)):
        stations.known_reach_lookup(req, reg).count()
    with pytest.raises((PySparkException, Py4JJavaError)):
        stations.reach_registry_scan(req, reg).count()


def test_distances_that_round_to_the_limit_match(spark):
    degrees = 1 / (6371 * math.pi / 180)
    start = 10 * degrees * 300 - 90 - 1e-7
    located = spark.createDataFrame([("A", start, -81.0)], "station_id string, latitude double, longitude double")
    for km, expected in ((10.0003, 1), (10.001, 0)):
        reaches = spark.createDataFrame([(5, start + km * degrees, -81.0)], "reach_id bigint, latitude double, longitude double")
        assert stations.nearest_reach(located, reaches).count() == expected


def test_repeated_registry_pair_counts_once(spark):
    req, reg, _, _ = frames(spark, ["A_S"], [("A_S", 7), ("A_S", 7)], [], [])
    assert [tuple(r) for r in stations.reach_registry_scan(req, reg).collect()] == [("A_S", 7)]


def test_all_four_statuses_and_registry_precedence(spark):
    req, reg, cat, reaches = frames(
        spark,
        ["REG", "NEAR", "FAR", "NOWHERE", "NOCOORD"],
        [("REG", 100)],
        [
            (1, "k1", "REG", "SW", "FLOW", 27.0, -81.0),
            (2, "k2", "NEAR", "SW", "FLOW", 27.0, -81.0),
            (3, "k3", "FAR", "SW", "FLOW", 40.0, -81.0),
            (4, "k4", "NOCOORD", "SW", "FLOW", None, -81.0),
        ],
        [(200, 27.001, -81.0), (100, 30.0, -81.0)],
    )
    out = {r["station_id"]: r for r in stations.resolve_station_reaches(req, reg, cat, reaches).collect()}
    assert {k: r["status"] for k, r in out.items()} == {
        "REG": "registry",
        "NEAR": "nearest",
        "FAR": "no_reach",
        "NOWHERE": "no_location",
        "NOCOORD": "no_reach",
    }
    assert out["REG"]["reach_id"] == 100 and out["REG"]["distance_km"] is None
    assert out["NEAR"]["reach_id"] == 200
    assert out["NEAR"]["distance_km"] == pytest.approx(0.111, abs=1e-9)
    assert out["FAR"]["reach_id"] is None


def _haversine_m(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return round(2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0))) * 1000)


@pytest.mark.parametrize("radius_km", [10.0, 55.0])
def test_grid_join_equals_brute_force_search(spark, radius_km):
    rng = np.random.default_rng(11)
    centres = [(27.0, -81.0), (0.0, 179.95), (0.0, -179.95), (89.9, 10.0), (-89.95, -100.0), (60.0, 0.0)]
    station_rows, reach_rows = [], []
    for i, (lat, lon) in enumerate(centres):
        for j in range(6):
            station_rows.append(
                (f"S{i}_{j}", float(np.clip(lat + rng.normal(0, 0.1), -90, 90)),
                 float((lon + rng.normal(0, 0.2) + 180) % 360 - 180))
            )
        for j in range(40):
            reach_rows.append(
                (1000 * i + j, float(np.clip(lat + rng.normal(0, 0.15), -90, 90)),
                 float((lon + rng.normal(0, 0.3) + 180) % 360 - 180))
            )
    located = spark.createDataFrame(station_rows, "station_id string, latitude double, longitude double")
    reaches = spark.createDataFrame(reach_rows, "reach_id bigint, latitude double, longitude double")
    got = {r["station_id"]: (r["reach_id"], r["distance_km"]) for r in stations.nearest_reach(located, reaches, radius_km).collect()}
    expected = {}
    for sid, slat, slon in station_rows:
        best = min(
            ((_haversine_m(slat, slon, rlat, rlon), rid) for rid, rlat, rlon in reach_rows),
            default=None,
        )
        if best is not None and best[0] <= radius_km * 1000:
            expected[sid] = (best[1], best[0] / 1000.0)
    assert got == expected
    assert len(expected) > 20


def test_shared_reach_lists_sorted_station_ids(spark):
    res = spark.createDataFrame(
        [("b", "registry", 1, None), ("a", "nearest", 1, 0.5), ("c", "no_reach", None, None), ("d", "registry", 2, None)],
        "station_id string, status string, reach_id bigint, distance_km double",
    )
    out = [tuple(r) for r in stations.shared_reach_stations(res).collect()]
    assert out == [(1, 2, ["a", "b"])]
