"""Reconstructed flow history and the benefit of correction, against NumPy interpolation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from flowcast.plans import corrected_run, jobs
from flowcast.plans.flow_history import reconstructed_flow_history
from flowcast.sources.tables import Tables
from support import  ensemble_frame, ts

APRIL = dt.date(2026, 4, 1)
OBSERVED = "source_file string, date date, flow_cmd double, qualifier string, downloaded_on date"


def mapped(curves, reach, station, month, flow):
    """A simulated flow on the station's curve, or None where a curve has under two points."""
    pair = [curves.get((kind, str(name), month)) for kind, name in (("simulated", reach), ("observed", station))]
    if any(c is None or len(c) < 2 for c in pair):
        return None
    (sim_flow, sim_cdf), (obs_flow, obs_cdf) = (c.sort_values("flow_m3s")[["flow_m3s", "cdf"]].to_numpy().T for c in pair)
    return np.interp(np.interp(flow, sim_flow, sim_cdf), obs_cdf, obs_flow)


def test_each_source_in_turn_and_days_without_any_row(spark):
    """Made-up flows: observed on day 1, null on day 2, nothing on days 3 and 4, simulated from day 2."""
    day = [APRIL + dt.timedelta(i) for i in range(5)]
    stations = spark.createDataFrame([("A",), ("B",), ("C",)], "station_id string")
    resolved = spark.createDataFrame([("A", 1), ("B", 2)], "station_id string, reach_id bigint")
    seen = spark.createDataFrame([("A", day[0], -3.0), ("A", day[1], None), ("C", day[0], 0.0), ("C", day[2], float("nan"))], "station_id string, date date, flow_cmd double")
    simulated = spark.createDataFrame([(1, day[1], 1.5), (1, day[4], None), (2, day[1], 1.0)], "reach_id bigint, date date, flow_m3s double")
    points = [("simulated", "1", 1.0, 0.5), ("simulated", "1", 2.0, 1.0), ("observed", "A", 10.0, 0.5), ("observed", "A", 20.0, 1.0), ("simulated", "2", 1.0, 1.0)]
    curves = spark.createDataFrame([(k, s, 4, f, p) for k, s, f, p in points], "series_kind string, series_id string, month int, flow_m3s double, cdf double")
    rows = reconstructed_flow_history(stations, resolved, seen, simulated, curves).collect()
    missing = [("missing", None)]
    expected = {"A": [("observed", -3.0), ("simulated_corrected", 15 * 86400.0), *missing * 3], "B": [("simulated", 86400.0)], "C": [("observed", 0.0), *missing * 2]}
    found = {s: [(r.source, r.flow_m3d) for r in sorted(rows, key=lambda r: r.date) if r.station_id == s] for s in "ABC"}
    assert found == expected


def test_history_is_read_from_stored_days_and_curves_are_not_copied(spark, scratch_dir):
    """Made-up tables: two downloads of three observed days, and four simulated days.

    Grouping downloads beside the simulated flow, or copying each curve into several groups,
    made single tasks hold much more than their share of the history.
    """
    day = [APRIL + dt.timedelta(i) for i in range(4)]
    downloads = [("A_FLOW_cmd.csv", d, flow * 86400.0, None, on) for on, flow in ((APRIL, 1.0), (dt.date(2026, 5, 1), 2.0)) for d in day[:3]]
    tables = {
        "stations": ([("A",)], "station_id string"),
        "reach_registry": ([("A", 1)], "station_id string, reach_id bigint"),
        "station_catalog": ([], "catalog_row bigint, dbkey string, station_id string, category string, param string, latitude double, longitude double"),
        "reaches": ([], "reach_id bigint, latitude double, longitude double"),
        "observed_flow": ([*downloads[:5], (*downloads[5][:2], 345600.0, *downloads[5][3:])], OBSERVED),
        "simulated_flow": ([(1, d, float(i)) for i, d in enumerate(day)], "reach_id bigint, date date, flow_m3s double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    history = jobs.reconstructed_flow_history(spark, scratch_dir)
    found = [(r.date, r.flow_m3d / 86400, r.source) for r in history.orderBy("date").collect()]
    assert found == [(day[0], 2.0, "observed"), (day[1], 2.0, "observed"), (day[2], 4.0, "observed"), (day[3], 4.0, "simulated_corrected")]
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" not in plan
    assert "explode([0,1,2,3,4,5,6,7])" not in plan


def test_later_downloads_leave_earlier_corrections_alone(spark):
    """Made-up history: a second download doubles all observed flows."""
    may = dt.date(2026, 5, 1)
    stations = spark.createDataFrame([("A",)], "station_id string")
    resolved = spark.createDataFrame([("A", 1)], "station_id string, reach_id bigint")
    past = [dt.date(2025, month, day) for month in (4, 5) for day in (1, 2)]
    simulated = spark.createDataFrame([(1, day, float(day.day)) for day in past], "reach_id bigint, date date, flow_m3s double")
    first = [("A_FLOW_cmd.csv", day, 864000.0 * day.day, None, APRIL) for day in past]
    second = [(name, day, 2 * flow, None, may) for name, day, flow, _, _ in first]
    issues = [{"reach_id": 1, "issue_date": day, "valid_time": ts(day), "landed_at": ts(day, 9), "fill": 1.0} for day in (APRIL, may)]

    def corrected(downloads):
        observed = spark.createDataFrame(downloads, OBSERVED)
        rows = corrected_run.corrected_members_as_operated(stations, resolved, ensemble_frame(spark, issues), observed, simulated)
        return {r.issue_date: (r._m_corrected, r.ensemble_01_m3d) for r in rows.collect()}

    assert corrected(first) == {APRIL: (True, 864000.0), may: (True, 864000.0)}
    assert corrected(first + second) == {APRIL: (True, 864000.0), may: (True, 1728000.0)}
    assert corrected([]) == {}


def test_members_stay_in_one_row_while_they_are_corrected(spark):
    """Made-up curves: a flow of 1 to 3 becomes 10 to 30, and flows outside are held at the ends."""
    resolved = spark.createDataFrame([("A", 1), ("B", 1)], "station_id string, reach_id bigint")
    points = [(kind, name, factor * x, x / 3) for kind, name, factor in (("simulated", "1", 1.0), ("observed", "A", 10.0)) for x in (1.0, 2.0, 3.0)]
    curves = spark.createDataFrame([(k, s, 4, f, p) for k, s, f, p in points], "series_kind string, series_id string, month int, flow_m3s double, cdf double")
    issue = {"valid_time": ts(APRIL), "fill": 2.0, "members": {1: 0.5, 2: 1.5, 3: 9.0}}
    run = corrected_run.corrected_daily_members(resolved, ensemble_frame(spark, [issue]), curves)
    plan = run._jdf.queryExecution().optimizedPlan().toString()
    assert "stack(" not in plan
    found = {r.station_id: (r._m_corrected, [round(r[f"ensemble_{m:02d}_m3d"] / 86400, 9) for m in range(1, 5)]) for r in run.collect()}
    assert found == {"A": (True, [10.0, 15.0, 30.0, 20.0]), "B": (False, [0.5, 1.5, 9.0, 2.0])}
