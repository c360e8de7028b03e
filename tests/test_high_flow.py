"""High-flow thresholds, shares and warnings."""

import datetime as dt

import pytest

from flowcast.plans import high_flow
from support import  ensemble_frame, ts

CURVE_SCHEMA = "series_kind string, series_id string, month int, flow_m3s double, cdf double"
LAST = dt.date(2026, 4, 30)


def outlook(spark, level=0.95):
    """One issue of a made-up reach: 10 members above 4 m3/s, one equal to it, on the last of April and the first of May."""
    members = {m: 5.0 if m <= 10 else 4.0 if m == 11 else 1.0 for m in range(1, 52)}
    rows = [{"reach_id": 1, "issue_date": LAST, "valid_time": ts(day), "landed_at": ts(LAST, 9), "members": members} for day in (LAST, LAST + dt.timedelta(1))]
    curves = [("simulated", "1", 4, float(flow), flow / 5) for flow in range(1, 6)] + [("observed", "A", 5, 1.0, 1.0)]
    resolved = spark.createDataFrame([("A", 1), ("B", 1), ("C", 2)], "station_id string, reach_id bigint")
    found = high_flow.high_flow_outlook(resolved, ensemble_frame(spark, rows), spark.createDataFrame(curves, CURVE_SCHEMA), level)
    return sorted((r.station_id, r.date, r.threshold_m3d, round(r.exceed_share * 51)) for r in found.collect())


def test_threshold_is_the_first_flow_at_the_level_and_equal_volumes_are_not_above(spark):
    assert outlook(spark, 0.8) == [(s, LAST, 4 * 86400.0, 10) for s in "AB"]


def test_a_month_without_a_curve_is_left_out_and_a_higher_level_lowers_shares(spark):
    assert outlook(spark) == [(s, LAST, 5 * 86400.0, 0) for s in "AB"]
