"""Quantile mapping: worked example, properties, and brute force on the small data set."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from flowcast.operators import bias
from flowcast.plans import jobs
from support import tables_dir, ts

CURVE_SCHEMA = "series_kind string, series_id string, month int, flow_m3s double, cdf double"
VALUE_SCHEMA = "reach_id bigint, issue_date date, valid_time timestamp, member int, flow_m3s double"
APRIL = dt.date(2026, 4, 2)


def curve_rows(kind, series_id, flows, month=4):
    n = len(flows)
    return [(kind, series_id, month, float(f), (i + 1) / n) for i, f in enumerate(flows)]


def mapped(spark, curves, values, salt_buckets=4):
    c = spark.createDataFrame(curves, CURVE_SCHEMA)
    v = spark.createDataFrame(
        [(1, APRIL, ts(APRIL, 3 * i), i, x) for i, x in enumerate(values)], VALUE_SCHEMA
    )
    resolved = spark.createDataFrame([("S", 1)], "station_id string, reach_id bigint")
    out = bias.quantile_map(v, resolved, c, "member", salt_buckets).toPandas()
    return out.sort_values("member")


def test_worked_example(spark):
    curves = curve_rows("simulated", "1", [1, 2, 3, 4]) + curve_rows("observed", "S", [10, 20, 30, 40])
    out = mapped(spark, curves, [0.0, 2.5, 9.0, 2.0])
    assert out["flow_m3s"].tolist() == [10.0, 25.0, 40.0, 20.0]
    assert out["bias_corrected"].all()


def test_one_curve_per_station_holds_the_bends_of_both(spark):
    curves = curve_rows("simulated", "1", [1, 3]) + curve_rows("observed", "S", [10, 20, 50, 60])
    curves += curve_rows("observed", "T", [7])
    resolved = spark.createDataFrame([("S", 1), ("T", 1), ("U", 2)], "station_id string, reach_id bigint")
    found = bias.station_maps(resolved, spark.createDataFrame(curves, CURVE_SCHEMA)).collect()
    # simulated cdf 0.5 and 1 at flows 1 and 3; it passes 0.75, the cdf of observed flow 50, at 2
    assert sorted(tuple(r) for r in found) == [("S", 4, 1.0, 20.0), ("S", 4, 2.0, 50.0), ("S", 4, 3.0, 60.0)]


def test_nan_stays_nan(spark):
    curves = curve_rows("simulated", "1", [1, 2, 3, 4]) + curve_rows("observed", "S", [10, 20, 30, 40])
    out = mapped(spark, curves, [float("nan"), 1.5])
    assert np.isnan(out["flow_m3s"].iloc[0])
    assert out["flow_m3s"].iloc[1] == 15.0


@pytest.mark.parametrize(
    "curves",
    [
        curve_rows("simulated", "1", [5.0]) + curve_rows("observed", "S", [10, 20]),
        curve_rows("simulated", "1", [1, 2]) + curve_rows("observed", "S", [7.0]),
        curve_rows("simulated", "1", [1, 2]) + curve_rows("observed", "S", [10, 20], month=5),
        curve_rows("observed", "S", [10, 20]),
    ],
    ids=["one-sim-knot", "one-obs-knot", "other-month", "no-simulated-history"],
)
def test_short_curves_pass_values_through(spark, curves):
    out = mapped(spark, curves, [1.5, -2.0])
    assert out["flow_m3s"].tolist() == [1.5, -2.0]
    assert not out["bias_corrected"].any()


def test_identical_curves_give_identity_within_range_and_mapping_is_monotone(spark):
    rng = np.random.default_rng(3)
    knots = np.unique(rng.gamma(2.0, 3.0, size=60))
    curves = curve_rows("simulated", "1", knots) + curve_rows("observed", "S", knots)
    inside = np.sort(rng.uniform(knots[0], knots[-1], size=40))
    out = mapped(spark, curves, inside.tolist())
    np.testing.assert_allclose(out["flow_m3s"].to_numpy(), inside, rtol=1e-12)
    observed = np.sort(rng.gamma(3.0, 2.0, size=25))
    curves = curve_rows("simulated", "1", knots) + curve_rows("observed", "S", observed)
    xs = np.sort(rng.uniform(-1, knots[-1] + 5, size=60))
    ys = mapped(spark, curves, xs.tolist())["flow_m3s"].to_numpy()
    assert np.all(np.diff(ys) >= 0)
    assert ys.min() >= observed[0] and ys.max() <= observed[-1]


def _brute_force(values, curves):
    """Map each value with numpy's interpolation, curve by curve."""
    sim = {k: g.sort_values("flow_m3s") for k, g in curves[curves.series_kind == "simulated"].groupby(["series_id", "month"])}
    obs = {k: g.sort_values("flow_m3s") for k, g in curves[curves.series_kind == "observed"].groupby(["series_id", "month"])}
    out = []
    for r in values.itertuples(index=False):
        s = sim.get((str(r.reach_id), r.month))
        o = obs.get((r.station_id, r.month))
        if s is None or o is None or len(s) < 2 or len(o) < 2 or np.isnan(r.x):
            out.append((r.x if (s is None or o is None or len(s) < 2 or len(o) < 2) else np.nan,
                        bool(s is not None and o is not None and len(s) >= 2 and len(o) >= 2)))
            continue
        p = np.interp(r.x, s.flow_m3s.to_numpy(), s.cdf.to_numpy(), left=s.cdf.iloc[0], right=1.0)
        out.append((float(np.interp(p, o.cdf.to_numpy(), o.flow_m3s.to_numpy())), True))
    return out


def test_correction_equals_brute_force_on_small_data(spark):
    folder = tables_dir("sf0.01")
    corrected = jobs.bias_correct_ensembles(spark, folder).toPandas()
    raw = jobs.station_forecast_fanout(spark, folder).toPandas()
    curves = jobs.flow_duration_curve(spark, folder).toPandas()
    key = ["station_id", "issue_date", "valid_time", "member"]
    both = raw.rename(columns={"flow_m3s": "x"}).merge(corrected, on=key + ["reach_id"], how="outer")
    assert len(both) == len(raw) == len(corrected)
    both["month"] = pd.to_datetime(both["valid_time"], utc=True).dt.month
    expected = _brute_force(both[["station_id", "reach_id", "month", "x"]], curves)
    exp_flow = np.array([e[0] for e in expected])
    exp_flag = np.array([e[1] for e in expected])
    np.testing.assert_allclose(both["flow_m3s"].to_numpy(), exp_flow, rtol=1e-9, atol=1e-12)
    assert (both["bias_corrected"].to_numpy() == exp_flag).all()
    assert exp_flag.any() and (both["flow_m3s"] != both["x"]).any()


def test_approximate_percentiles_stay_within_their_rank_band(spark):
    folder = tables_dir("sf0.01")
    approx = jobs.flow_duration_curve_approx(spark, folder).toPandas()
    obs = jobs.observed_flow_scan(spark, folder).toPandas()
    sim = spark.read.parquet(f"{folder}/simulated_flow.parquet").toPandas()
    obs = obs[obs.flow_cmd.notna()]
    values = pd.concat([
        pd.DataFrame({"series_kind": "observed", "series_id": obs.station_id,
                      "month": pd.to_datetime(obs.date).dt.month, "v": obs.flow_cmd / 86400.0}),
        pd.DataFrame({"series_kind": "simulated", "series_id": sim.reach_id.astype(str),
                      "month": pd.to_datetime(sim.date).dt.month, "v": sim.flow_m3s}),
    ]).dropna()
    groups = {k: np.sort(g.v.to_numpy()) for k, g in values.groupby(["series_kind", "series_id", "month"])}
    assert set(groups) == set(map(tuple, approx[["series_kind", "series_id", "month"]].drop_duplicates().to_numpy()))
    for (kind, sid, month), g in approx.groupby(["series_kind", "series_id", "month"]):
        v = groups[(kind, sid, month)]
        n = len(v)
        g = g.sort_values("pct")
        assert g.pct.tolist() == list(range(1, 100))
        assert np.all(np.diff(g.flow_m3s.to_numpy()) >= 0)
        for pct, q in zip(g.pct, g.flow_m3s):
            below = np.searchsorted(v, q, side="left") / n
            at_or_below = np.searchsorted(v, q, side="right") / n
            assert below <= pct / 100 + 0.01 + 1e-12
            assert at_or_below >= pct / 100 - 0.01 - 1e-12


def test_curves_strictly_increase_and_end_at_one(spark):
    curves = jobs.flow_duration_curve(spark, tables_dir("odd")).toPandas()
    for _, g in curves.groupby(["series_kind", "series_id", "month"]):
        g = g.sort_values("flow_m3s")
        assert np.all(np.diff(g.flow_m3s.to_numpy()) > 0)
        assert np.all(np.diff(g.cdf.to_numpy()) > 0)
        assert g.cdf.iloc[-1] == pytest.approx(1.0, abs=1e-15)
