"""Randomized feeds against a plain pandas implementation of the daily rules.

The generated feeds are made up for the test: a few series, two landings of
some, exact copies of rows, nulls, NaN and negative flows.
"""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowcast.operators import daily
from flowcast.sources.forecasts import latest_ensembles, latest_stats
from support import ENSEMBLE_SCHEMA, STATS_SCHEMA, ts

MEMBERS = 51
DAY0 = dt.date(2026, 4, 1)


def _feed(seed: int):
    rng = np.random.default_rng(seed)
    ens_rows, stat_rows = [], []
    for reach in range(1, 3):
        for issue in (DAY0, DAY0 + dt.timedelta(days=1)):
            landings = [ts(issue, 9)] + ([ts(issue, 20)] if rng.random() < 0.5 else [])
            for landed in landings:
                hours = sorted(rng.choice(np.arange(0, 72, 3), size=rng.integers(3, 12), replace=False))
                for h in hours:
                    values = rng.normal(2, 3, size=52)
                    values[rng.random(52) < 0.02] = np.nan
                    row = (reach, issue, ts(issue, int(h)), landed,
                           *[None if rng.random() < 0.01 else float(v) for v in values])
                    ens_rows.append(row)
                    if rng.random() < 0.1:
                        ens_rows.append(row)
                    stats = rng.normal(2, 3, size=6)
                    srow = (reach, issue, ts(issue, int(h)), landed,
                            *[None if rng.random() < 0.03 else float(v) for v in stats])
                    stat_rows.append(srow)
                    if rng.random() < 0.1:
                        stat_rows.append(srow)
    return ens_rows, stat_rows


def _latest(frame: pd.DataFrame) -> pd.DataFrame:
    last = frame.groupby(["reach_id", "issue_date"])["landed_at"].transform("max")
    return frame[frame["landed_at"] == last].drop_duplicates(["reach_id", "issue_date", "valid_time"])


def _h(x):
    v = x * 3600.0
    return np.where(v < 0, 0.0, v)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_daily_roll_ups_equal_a_pandas_implementation(spark, seed):
    ens_rows, stat_rows = _feed(seed)
    ens = spark.createDataFrame(ens_rows, ENSEMBLE_SCHEMA)
    stats = spark.createDataFrame(stat_rows, STATS_SCHEMA)

    cols = [f"ensemble_{m:02d}_m3s" for m in range(1, MEMBERS + 1)]
    e = pd.DataFrame(ens_rows, columns=["reach_id", "issue_date", "valid_time", "landed_at", *cols, "ensemble_52_m3s"])
    e = _latest(e)
    e = e[e[cols].notna().all(axis=1)].copy()
    e["date"] = pd.to_datetime(e["valid_time"], utc=True).dt.date
    expected = {}
    for key, g in e.groupby(["reach_id", "issue_date", "date"]):
        for m, c in enumerate(cols, start=1):
            expected[(*key, m)] = 24 * _h(g[c].to_numpy(dtype=float)).mean()
    got = {
        (r["reach_id"], r["issue_date"], r["date"], r["member"]): r["flow_m3d"]
        for r in daily.daily_ensembles(latest_ensembles(ens, range(1, MEMBERS + 1))).collect()
    }
    assert got.keys() == expected.keys()
    assert all(np.isclose(got[k], expected[k], rtol=1e-12, atol=1e-9) for k in got)

    names = ["flow_max_m3s", "flow_75p_m3s", "flow_avg_m3s", "flow_25p_m3s", "flow_min_m3s"]
    s = pd.DataFrame(stat_rows, columns=["reach_id", "issue_date", "valid_time", "landed_at", *names, "high_res_m3s"])
    s = _latest(s)
    s = s[s[names].notna().all(axis=1)].copy()
    s["date"] = pd.to_datetime(s["valid_time"], utc=True).dt.date
    want = {}
    for key, g in s.groupby(["reach_id", "issue_date", "date"]):
        want[key] = (
            24 * _h(g["flow_max_m3s"].to_numpy()).max(),
            24 * _h(g["flow_75p_m3s"].to_numpy()).mean(),
            24 * _h(g["flow_avg_m3s"].to_numpy()).sum(),
            24 * _h(g["flow_25p_m3s"].to_numpy()).mean(),
            24 * _h(g["flow_min_m3s"].to_numpy()).min(),
            len(g),
        )
    have = {
        (r["reach_id"], r["issue_date"], r["date"]): (
            r["flow_max_m3d"], r["flow_75p_m3d"], r["flow_avg_m3d"], r["flow_25p_m3d"], r["flow_min_m3d"], r["n_samples"]
        )
        for r in daily.daily_stats(latest_stats(stats)).collect()
    }
    assert have.keys() == want.keys()
    for k in have:
        assert np.allclose(have[k][:5], want[k][:5], rtol=1e-12, atol=1e-9) and have[k][5] == want[k][5]
