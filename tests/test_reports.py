"""Reports without an exact SQL statement, checked against brute force."""

import datetime as dt

import numpy as np
import pandas as pd

from flowcast.plans import jobs
from flowcast.plans.forecast_run import DAILY_MEMBER_COLS
from support import ensemble_frame, stats_frame, tables_dir, ts


def _crps_pairwise(members: np.ndarray, y: float) -> float:
    """The textbook definition, with every pair of members."""
    n = len(members)
    return np.abs(members - y).mean() - np.abs(members[:, None] - members[None, :]).sum() / (2 * n * n)


def test_crps_equals_the_pairwise_definition(spark):
    folder = tables_dir("sf0.01")
    got = jobs.forecast_skill_by_lead(spark, folder).toPandas()
    run = jobs.daily_forecast_run(spark, folder).toPandas()
    obs = jobs.observed_flow_scan(spark, folder).toPandas()
    run = run[run[DAILY_MEMBER_COLS[0]].notna()]
    obs = obs[obs.flow_cmd.notna()]
    pairs = run.merge(obs[["station_id", "date", "flow_cmd"]], on=["station_id", "date"])
    pairs["lead_day"] = (pd.to_datetime(pairs["date"]) - pd.to_datetime(pairs["issue_date"])).dt.days
    pairs["crps"] = [
        _crps_pairwise(row[list(DAILY_MEMBER_COLS)].to_numpy(dtype=float), row["flow_cmd"])
        for _, row in pairs.iterrows()
    ]
    expected = pairs.groupby(["station_id", "lead_day"]).agg(n_pairs=("crps", "size"), mean_crps_m3d=("crps", "mean")).reset_index()
    merged = got.merge(expected, on=["station_id", "lead_day"], suffixes=("", "_exp"), how="outer")
    assert len(merged) == len(got) == len(expected) > 0
    assert (merged["n_pairs"] == merged["n_pairs_exp"]).all()
    np.testing.assert_allclose(merged["mean_crps_m3d"], merged["mean_crps_m3d_exp"], rtol=1e-9)
    assert (got["mean_crps_m3d"] >= -1e-6).all()


def test_spread_report_equals_numpy(spark):
    folder = tables_dir("sf0.01")
    got = jobs.ensemble_spread_by_lead(spark, folder).toPandas()
    run = jobs.daily_forecast_run(spark, folder).toPandas()
    obs = jobs.observed_flow_scan(spark, folder).toPandas()
    run = run[run[DAILY_MEMBER_COLS[0]].notna()]
    pairs = run.merge(obs[obs.flow_cmd.notna()][["station_id", "date", "flow_cmd"]], on=["station_id", "date"])
    members = pairs[list(DAILY_MEMBER_COLS)].to_numpy(dtype=float)
    pairs["lead_day"] = (pd.to_datetime(pairs["date"]) - pd.to_datetime(pairs["issue_date"])).dt.days
    pairs["spread"] = np.percentile(members, 75, axis=1) - np.percentile(members, 25, axis=1)
    pairs["abs_err"] = np.abs(members.mean(axis=1) - pairs["flow_cmd"])
    pairs["inside"] = (pairs["flow_cmd"] >= members.min(axis=1)) & (pairs["flow_cmd"] <= members.max(axis=1))
    expected = pairs.groupby(["station_id", "lead_day"]).agg(
        n_pairs=("spread", "size"), mean_spread_m3d=("spread", "mean"),
        mean_abs_error_m3d=("abs_err", "mean"), share_inside_range=("inside", "mean"),
    ).reset_index()
    merged = got.merge(expected, on=["station_id", "lead_day"], suffixes=("", "_exp"))
    assert len(merged) == len(got) == len(expected) > 0
    for c in ("mean_spread_m3d", "mean_abs_error_m3d", "share_inside_range"):
        np.testing.assert_allclose(merged[c], merged[f"{c}_exp"], rtol=1e-9)
    assert (merged["n_pairs"] == merged["n_pairs_exp"]).all()


def test_accepted_and_quarantined_landings_are_stored_apart(spark, scratch_dir):
    day = dt.date(2026, 4, 1)
    row = lambda reach, hour, landed=9: {"reach_id": reach, "valid_time": ts(day, hour), "landed_at": ts(day, landed), "fill": 1.0}
    landed = [row(1, 0), row(1, 0), row(1, 0, 12), row(1, 100, 12), row(2, 0), row(3, 0)]
    ensemble_frame(spark, landed).write.parquet(f"{scratch_dir}/forecast_ensembles.parquet")
    stats_frame(spark, [{"reach_id": r, "valid_time": ts(day)} for r in (1, 3)]).write.parquet(f"{scratch_dir}/forecast_stats.parquet")
    spark.createDataFrame([(1,), (2,)], "reach_id long").write.parquet(f"{scratch_dir}/reaches.parquet")

    found = jobs.forecast_landing_validation(spark, scratch_dir, f"{scratch_dir}/out")
    stored = spark.read.parquet(f"{scratch_dir}/out/landings")
    clean = stored.where("feed = 'clean'").select("reach_id", "landed_at", "ensemble_51_m3s").collect()
    assert [(r[0], r[2]) for r in clean] == [(1, 1.0)]
    held = stored.where("feed = 'quarantine'").select("reach_id", "status").collect()
    assert sorted(map(tuple, held)) == [(1, "off_grid"), (1, "superseded"), (2, "no_stats"), (3, "unknown_reach")]
    assert found.count() == 5
