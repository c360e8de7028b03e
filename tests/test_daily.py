"""Hand-computed cases of the daily roll-ups (flows in m3/s, results in m3/d)."""

import datetime as dt
import math

import numpy as np
import pytest

from flowcast.operators import daily
from flowcast.plans.forecast_run import attach_daily_stats
from flowcast.sources.forecasts import latest_ensembles, latest_stats
from support import ensemble_frame, stats_frame, ts

DAY = dt.date(2026, 4, 1)


def member_volumes(spark, rows, members=(1,)):
    wide = latest_ensembles(ensemble_frame(spark, rows), members)
    return {
        (r["date"], r["member"]): r["flow_m3d"]
        for r in daily.daily_ensembles(wide, members=members).collect()
    }


def test_units_rate_to_daily_volume(spark):
    got = member_volumes(
        spark,
        [{"valid_time": ts(DAY, 0), "members": {1: 1}}, {"valid_time": ts(DAY, 3), "members": {1: 3}}],
    )
    assert got == {(DAY, 1): 172_800.0}


def test_negatives_clipped_before_averaging(spark):
    got = member_volumes(
        spark,
        [{"valid_time": ts(DAY, 0), "members": {1: -1}}, {"valid_time": ts(DAY, 3), "members": {1: 3}}],
    )
    assert got == {(DAY, 1): 129_600.0}


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_one_gap_drops_the_timestep_for_every_member(spark, gap):
    rows = [
        {"valid_time": ts(DAY, 0), "members": {1: 1, 2: 2}},
        {"valid_time": ts(DAY, 3), "members": {1: 3, 2: gap}},
    ]
    got = member_volumes(spark, rows, members=(1, 2))
    assert got == {(DAY, 1): 86_400.0, (DAY, 2): 172_800.0}


def test_absent_member_row_counts_as_a_gap(spark):
    rows = [
        {"valid_time": ts(DAY, 0), "members": {1: 1, 2: 2}},
        {"valid_time": ts(DAY, 3), "members": {1: 3}},
    ]
    got = member_volumes(spark, rows, members=(1, 2))
    assert got == {(DAY, 1): 86_400.0, (DAY, 2): 172_800.0}


def test_high_resolution_member_never_drops_a_timestep(spark):
    rows = [{"valid_time": ts(DAY, h), "fill": 1.0} for h in (0, 3, 6)]
    wide = latest_ensembles(ensemble_frame(spark, rows))
    out = daily.daily_ensembles(wide).collect()
    assert len(out) == 51
    assert {r["member"] for r in out} == set(range(1, 52))
    assert all(r["flow_m3d"] == 86_400.0 for r in out)


def test_midnight_starts_a_new_utc_day(spark):
    got = member_volumes(
        spark,
        [
            {"valid_time": ts(DAY, 21), "members": {1: 1}},
            {"valid_time": ts(DAY + dt.timedelta(days=1), 0), "members": {1: 2}},
        ],
    )
    assert got == {(DAY, 1): 86_400.0, (DAY + dt.timedelta(days=1), 1): 172_800.0}


def _stats_days(spark, per_day):
    rows = []
    for offset, n in enumerate(per_day):
        day = DAY + dt.timedelta(days=offset)
        for i in range(n):
            rows.append(
                {"valid_time": ts(day, 24 // n * i), "max": 1, "p75": 1, "avg": 1, "p25": 1, "min": 1}
            )
    return latest_stats(stats_frame(spark, rows))


def test_daily_average_is_a_sum_by_default_and_a_mean_when_asked(spark):
    stats = _stats_days(spark, [8, 4, 1])
    summed = {r["date"]: r["flow_avg_m3d"] for r in daily.daily_stats(stats).collect()}
    meant = {r["date"]: r["flow_avg_m3d"] for r in daily.daily_flow_avg_corrected(stats).collect()}
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    assert [summed[d] for d in days] == [691_200.0, 345_600.0, 86_400.0]
    assert [meant[d] for d in days] == [86_400.0] * 3
    counts = {r["date"]: r["n_samples"] for r in daily.daily_stats(stats).collect()}
    assert [counts[d] for d in days] == [8, 4, 1]


def test_extremes_are_instantaneous_rates_scaled_to_a_day(spark):
    rows = [
        {"valid_time": ts(DAY, 0), "max": 2, "p75": 1, "avg": 1, "p25": 0, "min": -1},
        {"valid_time": ts(DAY, 3), "max": 5, "p75": 1, "avg": 1, "p25": 0, "min": 1},
    ]
    out = daily.daily_stats(latest_stats(stats_frame(spark, rows))).collect()
    assert out[0]["flow_max_m3d"] == 432_000.0
    assert out[0]["flow_min_m3d"] == 0.0


def test_statistics_timestep_with_a_gap_is_dropped(spark):
    rows = [
        {"valid_time": ts(DAY, 0), "max": 2, "p75": 1, "avg": 1, "p25": 0, "min": 0},
        {"valid_time": ts(DAY, 3), "max": 9, "p75": None, "avg": 1, "p25": 0, "min": 0},
        {"valid_time": ts(DAY, 6), "max": 9, "p75": float("nan"), "avg": 1, "p25": 0, "min": 0},
    ]
    out = daily.daily_stats(latest_stats(stats_frame(spark, rows))).collect()
    assert out[0]["n_samples"] == 1
    assert out[0]["flow_max_m3d"] == 172_800.0


def test_latest_landing_replaces_earlier_one_and_copies_count_once(spark):
    early = ts(DAY, 9)
    late = ts(DAY, 18)
    rows = [
        {"valid_time": ts(DAY, 0), "landed_at": early, "members": {1: 100}},
        {"valid_time": ts(DAY, 3), "landed_at": early, "members": {1: 100}},
        {"valid_time": ts(DAY, 0), "landed_at": late, "members": {1: 1}},
        {"valid_time": ts(DAY, 0), "landed_at": late, "members": {1: 1}},
        {"valid_time": ts(DAY, 6), "landed_at": late, "members": {1: 3}},
    ]
    got = member_volumes(spark, rows)
    assert got == {(DAY, 1): 172_800.0}


def test_ensemble_statistics_interpolate_between_order_statistics(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(10, 5, size=51)
    row = {"valid_time": ts(DAY, 0), "members": {m: values[m - 1] for m in range(1, 52)}}
    out = daily.ensemble_statistics(latest_ensembles(ensemble_frame(spark, [row]), range(1, 52))).first()
    assert math.isclose(out["flow_75p_m3s"], np.percentile(values, 75), rel_tol=1e-12)
    assert math.isclose(out["flow_25p_m3s"], np.percentile(values, 25), rel_tol=1e-12)
    assert math.isclose(out["flow_avg_m3s"], values.mean(), rel_tol=1e-12)
    assert out["flow_max_m3s"] == values.max()
    assert out["flow_min_m3s"] == values.min()


def test_statistics_are_attached_by_date_and_misaligned_days_flagged(spark):
    next_day = DAY + dt.timedelta(days=1)
    third_day = DAY + dt.timedelta(days=2)
    members = daily.daily_member_volumes(
        latest_ensembles(
            ensemble_frame(
                spark,
                [{"valid_time": ts(DAY, 0), "fill": 1.0}, {"valid_time": ts(next_day, 0), "fill": 1.0}],
            ),
            range(1, 52),
        )
    )
    stat = {"max": 1, "p75": 1, "avg": 1, "p25": 1, "min": 1}
    stats = daily.daily_stats(
        latest_stats(
            stats_frame(
                spark, [{"valid_time": ts(next_day, 0), **stat}, {"valid_time": ts(third_day, 0), **stat}]
            )
        )
    )
    out = {r["date"]: r for r in attach_daily_stats(members, stats).collect()}
    assert {d: r["aligned"] for d, r in out.items()} == {DAY: False, next_day: True, third_day: False}
    assert out[DAY]["flow_max_m3d"] is None
    assert out[third_day]["ensemble_01_m3d"] is None


def test_single_roll_up_steps_agree_with_the_combined_tables(spark):
    from flowcast.plans import jobs
    from support import tables_dir

    folder = tables_dir("odd")
    stats = {(r["reach_id"], r["issue_date"], r["date"]): r for r in jobs.daily_stats(spark, folder).collect()}
    for job, cols in (
        (jobs.daily_flow_max, ["flow_max_m3d"]),
        (jobs.daily_flow_quartiles, ["flow_75p_m3d", "flow_25p_m3d"]),
        (jobs.daily_flow_avg, ["flow_avg_m3d", "n_samples"]),
        (jobs.daily_flow_min, ["flow_min_m3d"]),
        (jobs.forecast_days, ["n_samples"]),
    ):
        rows = job(spark, folder).collect()
        assert len(rows) == len(stats)
        for r in rows:
            full = stats[(r["reach_id"], r["issue_date"], r["date"])]
            assert all(r[c] == full[c] for c in cols)
    members = jobs.drop_high_res(spark, folder)
    assert members.filter("member = 52").count() == 0
    assert members.count() == jobs.ensemble_forecast_scan(spark, folder).filter("member <= 51").count()
    means = jobs.daily_member_mean(spark, folder).toPandas()
    volumes = jobs.daily_ensembles(spark, folder).toPandas()
    merged = means.merge(volumes, on=["reach_id", "issue_date", "date", "member"])
    assert len(merged) == len(volumes)
    assert np.allclose(merged["mean_m3h"] * 24, merged["flow_m3d"], rtol=1e-12)
