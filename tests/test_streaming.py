"""Incremental daily forecasts over landing folders, with late statistics and replays."""

import datetime as dt

from flowcast.plans.forecast_run import daily_forecast_run
from flowcast.streaming.incremental import read_daily_forecasts, update_daily_forecasts
from support import assert_frames_match, ensemble_frame, stats_frame, ts

D1 = dt.date(2026, 4, 1)
D2 = dt.date(2026, 4, 2)
KEY = ["station_id", "issue_date", "date"]


def _ensembles(spark, issue, reach, landed=9, least=1.0):
    return ensemble_frame(
        spark,
        [
            {"reach_id": reach, "issue_date": issue, "valid_time": ts(issue, h), "landed_at": ts(issue, landed), "fill": least + h}
            for h in (0, 3, 24, 27)
        ],
    )


def _stats(spark, issue, reach):
    return stats_frame(
        spark,
        [
            {"reach_id": reach, "issue_date": issue, "valid_time": ts(issue, h), "landed_at": ts(issue, 10),
             "max": 3, "p75": 2, "avg": 1.5, "p25": 1, "min": 0.5}
            for h in (0, 3, 24, 27)
        ],
    )


def test_late_statistics_are_picked_up_and_replays_change_nothing(spark, scratch_dir):
    resolved = spark.createDataFrame([("A_S", 1), ("B_S", 1), ("C_S", 2)], "station_id string, reach_id bigint")
    ens_dir, stats_dir = f"{scratch_dir}/ens", f"{scratch_dir}/stats"
    args = (spark, resolved, ens_dir, stats_dir, f"{scratch_dir}/daily", f"{scratch_dir}/checkpoint")

    _ensembles(spark, D1, 1).unionByName(_ensembles(spark, D1, 2)).write.mode("append").parquet(ens_dir)
    _stats(spark, D1, 1).write.mode("append").parquet(stats_dir)
    update_daily_forecasts(*args)
    first = read_daily_forecasts(spark, f"{scratch_dir}/daily").toPandas()
    late = first[first.station_id == "C_S"]
    assert len(late) == 2 and not late["aligned"].any()

    _stats(spark, D1, 2).write.mode("append").parquet(stats_dir)
    _ensembles(spark, D2, 1).write.mode("append").parquet(ens_dir)
    _stats(spark, D2, 1).write.mode("append").parquet(stats_dir)
    update_daily_forecasts(*args)
    before = read_daily_forecasts(spark, f"{scratch_dir}/daily").toPandas()

    # the same rows in a new file
    _ensembles(spark, D1, 1).write.mode("append").parquet(ens_dir)
    update_daily_forecasts(*args)
    replayed = read_daily_forecasts(spark, f"{scratch_dir}/daily").toPandas()
    assert_frames_match(replayed, before, KEY)

    # a later re-issue with other values
    _ensembles(spark, D1, 2, landed=20, least=5.0).write.mode("append").parquet(ens_dir)
    update_daily_forecasts(*args)
    got = read_daily_forecasts(spark, f"{scratch_dir}/daily").toPandas()

    expected = daily_forecast_run(
        resolved, spark.read.parquet(ens_dir), spark.read.parquet(stats_dir)
    ).toPandas()
    assert_frames_match(got, expected, KEY)
    assert got["aligned"].all()
    member = got[(got.station_id == "C_S") & (got.issue_date == D1)].sort_values("date")["ensemble_01_m3d"]
    assert member.tolist() == [24 * 3600 * 6.5, 24 * 3600 * 30.5]
    assert set(got["issue_date"]) == {D1, D2}
