"""Physical plans: shuffles, pushdown, broadcasts and the absence of slow paths."""

import datetime as dt
import re

from flowcast.plans import jobs
from flowcast.sources import forecasts
from flowcast.sources.tables import Tables
from flowcast.operators import daily
from flowcast.operators.joins import join_lookup
from support import tables_dir

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if re.search(r"Exchange hashpartitioning|Exchange SinglePartition|Exchange rangepartitioning", line) and "Broadcast" not in line]


def test_daily_roll_up_shuffles_each_feed_twice_and_copies_collapse_first(spark):
    plan = plan_text(jobs.attach_daily_stats(spark, tables_dir("sf0.01")))
    shuffles = exchanges(plan)
    assert len(shuffles) == 4, shuffles
    by_series = [s for s in shuffles if "valid_time" not in s]
    assert len(by_series) == 2
    assert all("reach_id" in s and "issue_date" in s for s in by_series)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and "valid_time" in line:
            assert "partial_first" in lines[i + 1], "copies must collapse before the shuffle"


def test_member_roll_up_has_no_window_beyond_landing(spark):
    plan = plan_text(jobs.daily_ensembles(spark, tables_dir("sf0.01")))
    assert len(exchanges(plan)) == 2
    assert plan.count("Window [") == 1


def test_issue_filter_reaches_the_parquet_scan(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    wide = forecasts.latest_ensembles(t.forecast_ensembles(), issue_dates=[dt.date(2026, 4, 2)])
    plan = plan_text(daily.daily_ensembles(wide))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "issue_date" in scan.split("PushedFilters")[1]
    assert "ensemble_52_m3s" not in scan


def test_runs_stay_in_the_jvm_and_never_pair_everything(spark):
    folder = tables_dir("sf0.01")
    for job in (
        jobs.daily_forecast_run,
        jobs.resolve_station_reaches,
        jobs.observed_flow_scan,
        jobs.bias_corrected_forecast_run,
        jobs.forecast_landing_audit,
        jobs.stats_member_consistency,
    ):
        plan = plan_text(job(spark, folder))
        for slow in SLOW_PATHS:
            assert slow not in plan, (job.__name__, slow)


def test_other_reaches_are_dropped_before_the_first_shuffle(spark):
    for job in (jobs.daily_forecast_run, jobs.bias_corrected_forecast_run):
        lines = plan_text(job(spark, tables_dir("sf0.01"), issue_dates=[dt.date(2026, 4, 2)])).split("\n")
        for feed in ("ensemble_01_m3s", "flow_max_m3s"):
            scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and feed in line)
            assert "issue_date" in lines[scan].split("PushedFilters")[1]
            above = lines[:scan][::-1]
            semi = next(i for i, line in enumerate(above) if "LeftSemi" in line)
            assert not any("Exchange hashpartitioning" in line for line in above[:semi])


def test_shuffled_fan_out_spreads_a_shared_reach(spark):
    big = spark.createDataFrame([(1, dt.date(2026, 4, d), d) for d in range(1, 29)], "reach_id long, issue_date date, n int")
    lookup = spark.createDataFrame([(1, f"S{i}") for i in range(9)], "reach_id long, station_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = join_lookup(big, lookup, "reach_id")
        assert "SortMergeJoin [reach_id" in plan_text(joined) and "_group" in exchanges(plan_text(joined))[0]
        rows = {tuple(r) for r in joined.select("station_id", "n").collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == {(f"S{i}", d) for i in range(9) for d in range(1, 29)}


def test_station_fan_out_is_a_broadcast_join(spark):
    plan = plan_text(jobs.daily_forecast_run(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin [reach_id" in plan


def _rescanning_frames(plan: str) -> list[str]:
    """Window frames that start at the current row and run to the end.

    Spark evaluates such a frame by scanning the rest of the partition for
    every row, which is quadratic in the partition size.
    """
    compact = plan.replace(" ", "").lower()
    return re.findall(r"specifiedwindowframe\(rowframe,currentrow\$\(\),unboundedfollowing\$\(\)\)", compact)


def test_quantile_mapping_windows_only_use_single_pass_frames(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    probe = spark.range(3).select(
        F.first("id").over(Window.orderBy("id").rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    assert _rescanning_frames(plan_text(probe))
    for job in (jobs.bias_correct_ensembles, jobs.bias_corrected_forecast_run):
        assert not _rescanning_frames(plan_text(job(spark, tables_dir("sf0.01"))))
