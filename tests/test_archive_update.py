"""Updating a stored archive: only later landings are computed, everything else stays."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowcast.plans import archive_update
from flowcast.sources.tables import Tables
from support import  ensemble_frame, stats_frame, ts

CUTOFF = dt.datetime(2026, 4, 19, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 4, 1)
RUN_KEY = ["station_id", "issue_date", "date"]


def series_totals(run: pd.DataFrame) -> pd.DataFrame:
    """Days and mean member value per stored series."""
    members = [c for c in run.columns if c.startswith("ensemble_")]
    values = run[members].mean(axis=1)
    return run.assign(mean=values).groupby(["station_id", "issue_date"]).agg(n=("date", "size"), mean=("mean", "mean"))


def _file(folder: str, name: str) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    return f"{folder}/{name}.parquet"


def landing(spark, reach, flow, landed, issue=DAY):
    """One made-up timestep of a reach in both feeds."""
    row = {"reach_id": reach, "issue_date": issue, "valid_time": ts(issue), "landed_at": landed}
    stats = {k: flow for k in ("max", "p75", "avg", "p25", "min")}
    return ensemble_frame(spark, [{**row, "fill": flow}]), stats_frame(spark, [{**row, **stats}])


def test_only_later_landings_are_stored_anew(spark, scratch_dir):
    resolved = spark.createDataFrame([("A", 1), ("B", 1), ("C", 2)], "station_id string, reach_id bigint")
    first = [landing(spark, reach, 1.0, ts(DAY, 9)) for reach in (1, 2)]
    ensembles, stats = (a.union(b) for a, b in zip(*first))

    def update(ensembles, stats, stations=resolved):
        report = archive_update.update_archive(scratch_dir, stations, ensembles, stats).collect()
        return {row.station_id: (row.action, row.n_days_before, row.n_days_after, row.mean_before_m3d, row.mean_after_m3d) for row in report}

    def stored_runs():
        rows = spark.read.parquet(f"{scratch_dir}/forecasts").select("station_id", "run").collect()
        return sorted((row.station_id, row.run) for row in rows)

    assert update(ensembles, stats) == {s: ("added", 0, 1, None, 86400.0) for s in "ABC"}
    old = stored_runs()
    assert update(ensembles, stats) == {s: ("kept", 1, 1, 86400.0, 86400.0) for s in "ABC"}
    assert stored_runs() == old

    again = landing(spark, 2, 3.0, ts(DAY, 15))
    ensembles, stats = ensembles.union(again[0]), stats.union(again[1])
    report = update(ensembles, stats)
    assert report["C"] == ("rerun", 1, 1, 86400.0, 3 * 86400.0)
    assert report["A"] == report["B"] == ("kept", 1, 1, 86400.0, 86400.0)
    assert [x for x in stored_runs() if x in old] == old and len(stored_runs()) == len(old) + 1

    now = archive_update.read_archive(spark, scratch_dir)
    assert {(r.station_id, r.ensemble_01_m3d) for r in now.collect()} == {("A", 86400.0), ("B", 86400.0), ("C", 3 * 86400.0)}


def test_unusable_landing_empties_a_series_and_new_stations_join(spark, scratch_dir):
    resolved = spark.createDataFrame([("A", 1)], "station_id string, reach_id bigint")
    ensembles, stats = landing(spark, 1, 1.0, ts(DAY, 9))
    archive_update.update_archive(scratch_dir, resolved, ensembles, stats)
    broken = ensemble_frame(spark, [{"reach_id": 1, "issue_date": DAY, "valid_time": ts(DAY), "landed_at": ts(DAY, 12)}])
    no_stats = stats.withColumn("landed_at", F.lit(ts(DAY, 12))).select(*[F.lit(None).cast("double").alias(c) if c.endswith("m3s") else c for c in stats.columns])
    more = spark.createDataFrame([("A", 1), ("B", 1)], "station_id string, reach_id bigint")
    report = archive_update.update_archive(scratch_dir, more, ensembles.union(broken), stats.union(no_stats)).collect()
    assert {(r.station_id, r.action, r.n_days_after, r.mean_after_m3d) for r in report} == {("A", "rerun", 0, None), ("B", "added", 0, None)}
    assert archive_update.read_archive(spark, scratch_dir).isEmpty()


def test_empty_archive_reads_as_empty(spark, scratch_dir):
    assert archive_update.read_archive(spark, f"{scratch_dir}/none").isEmpty()
