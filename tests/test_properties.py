"""Properties: results ignore input order and partitioning; grid cells wrap and widen."""

import math

import pytest
from pyspark.sql import functions as F

from flowcast.functions.geo import Grid
from flowcast.operators import daily
from flowcast.plans.forecast_run import reach_daily_table
from flowcast.sources.forecasts import latest_ensembles
from support import assert_frames_match, tables_dir


def test_daily_tables_ignore_row_order_and_partitioning(spark):
    folder = tables_dir("odd")
    ens = spark.read.parquet(f"{folder}/forecast_ensembles.parquet")
    stats = spark.read.parquet(f"{folder}/forecast_stats.parquet")
    shuffled_ens = ens.repartition(7, F.rand(1)).sortWithinPartitions(F.rand(2))
    shuffled_stats = stats.repartition(5, F.rand(3))
    key = ["reach_id", "issue_date", "date"]
    assert_frames_match(
        reach_daily_table(shuffled_ens, shuffled_stats).toPandas(),
        reach_daily_table(ens, stats).toPandas(),
        key,
    )
    members = daily.daily_ensembles(latest_ensembles(shuffled_ens, range(1, 52))).toPandas()
    assert (members["flow_m3d"] >= 0).all() and members["flow_m3d"].notna().all()


def test_daily_statistics_are_ordered(spark):
    table = reach_daily_table(
        spark.read.parquet(f"{tables_dir('sf0.01')}/forecast_ensembles.parquet"),
        spark.read.parquet(f"{tables_dir('sf0.01')}/forecast_stats.parquet"),
    ).toPandas()
    s = table.dropna(subset=["flow_max_m3d"])
    tol = 1e-6 * s["flow_max_m3d"].abs().max()
    assert (s["flow_min_m3d"] <= s["flow_25p_m3d"] + tol).all()
    assert (s["flow_25p_m3d"] <= s["flow_75p_m3d"] + tol).all()
    assert (s["flow_75p_m3d"] <= s["flow_max_m3d"] + tol).all()


@pytest.mark.parametrize("lon", [-180.0, 180.0, 179.9999, -179.9999, 0.0])
def test_longitude_cells_wrap(spark, lon):
    grid = Grid(10.0)
    row = spark.range(1).select(grid.lon_cell(F.lit(lon)).alias("c")).first()
    assert 0 <= row["c"] < grid.n_lon
    if abs(lon) == 180.0:
        other = spark.range(1).select(grid.lon_cell(F.lit(-lon)).alias("c")).first()
        assert row["c"] == other["c"]


def test_search_widens_toward_the_poles(spark):
    grid = Grid(10.0)
    reach = spark.range(1).select(
        grid.lon_reach(F.lit(0.0)).alias("equator"),
        grid.lon_reach(F.lit(80.0)).alias("north"),
        grid.lon_reach(F.lit(89.99)).alias("pole"),
    ).first()
    assert reach["equator"] < reach["north"] < reach["pole"] == grid.n_lon
    assert grid.cell_deg * 6371.0 * math.pi / 180.0 == pytest.approx(10.0)
