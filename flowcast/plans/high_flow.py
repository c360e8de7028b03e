"""High-flow outlook: how many ensemble members lie above a reach's usual high flow, and whether that warns in time.

Forecast and threshold both come from the river model, so neither is bias
corrected. What counts as high for a station's gauge is read from its own curve.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.flow import ENSEMBLE_MEMBERS, N_MEMBERS, SECONDS_PER_DAY, is_missing, lead_day
from flowcast.operators.bias import OBSERVED, SIMULATED
from flowcast.operators.daily import daily_member_volumes
from flowcast.operators.joins import join_lookup
from flowcast.plans.forecast_run import DAILY_MEMBER_COLS
from flowcast.sources.forecasts import latest_ensembles, of_resolved_reaches

DEFAULT_LEVEL = 0.95
# Volumes closer than this, relative to the threshold, count as equal to it.
TOLERANCE = 1e-9


def flow_at_level(curves: DataFrame, kind: str, level: float) -> DataFrame:
    """Per series and month the lowest flow on its curve that at least ``level`` of all days don't exceed, in m3/day."""
    reached = curves.filter((F.col("series_kind") == kind) & (F.col("cdf") >= F.lit(level)))
    return reached.groupBy("series_id", "month").agg(
        (F.min("flow_m3s") * F.lit(float(SECONDS_PER_DAY))).alias("threshold_m3d")
    )


def is_above(volume: Column, threshold: Column) -> Column:
    return volume - threshold > F.abs(threshold) * TOLERANCE


def members_above(resolved: DataFrame, ensembles: DataFrame, curves: DataFrame, level: float = DEFAULT_LEVEL) -> DataFrame:
    """Per station, issue date and day the number of members above the reach's threshold for the day's month.

    Members are counted per reach, before stations get their reach's rows. Days
    of a month without a curve are left out. Statistics are not read.
    """
    daily = daily_member_volumes(latest_ensembles(of_resolved_reaches(ensembles, resolved), ENSEMBLE_MEMBERS))
    thresholds = flow_at_level(curves, SIMULATED, level).select(F.col("series_id").cast("long").alias("reach_id"), "month", "threshold_m3d")
    above = reduce(lambda a, b: a + b, [is_above(F.col(c), F.col("threshold_m3d")).cast("int") for c in DAILY_MEMBER_COLS])
    counted = (
        daily.withColumn("month", F.month("date"))
        .join(thresholds, ["reach_id", "month"])
        .select("reach_id", "issue_date", "date", "threshold_m3d", above.alias("n_above"))
    )
    return join_lookup(counted, resolved.select("station_id", "reach_id"), "reach_id")


def high_flow_outlook(resolved: DataFrame, ensembles: DataFrame, curves: DataFrame, level: float = DEFAULT_LEVEL) -> DataFrame:
    """The share of members above the threshold, also where it is 0.

    Columns: station_id, reach_id, issue_date, date, threshold_m3d, exceed_share.
    """
    return members_above(resolved, ensembles, curves, level).select(
        "station_id", "reach_id", "issue_date", "date", "threshold_m3d", (F.col("n_above") / F.lit(N_MEMBERS)).alias("exceed_share")
    )


def high_flow_warning_check(
    resolved: DataFrame, ensembles: DataFrame, curves: DataFrame, observed_scan: DataFrame, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Hits, misses and false alarms by lead day for every number of members that could be required for a warning.

    Flow was high where the gauge's observed flow was above its own curve's level
    for the month. Forecast days are first counted by lead day, number of members
    above and outcome; the 51 possible rules are then summed from those few rows.
    Columns: lead_day, min_members, hits, false_alarms, misses, correct_rejections.
    """
    usual = flow_at_level(curves, OBSERVED, level).withColumnRenamed("series_id", "station_id")
    seen = observed_scan.filter(~is_missing(F.col("flow_cmd"))).select("station_id", "date", F.month("date").alias("month"), "flow_cmd")
    high = seen.join(usual, ["station_id", "month"]).select("station_id", "date", is_above(F.col("flow_cmd"), F.col("threshold_m3d")).alias("high"))
    outcomes = (
        members_above(resolved, ensembles, curves, level)
        .join(high, ["station_id", "date"])
        .groupBy(lead_day(F.col("date"), F.col("issue_date")).alias("lead_day"), "n_above", "high")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rules = outcomes.withColumn("min_members", F.explode(F.sequence(F.lit(1), F.lit(N_MEMBERS))))
    warned = F.col("n_above") >= F.col("min_members")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return rules.groupBy("lead_day", "min_members").agg(
        total(warned & F.col("high")).alias("hits"),
        total(warned & ~F.col("high")).alias("false_alarms"),
        total(~warned & F.col("high")).alias("misses"),
        total(~warned & ~F.col("high")).alias("correct_rejections"),
    )
