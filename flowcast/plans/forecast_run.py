"""Station forecasts: fan-out of reach forecasts and the 57-column daily run.

Uncorrected forecasts depend only on the reach, so they are rolled up per
reach first and handed to the stations afterwards; stations sharing a reach
share that work. Rows of other reaches are dropped before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.flow import (
    ENSEMBLE_MEMBERS,
    STAT_NAMES,
    issue_month_label,
    member_col,
    stat_col,
)
from flowcast.operators.daily import daily_member_volumes, daily_stats
from flowcast.operators.joins import join_lookup
from flowcast.sources.forecasts import (
    SERIES_KEY,
    ensemble_forecast_scan,
    latest_ensembles,
    latest_stats,
    of_resolved_reaches,
)

DAILY_MEMBER_COLS = tuple(member_col(m, "m3d") for m in ENSEMBLE_MEMBERS)
DAILY_STAT_COLS = tuple(stat_col(s, "m3d") for s in STAT_NAMES)
RUN_COLUMNS = (
    "station_id",
    "reach_id",
    "issue_date",
    "issue_month",
    "date",
    *DAILY_MEMBER_COLS,
    *DAILY_STAT_COLS,
    "aligned",
    "bias_corrected",
)
RUN_SCHEMA = ", ".join(
    [
        "station_id string",
        "reach_id bigint",
        "issue_date date",
        "issue_month string",
        "date date",
        *[f"{c} double" for c in (*DAILY_MEMBER_COLS, *DAILY_STAT_COLS)],
        "aligned boolean",
        "bias_corrected boolean",
    ]
)


def station_forecast_fanout(resolved: DataFrame, ensembles: DataFrame) -> DataFrame:
    """Each resolved station's reach forecast, long: one row per member value.

    ``resolved`` holds station_id and reach_id. Output: station_id, reach_id,
    issue_date, valid_time, member, flow_m3s (members 1-52, NaN kept).
    """
    long = ensemble_forecast_scan(of_resolved_reaches(ensembles, resolved))
    return join_lookup(long, resolved.select("station_id", "reach_id"), "reach_id").select(
        "station_id", "reach_id", "issue_date", "valid_time", "member", "flow_m3s"
    )


def attach_daily_stats(
    members_daily: DataFrame,
    stats_daily: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    members_extra: Sequence[str] = (),
    stats_extra: Sequence[str] = (),
) -> DataFrame:
    """Full join of daily members and daily statistics by date, never by position.

    ``aligned`` is true where the day is present on both sides; the missing
    side's columns are null. ``*_extra`` columns are carried through.

    Written as a union followed by a grouping on (keys, date): both inputs
    are daily aggregates already hash partitioned by the series key, and the
    grouping keeps that partitioning, so no side is shuffled again (a join on
    the day would re-partition both sides by the day as well).
    """
    left_cols = [*DAILY_MEMBER_COLS, *members_extra]
    right_cols = [*DAILY_STAT_COLS, *stats_extra]
    left = members_daily.select(
        *keys, "date", *left_cols, F.lit(True).alias("_members"), F.lit(None).cast("boolean").alias("_stats")
    )
    right = stats_daily.select(
        *keys, "date", *right_cols, F.lit(None).cast("boolean").alias("_members"), F.lit(True).alias("_stats")
    )
    both = left.unionByName(right, allowMissingColumns=True)
    picked = [F.first(c, ignorenulls=True).alias(c) for c in (*left_cols, *right_cols)]
    merged = both.groupBy(*keys, "date").agg(
        *picked, F.max("_members").alias("_members"), F.max("_stats").alias("_stats")
    )
    aligned = F.col("_members").isNotNull() & F.col("_stats").isNotNull()
    return merged.select(
        *keys,
        "date",
        *DAILY_MEMBER_COLS,
        *DAILY_STAT_COLS,
        aligned.alias("aligned"),
        *members_extra,
        *stats_extra,
    )


def reach_daily_table(ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Per reach, issue and day: 51 daily member volumes and five daily statistics."""
    members = daily_member_volumes(latest_ensembles(ensembles, ENSEMBLE_MEMBERS))
    stats_d = daily_stats(latest_stats(stats), avg_mode="sum")
    return attach_daily_stats(members, stats_d)


def daily_forecast_run(
    resolved: DataFrame, ensembles: DataFrame, stats: DataFrame
) -> DataFrame:
    """The uncorrected daily station forecast, one row per station, issue and day.

    Columns: station_id, reach_id, issue_date, issue_month ('MM_YYYY'), date,
    ensemble_01_m3d..ensemble_51_m3d, the five daily statistics, aligned, and
    bias_corrected (false).
    """
    reach_daily = reach_daily_table(*(of_resolved_reaches(feed, resolved) for feed in (ensembles, stats)))
    fanned = join_lookup(reach_daily, resolved.select("station_id", "reach_id"), "reach_id")
    return fanned.select(
        "station_id",
        "reach_id",
        "issue_date",
        issue_month_label(F.col("issue_date")).alias("issue_month"),
        "date",
        *DAILY_MEMBER_COLS,
        *DAILY_STAT_COLS,
        "aligned",
        F.lit(False).alias("bias_corrected"),
    )


def ensemble_mean(cols: Sequence[str] = DAILY_MEMBER_COLS) -> F.Column:
    """Arithmetic mean of the daily member columns of a run row."""
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return total / F.lit(float(len(cols)))
