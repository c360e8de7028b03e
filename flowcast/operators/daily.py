"""Sub-daily forecasts to daily volumes, and per-timestep ensemble statistics.

Units and rules, with x a flow in m3/s and h(x) = max(3600 x, 0):

- a timestep counts only when every ensemble member (1 to ``n_members``) is
  present and not NaN; one gap drops the timestep for every member;
- members and the 75th and 25th percentile statistics: 24 * mean of h;
- maximum and minimum statistics: 24 * max of h and 24 * min of h;
- the average statistic: 24 * sum of h (``avg_mode="sum"``, the archived
  convention, which grows with the number of samples in the day) or 24 * mean
  of h (``avg_mode="mean"``, the physically meaningful daily average);
- negatives are clipped before averaging; a day is the UTC calendar day.

Members stay wide through the roll-up: the completeness test is a row filter
and one aggregate computes all member means, so no window or extra shuffle is
needed. Inputs keyed by series are already hash partitioned by the latest
landing selection, and every grouping here contains the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.flow import (
    ENSEMBLE_MEMBERS,
    STAT_NAMES,
    all_present,
    daily_volume,
    hourly_volume,
    member_col,
    stat_col,
    utc_day,
)
from flowcast.sources.forecasts import SERIES_KEY, members_long

AVG_MODES = ("sum", "mean")


def complete_timesteps(
    wide: DataFrame, members: Sequence[int] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Wide rows whose given members are all present and not NaN."""
    return wide.filter(all_present([member_col(m) for m in members]))


def drop_incomplete_timesteps(
    latest_wide: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    members: Sequence[int] = ENSEMBLE_MEMBERS,
) -> DataFrame:
    """Long rows of complete timesteps: keys, valid_time, member, flow_m3s.

    The high-resolution member is never among ``members`` and is not output.
    """
    complete = complete_timesteps(latest_wide, members)
    return members_long(complete, [*keys, "valid_time"], members)


def daily_member_volumes(
    latest_wide: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    members: Sequence[int] = ENSEMBLE_MEMBERS,
) -> DataFrame:
    """Wide daily volumes: keys, date, ``ensemble_NN_m3d`` for each member."""
    complete = complete_timesteps(latest_wide, members).withColumn(
        "date", utc_day(F.col("valid_time"))
    )
    aggs = [
        daily_volume(F.avg(hourly_volume(F.col(member_col(m))))).alias(
            member_col(m, "m3d")
        )
        for m in members
    ]
    return complete.groupBy(*keys, "date").agg(*aggs)


def daily_ensembles(
    latest_wide: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    members: Sequence[int] = ENSEMBLE_MEMBERS,
) -> DataFrame:
    """Long daily volumes: keys, date, member, flow_m3d."""
    wide = daily_member_volumes(latest_wide, keys, members)
    return members_long(wide, [*keys, "date"], members, unit="m3d", value_name="flow_m3d")


def daily_stats(
    latest_stats: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    avg_mode: str = "sum",
    extra_aggs: Sequence[F.Column] = (),
) -> DataFrame:
    """Daily statistics from per-timestep statistics.

    Output: keys, date, flow_max_m3d, flow_75p_m3d, flow_avg_m3d,
    flow_25p_m3d, flow_min_m3d, n_samples. The high-resolution column is
    ignored; a timestep counts when all five statistics are present.
    """
    if avg_mode not in AVG_MODES:
        raise ValueError(f"avg_mode must be one of {AVG_MODES}")
    cols = [stat_col(s) for s in STAT_NAMES]
    usable = latest_stats.filter(all_present(cols)).withColumn(
        "date", utc_day(F.col("valid_time"))
    )
    h = {s: hourly_volume(F.col(stat_col(s))) for s in STAT_NAMES}
    avg_agg = F.sum(h["avg"]) if avg_mode == "sum" else F.avg(h["avg"])
    return usable.groupBy(*keys, "date").agg(
        daily_volume(F.max(h["max"])).alias(stat_col("max", "m3d")),
        daily_volume(F.avg(h["75p"])).alias(stat_col("75p", "m3d")),
        daily_volume(avg_agg).alias(stat_col("avg", "m3d")),
        daily_volume(F.avg(h["25p"])).alias(stat_col("25p", "m3d")),
        daily_volume(F.min(h["min"])).alias(stat_col("min", "m3d")),
        F.count(F.lit(1)).cast("int").alias("n_samples"),
        *extra_aggs,
    )


def daily_flow_avg_corrected(
    latest_stats: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Daily average flow as a true mean of the per-timestep averages."""
    return daily_stats(latest_stats, keys, avg_mode="mean").select(
        *keys, "date", stat_col("avg", "m3d")
    )


def linear_percentile(sorted_values: F.Column, n: int, q: float) -> F.Column:
    """q-percentile of a sorted array of n values, interpolating between ranks.

    With values v_0..v_(n-1) and (n-1) q = i + f, the result is
    v_i + f (v_(i+1) - v_i).
    """
    pos = (n - 1) * q
    i = int(pos)
    f = pos - i
    lo = sorted_values.getItem(i)
    if f == 0.0 or i + 1 >= n:
        return lo
    hi = sorted_values.getItem(i + 1)
    return lo + F.lit(f) * (hi - lo)


def ensemble_statistics(
    latest_wide: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    members: Sequence[int] = ENSEMBLE_MEMBERS,
) -> DataFrame:
    """Per-timestep maximum, 75th percentile, mean, 25th percentile and minimum.

    Computed across the members of each complete timestep in m3/s, unclipped.
    The members of a timestep sit in one row, so this is a projection: one
    sort of a 51-element array per row, no grouping and no shuffle.
    """
    cols = [member_col(m) for m in members]
    n = len(cols)
    complete = complete_timesteps(latest_wide, members)
    sorted_values = F.array_sort(F.array(*[F.col(c) for c in cols]))
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return complete.select(
        *keys,
        "valid_time",
        F.array_max(sorted_values).alias("flow_max_m3s"),
        linear_percentile(sorted_values, n, 0.75).alias("flow_75p_m3s"),
        (total / F.lit(float(n))).alias("flow_avg_m3s"),
        linear_percentile(sorted_values, n, 0.25).alias("flow_25p_m3s"),
        F.array_min(sorted_values).alias("flow_min_m3s"),
    )
