"""Forecast feeds as landed: latest landing per series, wide and long forms.

The forecast service lands one response per reach and issue date. A series can
land more than once (a re-issue replaces the earlier landing) and rows can be
repeated. Only the rows of a series' latest landing count, once each.

Copies are collapsed map-side first; the latest-landing selection then
partitions the feed by ``(reach_id, issue_date)``. That shuffle also serves
every later step keyed by the series (completeness filters, daily roll-ups,
per-timestep statistics), because a hash partitioning on the series key
satisfies any grouping that contains it. A series holds at most a few hundred
timesteps per landing, so no partition can grow hot whatever the skew across
issue dates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.flow import (
    ALL_MEMBERS,
    HIGH_RES_STAT,
    STAT_NAMES,
    member_col,
    stat_col,
)

SERIES_KEY = ("reach_id", "issue_date")
TIMESTEP_KEY = ("reach_id", "issue_date", "valid_time")


def restrict(
    df: DataFrame,
    issue_dates: Iterable | None = None,
    reach_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Keep only the requested issue dates and reaches; filters reach the scan."""
    if issue_dates is not None:
        df = df.filter(F.col("issue_date").isin(list(issue_dates)))
    if reach_ids is not None:
        df = df.filter(F.col("reach_id").isin(list(reach_ids)))
    return df


def of_resolved_reaches(feed: DataFrame, resolved: DataFrame) -> DataFrame:
    """The rows of a feed whose reach serves a station; others need not be moved or rolled up."""
    return feed.join(resolved.select("reach_id").distinct(), "reach_id", "left_semi")


def latest_landing(
    df: DataFrame,
    series: Sequence[str] = SERIES_KEY,
    timestep: str = "valid_time",
) -> DataFrame:
    """Rows of each series' latest landing, each timestep once.

    Rows equal in series, timestep and ``landed_at`` are copies. They are
    collapsed first, by an aggregate that runs partially on the map side, so
    even a group of copies holding a large share of the feed never travels
    to one task. The series window then sees at most one row per landing and
    timestep, a bounded number per series.
    """
    latest = F.max("landed_at").over(Window.partitionBy(*series))
    return (
        df.dropDuplicates([*series, timestep, "landed_at"])
        .withColumn("_latest_landing", latest)
        .filter(F.col("landed_at") == F.col("_latest_landing"))
        .drop("_latest_landing")
    )


def latest_ensembles(
    ensembles: DataFrame,
    members: Sequence[int] = ALL_MEMBERS,
    issue_dates: Iterable | None = None,
    reach_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Wide ensemble rows of the latest landings, with only the given members."""
    cols = [*TIMESTEP_KEY, "landed_at", *[member_col(m) for m in members]]
    return latest_landing(restrict(ensembles, issue_dates, reach_ids).select(*cols))


def latest_stats(
    stats: DataFrame,
    issue_dates: Iterable | None = None,
    reach_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Statistics rows of the latest landings, stored values unchanged."""
    cols = [
        *TIMESTEP_KEY,
        *[stat_col(s) for s in STAT_NAMES],
        stat_col(HIGH_RES_STAT),
        "landed_at",
    ]
    return latest_landing(restrict(stats, issue_dates, reach_ids).select(*cols))


def members_long(
    wide: DataFrame,
    keys: Sequence[str],
    members: Sequence[int],
    unit: str = "m3s",
    value_name: str = "flow_m3s",
) -> DataFrame:
    """One row per key and member from a wide row; null cells give no row, NaN stays.

    ``stack`` is a generator inside the same code-generated stage, so no data
    moves.
    """
    pairs = []
    for m in members:
        pairs += [F.lit(m), F.col(member_col(m, unit))]
    stacked = F.stack(F.lit(len(members)), *pairs).alias("member", value_name)
    return wide.select(*keys, stacked).filter(F.col(value_name).isNotNull())


def stats_long(
    wide: DataFrame,
    keys: Sequence[str],
    stats: Sequence[str] = (*STAT_NAMES, HIGH_RES_STAT),
    unit: str = "m3s",
    value_name: str = "flow_m3s",
) -> DataFrame:
    """One row per key and statistic name; null cells give no row, NaN stays."""
    pairs = []
    for s in stats:
        pairs += [F.lit(s), F.col(stat_col(s, unit))]
    stacked = F.stack(F.lit(len(stats)), *pairs).alias("statistic", value_name)
    return wide.select(*keys, stacked).filter(F.col(value_name).isNotNull())


def ensemble_forecast_scan(
    ensembles: DataFrame,
    issue_dates: Iterable | None = None,
    reach_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Long ensemble forecast: one row per reach, issue, timestep and member 1-52.

    Columns: reach_id, issue_date, valid_time, member, flow_m3s, landed_at.
    """
    wide = latest_ensembles(ensembles, ALL_MEMBERS, issue_dates, reach_ids)
    long = members_long(wide, [*TIMESTEP_KEY, "landed_at"], ALL_MEMBERS)
    return long.select(*TIMESTEP_KEY, "member", "flow_m3s", "landed_at")


def forecast_stats_scan(
    stats: DataFrame,
    issue_dates: Iterable | None = None,
    reach_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Per-timestep statistics of each series' latest landing, values as stored."""
    return latest_stats(stats, issue_dates, reach_ids)
