"""Bias-corrected station forecasts.

Correction is per station, so it happens before the daily roll-up: the
reach's sub-daily members and statistics are mapped through the station's
curves and then rolled up by the same rules as the uncorrected run. Incomplete
timesteps and the high-resolution member go before the mapping. Members are
mapped as they landed, 51 to a row. Statistics are mapped one by one; their mapping
window spreads a station's values over salt groups by issue date and day, so
every value of a station, issue and day sits in one partition: the daily roll-up and the pivot group by
the window's partition keys as well and need no further shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.flow import (
    ENSEMBLE_MEMBERS,
    STAT_NAMES,
    is_missing,
    issue_month_label,
    member_col,
    stat_col,
)
from flowcast.operators.bias import DEFAULT_SALT_BUCKETS, flow_duration_curve, map_wide, quantile_map
from flowcast.operators.daily import complete_timesteps, daily_member_volumes, daily_stats
from flowcast.plans.forecast_run import (
    DAILY_MEMBER_COLS,
    DAILY_STAT_COLS,
    attach_daily_stats,
    ensemble_mean,
)
from flowcast.sources.forecasts import (
    ensemble_forecast_scan,
    forecast_stats_scan,
    latest_ensembles,
    of_resolved_reaches,
    stats_long,
)
from flowcast.sources.history import observed_flow_scan

STATION_SERIES = ("station_id", "reach_id", "issue_date")


def bias_correct_ensembles(
    resolved: DataFrame,
    ensembles: DataFrame,
    curves: DataFrame,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Corrected sub-daily members 1-52 per resolved station.

    Columns: station_id, reach_id, issue_date, valid_time, member, flow_m3s,
    bias_corrected.
    """
    values = ensemble_forecast_scan(of_resolved_reaches(ensembles, resolved)).select(
        "reach_id", "issue_date", "valid_time", "member", "flow_m3s"
    )
    return quantile_map(values, resolved, curves, "member", salt_buckets)


def bias_correct_stats(
    resolved: DataFrame,
    stats: DataFrame,
    curves: DataFrame,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Corrected sub-daily statistics per resolved station, one row per statistic.

    Columns: station_id, reach_id, issue_date, valid_time, statistic,
    flow_m3s, bias_corrected.
    """
    values = stats_long(
        forecast_stats_scan(of_resolved_reaches(stats, resolved)), ["reach_id", "issue_date", "valid_time"]
    )
    return quantile_map(values, resolved, curves, "statistic", salt_buckets)


# Partition keys of the mapping window; grouping by them as well keeps
# its partitioning, so the pivot and the daily roll-up need no shuffle.
MAPPING_PARTITION = ("month", "_salt")


def _wide_stats(corrected: DataFrame) -> DataFrame:
    """Corrected long statistics back to one wide row per station timestep."""
    name = F.col("statistic")
    cols = [
        F.first(F.when(name == s, F.col("flow_m3s")), ignorenulls=True).alias(stat_col(s))
        for s in STAT_NAMES
    ]
    return corrected.groupBy(*STATION_SERIES, *MAPPING_PARTITION, "valid_time").agg(
        *cols, F.min("bias_corrected").alias("_corrected")
    )


def corrected_daily_members(resolved: DataFrame, ensembles: DataFrame, curves: DataFrame) -> DataFrame:
    """Daily volumes of the corrected members, one wide row per station, issue and day, with ``_m_corrected``."""
    values = complete_timesteps(latest_ensembles(of_resolved_reaches(ensembles, resolved), ENSEMBLE_MEMBERS))
    mapped = map_wide(values, resolved, curves, [member_col(m) for m in ENSEMBLE_MEMBERS])
    return daily_member_volumes(mapped.withColumnRenamed("bias_corrected", "_m_corrected"), [*STATION_SERIES, "_m_corrected"])


def bias_corrected_forecast_run(
    resolved: DataFrame,
    ensembles: DataFrame,
    stats: DataFrame,
    curves: DataFrame,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """The daily station forecast from corrected members and statistics.

    Same columns as the uncorrected run; bias_corrected is true for a day
    whose values were all mapped (false where a curve of the month lacked two
    knots, or the station has no history).
    """
    daily_m = corrected_daily_members(resolved, ensembles, curves)
    stat_values = stats_long(
        forecast_stats_scan(of_resolved_reaches(stats, resolved)), ["reach_id", "issue_date", "valid_time"], STAT_NAMES
    )
    st = quantile_map(stat_values, resolved, curves, "statistic", salt_buckets, keep_partitioning=True)
    daily_s = daily_stats(
        _wide_stats(st),
        [*STATION_SERIES, *MAPPING_PARTITION],
        extra_aggs=[F.min("_corrected").alias("_s_corrected")],
    ).drop(*MAPPING_PARTITION)
    joined = attach_daily_stats(
        daily_m, daily_s, STATION_SERIES, ["_m_corrected"], ["_s_corrected"]
    )
    flag = F.coalesce("_m_corrected", "_s_corrected", F.lit(False))
    return joined.select(
        "station_id",
        "reach_id",
        "issue_date",
        issue_month_label(F.col("issue_date")).alias("issue_month"),
        "date",
        *DAILY_MEMBER_COLS,
        *DAILY_STAT_COLS,
        "aligned",
        flag.alias("bias_corrected"),
    )


def bias_correction_delta(raw_run: DataFrame, corrected_run: DataFrame) -> DataFrame:
    """Daily ensemble mean before and after correction, per station, issue and day."""
    raw = raw_run.filter(F.col(DAILY_MEMBER_COLS[0]).isNotNull()).select(
        "station_id", "issue_date", "date", ensemble_mean().alias("raw_mean_m3d")
    )
    fixed = corrected_run.filter(F.col(DAILY_MEMBER_COLS[0]).isNotNull()).select(
        "station_id",
        "issue_date",
        "date",
        ensemble_mean().alias("corrected_mean_m3d"),
        "bias_corrected",
    )
    return raw.join(fixed, ["station_id", "issue_date", "date"]).select(
        "station_id", "issue_date", "date", "raw_mean_m3d", "corrected_mean_m3d", "bias_corrected"
    )


def corrected_members_as_operated(
    stations: DataFrame, resolved: DataFrame, ensembles: DataFrame, observed: DataFrame, simulated: DataFrame
) -> DataFrame:
    """Daily corrected members as a daily service would have made them, each issue with the history known on its date.

    History is downloaded about once a month. Issues from one download to the next
    share curves built from the downloads up to then; later downloads, which also
    revise earlier days, don't change them. Issues before the first
    download can't be corrected and are left out.
    """
    downloads = sorted(row.downloaded_on for row in observed.select("downloaded_on").distinct().collect())
    runs = []
    for known, following in zip(downloads, [*downloads[1:], None]):
        history = observed_flow_scan(stations, observed.filter(F.col("downloaded_on") <= F.lit(known)))
        issued = F.col("issue_date") >= F.lit(known)
        issued = issued if following is None else issued & (F.col("issue_date") < F.lit(following))
        curves = flow_duration_curve(history, simulated).checkpoint()
        runs.append(corrected_daily_members(resolved, ensembles.filter(issued), curves))
    if not runs:
        return corrected_daily_members(resolved, ensembles.limit(0), flow_duration_curve(observed_flow_scan(stations, observed), simulated))
    return reduce(DataFrame.unionByName, runs)


def correction_benefit_by_station(as_operated: DataFrame, ensembles: DataFrame, observed_scan: DataFrame) -> DataFrame:
    """Error of raw and corrected forecasts against the flow observed afterwards, per station.

    Compares ensemble means on the same corrected days; each day counts once for
    every issue that forecast it. Raw means are per reach and need no handing
    out to stations. Columns: station_id, n_pairs, raw_mean_error_m3d,
    corrected_mean_error_m3d, raw_mean_abs_error_m3d, corrected_mean_abs_error_m3d.
    """
    day = ["reach_id", "issue_date", "date"]
    raw = daily_member_volumes(latest_ensembles(ensembles, ENSEMBLE_MEMBERS)).select(*day, ensemble_mean().alias("raw"))
    fixed = as_operated.filter("_m_corrected").select("station_id", *day, ensemble_mean().alias("corrected"))
    seen = observed_scan.filter(~is_missing(F.col("flow_cmd"))).select("station_id", "date", "flow_cmd")
    pairs = fixed.join(raw, day).join(seen, ["station_id", "date"])
    errors = {name: F.col(name) - F.col("flow_cmd") for name in ("raw", "corrected")}
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *[F.avg(e).alias(f"{name}_mean_error_m3d") for name, e in errors.items()],
        *[F.avg(F.abs(e)).alias(f"{name}_mean_abs_error_m3d") for name, e in errors.items()],
    )
