"""Reports over daily station forecasts, issue coverage and the archive.

All reports are aggregations or lookups over the run tables; groups are keyed
by station and day or by station and issue, so no group grows with the
number of stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.flow import lead_day
from flowcast.operators.daily import linear_percentile
from flowcast.plans.forecast_run import DAILY_MEMBER_COLS, ensemble_mean


def _with_members(run: DataFrame) -> DataFrame:
    """Run rows that carry member values."""
    return run.filter(F.col(DAILY_MEMBER_COLS[0]).isNotNull())


def forecast_issue_coverage(resolved: DataFrame, ensembles: DataFrame) -> DataFrame:
    """Per resolved station: landed issue dates, first and last, and missing days between.

    Issue dates are counted per reach first, then handed to its stations.
    """
    issues = ensembles.select("reach_id", "issue_date").distinct()
    per_reach = issues.groupBy("reach_id").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.min("issue_date").alias("first_issue"),
        F.max("issue_date").alias("last_issue"),
    )
    joined = resolved.select("station_id", "reach_id").join(per_reach, "reach_id", "left")
    n_issues = F.coalesce("n_issues", F.lit(0)).cast("long")
    missing = F.coalesce(
        F.datediff("last_issue", "first_issue") + 1 - F.col("n_issues"), F.lit(0)
    ).cast("long")
    return joined.select(
        "station_id",
        "reach_id",
        n_issues.alias("n_issues"),
        "first_issue",
        "last_issue",
        missing.alias("n_missing_issues"),
    )


def issue_overlap_per_station_day(run: DataFrame) -> DataFrame:
    """How many issues cover each station and day."""
    return (
        _with_members(run)
        .groupBy("station_id", "date")
        .agg(
            F.count_distinct("issue_date").alias("n_issues"),
            F.min("issue_date").alias("first_issue"),
            F.max("issue_date").alias("last_issue"),
        )
    )


def latest_forecast_per_station_day(run: DataFrame) -> DataFrame:
    """The most recent issue's forecast for each station and day."""
    latest = F.max_by(
        F.struct(
            "issue_date",
            ensemble_mean().alias("ensemble_mean_m3d"),
            "flow_max_m3d",
            "flow_min_m3d",
        ),
        "issue_date",
    )
    picked = _with_members(run).groupBy("station_id", "date").agg(latest.alias("_r"))
    return picked.select(
        "station_id",
        "date",
        "_r.issue_date",
        lead_day(F.col("date"), F.col("_r.issue_date")).alias("lead_day"),
        "_r.ensemble_mean_m3d",
        "_r.flow_max_m3d",
        "_r.flow_min_m3d",
    )


def forecast_revision_by_day(run: DataFrame) -> DataFrame:
    """Change of each station-day forecast from one issue to the next covering it."""
    order = Window.partitionBy("station_id", "date").orderBy("issue_date")
    rows = _with_members(run).select(
        "station_id", "date", "issue_date", ensemble_mean().alias("forecast_m3d")
    )
    with_prev = rows.select(
        "*",
        F.lag("issue_date").over(order).alias("previous_issue"),
        F.lag("forecast_m3d").over(order).alias("previous_m3d"),
    )
    return with_prev.filter(F.col("previous_issue").isNotNull()).select(
        "station_id",
        "date",
        "issue_date",
        "previous_issue",
        "forecast_m3d",
        "previous_m3d",
        (F.col("forecast_m3d") - F.col("previous_m3d")).alias("revision_m3d"),
    )


def forecast_vs_observed_by_lead(run: DataFrame, observed_scan: DataFrame) -> DataFrame:
    """Error of the daily ensemble mean against observed flow, by station and lead day."""
    forecasts = _with_members(run).select(
        "station_id",
        "date",
        lead_day(F.col("date"), F.col("issue_date")).alias("lead_day"),
        ensemble_mean().alias("forecast"),
    )
    observed = observed_scan.filter(F.col("flow_cmd").isNotNull()).select(
        "station_id", "date", F.col("flow_cmd").alias("observed")
    )
    err = F.col("forecast") - F.col("observed")
    return (
        forecasts.join(observed, ["station_id", "date"])
        .groupBy("station_id", "lead_day")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.avg(err).alias("mean_error_m3d"),
            F.avg(F.abs(err)).alias("mean_abs_error_m3d"),
        )
    )


def archive_month_inventory(run: DataFrame) -> DataFrame:
    """Files and rows per archive month folder and station."""
    return run.groupBy("issue_month", "station_id").agg(
        F.count_distinct("issue_date").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("issue_date").alias("first_issue"),
        F.max("issue_date").alias("last_issue"),
        F.count(F.when(~F.col("aligned"), 1)).alias("n_misaligned"),
    )


def ensemble_crps(members: list[str], observed: F.Column) -> F.Column:
    """Continuous ranked probability score of an ensemble against one observation.

    CRPS = (1/n) sum_i |x_i - y| - (1/(2 n^2)) sum_i sum_j |x_i - x_j|. The
    double sum is taken from the sorted members, sum_i x_(i) (2i - n + 1) with
    0-based ranks, so no pairs are formed.
    """
    n = len(members)
    error = sum((F.abs(F.col(c) - observed) for c in members[1:]), F.abs(F.col(members[0]) - observed))
    ranked = F.array_sort(F.array(*[F.col(c) for c in members]))
    spread = sum(
        (ranked.getItem(i) * F.lit(float(2 * i - n + 1)) for i in range(1, n)),
        ranked.getItem(0) * F.lit(float(1 - n)),
    )
    return error / F.lit(float(n)) - spread / F.lit(float(n * n))


def forecast_skill_by_lead(run: DataFrame, observed_scan: DataFrame) -> DataFrame:
    """Mean CRPS of the daily ensemble against observed flow, by station and lead day.

    The probabilistic counterpart of the ensemble-mean error: it rewards an
    ensemble whose spread matches its error. Units are m3/d.
    """
    forecasts = _with_members(run).select(
        "station_id",
        "date",
        lead_day(F.col("date"), F.col("issue_date")).alias("lead_day"),
        *DAILY_MEMBER_COLS,
    )
    observed = observed_scan.filter(F.col("flow_cmd").isNotNull()).select(
        "station_id", "date", F.col("flow_cmd").alias("observed")
    )
    paired = forecasts.join(observed, ["station_id", "date"])
    return (
        paired.select(
            "station_id",
            "lead_day",
            ensemble_crps(list(DAILY_MEMBER_COLS), F.col("observed")).alias("crps"),
        )
        .groupBy("station_id", "lead_day")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("crps").alias("mean_crps_m3d"))
    )


def ensemble_spread_by_lead(run: DataFrame, observed_scan: DataFrame) -> DataFrame:
    """Ensemble spread against the error of its mean, by station and lead day.

    Spread is the interquartile range of the 51 daily members (linear
    interpolation between order statistics); a well-dispersed ensemble has a
    spread comparable to its error and contains the observation about as often
    as its range suggests. Output: station_id, lead_day, n_pairs,
    mean_spread_m3d, mean_abs_error_m3d, share_inside_range.
    """
    n = len(DAILY_MEMBER_COLS)
    ranked = F.array_sort(F.array(*[F.col(c) for c in DAILY_MEMBER_COLS]))
    forecasts = _with_members(run).select(
        "station_id",
        "date",
        lead_day(F.col("date"), F.col("issue_date")).alias("lead_day"),
        (linear_percentile(ranked, n, 0.75) - linear_percentile(ranked, n, 0.25)).alias("spread"),
        ensemble_mean().alias("mean"),
        F.array_min(ranked).alias("lowest"),
        F.array_max(ranked).alias("highest"),
    )
    observed = observed_scan.filter(F.col("flow_cmd").isNotNull()).select(
        "station_id", "date", F.col("flow_cmd").alias("observed")
    )
    inside = (F.col("observed") >= F.col("lowest")) & (F.col("observed") <= F.col("highest"))
    return (
        forecasts.join(observed, ["station_id", "date"])
        .groupBy("station_id", "lead_day")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.avg("spread").alias("mean_spread_m3d"),
            F.avg(F.abs(F.col("mean") - F.col("observed"))).alias("mean_abs_error_m3d"),
            F.avg(inside.cast("double")).alias("share_inside_range"),
        )
    )
