"""Quality checks on the landed forecast feeds.

Each check is grouped by the series key ``(reach_id, issue_date)`` or a key
that contains it, so one hash partitioning of a feed serves all its steps.
Row-level counts are pre-aggregated before any wider grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.flow import (
    ENSEMBLE_MEMBERS,
    MICROS_PER_HOUR,
    STAT_NAMES,
    count_missing,
    hours_since_midnight,
    member_col,
    micros_since_issue,
    stat_col,
)
from flowcast.operators.daily import ensemble_statistics
from flowcast.sources.forecasts import SERIES_KEY, TIMESTEP_KEY, latest_ensembles, latest_stats

# Lead hours of the ensemble grid: hourly to 90 h (high-resolution member),
# every 3 h from 93 h to 144 h, every 6 h from 150 h to 360 h.
HOURLY_LEAD_LAST = 90
THREE_HOURLY_LEADS = (93, 144)
SIX_HOURLY_LEADS = (150, 360)

VALIDATION_STATUSES = ("unknown_reach", "off_grid", "superseded", "no_stats", "accepted")


def forecast_landing_audit(ensembles: DataFrame) -> DataFrame:
    """Per series: landings, first and last landing, lateness, latest and repeated rows.

    Rows equal in series, timestep and landing are copies, so distinct rows
    are counted on that key. Counts are pre-aggregated per landing before the
    per-series step.
    """
    per_row = ensembles.groupBy(*SERIES_KEY, "landed_at", "valid_time").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_landing = per_row.groupBy(*SERIES_KEY, "landed_at").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("copies").alias("rows"),
    )
    series = per_landing.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("distinct_rows", "landed_at").alias("n_rows_latest"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeated_rows"),
    )
    return series.select(
        *SERIES_KEY,
        "n_landings",
        "first_landed_at",
        "last_landed_at",
        hours_since_midnight(F.col("first_landed_at"), F.col("issue_date")).alias(
            "lateness_hours"
        ),
        F.col("n_rows_latest").cast("long"),
        F.col("n_repeated_rows").cast("long"),
    )


def on_grid(valid_time: F.Column, issue_date: F.Column) -> F.Column:
    """True where the valid time is a lead hour of the forecast grid."""
    micros = micros_since_issue(valid_time, issue_date)
    whole = F.pmod(micros, F.lit(MICROS_PER_HOUR)) == 0
    h = F.floor(micros / F.lit(MICROS_PER_HOUR))
    hourly = (h >= 0) & (h <= HOURLY_LEAD_LAST)
    three = (h >= THREE_HOURLY_LEADS[0]) & (h <= THREE_HOURLY_LEADS[1]) & (F.pmod(h, F.lit(3)) == 0)
    six = (h >= SIX_HOURLY_LEADS[0]) & (h <= SIX_HOURLY_LEADS[1]) & (F.pmod(h, F.lit(6)) == 0)
    return whole & (hourly | three | six)


def validate_landings(
    ensembles: DataFrame, stats: DataFrame, reaches: DataFrame
) -> DataFrame:
    """Every distinct landed ensemble row with a validation status and n_missing.

    status is the first that applies: 'unknown_reach', 'off_grid',
    'superseded' (a later landing of the series exists), 'no_stats' (no
    statistics for the series at all), else 'accepted'. All wide columns are
    kept so that accepted rows can be stored as the clean feed. What depends on
    the series alone is worked out once per series and joined to its rows.
    """
    key = [*TIMESTEP_KEY, "landed_at"]
    rows = ensembles.dropDuplicates(key)
    stats_series = stats.select(*SERIES_KEY).distinct().withColumn("_has_stats", F.lit(True))
    known = reaches.select("reach_id").distinct().withColumn("_known", F.lit(True))
    members = [member_col(m) for m in ENSEMBLE_MEMBERS]
    series = (
        ensembles.groupBy(*SERIES_KEY)
        .agg(F.max("landed_at").alias("_latest"))
        .join(known, "reach_id", "left")
        .join(stats_series, list(SERIES_KEY), "left")
        .withColumnsRenamed({"reach_id": "_reach", "issue_date": "_issue"})
    )
    same_series = F.col("reach_id").eqNullSafe(F.col("_reach")) & F.col("issue_date").eqNullSafe(F.col("_issue"))
    checked = rows.join(series, same_series)
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_reach"))
        .when(~on_grid(F.col("valid_time"), F.col("issue_date")), F.lit("off_grid"))
        .when(F.col("landed_at") < F.col("_latest"), F.lit("superseded"))
        .when(F.col("_has_stats").isNull(), F.lit("no_stats"))
        .otherwise(F.lit("accepted"))
    )
    return checked.select(
        *[c for c in ensembles.columns],
        status.alias("status"),
        count_missing(members).alias("n_missing"),
    )


def stats_member_consistency(ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Service statistics beside statistics recomputed from the landed members.

    One row per complete member timestep that also has a statistics row.
    Both sides come out of their latest-landing selection hash partitioned by
    series, so they are matched by a union and a grouping on the timestep
    (which keeps that partitioning) rather than a join that would shuffle
    both sides again.
    """
    names = {"max": "max", "75p": "p75", "avg": "avg", "25p": "p25", "min": "min"}
    recomputed = ensemble_statistics(latest_ensembles(ensembles, ENSEMBLE_MEMBERS)).select(
        *TIMESTEP_KEY,
        *[F.col(stat_col(s)).alias(f"{names[s]}_members") for s in STAT_NAMES],
        F.lit(True).alias("_members"),
    )
    service = latest_stats(stats).select(
        *TIMESTEP_KEY,
        *[F.col(stat_col(s)).alias(f"{names[s]}_service") for s in STAT_NAMES],
        F.lit(True).alias("_service"),
    )
    both = recomputed.unionByName(service, allowMissingColumns=True)
    columns = []
    for s in STAT_NAMES:
        columns += [f"{names[s]}_members", f"{names[s]}_service"]
    matched = both.groupBy(*TIMESTEP_KEY).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in columns],
        F.max("_members").alias("_members"),
        F.max("_service").alias("_service"),
    )
    return matched.filter(F.col("_members") & F.col("_service")).select(*TIMESTEP_KEY, *columns)


def stats_feed_alignment(ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Series present in exactly one of the two feeds, with that side's latest landing."""
    e = ensembles.groupBy(*SERIES_KEY).agg(F.max("landed_at").alias("_e_landed"))
    s = stats.groupBy(*SERIES_KEY).agg(F.max("landed_at").alias("_s_landed"))
    joined = e.join(s, list(SERIES_KEY), "full")
    has_e = F.col("_e_landed").isNotNull()
    has_s = F.col("_s_landed").isNotNull()
    return joined.filter(has_e != has_s).select(
        *SERIES_KEY,
        has_e.alias("has_ensembles"),
        has_s.alias("has_stats"),
        F.coalesce("_e_landed", "_s_landed").alias("latest_landed_at"),
    )
