"""Keeping a forecast archive up to date as landings arrive late or are issued again.

An archive folder holds two Parquet datasets. ``forecasts`` has the rows of the
daily forecast, partitioned by issue month and date, each with the ``run`` that
wrote it. ``series`` has an entry for each station and issue date that a run
computed, with the last landing that it knew. The newest entry of a series names
the run whose rows count.

An update appends; it never rewrites stored files. So a few late series cost as
little in a large archive as in a small one, readers are not disturbed, and rows
of a run that failed are never read, since its entries are written last.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators.joins import join_lookup
from flowcast.plans.forecast_run import DAILY_MEMBER_COLS, RUN_COLUMNS, RUN_SCHEMA, daily_forecast_run, ensemble_mean
from flowcast.sources.forecasts import SERIES_KEY, of_resolved_reaches, restrict

ENTRY_KEY = ("station_id", "issue_date")
ENTRY_SCHEMA = (
    "station_id string, reach_id bigint, issue_date date, landed_at timestamp, run string, "
    "n_days bigint, mean_m3d double"
)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def current_entries(spark: SparkSession, archive: str) -> DataFrame:
    """The entry that counts for each station and issue date: that of the last landing known."""
    entry = F.struct("landed_at", "run", "reach_id", "n_days", "mean_m3d")
    entries = _stored(spark, f"{archive}/series", ENTRY_SCHEMA)
    return entries.groupBy(*ENTRY_KEY).agg(F.max(entry).alias("entry")).select(*ENTRY_KEY, "entry.*")


def read_archive(spark: SparkSession, archive: str, issue_dates: Sequence[date] | None = None) -> DataFrame:
    """The archive's daily forecasts, in the columns of the daily forecast run; empty where nothing is stored yet."""
    rows = _stored(spark, f"{archive}/forecasts", f"{RUN_SCHEMA}, run string")
    entries = current_entries(spark, archive).select(*ENTRY_KEY, "run")
    rows, entries = (restrict(x, issue_dates) for x in (rows, entries))
    return rows.join(entries, [*ENTRY_KEY, "run"], "left_semi").select(*RUN_COLUMNS)


def last_landings(resolved: DataFrame, ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Each resolved station's issue dates with the last landing of either feed.

    Reads three narrow columns, and aggregates them before anything is handed to stations.
    """
    feeds = [of_resolved_reaches(feed.select(*SERIES_KEY, "landed_at"), resolved) for feed in (ensembles, stats)]
    per_reach = feeds[0].unionByName(feeds[1]).groupBy(*SERIES_KEY).agg(F.max("landed_at").alias("landed_at"))
    return join_lookup(per_reach, resolved.select("station_id", "reach_id"), "reach_id")


def update_archive(archive: str, resolved: DataFrame, ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Add or replace the stored series that landed since the archive last saw them; report all series.

    A series is computed if it is not stored yet, has a landing in either feed that
    is later than those known, or belongs to another reach now. The feeds are
    read only for the issue dates and reaches of such series. Running it
    again without new landings computes nothing. One update may run at a time.

    Returns one row per resolved station and issue date in the feeds: station_id,
    reach_id, issue_date, action ('kept', 'added' or 'rerun'), n_days_before,
    n_days_after, mean_before_m3d and mean_after_m3d (mean of all member values).
    """
    spark = resolved.sparkSession
    run = uuid.uuid4().hex
    before = current_entries(spark, archive).select(
        *ENTRY_KEY, F.col("reach_id").alias("_reach"), F.col("landed_at").alias("_known"), F.col("n_days").alias("_days"), F.col("mean_m3d").alias("_mean")
    )
    changed = (F.col("landed_at") > F.col("_known")) | (F.col("reach_id") != F.col("_reach"))
    action = F.when(F.col("_known").isNull(), "added").when(changed, "rerun").otherwise("kept")
    series = last_landings(resolved, ensembles, stats).join(before, list(ENTRY_KEY), "left").withColumn("action", action).checkpoint()
    affected = series.where("action != 'kept'")

    # At most one per calendar day; as literals they reach the scans.
    dates = [row.issue_date for row in affected.select("issue_date").distinct().collect()]
    if dates:
        reaches = affected.select(*SERIES_KEY).distinct()
        feeds = [restrict(feed, dates).join(reaches, list(SERIES_KEY), "left_semi") for feed in (ensembles, stats)]
        rows = daily_forecast_run(affected.select("station_id", "reach_id").distinct(), *feeds)
        rows = rows.join(affected.select(*ENTRY_KEY), list(ENTRY_KEY), "left_semi").withColumn("run", F.lit(run))
        (
            rows.hint("rebalance", "issue_month", "issue_date")
            .write.mode("append")
            .partitionBy("issue_month", "issue_date")
            .parquet(f"{archive}/forecasts")
        )
    written = _stored(spark, f"{archive}/forecasts", f"{RUN_SCHEMA}, run string")
    written = restrict(written, dates).where(F.col("run") == run)
    totals = written.groupBy(*ENTRY_KEY).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.when(F.col(DAILY_MEMBER_COLS[0]).isNotNull(), ensemble_mean())).alias("mean_m3d"),
    )
    updated = affected.join(totals, list(ENTRY_KEY), "left").withColumn("run", F.lit(run)).fillna(0, ["n_days"])
    updated = updated.select("station_id", "reach_id", "issue_date", "landed_at", "run", "n_days", "mean_m3d").checkpoint()
    if dates:
        updated.write.mode("append").parquet(f"{archive}/series")

    after = updated.select(*ENTRY_KEY, "n_days", "mean_m3d")
    kept = F.col("action") == "kept"
    return series.join(after, list(ENTRY_KEY), "left").select(
        "station_id",
        "reach_id",
        "issue_date",
        "action",
        F.coalesce("_days", F.lit(0).cast("long")).alias("n_days_before"),
        F.when(kept, F.col("_days")).otherwise(F.col("n_days")).alias("n_days_after"),
        F.col("_mean").alias("mean_before_m3d"),
        F.when(kept, F.col("_mean")).otherwise(F.col("mean_m3d")).alias("mean_after_m3d"),
    )
