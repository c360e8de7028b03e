"""Jobs over a folder of input tables: one function per report or table.

Each job takes a session and the folder that holds the input tables (see
``flowcast.sources.tables``) and returns a lazy DataFrame. Jobs that store
results (the archive, curves, refreshed history, validated feeds) write them
under a fresh folder in the cluster's shared checkpoint folder and return
what they read back.

Jobs over station forecasts take ``issue_dates`` and ``station_ids``: a daily run
names its date and reads nothing else; by default all are processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import bias, daily, quality, stations
from flowcast.plans import archive_update, corrected_run, flow_history, forecast_run, high_flow, reach_review, reports
from flowcast.session import new_run_dir, shared_dir
from flowcast.sources import archive, forecasts, history
from flowcast.sources.tables import Tables
from flowcast.functions.flow import ENSEMBLE_MEMBERS


def _resolution(t: Tables) -> DataFrame:
    return stations.resolve_station_reaches(
        t.stations(), t.reach_registry(), t.station_catalog(), t.reaches()
    )


def _resolved(t: Tables, station_ids: Sequence[str] | None = None) -> DataFrame:
    """Resolved stations (all, or those asked for), stored once and read back.

    Jobs read them several times, and Spark plans joins by the size of the table.
    """
    found = stations.resolved_stations(_resolution(t))
    if station_ids is not None:
        found = found.filter(F.col("station_id").isin(list(station_ids)))
    out = new_run_dir(t.spark, "resolved-stations")
    found.write.parquet(out)
    return t.spark.read.schema("station_id string, reach_id bigint").parquet(out)


def _feeds(t: Tables, issue_dates: Sequence[date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Landed ensembles and statistics, of all issues or those asked for."""
    return tuple(forecasts.restrict(feed, issue_dates) for feed in (t.forecast_ensembles(), t.forecast_stats()))


def _observed(t: Tables) -> DataFrame:
    return history.observed_flow_scan(t.stations(), t.observed_flow())


def _stored_observed(t: Tables) -> DataFrame:
    """Daily observed flow per station, stored once and read back, for jobs that read it several times."""
    out = new_run_dir(t.spark, "observed-days")
    _observed(t).select("station_id", "date", "flow_cmd").write.parquet(out)
    return t.spark.read.schema("station_id string, date date, flow_cmd double").parquet(out)


# Station resolution


def reach_registry_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested stations with their registry reach; fails on a station with two reaches."""
    t = Tables(spark, tables_dir)
    return stations.reach_registry_scan(t.stations(), t.reach_registry())


def station_catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface-water catalog rows of the requested stations."""
    t = Tables(spark, tables_dir)
    return stations.station_catalog_scan(t.stations(), t.station_catalog())


def first_row_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first surface-water catalog row of each requested station."""
    t = Tables(spark, tables_dir)
    return stations.first_row_per_station(t.stations(), t.station_catalog())


def station_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latitude and longitude per requested station."""
    t = Tables(spark, tables_dir)
    return stations.station_locations(t.stations(), t.station_catalog())


def known_reach_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested stations matched to the reach registry."""
    t = Tables(spark, tables_dir)
    return stations.known_reach_lookup(t.stations(), t.reach_registry())


def stations_missing_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested stations with neither a registry reach nor a catalog location."""
    t = Tables(spark, tables_dir)
    return stations.stations_missing_location(
        t.stations(), t.reach_registry(), t.station_catalog()
    )


def stations_needing_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located stations without a registry reach."""
    t = Tables(spark, tables_dir)
    return stations.stations_needing_lookup(
        t.stations(), t.reach_registry(), t.station_catalog()
    )


def nearest_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest reach within 10 km of each located, unregistered station."""
    t = Tables(spark, tables_dir)
    located = stations.stations_needing_lookup(
        t.stations(), t.reach_registry(), t.station_catalog()
    )
    return stations.nearest_reach(located, t.reaches())


def resolve_station_reaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested station's reach and resolution status."""
    return _resolution(Tables(spark, tables_dir))


def shared_reach_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaches serving more than one resolved station."""
    return stations.shared_reach_stations(_resolution(Tables(spark, tables_dir)))


# Forecast feeds and daily roll-ups


def ensemble_forecast_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-landing ensemble forecasts, one row per member value."""
    return forecasts.ensemble_forecast_scan(Tables(spark, tables_dir).forecast_ensembles())


def forecast_stats_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-landing per-timestep forecast statistics."""
    return forecasts.forecast_stats_scan(Tables(spark, tables_dir).forecast_stats())


def drop_incomplete_timesteps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members 1-51 of complete timesteps only."""
    wide = forecasts.latest_ensembles(
        Tables(spark, tables_dir).forecast_ensembles(), ENSEMBLE_MEMBERS
    )
    return daily.drop_incomplete_timesteps(wide)


def daily_ensembles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume of each member per reach, issue and day."""
    wide = forecasts.latest_ensembles(
        Tables(spark, tables_dir).forecast_ensembles(), ENSEMBLE_MEMBERS
    )
    return daily.daily_ensembles(wide)


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per reach, issue and day, with the summed daily average."""
    stats = forecasts.latest_stats(Tables(spark, tables_dir).forecast_stats())
    return daily.daily_stats(stats, avg_mode="sum")


def daily_flow_avg_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average flow as a true mean."""
    stats = forecasts.latest_stats(Tables(spark, tables_dir).forecast_stats())
    return daily.daily_flow_avg_corrected(stats)


def ensemble_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-timestep statistics recomputed from the members."""
    wide = forecasts.latest_ensembles(
        Tables(spark, tables_dir).forecast_ensembles(), ENSEMBLE_MEMBERS
    )
    return daily.ensemble_statistics(wide)


def attach_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily members and daily statistics of each reach joined by date."""
    t = Tables(spark, tables_dir)
    return forecast_run.reach_daily_table(t.forecast_ensembles(), t.forecast_stats())


def station_forecast_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved station's sub-daily reach forecast."""
    t = Tables(spark, tables_dir)
    return forecast_run.station_forecast_fanout(_resolved(t), t.forecast_ensembles())


def daily_forecast_run(
    spark: SparkSession,
    tables_dir: str,
    issue_dates: Sequence[date] | None = None,
    station_ids: Sequence[str] | None = None,
) -> DataFrame:
    """The uncorrected 57-column daily forecast of every resolved station."""
    t = Tables(spark, tables_dir)
    return forecast_run.daily_forecast_run(_resolved(t, station_ids), *_feeds(t, issue_dates))


# Feed quality


def forecast_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings, lateness and repeated rows per forecast series."""
    return quality.forecast_landing_audit(Tables(spark, tables_dir).forecast_ensembles())


def forecast_landing_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate landed ensemble rows; store accepted rows and quarantine the rest.

    All rows are written once, as landed, with their status, to ``landings``
    in the output folder: accepted ones in the partition ``feed=clean``, all
    others in ``feed=quarantine``. Read the folder and filter on ``feed``: a
    partition without rows has no folder of its own. Returns the status of every distinct landed
    row, read back from there.
    """
    t = Tables(spark, tables_dir)
    landings = f"{out_dir or new_run_dir(spark, 'landing-validation')}/landings"
    feed = F.when(F.col("status") == "accepted", "clean").otherwise("quarantine")
    checked = quality.validate_landings(t.forecast_ensembles(), t.forecast_stats(), t.reaches()).withColumn("feed", feed)
    checked.write.mode("errorifexists").partitionBy("feed").parquet(landings)
    return spark.read.schema(checked.schema).parquet(landings).select(
        "reach_id", "issue_date", "valid_time", "landed_at", "status", "n_missing"
    )


def stats_member_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service statistics against statistics recomputed from the members."""
    t = Tables(spark, tables_dir)
    return quality.stats_member_consistency(t.forecast_ensembles(), t.forecast_stats())


def stats_feed_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that landed in only one of the two feeds."""
    t = Tables(spark, tables_dir)
    return quality.stats_feed_alignment(t.forecast_ensembles(), t.forecast_stats())


# Observed history


def observed_flow_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested station's daily observed flow from its history file."""
    return _observed(Tables(spark, tables_dir))


def history_file_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which history files match which station ids, and which file is used."""
    t = Tables(spark, tables_dir)
    return history.history_file_matches(t.stations(), t.observed_flow())


def observed_history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, gaps and flagged days of each requested station's history."""
    return history.observed_history_profile(_observed(Tables(spark, tables_dir)))


def observed_history_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest monthly download into the stored history as a new version.

    Version 1 holds every earlier download; version 2 adds the latest one.
    Version 1 stays readable beside it. Returns version 2.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "observed-history")
    observed = t.observed_flow()
    last = observed.agg(F.max("downloaded_on")).first()[0]
    earlier = observed.filter(F.col("downloaded_on") < F.lit(last))
    newest = observed.filter(F.col("downloaded_on") == F.lit(last))
    history.refresh_observed_history(spark, None, earlier, f"{out}/version=1")
    return history.refresh_observed_history(
        spark, f"{out}/version=1", newest, f"{out}/version=2"
    )


# Bias correction


def _stored_curves(
    spark: SparkSession, t: Tables, out_dir: str | None = None, observed: DataFrame | None = None
) -> DataFrame:
    out = out_dir or new_run_dir(spark, "flow-duration-curves")
    curves = bias.flow_duration_curve(observed if observed is not None else _observed(t), t.simulated_flow())
    curves.write.mode("errorifexists").partitionBy("series_kind").parquet(out)
    return spark.read.parquet(out).select("series_kind", "series_id", "month", "flow_m3s", "cdf")


def flow_duration_curve(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monthly flow distribution curves, stored as a table and read back."""
    return _stored_curves(spark, Tables(spark, tables_dir), out_dir)


def flow_duration_curve_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate monthly percentiles of every observed and simulated series."""
    t = Tables(spark, tables_dir)
    return bias.flow_duration_curve_approx(_observed(t), t.simulated_flow())


def bias_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which resolved stations have the history needed for correction."""
    t = Tables(spark, tables_dir)
    return bias.bias_eligibility(_resolved(t), _observed(t), t.simulated_flow())


def bias_correct_ensembles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile-mapped sub-daily members per resolved station."""
    t = Tables(spark, tables_dir)
    curves = _stored_curves(spark, t)
    return corrected_run.bias_correct_ensembles(_resolved(t), t.forecast_ensembles(), curves)


def bias_correct_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile-mapped sub-daily statistics per resolved station."""
    t = Tables(spark, tables_dir)
    curves = _stored_curves(spark, t)
    return corrected_run.bias_correct_stats(_resolved(t), t.forecast_stats(), curves)


def bias_corrected_forecast_run(
    spark: SparkSession,
    tables_dir: str,
    issue_dates: Sequence[date] | None = None,
    station_ids: Sequence[str] | None = None,
    curves: DataFrame | None = None,
) -> DataFrame:
    """The daily station forecast from bias-corrected members and statistics.

    History changes once a month, so daily runs can pass the stored ``curves`` of
    :func:`flow_duration_curve`; without them, curves are built anew.
    """
    t = Tables(spark, tables_dir)
    curves = curves if curves is not None else _stored_curves(spark, t)
    return corrected_run.bias_corrected_forecast_run(_resolved(t, station_ids), *_feeds(t, issue_dates), curves)


def bias_correction_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much correction changes each station's daily ensemble mean."""
    t = Tables(spark, tables_dir)
    resolved = _resolved(t)
    curves = _stored_curves(spark, t)
    raw = forecast_run.daily_forecast_run(resolved, t.forecast_ensembles(), t.forecast_stats())
    fixed = corrected_run.bias_corrected_forecast_run(
        resolved, t.forecast_ensembles(), t.forecast_stats(), curves
    )
    return corrected_run.bias_correction_delta(raw, fixed)


def correction_benefit_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error with and without correction, per station, with the history known on each issue date."""
    t = Tables(spark, tables_dir)
    ensembles = t.forecast_ensembles()
    as_operated = corrected_run.corrected_members_as_operated(
        t.stations(), _resolved(t), ensembles, t.observed_flow(), t.simulated_flow()
    )
    return corrected_run.correction_benefit_by_station(as_operated, ensembles, _observed(t))


def simulated_vs_observed_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against simulated monthly mean flow per resolved station."""
    t = Tables(spark, tables_dir)
    return bias.simulated_vs_observed_monthly(_resolved(t), _observed(t), t.simulated_flow())


def reconstructed_flow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless daily flow per station: observed, else corrected or plain simulated flow."""
    t = Tables(spark, tables_dir)
    observed = _stored_observed(t)
    curves = _stored_curves(spark, t, observed=observed)
    return flow_history.reconstructed_flow_history(t.stations(), _resolved(t), observed, t.simulated_flow(), curves)


def reach_assignment_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each station's observed flow goes with its own reach and with others nearby."""
    t = Tables(spark, tables_dir)
    locations = stations.station_locations(t.stations(), t.station_catalog())
    return reach_review.reach_assignment_review(_resolved(t), locations, t.reaches(), _observed(t), t.simulated_flow())


# High-flow warnings


def high_flow_outlook(spark: SparkSession, tables_dir: str, level: float = high_flow.DEFAULT_LEVEL) -> DataFrame:
    """Share of ensemble members above each reach's usual high flow for the month."""
    t = Tables(spark, tables_dir)
    return high_flow.high_flow_outlook(_resolved(t), t.forecast_ensembles(), _stored_curves(spark, t), level)


def high_flow_warning_check(spark: SparkSession, tables_dir: str, level: float = high_flow.DEFAULT_LEVEL) -> DataFrame:
    """Hits, misses and false alarms by lead day and number of members required."""
    t = Tables(spark, tables_dir)
    return high_flow.high_flow_warning_check(_resolved(t), t.forecast_ensembles(), _stored_curves(spark, t), _observed(t), level)


# Reports over the daily run


def forecast_issue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed issue dates per resolved station and the days missing between them."""
    t = Tables(spark, tables_dir)
    return reports.forecast_issue_coverage(_resolved(t), t.forecast_ensembles())


def issue_overlap_per_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of issues covering each station and day."""
    return reports.issue_overlap_per_station_day(daily_forecast_run(spark, tables_dir))


def latest_forecast_per_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent issue's daily forecast for each station and day."""
    return reports.latest_forecast_per_station_day(daily_forecast_run(spark, tables_dir))


def forecast_revision_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue-to-issue change of each station-day forecast."""
    return reports.forecast_revision_by_day(daily_forecast_run(spark, tables_dir))


def forecast_vs_observed_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error against observed flow by station and lead day."""
    t = Tables(spark, tables_dir)
    run = daily_forecast_run(spark, tables_dir)
    return reports.forecast_vs_observed_by_lead(run, _observed(t))


def archive_month_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows per archive month and station."""
    return reports.archive_month_inventory(daily_forecast_run(spark, tables_dir))


# The archive


def station_csv_sink(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    issue_dates: Sequence[date] | None = None,
    station_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Write the daily run as one CSV per station and issue; report each file."""
    out = out_dir or new_run_dir(spark, "archive")
    return archive.station_csv_sink(daily_forecast_run(spark, tables_dir, issue_dates, station_ids), out)


def forecast_archive_scan(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive from the tables, then read its folder back as a long table."""
    out = out_dir or new_run_dir(spark, "archive")
    archive.station_csv_sink(daily_forecast_run(spark, tables_dir), out)
    return archive.forecast_archive_scan(spark, out)


def monthly_archive_sink(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    issue_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Store the daily run as a table partitioned by issue month and issue date.

    Partitions are overwritten dynamically: a rerun replaces only the issue
    dates it produced and leaves every other partition in place.
    """
    out = out_dir or new_run_dir(spark, "monthly-archive")
    run = daily_forecast_run(spark, tables_dir, issue_dates)
    # Rebalancing groups rows by partition value but lets adaptive execution
    # split a heavy issue date (a backfill day) over several tasks and files.
    (
        run.hint("rebalance", "issue_month", "issue_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("issue_month", "issue_date")
        .parquet(out)
    )
    return spark.read.schema(forecast_run.RUN_SCHEMA).parquet(out).select(*forecast_run.RUN_COLUMNS)


def archive_update_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 4, 19, tzinfo=timezone.utc),
    issue_dates: Sequence[date] | None = None,
    station_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Store the archive as it stood at ``cutoff``, then update it with all later landings.

    Only series that landed after the cutoff are computed by the update; the
    report says of every series whether it was kept, added or run again.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "forecast-archive")
    resolved = _resolved(t, station_ids)
    feeds = _feeds(t, issue_dates)
    early = [feed.filter(F.col("landed_at") <= F.lit(cutoff)) for feed in feeds]
    archive_update.update_archive(out, resolved, *early)
    return archive_update.update_archive(out, resolved, *feeds)


def station_forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run in the lake model's file layout, with line numbers."""
    return archive.station_forecast_table(daily_forecast_run(spark, tables_dir))


def forecast_pipeline(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    bias_corrected: bool = True,
    issue_dates: Sequence[date] | None = None,
    station_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Stations to finished lake-model files: resolve, correct (optional), roll up, write.

    Returns the sink's report of every station and issue date.
    """
    out = out_dir or new_run_dir(spark, "pipeline")
    job = bias_corrected_forecast_run if bias_corrected else daily_forecast_run
    run = job(spark, tables_dir, issue_dates, station_ids)
    return archive.station_csv_sink(run, f"{out}/archive")


def forecast_skill_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean continuous ranked probability score by station and lead day."""
    t = Tables(spark, tables_dir)
    return reports.forecast_skill_by_lead(daily_forecast_run(spark, tables_dir), _observed(t))


def ensemble_spread_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensemble spread against the error of its mean, by station and lead day."""
    t = Tables(spark, tables_dir)
    return reports.ensemble_spread_by_lead(daily_forecast_run(spark, tables_dir), _observed(t))


# Single steps of the daily roll-up, each on its own


def drop_high_res(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-landing member values without the high-resolution member (1-51, NaN kept)."""
    wide = forecasts.latest_ensembles(
        Tables(spark, tables_dir).forecast_ensembles(), ENSEMBLE_MEMBERS
    )
    return forecasts.members_long(wide, list(forecasts.TIMESTEP_KEY), ENSEMBLE_MEMBERS)


def daily_member_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean of each member's clipped hourly volume, before scaling to a day (m3/h)."""
    return daily_ensembles(spark, tables_dir).select(
        "reach_id", "issue_date", "date", "member", (F.col("flow_m3d") / 24).alias("mean_m3h")
    )


def _daily_stat_columns(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return daily_stats(spark, tables_dir).select("reach_id", "issue_date", "date", *cols)


def daily_flow_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maximum of the per-timestep maximum, as a daily volume."""
    return _daily_stat_columns(spark, tables_dir, "flow_max_m3d")


def daily_flow_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of the per-timestep 75th and 25th percentiles, as daily volumes."""
    return _daily_stat_columns(spark, tables_dir, "flow_75p_m3d", "flow_25p_m3d")


def daily_flow_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sum of the per-timestep average, the archive's summed convention."""
    return _daily_stat_columns(spark, tables_dir, "flow_avg_m3d", "n_samples")


def daily_flow_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum of the per-timestep minimum, as a daily volume."""
    return _daily_stat_columns(spark, tables_dir, "flow_min_m3d")


def forecast_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days of each series with at least one usable statistics timestep."""
    return _daily_stat_columns(spark, tables_dir, "n_samples")
