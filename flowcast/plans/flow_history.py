"""Complete daily flow history: observed flow where there is any, simulated flow in the gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.flow import MICROS_PER_DAY, SECONDS_PER_DAY, is_missing
from flowcast.operators.bias import from_probability, to_probability
from flowcast.operators.joins import join_lookup


def _simulated_in_gaps(resolved: DataFrame, known: DataFrame, simulated: DataFrame, curves: DataFrame) -> DataFrame:
    """Simulated flow of the station days without observed flow, bias corrected where curves allow.

    The first half of the mapping runs once per reach; only gap days go on to the second.
    A curve meets no more flows than its month has days on record, so its knots aren't copied.
    """
    midnight = F.timestamp_micros(F.unix_date("date").cast("long") * F.lit(MICROS_PER_DAY))
    flows = simulated.filter(~is_missing(F.col("flow_m3s"))).select(
        "reach_id", F.col("date").alias("issue_date"), midnight.alias("valid_time"), F.lit("daily").alias("series"), "flow_m3s"
    )
    stations = join_lookup(to_probability(flows.distinct(), curves, "series", salt_buckets=1), resolved, "reach_id")
    gaps = stations.join(known.select("station_id", F.col("date").alias("issue_date")), ["station_id", "issue_date"], "left_anti")
    return from_probability(gaps, curves, "series", salt_buckets=1).select(
        "station_id",
        F.col("issue_date").alias("date"),
        (F.col("flow_m3s") * F.lit(float(SECONDS_PER_DAY))).alias("flow_m3d"),
        F.when(F.col("bias_corrected"), "simulated_corrected").otherwise("simulated").alias("source"),
    )


def reconstructed_flow_history(
    stations: DataFrame, resolved: DataFrame, observed_scan: DataFrame, simulated: DataFrame, curves: DataFrame
) -> DataFrame:
    """One row per requested station and calendar day, from its first to its last dated row, without gaps.

    ``source`` tells where flow_m3d comes from: 'observed' (unchanged),
    'simulated_corrected' (mapped onto the station's flow distribution),
    'simulated' (unmapped, where a curve of the month has under two points) or
    'missing' (null). Dates count even if their flow is null. Stations without a
    reach have observed flow only, and a null reach_id.

    The calendar needs no join: each day with a row is followed by the days up to the next one.
    Days are dealt out by station before they are grouped: few rows share a day, so grouping them
    where they are read would only hold them in memory, and the calendar needs them by station.
    """
    resolved = resolved.select("station_id", "reach_id")
    observed = observed_scan.select("station_id", "date", F.col("flow_cmd").alias("flow_m3d"))
    known = observed.filter(~is_missing(F.col("flow_m3d"))).withColumn("source", F.lit("observed"))
    filled = _simulated_in_gaps(resolved, known, simulated, curves)
    unmeasured = join_lookup(simulated.filter(is_missing(F.col("flow_m3s"))), resolved, "reach_id", spread_by="date")
    dated = observed.filter(is_missing(F.col("flow_m3d"))).select("station_id", "date").unionByName(unmeasured.select("station_id", "date"))
    flows = known.unionByName(filled).select("station_id", "date", F.struct("source", "flow_m3d").alias("flow"))
    days = dated.withColumn("flow", F.lit(None).cast("struct<source: string, flow_m3d: double>")).unionByName(flows)
    days = days.repartition("station_id").groupBy("station_id", "date").agg(F.first("flow", ignorenulls=True).alias("flow"))

    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    calendar = days.withColumn("until", until).select(
        "station_id", F.col("date").alias("from"), "flow", F.explode(F.sequence("date", "until")).alias("date")
    )
    flow = F.when(F.col("date") == F.col("from"), F.col("flow"))
    return calendar.join(resolved, "station_id", "left").select(
        "station_id",
        "date",
        "reach_id",
        flow["flow_m3d"].alias("flow_m3d"),
        F.coalesce(flow["source"], F.lit("missing")).alias("source"),
    )
