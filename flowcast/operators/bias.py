"""Bias correction of forecasts by empirical quantile mapping.

Curves: for each series (observed per station, simulated per reach) and
calendar month, the distinct historical flows in m3/s with their empirical
cdf, the share of values at or below each. Observed history is in m3/d and is
divided by 86,400.

Mapping a forecast value x of a station in month m: if either curve of the
month has fewer than two knots, x is unchanged and ``bias_corrected`` is
false. Otherwise p = the simulated curve's cdf at x, interpolated linearly
between neighbouring knots (at or below the first knot: its cdf; at or above
the last: 1), and the result is the observed curve's flow at p, interpolated
linearly on cdf and clamped to the curve's first and last flow. A forecast
above the historical maximum is therefore capped at it. Null stays null and
NaN stays NaN.

Both steps are piecewise linear, so together they are one curve per station and
month, made from the two before any forecast is touched; a value is looked up
once. Lookups are as-of joins written as windows: the knots of a curve are
unioned with the values to map, sorted together, and each value takes the
nearest knot below and above it. A curve is tiny
(at most two knots per historical day of its month), so its knots are copied
into ``salt_buckets`` groups and the values spread over them: a hot reach or
station never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.flow import SECONDS_PER_DAY, is_missing, utc_day, utc_month
from flowcast.operators.joins import join_lookup

OBSERVED = "observed"
SIMULATED = "simulated"
DEFAULT_SALT_BUCKETS = 8
CURVE_KEY = ("series_kind", "series_id", "month")
PERCENTS = tuple(range(1, 100))


def history_values(observed_scan: DataFrame, simulated: DataFrame) -> DataFrame:
    """Historical flows in m3/s: series_kind, series_id, month, flow_m3s; gaps skipped."""
    obs = observed_scan.filter(~is_missing(F.col("flow_cmd"))).select(
        F.lit(OBSERVED).alias("series_kind"),
        F.col("station_id").alias("series_id"),
        F.month("date").alias("month"),
        (F.col("flow_cmd") / F.lit(float(SECONDS_PER_DAY))).alias("flow_m3s"),
    )
    sim = simulated.filter(~is_missing(F.col("flow_m3s"))).select(
        F.lit(SIMULATED).alias("series_kind"),
        F.col("reach_id").cast("string").alias("series_id"),
        F.month("date").alias("month"),
        F.col("flow_m3s"),
    )
    return obs.unionByName(sim)


def flow_duration_curve(observed_scan: DataFrame, simulated: DataFrame) -> DataFrame:
    """Monthly empirical distribution curves: series_kind, series_id, month, flow_m3s, cdf.

    Values are counted per distinct flow before the window, so the sort per
    series and month holds at most one row per distinct value.
    """
    counts = history_values(observed_scan, simulated).groupBy(*CURVE_KEY, "flow_m3s").agg(
        F.count(F.lit(1)).alias("n")
    )
    running = Window.partitionBy(*CURVE_KEY).orderBy("flow_m3s").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*CURVE_KEY)
    return counts.select(
        *CURVE_KEY,
        "flow_m3s",
        (F.sum("n").over(running) / F.sum("n").over(whole)).alias("cdf"),
    )


def flow_duration_curve_approx(
    observed_scan: DataFrame, simulated: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Monthly 1st to 99th percentiles from a mergeable quantile sketch.

    ``percentile_approx`` aggregates partially, so a series of any length is
    summarised without sorting it; with ``accuracy`` 10,000 the rank error is
    at most 1/10,000 of the values. The percentiles are sorted, which keeps
    each within its rank band and makes them non-decreasing.
    """
    pcts = F.array(*[F.lit(p / 100.0) for p in PERCENTS])
    sketch = history_values(observed_scan, simulated).groupBy(*CURVE_KEY).agg(
        F.array_sort(F.percentile_approx("flow_m3s", pcts, accuracy)).alias("_q")
    )
    return sketch.select(*CURVE_KEY, F.posexplode("_q").alias("_i", "flow_m3s")).select(
        *CURVE_KEY, (F.col("_i") + 1).cast("int").alias("pct"), "flow_m3s"
    )


def bias_eligibility(
    resolved: DataFrame, observed_scan: DataFrame, simulated: DataFrame
) -> DataFrame:
    """Resolved stations with has_history, has_simulated and eligible flags."""
    with_history = (
        observed_scan.filter(F.col("flow_cmd").isNotNull())
        .select("station_id")
        .distinct()
        .withColumn("has_history", F.lit(True))
    )
    with_sim = (
        simulated.filter(F.col("flow_m3s").isNotNull())
        .select("reach_id")
        .distinct()
        .withColumn("has_simulated", F.lit(True))
    )
    joined = resolved.join(with_history, "station_id", "left").join(with_sim, "reach_id", "left")
    has_h = F.coalesce("has_history", F.lit(False))
    has_s = F.coalesce("has_simulated", F.lit(False))
    return joined.select(
        "station_id",
        "reach_id",
        has_h.alias("has_history"),
        has_s.alias("has_simulated"),
        (has_h & has_s).alias("eligible"),
    )


def _neighbour_knots(
    values: DataFrame,
    knots: DataFrame,
    part: Sequence[str],
    value_axis: str,
    knot_axis: str,
    salt_from: Sequence,
    salt_buckets: int,
    keep_salt: bool = False,
) -> DataFrame:
    """Attach to each value the nearest knots below (``_lo``) and above (``_hi``).

    ``values`` holds ``part`` and ``value_axis``; ``knots`` holds ``part``,
    ``knot_flow``, ``knot_cdf`` and the following knot's ``next_flow`` and
    ``next_cdf``, and is sorted on ``knot_axis``. On ties a knot sorts before
    the value, so an exact hit finds the knot as ``_lo``. ``_n`` is the number
    of knots of the value's curve.

    Every frame is either running (start to current row) or the whole
    partition, which Spark evaluates in one pass; the knot above comes from
    the knot below, or is the curve's first knot when the value lies below
    it. One sort serves all three.
    """
    knot = F.struct(
        F.col("knot_flow").alias("x"),
        F.col("knot_cdf").alias("p"),
        F.col("next_flow").alias("nx"),
        F.col("next_cdf").alias("np"),
    )
    salted_values = values.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_from), F.lit(salt_buckets)).cast("int")
    ).select(
        "*",
        F.col(value_axis).alias("_axis"),
        F.lit(1).alias("_rank"),
        F.lit(None).cast("struct<x:double,p:double,nx:double,np:double>").alias("_knot"),
    )
    salted_knots = knots.select(
        *part,
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"),
        F.col(knot_axis).alias("_axis"),
        F.lit(0).alias("_rank"),
        knot.alias("_knot"),
    )
    both = salted_values.unionByName(salted_knots, allowMissingColumns=True)
    order = Window.partitionBy(*part, "_salt").orderBy("_axis", "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = both.select(
        "*",
        F.last("_knot", ignorenulls=True).over(before).alias("_lo"),
        F.first("_knot", ignorenulls=True).over(whole).alias("_first"),
        F.count("_knot").over(whole).alias("_n"),
    ).filter(F.col("_rank") == 1)
    above = F.when(
        F.col("_lo").isNull(),
        F.struct(F.col("_first.x").alias("x"), F.col("_first.p").alias("p")),
    ).when(
        F.col("_lo.nx").isNotNull(),
        F.struct(F.col("_lo.nx").alias("x"), F.col("_lo.np").alias("p")),
    )
    dropped = ["_axis", "_rank", "_knot", "_first"] + ([] if keep_salt else ["_salt"])
    return found.withColumn("_hi", above).drop(*dropped)


def _curve_knots(curves: DataFrame, kind: str, id_col: str, id_type: str) -> DataFrame:
    """Knots of one kind of curve, each with the knot that follows it."""
    following = Window.partitionBy("series_id", "month").orderBy("flow_m3s")
    return curves.filter(F.col("series_kind") == kind).select(
        F.col("series_id").cast(id_type).alias(id_col),
        "month",
        F.col("flow_m3s").alias("knot_flow"),
        F.col("cdf").alias("knot_cdf"),
        F.lead("flow_m3s").over(following).alias("next_flow"),
        F.lead("cdf").over(following).alias("next_cdf"),
    )


def _interpolated(at: Column, axis: str, result: str) -> Column:
    """The ``result`` field of a curve where its ``axis`` field is ``at``, clamped to the curve's ends."""
    lo, hi = F.col("_lo"), F.col("_hi")
    return (
        F.when(F.isnan(at), F.lit(float("nan")))
        .when(lo.isNull(), hi[result])
        .when(hi.isNull() | (lo[axis] == at), lo[result])
        .otherwise(lo[result] + (at - lo[axis]) * (hi[result] - lo[result]) / (hi[axis] - lo[axis]))
    )


def to_probability(
    values: DataFrame,
    curves: DataFrame,
    label: str,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Add ``_p``, the reach's simulated cdf at flow_m3s, and ``_sim_ok``.

    ``values`` holds reach_id, issue_date, valid_time, ``label`` and flow_m3s.
    """
    keyed = values.withColumn("month", utc_month(F.col("valid_time")))
    found = _neighbour_knots(
        keyed,
        _curve_knots(curves, SIMULATED, "reach_id", "long"),
        ["reach_id", "month"],
        "flow_m3s",
        "knot_flow",
        ["issue_date", "valid_time", label],
        salt_buckets,
    )
    return found.select(
        *keyed.columns, _interpolated(F.col("flow_m3s"), "x", "p").alias("_p"), (F.col("_n") >= 2).alias("_sim_ok")
    )


def from_probability(
    values: DataFrame, curves: DataFrame, label: str, salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Map ``_p`` to flow on each station's observed curve; finish the correction.

    ``values`` holds station_id, reach_id, issue_date, valid_time, month,
    ``label``, flow_m3s, ``_p`` and ``_sim_ok``. Output replaces flow_m3s by
    the corrected flow where both curves have two or more knots, and adds
    bias_corrected.
    """
    found = _neighbour_knots(
        values,
        _curve_knots(curves, OBSERVED, "station_id", "string"),
        ["station_id", "month"],
        "_p",
        "knot_cdf",
        [F.col("issue_date"), utc_day(F.col("valid_time"))],
        salt_buckets,
    )
    return _corrected(found, label, _interpolated(F.col("_p"), "p", "x"), F.col("_sim_ok") & (F.col("_n") >= 2))


def _corrected(found: DataFrame, label: str, mapped: Column, ok: Column, *extra: str) -> DataFrame:
    return found.select(
        "station_id",
        "reach_id",
        "issue_date",
        "valid_time",
        label,
        F.when(ok, mapped).otherwise(F.col("flow_m3s")).alias("flow_m3s"),
        ok.alias("bias_corrected"),
        *extra,
    )


def station_maps(resolved: DataFrame, curves: DataFrame) -> DataFrame:
    """Forecast flow to corrected flow, as one piecewise-linear curve per station and month.

    The curve bends where the reach's simulated curve has a knot, and where that
    reaches the cdf of an observed knot. Columns: station_id, month, flow_m3s and
    mapped_m3s. A month in which either curve has fewer than two knots has none.
    """
    key = ["station_id", "month"]
    observed = _curve_knots(curves, OBSERVED, "station_id", "string")
    simulated = _curve_knots(curves, SIMULATED, "reach_id", "long").join(
        resolved.select("station_id", "reach_id"), "reach_id"
    )

    def placed(knots: DataFrame, on: DataFrame) -> DataFrame:
        """Knots of one curve between those of the other, by cdf."""
        own = F.count(F.lit(1)).over(Window.partitionBy(*key))
        values = knots.select(*key, F.col("knot_flow").alias("flow"), F.col("knot_cdf").alias("_p"), own.alias("_own"))
        found = _neighbour_knots(values, on, key, "_p", "knot_cdf", ["flow"], salt_buckets=1)
        return found.filter((F.col("_own") >= 2) & (F.col("_n") >= 2))

    other_flow = _interpolated(F.col("_p"), "p", "x")
    inside = (F.col("_lo.p") < F.col("_p")) & F.col("_hi").isNotNull()
    bends = placed(simulated, observed).select(*key, F.col("flow").alias("flow_m3s"), other_flow.alias("mapped_m3s"))
    more = placed(observed, simulated).filter(inside)
    return bends.unionByName(more.select(*key, other_flow.alias("flow_m3s"), F.col("flow").alias("mapped_m3s")))


def quantile_map(
    reach_values: DataFrame,
    resolved: DataFrame,
    curves: DataFrame,
    label: str,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    keep_partitioning: bool = False,
) -> DataFrame:
    """Correct reach-level forecast values for every resolved station of the reach.

    ``reach_values``: reach_id, issue_date, valid_time, ``label``, flow_m3s
    (non-null). ``resolved``: station_id, reach_id.

    Values are spread over salt groups by issue date and UTC day, so all
    values of one station, issue and day share a partition. With
    ``keep_partitioning`` the output also carries ``month`` and ``_salt``;
    grouping by them together with the station, issue and day keeps the
    window's partitioning and needs no further shuffle.
    """
    key = ["station_id", "month"]
    following = Window.partitionBy(*key).orderBy("flow_m3s", "mapped_m3s")
    # the corrected flow takes the place of the cdf
    knots = station_maps(resolved, curves).select(
        *key,
        F.col("flow_m3s").alias("knot_flow"),
        F.col("mapped_m3s").alias("knot_cdf"),
        F.lead("flow_m3s").over(following).alias("next_flow"),
        F.lead("mapped_m3s").over(following).alias("next_cdf"),
    )
    values = join_lookup(reach_values, resolved.select("station_id", "reach_id"), "reach_id")
    found = _neighbour_knots(
        values.withColumn("month", utc_month(F.col("valid_time"))),
        knots,
        key,
        "flow_m3s",
        "knot_flow",
        [F.col("issue_date"), utc_day(F.col("valid_time"))],
        salt_buckets,
        keep_salt=keep_partitioning,
    )
    extra = ["month", "_salt"] if keep_partitioning else []
    return _corrected(found, label, _interpolated(F.col("flow_m3s"), "x", "p"), F.col("_n") > 0, *extra)


def map_wide(reach_values: DataFrame, resolved: DataFrame, curves: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correct several flows per row for every resolved station of the row's reach.

    ``reach_values``: reach_id, issue_date, valid_time and the flows in ``columns``,
    none null or NaN. Adds station_id and bias_corrected. Rows stay wide and meet their curve
    once per station and calendar month, which holds as many rows as were forecast for it.
    """
    columns = list(columns)
    values = join_lookup(reach_values, resolved.select("station_id", "reach_id"), "reach_id").select(
        "station_id", "reach_id", "issue_date", "valid_time", *columns, utc_month(F.col("valid_time")).alias("month")
    )

    def correct(rows: pa.Table, knots: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["month"]).append_column("bias_corrected", pa.array([len(knots) > 0] * len(rows), pa.bool_()))
        if not len(knots) or not len(rows):
            return rows
        knots = knots.sort_by([("flow_m3s", "ascending"), ("mapped_m3s", "ascending")])
        x, y = knots.column("flow_m3s").to_numpy(), knots.column("mapped_m3s").to_numpy()
        for name in columns:
            flow = rows.column(name).to_numpy()
            at = np.searchsorted(x, flow, side="right") - 1
            low, high = np.maximum(at, 0), np.minimum(at + 1, len(x) - 1)
            between = (x[low] < flow) & (low < high)
            step = np.where(between, x[high] - x[low], 1.0)
            result = y[low] + np.where(between, (flow - x[low]) * (y[high] - y[low]) / step, 0.0)
            rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(result))
        return rows

    schema = "station_id string, reach_id long, issue_date date, valid_time timestamp, " + ", ".join(f"{c} double" for c in columns)
    maps = station_maps(resolved, curves).groupBy("station_id", "month")
    return values.groupBy("station_id", "month").cogroup(maps).applyInArrow(correct, f"{schema}, bias_corrected boolean")


def simulated_vs_observed_monthly(
    resolved: DataFrame, observed_scan: DataFrame, simulated: DataFrame
) -> DataFrame:
    """Per resolved station and calendar month: observed and simulated mean flow in m3/s."""
    obs = (
        observed_scan.filter(F.col("flow_cmd").isNotNull())
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(
            F.avg(F.col("flow_cmd") / F.lit(float(SECONDS_PER_DAY))).alias("obs_mean_m3s"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )
    sim = (
        simulated.filter(F.col("flow_m3s").isNotNull())
        .groupBy("reach_id", F.month("date").alias("month"))
        .agg(F.avg("flow_m3s").alias("sim_mean_m3s"), F.count(F.lit(1)).alias("n_sim"))
    )
    return (
        resolved.select("station_id", "reach_id")
        .join(obs, "station_id")
        .join(sim, ["reach_id", "month"])
        .select(
            "station_id", "reach_id", "month", "obs_mean_m3s", "sim_mean_m3s", "n_obs", "n_sim"
        )
    )
