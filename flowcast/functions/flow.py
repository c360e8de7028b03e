"""Column expressions for flow units, UTC days and forecast layout.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation. Days are computed from epoch microseconds, which makes them
UTC days whatever the session time zone is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit factors: m3/s -> m3/h before aggregation, m3/h -> m3/d after it, and
# the m3/d -> m3/s divisor for observed history.
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86400

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Ensemble members: 1 to 51 form the ensemble, 52 is the high-resolution run.
N_MEMBERS = 51
HIGH_RES_MEMBER = 52
ALL_MEMBERS = tuple(range(1, HIGH_RES_MEMBER + 1))
ENSEMBLE_MEMBERS = tuple(range(1, N_MEMBERS + 1))

# Per-timestep statistic columns of the statistics feed, in export order,
# with the names the statistic takes in long tables.
STAT_NAMES = ("max", "75p", "avg", "25p", "min")
HIGH_RES_STAT = "high_res"


def member_col(member: int, unit: str = "m3s") -> str:
    """Column name of one member, e.g. ``ensemble_07_m3s``."""
    return f"ensemble_{member:02d}_{unit}"


def stat_col(stat: str, unit: str = "m3s") -> str:
    """Column name of one statistic, e.g. ``flow_75p_m3d``."""
    if stat == HIGH_RES_STAT:
        return f"high_res_{unit}"
    return f"flow_{stat}_{unit}"


def is_missing(c: Column) -> Column:
    """True where a flow is null or NaN; Spark's count would count NaN."""
    return c.isNull() | F.isnan(c)


def all_present(cols: list[str]) -> Column:
    """True where none of the columns is null or NaN."""
    return ~reduce(lambda a, b: a | b, [is_missing(F.col(c)) for c in cols])


def count_missing(cols: list[str]) -> Column:
    """Number of the columns that are null or NaN in a row."""
    return reduce(
        lambda a, b: a + b, [is_missing(F.col(c)).cast("int") for c in cols]
    )


def hourly_volume(c: Column) -> Column:
    """m3/s to m3/h, negatives clipped to 0; null and NaN pass through.

    ``greatest`` would turn a null into 0, hence ``when``.
    """
    v = c * SECONDS_PER_HOUR
    return F.when(v < 0, 0.0).otherwise(v)


def daily_volume(c: Column) -> Column:
    """m3/h to m3/d, applied after aggregation."""
    return c * HOURS_PER_DAY


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: Column) -> Column:
    """The UTC calendar month (1-12) of a timestamp."""
    return F.month(utc_day(ts))


def micros_since_issue(valid_time: Column, issue_date: Column) -> Column:
    """Microseconds from 00:00 UTC of the issue date to the valid time."""
    return F.unix_micros(valid_time) - F.unix_date(issue_date).cast(
        "long"
    ) * F.lit(MICROS_PER_DAY)


def hours_since_midnight(ts: Column, day: Column) -> Column:
    """Fractional hours from 00:00 UTC of ``day`` to ``ts``."""
    return micros_since_issue(ts, day) / F.lit(float(MICROS_PER_HOUR))


def lead_day(day: Column, issue_date: Column) -> Column:
    """Whole days from the issue date to a forecast day."""
    return F.datediff(day, issue_date)


def issue_month_label(issue_date: Column) -> Column:
    """Archive month of an issue, as ``MM_YYYY``."""
    return F.date_format(issue_date, "MM_yyyy")
