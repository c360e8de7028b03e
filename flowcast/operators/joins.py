"""Joining forecasts with the stations they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that share the forecasts of one key.
DEFAULT_SPREAD = 16


def join_lookup(
    big: DataFrame, lookup: DataFrame, on: str, spread_by: str = "issue_date", spread: int = DEFAULT_SPREAD
) -> DataFrame:
    """Inner join of a large table with a lookup that may hold many rows for one key.

    Rows of a key are dealt out by ``spread_by`` into ``spread`` groups, and the
    lookup is repeated for each group. So a key that serves many lookup rows is
    multiplied in many tasks. Spark sends the lookup to all tasks where it knows
    that it is small, and shuffles both sides otherwise.
    """
    groups = F.sequence(F.lit(0), F.lit(spread - 1))
    dealt = big.withColumn("_group", F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int"))
    return dealt.join(lookup.withColumn("_group", F.explode(groups)), [on, "_group"]).drop("_group")
