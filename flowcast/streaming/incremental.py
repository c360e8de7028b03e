"""Incremental daily forecasts: process newly landed issues as they arrive.

The forecast service lands parquet files for both feeds (ensembles and
statistics) into two landing folders. A file-source stream over each folder
only tells which issue dates have new files. For every micro-batch, those
issue dates are recomputed in full from both feeds and their partitions of
the daily forecast table are overwritten:

- a re-issue, a split landing or a replayed file simply recomputes the date;
- a series whose statistics land after its ensembles is rebuilt when they do;
- no watermark is applied to ``valid_time``: every issue reaches 15 days
  ahead, so the next issue would always look late.

The daily table is partitioned by ``issue_date`` and written with dynamic
partition overwrite, so a batch touches only the dates it recomputed. The
stream's checkpoint keeps which files were seen, and ``availableNow``
processes everything landed so far and stops, which suits a daily schedule.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowcast.plans.forecast_run import RUN_COLUMNS, RUN_SCHEMA, daily_forecast_run
from flowcast.sources.forecasts import restrict


def _landed_issue_dates(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select("issue_date")


def update_daily_forecasts(
    spark: SparkSession,
    resolved: DataFrame,
    ensembles_landing: str,
    stats_landing: str,
    daily_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the daily forecast table up to date with everything landed so far.

    ``resolved`` holds station_id and reach_id. The table at ``daily_table``
    has the columns of the daily forecast run, partitioned by issue_date.
    """
    ens_schema = spark.read.parquet(ensembles_landing).schema
    stats_schema = spark.read.parquet(stats_landing).schema
    touched = _landed_issue_dates(
        spark, ensembles_landing, ens_schema, max_files_per_trigger
    ).unionByName(_landed_issue_dates(spark, stats_landing, stats_schema, max_files_per_trigger))

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        # At most one per calendar day; as literals they reach the scans.
        dates = [row.issue_date for row in batch.select("issue_date").distinct().collect()]
        ensembles = restrict(spark.read.schema(ens_schema).parquet(ensembles_landing), dates)
        stats = restrict(spark.read.schema(stats_schema).parquet(stats_landing), dates)
        run = daily_forecast_run(resolved, ensembles, stats)
        (
            run.hint("rebalance", "issue_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("issue_date")
            .parquet(daily_table)
        )

    query = (
        touched.writeStream.foreachBatch(rebuild)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_daily_forecasts(spark: SparkSession, daily_table: str) -> DataFrame:
    """The daily forecast table as maintained by :func:`update_daily_forecasts`.

    Read with the run's schema, so a table whose batches produced no rows yet
    reads as empty.
    """
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(daily_table).select(*RUN_COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], RUN_SCHEMA)
