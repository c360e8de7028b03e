"""The CSV forecast archive: writing station files and reading them back.

Layout of a file: a ``date`` column (yyyy-MM-dd), the 51 daily member volumes
named ``ensemble_NN_m^3/d`` and the five daily statistics named
``flow_max_m^3/d``, ``flow_75%_m^3/d``, ``flow_avg_m^3/d``, ``flow_25%_m^3/d``
and ``flow_min_m^3/d``, one line per day in ascending order. Members appear
in the string order of their unpadded numbers (1, 10-19, 2, 20-29, ...), the
order the lake model's files have always had.

Reading back never relies on column positions: each file is read whole (a
file holds one issue, 16 lines), its own header is split and zipped with each
data line, and the values are matched by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcast.functions.flow import ENSEMBLE_MEMBERS, STAT_NAMES, member_col, stat_col
from flowcast.session import shared_dir
from flowcast.sources import station_csv

DEFAULT_FOLDER_PREFIX = "forecasted_boundary"
DEFAULT_SOURCE_TAG = "geoglows"
MANIFEST = "_manifest"

# File names of the statistics, in file order, by statistic.
FILE_STAT_NAMES = {
    "max": "flow_max",
    "75p": "flow_75%",
    "avg": "flow_avg",
    "25p": "flow_25%",
    "min": "flow_min",
}
FILE_UNIT_SUFFIX = "_m^3/d"

ARCHIVE_MEMBER_ORDER = tuple(sorted(ENSEMBLE_MEMBERS, key=str))

ARCHIVE_SCAN_SCHEMA = (
    "station_id string, issue_date date, issue_month string, date date, "
    "series string, value_m3d double"
)


def file_header() -> list[str]:
    """Column names of an archive file, in order."""
    return (
        ["date"]
        + [f"ensemble_{m:02d}{FILE_UNIT_SUFFIX}" for m in ARCHIVE_MEMBER_ORDER]
        + [FILE_STAT_NAMES[s] + FILE_UNIT_SUFFIX for s in STAT_NAMES]
    )


def input_columns() -> list[str]:
    """Run-table columns that fill the file's columns, in file order."""
    return (
        ["date"]
        + [member_col(m, "m3d") for m in ARCHIVE_MEMBER_ORDER]
        + [stat_col(s, "m3d") for s in STAT_NAMES]
    )


def station_forecast_table(run: DataFrame) -> DataFrame:
    """The lake model's 57-column layout of a daily run, one row per file line.

    Columns: station_id, issue_date, line (1-based, ascending by day), then
    the file's columns under their file names: ``date`` as yyyy-MM-dd text,
    members in archive order and the five statistics. The line number makes
    the chronological order of each file checkable without relying on row
    order.
    """
    line = F.row_number().over(Window.partitionBy("station_id", "issue_date").orderBy("date"))
    names = file_header()
    values = [F.date_format("date", "yyyy-MM-dd").alias(names[0])] + [
        F.col(c).alias(n) for c, n in zip(input_columns()[1:], names[1:])
    ]
    return run.select("station_id", "issue_date", line.alias("line"), *values)


def register_station_csv(spark: SparkSession) -> None:
    """Register the exact-name CSV sink with the session."""
    cloudpickle.register_pickle_by_value(station_csv)
    spark.dataSource.register(station_csv.StationCsvDataSource)


def archive_folder(issue_date: F.Column, folder_prefix: str) -> F.Column:
    return F.concat(F.lit(f"{folder_prefix}_"), F.date_format(issue_date, "MM_yyyy"))


def archive_file_name(station_id: F.Column, issue_date: F.Column, source_tag: str) -> F.Column:
    return F.concat(
        station_id,
        F.lit(f"_FLOW_cmd_{source_tag}_"),
        F.date_format(issue_date, "yyyyMMdd"),
        F.lit(".csv"),
    )


def station_csv_sink(
    run: DataFrame,
    root: str,
    folder_prefix: str = DEFAULT_FOLDER_PREFIX,
    source_tag: str = DEFAULT_SOURCE_TAG,
) -> DataFrame:
    """Write one CSV per station and issue date under its issue-month folder.

    ``run`` is a daily station forecast (station_id, issue_date, date, member
    and statistic columns, aligned). A series with any misaligned day is not
    written. Files already present for a written series are replaced; other
    files are left alone. Once all files are written, tasks publish them side by
    side. The report of each run is added to the archive's manifest, a Parquet table in
    ``_manifest``: the file of a series that was written before and is misaligned now
    is still there, but counts no longer. Returns the report, one row per station and issue date:
    station_id, issue_date, folder, file_name, n_rows, written.
    """
    spark = run.sparkSession
    register_station_csv(spark)
    shared_dir(spark)
    # The daily run is far smaller than its inputs; checkpointing it once lets
    # the write and the report read it instead of recomputing the pipeline.
    run = run.checkpoint()
    folder = f".writing-{uuid.uuid4().hex}"
    series = Window.partitionBy("station_id", "issue_date")
    cols = input_columns()
    marked = run.select(
        "station_id",
        "issue_date",
        *cols,
        F.min(F.col("aligned").cast("int")).over(series).alias("_all_aligned"),
    )
    to_write = (
        marked.filter(F.col("_all_aligned") == 1)
        .select("station_id", "issue_date", *cols)
        .repartition("station_id", "issue_date")
        .sortWithinPartitions("station_id", "issue_date", "date")
    )
    (
        to_write.write.format(station_csv.FORMAT_NAME)
        .mode("append")
        .option("path", root)
        .option("run", folder)
        .option("folder_prefix", folder_prefix)
        .option("source_tag", source_tag)
        .option("columns", "\t".join(cols))
        .option("header", "\t".join(file_header()))
        .save()
    )
    _publish(spark, root, folder)
    summary = run.groupBy("station_id", "issue_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.col("aligned").cast("int")).alias("_all_aligned"),
    )
    written = F.col("_all_aligned") == 1
    report = summary.select(
        "station_id",
        "issue_date",
        archive_folder(F.col("issue_date"), folder_prefix).alias("folder"),
        archive_file_name(F.col("station_id"), F.col("issue_date"), source_tag).alias(
            "file_name"
        ),
        F.when(written, F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        written.alias("written"),
    )
    report.withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return report


def _publish(spark: SparkSession, root: str, folder: str) -> None:
    """Move the files of a finished write into place, one task for each that wrote them."""
    attempts = station_csv.written_attempts(root, folder)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = [sum(1 for _ in station_csv.publish(attempt, root)) for attempt in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(moved, pa.int64())], ["files"])

    if attempts:
        rows = spark.createDataFrame([(attempt,) for attempt in attempts], "attempt string").repartition(len(attempts))
        rows.mapInArrow(move, "files long").write.format("noop").mode("overwrite").save()
    station_csv.remove_run(root, folder)


def _withdrawn(spark: SparkSession, root: str) -> DataFrame:
    """Files that the newest report of their series doesn't list as written: folder and file_name."""
    try:
        reports = spark.read.schema("folder string, file_name string, written boolean, published_at timestamp").parquet(f"{root}/{MANIFEST}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "folder string, file_name string")
    newest = reports.groupBy("folder", "file_name").agg(F.max_by("written", "published_at").alias("written"))
    return newest.filter(~F.col("written")).select("folder", "file_name")


def _decoded_path(path: F.Column) -> F.Column:
    """File path from ``_metadata`` with its URI escapes undone; '+' stays '+'."""
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def forecast_archive_scan(
    spark: SparkSession, root: str, source_tag: str = DEFAULT_SOURCE_TAG
) -> DataFrame:
    """Read an archive folder back into a long table.

    Only files named ``<station_id>_FLOW_cmd_<source_tag>_<YYYYMMDD>.csv``
    count; station_id is everything before the last ``_FLOW_cmd_<tag>_``.
    Columns: station_id, issue_date, issue_month (the folder's MM_YYYY),
    date, series ('ensemble_NN' or a statistic's file name without unit),
    value_m3d. Files that the archive's manifest lists as no longer written are
    skipped; files without an entry count.
    """
    if "\\E" in source_tag:
        raise ValueError("source_tag may not contain \\E")
    name_pattern = r"^(.*)_FLOW_cmd_\Q" + source_tag + r"\E_(\d{8})\.csv$"
    try:
        raw = spark.read.text(f"{root.rstrip('/')}/*/*.csv", wholetext=True)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], ARCHIVE_SCAN_SCHEMA)
    files = raw.select(
        F.col("value").alias("content"),
        _decoded_path(F.col("_metadata.file_path")).alias("path"),
    )
    named = files.select(
        "content",
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
    ).filter(F.col("file_name").rlike(name_pattern)).join(_withdrawn(spark, root.rstrip("/")), ["folder", "file_name"], "left_anti")
    lines = F.filter(
        F.split(F.regexp_replace("content", "\r", ""), "\n"), lambda line: line != F.lit("")
    )
    parsed = named.select(
        F.regexp_extract("file_name", name_pattern, 1).alias("station_id"),
        F.to_date(F.regexp_extract("file_name", name_pattern, 2), "yyyyMMdd").alias("issue_date"),
        F.regexp_extract("folder", r"(\d{2}_\d{4})$", 1).alias("issue_month"),
        lines.alias("lines"),
    ).select(
        "station_id",
        "issue_date",
        "issue_month",
        F.split(F.col("lines").getItem(0), ",").alias("header"),
        F.explode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1)))).alias("line"),
    )
    cells = parsed.select(
        "station_id",
        "issue_date",
        "issue_month",
        "header",
        F.split("line", ",").alias("cells"),
    )
    dated = cells.select(
        "station_id",
        "issue_date",
        "issue_month",
        F.to_date(F.element_at("cells", F.array_position("header", "date").cast("int"))).alias(
            "date"
        ),
        F.explode(F.arrays_zip(F.col("header").alias("name"), F.col("cells").alias("text"))).alias(
            "cell"
        ),
    )
    series_pattern = r"^(ensemble_\d{2}|flow_max|flow_75%|flow_avg|flow_25%|flow_min)_m\^3/d$"
    return dated.filter(F.col("cell.name").rlike(series_pattern)).select(
        "station_id",
        "issue_date",
        "issue_month",
        "date",
        F.regexp_extract("cell.name", series_pattern, 1).alias("series"),
        F.col("cell.text").try_cast("double").alias("value_m3d"),
    )
