"""Observed flow history: file matching, the per-station scan and monthly refresh.

History arrives as files named ``<station_id>..._FLOW_cmd.csv``; the station
is known only from the name. A file belongs to the longest requested station
id that is a prefix of its name, and a station with several files uses the
one with the smallest name. Prefix matching is an equi join: each distinct
file name lists its own prefixes (bounded by the name's length) and those are
joined to the station ids, so no file is paired with every station.

Each monthly download repeats recent months with revised values; per file and
day, the row of the latest download wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcast.operators.stations import requested_stations

FLOW_FILE_SUFFIX = "FLOW_cmd.csv"
HISTORY_KEY = ("source_file", "date")
HISTORY_COLUMNS = ("source_file", "date", "flow_cmd", "qualifier", "downloaded_on")


def history_file_matches(stations: DataFrame, observed: DataFrame) -> DataFrame:
    """Every (flow file, requested station) pair where the id prefixes the name.

    Columns: source_file, station_id, longest (no longer matching id exists),
    chosen (the file the station's scan uses).
    """
    files = (
        observed.select("source_file")
        .distinct()
        .filter(F.col("source_file").endswith(F.lit(FLOW_FILE_SUFFIX)))
    )
    prefixes = files.select(
        "source_file",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length("source_file")),
                lambda n: F.substring(F.col("source_file"), F.lit(1), n),
            )
        ).alias("station_id"),
    )
    matches = prefixes.join(requested_stations(stations), "station_id", "inner")
    per_file = Window.partitionBy("source_file")
    owned = matches.withColumn(
        "longest",
        F.length("station_id") == F.max(F.length("station_id")).over(per_file),
    )
    per_station = Window.partitionBy("station_id")
    first_owned = F.min(F.when(F.col("longest"), F.col("source_file"))).over(per_station)
    return owned.select(
        "source_file",
        "station_id",
        "longest",
        (F.col("longest") & (F.col("source_file") == first_owned)).alias("chosen"),
    )


def station_history_files(stations: DataFrame, observed: DataFrame) -> DataFrame:
    """The one history file each requested station uses: station_id, source_file."""
    return (
        history_file_matches(stations, observed)
        .filter(F.col("chosen"))
        .select("station_id", "source_file")
    )


def latest_download(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the values of the row with the latest downloaded_on.

    ``max_by`` aggregates partially before the shuffle, so a file or day with
    many downloads costs one buffer per task.
    """
    pick = F.max_by(F.struct("flow_cmd", "qualifier", "downloaded_on"), "downloaded_on")
    return rows.groupBy(*key).agg(pick.alias("_v")).select(
        *key, "_v.flow_cmd", "_v.qualifier", "_v.downloaded_on"
    )


def observed_flow_scan(stations: DataFrame, observed: DataFrame) -> DataFrame:
    """Each requested station's daily observed flow, the newest download winning.

    Columns: station_id, source_file, date, flow_cmd (m3/d, null kept),
    qualifier, downloaded_on.
    """
    files = station_history_files(stations, observed)
    rows = observed.select(*HISTORY_COLUMNS).join(files, "source_file")
    return latest_download(rows, ["station_id", "source_file", "date"]).select(
        "station_id", "source_file", "date", "flow_cmd", "qualifier", "downloaded_on"
    )


def observed_history_profile(history: DataFrame) -> DataFrame:
    """Per station: span, gap days, missing, provisional, zero and negative days."""
    flow = F.col("flow_cmd")
    per_station = history.groupBy("station_id").agg(
        F.first("source_file").alias("source_file"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(flow.isNull(), 1)).alias("n_missing"),
        F.count(F.when(F.col("qualifier") == "P", 1)).alias("n_provisional"),
        F.count(F.when(flow == 0, 1)).alias("n_zero"),
        F.count(F.when(flow < 0, 1)).alias("n_negative"),
    )
    gaps = F.datediff("last_date", "first_date") + 1 - F.col("n_days")
    return per_station.select(
        "station_id",
        "source_file",
        "first_date",
        "last_date",
        "n_days",
        gaps.cast("long").alias("n_gap_days"),
        "n_missing",
        "n_provisional",
        "n_zero",
        "n_negative",
    )


def merge_observed_download(history: DataFrame | None, download: DataFrame) -> DataFrame:
    """Merge downloaded rows into a stored history, latest download winning.

    Keyed by (source_file, date); a day the download omits keeps its stored
    row. Taking the latest ``downloaded_on`` per key, rather than letting the
    newcomer win, makes the merge idempotent and independent of the order in
    which downloads are applied.

    A monthly download repeats only recent months, so stored rows dated before
    the download's earliest day cannot collide with it: they are carried over
    by a filter that reaches the scan, and only the recent slice is shuffled
    for the merge. Finding that day is one small aggregate over the download.
    """
    rows = download.select(*HISTORY_COLUMNS)
    if history is None:
        return latest_download(rows, list(HISTORY_KEY)).select(*HISTORY_COLUMNS)
    stored = history.select(*HISTORY_COLUMNS)
    earliest = rows.agg(F.min("date")).first()[0]
    if earliest is None:
        return stored
    older = stored.filter(F.col("date") < F.lit(earliest))
    recent = stored.filter(F.col("date") >= F.lit(earliest)).unionByName(rows)
    merged = latest_download(recent, list(HISTORY_KEY)).select(*HISTORY_COLUMNS)
    return older.unionByName(merged)


def refresh_observed_history(
    spark: SparkSession,
    previous_path: str | None,
    download: DataFrame,
    new_path: str,
) -> DataFrame:
    """Write history merged with one download as a new version and read it back.

    The previous version is only read, so it stays readable; ``new_path`` must
    not exist yet. Rows are sorted by date within each file, so the next
    refresh's date filter can skip whole row groups.
    """
    history = spark.read.parquet(previous_path) if previous_path else None
    merged = merge_observed_download(history, download)
    merged.sortWithinPartitions("date").write.mode("errorifexists").parquet(new_path)
    return spark.read.parquet(new_path)
