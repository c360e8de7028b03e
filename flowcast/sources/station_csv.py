"""Exact-name CSV sink: one file per station and issue date.

The downstream lake model reads ``<folder_prefix>_<MM>_<YYYY>/<station_id>_FLOW_cmd_<source_tag>_<YYYYMMDD>.csv``.
Spark's file writers choose their own file names, so this sink is a Python
data source: rows arrive as Arrow batches, partitioned by station and issue
date and sorted by day, and each task writes the files of its own series.

Tasks write below a hidden folder of the run inside the target. Once all have
succeeded, the attempts that count are listed there, and tasks rename their
files into place (:func:`publish`), each replacing its previous version; a
failed write leaves the archive as it was. The target must be a filesystem path
that the driver and every executor can reach (a shared mount).

This module imports nothing from the rest of the package, so the writer can
be shipped to executors by value.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

FORMAT_NAME = "flowcast_station_csv"
KEY_COLUMNS = ("station_id", "issue_date")


class FilesWritten(WriterCommitMessage):
    """The folder that holds the files of one task attempt."""

    def __init__(self, folder: str):
        self.folder = folder


ATTEMPTS_FILE = "attempts.txt"


def local_path(path: str) -> str:
    """The path as file functions take it, without a file scheme."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


class StationCsvWriter(DataSourceArrowWriter):
    """Writes each (station_id, issue_date) run of rows as one CSV file."""

    def __init__(self, options: dict):
        self.root = local_path(options["path"]).rstrip("/")
        self.pending = os.path.join(self.root, options["run"])
        self.folder_prefix = options.get("folder_prefix", "forecasted_boundary")
        self.source_tag = options.get("source_tag", "geoglows")
        self.columns = options["columns"].split("\t")
        self.header = options["header"].split("\t")

    def _write_series(self, attempt: str, frame) -> None:
        station = frame["station_id"].iloc[0]
        issue = frame["issue_date"].iloc[0]
        folder = os.path.join(attempt, f"{self.folder_prefix}_{issue:%m_%Y}")
        name = f"{station}_FLOW_cmd_{self.source_tag}_{issue:%Y%m%d}.csv"
        os.makedirs(folder, exist_ok=True)
        body = frame[self.columns].copy()
        body["date"] = body["date"].map(lambda d: f"{d:%Y-%m-%d}")
        body.columns = self.header
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="\n") as out:
            body.to_csv(out, index=False, lineterminator="\n")

    def write(self, iterator):
        import pandas as pd

        attempt = os.path.join(self.pending, uuid.uuid4().hex)
        pending = None
        for batch in iterator:
            frame = batch.to_pandas()
            if pending is not None and len(pending):
                frame = pd.concat([pending, frame], ignore_index=True)
            if frame.empty:
                continue
            last = (frame["station_id"] == frame["station_id"].iloc[-1]) & (
                frame["issue_date"] == frame["issue_date"].iloc[-1]
            )
            pending = frame[last]
            for _, series in frame[~last].groupby(list(KEY_COLUMNS), sort=False):
                self._write_series(attempt, series)
        if pending is not None and len(pending):
            self._write_series(attempt, pending)
        return FilesWritten(attempt)

    def commit(self, messages) -> None:
        os.makedirs(self.pending, exist_ok=True)  # no task may have had a series
        with open(os.path.join(self.pending, ATTEMPTS_FILE), "w", encoding="utf-8") as out:
            out.writelines(f"{message.folder}\n" for message in messages)

    def abort(self, messages) -> None:
        shutil.rmtree(self.pending, ignore_errors=True)


def written_attempts(root: str, run: str) -> list[str]:
    """The folders with the files of a finished write, one per task."""
    with open(os.path.join(local_path(root), run, ATTEMPTS_FILE), encoding="utf-8") as lines:
        return lines.read().splitlines()


def publish(attempt: str, root: str) -> Iterator[str]:
    """Rename the files of one attempt into place; may run again after it was cut short."""
    for folder, _, names in os.walk(attempt):
        target = os.path.join(local_path(root), os.path.relpath(folder, attempt))
        os.makedirs(target, exist_ok=True)
        for name in names:
            try:
                os.replace(os.path.join(folder, name), os.path.join(target, name))
            except FileNotFoundError:  # another attempt of this task was faster
                continue
            yield name


def remove_run(root: str, run: str) -> None:
    """Remove the hidden folder that a write made."""
    shutil.rmtree(os.path.join(local_path(root), run), ignore_errors=True)


class StationCsvDataSource(DataSource):
    """``df.write.format("flowcast_station_csv")``; see :class:`StationCsvWriter`.

    Options: path, run (the hidden folder's name), folder_prefix, source_tag, columns (tab-separated input
    columns in file order, starting with date) and header (the file's column
    names, tab-separated).
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def writer(self, schema, overwrite: bool):
        return StationCsvWriter(self.options)
