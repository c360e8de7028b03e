"""The exact-name CSV archive: layout, round trip, odd ids and misaligned series."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa

from flowcast.plans.forecast_run import DAILY_MEMBER_COLS, DAILY_STAT_COLS
from flowcast.sources import archive
from flowcast.sources.station_csv import StationCsvWriter, publish, remove_run, written_attempts

ISSUE = dt.date(2026, 4, 30)


def run_frame(spark, station_ids, aligned_map=None):
    rng = np.random.default_rng(5)
    rows = []
    for sid in station_ids:
        for d in range(3):
            date = ISSUE + dt.timedelta(days=d)
            values = [float(v) for v in rng.gamma(2, 1e5, size=56)]
            values[0] = 1.08e-40 if d == 0 else values[0]
            aligned = (aligned_map or {}).get((sid, d), True)
            rows.append((sid, 7, ISSUE, "04_2026", date, *values, aligned, False))
    cols = (
        "station_id string, reach_id bigint, issue_date date, issue_month string, date date, "
        + ", ".join(f"{c} double" for c in (*DAILY_MEMBER_COLS, *DAILY_STAT_COLS))
        + ", aligned boolean, bias_corrected boolean"
    )
    return spark.createDataFrame(rows, cols)


def test_round_trip_keeps_odd_ids_names_and_values(spark, scratch_dir):
    ids = ["S135 PMP_P", "W88.DS", "X+1_C", "N3310"]
    run = run_frame(spark, ids)
    summary = archive.station_csv_sink(run, scratch_dir).toPandas()
    assert summary["written"].all() and (summary["n_rows"] == 3).all()
    folder = os.path.join(scratch_dir, "forecasted_boundary_04_2026")
    assert sorted(os.listdir(folder)) == sorted(f"{s}_FLOW_cmd_geoglows_20260430.csv" for s in ids)
    with open(os.path.join(folder, "X+1_C_FLOW_cmd_geoglows_20260430.csv"), "rb") as f:
        text = f.read().decode("utf-8")
    assert "\r" not in text
    lines = text.rstrip("\n").split("\n")
    assert lines[0].split(",") == archive.file_header()
    assert lines[0].split(",")[1:4] == ["ensemble_01_m^3/d", "ensemble_10_m^3/d", "ensemble_11_m^3/d"]
    assert [l.split(",")[0] for l in lines[1:]] == ["2026-04-30", "2026-05-01", "2026-05-02"]

    back = archive.forecast_archive_scan(spark, scratch_dir).toPandas()
    written = run.toPandas()
    names = {c: c[:-4] for c in DAILY_MEMBER_COLS}
    names.update(dict(zip(DAILY_STAT_COLS, ["flow_max", "flow_75%", "flow_avg", "flow_25%", "flow_min"])))
    expected = written.melt(
        id_vars=["station_id", "issue_date", "issue_month", "date"],
        value_vars=list(names), var_name="series", value_name="value_m3d",
    )
    expected["series"] = expected["series"].map(names)
    key = ["station_id", "issue_date", "date", "series"]
    merged = back.merge(expected, on=key, suffixes=("", "_src"), how="outer", indicator=True)
    assert (merged["_merge"] == "both").all() and len(back) == len(expected)
    assert (merged["issue_month"] == merged["issue_month_src"]).all()
    np.testing.assert_allclose(merged["value_m3d"], merged["value_m3d_src"], rtol=1e-12, atol=0)
    assert (merged["value_m3d"] > 0).all()


def test_misaligned_series_is_not_written_and_rewrite_replaces(spark, scratch_dir):
    run = run_frame(spark, ["A_S", "B_S"], {("B_S", 1): False})
    summary = {r["station_id"]: (r["n_rows"], r["written"]) for r in archive.station_csv_sink(run, scratch_dir).collect()}
    assert summary == {"A_S": (3, True), "B_S": (0, False)}
    folder = os.path.join(scratch_dir, "forecasted_boundary_04_2026")
    assert os.listdir(folder) == ["A_S_FLOW_cmd_geoglows_20260430.csv"]
    first = pd.read_csv(os.path.join(folder, "A_S_FLOW_cmd_geoglows_20260430.csv"))
    archive.station_csv_sink(run_frame(spark, ["A_S"]).limit(2), scratch_dir)
    second = pd.read_csv(os.path.join(folder, "A_S_FLOW_cmd_geoglows_20260430.csv"))
    assert len(first) == 3 and len(second) == 2
    assert [f for f in os.listdir(folder) if f.endswith(".tmp")] == []


def test_a_file_whose_series_is_misaligned_now_is_not_read(spark, scratch_dir):
    archive.station_csv_sink(run_frame(spark, ["A_S", "B_S"]), scratch_dir)
    archive.station_csv_sink(run_frame(spark, ["B_S"], {("B_S", 1): False}), scratch_dir)
    stations = archive.forecast_archive_scan(spark, scratch_dir).select("station_id").distinct()
    assert [r.station_id for r in stations.collect()] == ["A_S"]
    archive.station_csv_sink(run_frame(spark, ["B_S"]), scratch_dir)
    assert archive.forecast_archive_scan(spark, scratch_dir).select("station_id").distinct().count() == 2


def test_files_appear_when_published_and_an_aborted_run_leaves_none(scratch_dir):
    frame = pd.DataFrame({"station_id": ["A_S", "A_S", "B_S"], "issue_date": [ISSUE] * 3, "date": [ISSUE] * 3, "x": [1.0, 2.0, 3.0]})
    batches = [pa.RecordBatch.from_pandas(frame[:1]), pa.RecordBatch.from_pandas(frame[1:])]
    options = {"path": scratch_dir, "columns": "date\tx", "header": "date\tflow", "run": ".run"}
    folder = os.path.join(scratch_dir, "forecasted_boundary_04_2026")

    failed = StationCsvWriter(options)
    written = failed.write(iter(batches))
    assert not os.path.exists(folder)
    failed.abort([written, None])
    assert os.listdir(scratch_dir) == []

    writer = StationCsvWriter(options)
    writer.write(iter(batches[:1]))  # an attempt that was lost and run again
    writer.commit([writer.write(iter(batches)), writer.write(iter([]))])
    assert not os.path.exists(folder)
    attempts = written_attempts(scratch_dir, ".run")
    assert sorted(name for a in attempts for name in publish(a, scratch_dir)) == sorted(os.listdir(folder))
    assert [name for a in attempts for name in publish(a, scratch_dir)] == []
    remove_run(scratch_dir, ".run")
    assert os.listdir(scratch_dir) == ["forecasted_boundary_04_2026"]
    sizes = {name[:3]: len(pd.read_csv(os.path.join(folder, name))) for name in os.listdir(folder)}
    assert sizes == {"A_S": 2, "B_S": 1}


def test_scan_ignores_files_with_other_names_and_matches_columns_by_name(spark, scratch_dir):
    archive.station_csv_sink(run_frame(spark, ["A_S"]), scratch_dir)
    folder = os.path.join(scratch_dir, "forecasted_boundary_04_2026")
    src = pd.read_csv(os.path.join(folder, "A_S_FLOW_cmd_geoglows_20260430.csv"))
    src[list(reversed(src.columns))].to_csv(
        os.path.join(folder, "R_S_FLOW_cmd_geoglows_20260430.csv"), index=False
    )
    src.to_csv(os.path.join(folder, "A_S_STG_ft_20260430.csv"), index=False)
    back = archive.forecast_archive_scan(spark, scratch_dir).toPandas()
    assert set(back["station_id"]) == {"A_S", "R_S"}
    a = back[back.station_id == "A_S"].set_index(["date", "series"])["value_m3d"]
    r = back[back.station_id == "R_S"].set_index(["date", "series"])["value_m3d"]
    pd.testing.assert_series_equal(a.sort_index(), r.sort_index(), check_names=False)


def test_export_layout_has_the_file_columns_and_line_numbers(spark):
    table = archive.station_forecast_table(run_frame(spark, ["A_S", "B_S"]))
    assert table.columns[3:] == archive.file_header()
    rows = table.filter("station_id = 'B_S'").orderBy("line").collect()
    assert [r["line"] for r in rows] == [1, 2, 3]
    assert [r["date"] for r in rows] == ["2026-04-30", "2026-05-01", "2026-05-02"]


def test_monthly_archive_table_equals_the_run_and_reruns_replace_partitions(spark, scratch_dir):
    from flowcast.plans import jobs
    from support import assert_frames_match, tables_dir

    folder = tables_dir("sf0.01")
    out = f"{scratch_dir}/table"
    first = jobs.monthly_archive_sink(spark, folder, out).toPandas()
    again = jobs.monthly_archive_sink(spark, folder, out).toPandas()
    expected = jobs.daily_forecast_run(spark, folder).toPandas()
    key = ["station_id", "issue_date", "date"]
    assert_frames_match(first, expected, key)
    assert_frames_match(again, expected, key)
    months = sorted(d for d in os.listdir(out) if d.startswith("issue_month="))
    assert months and all("_" in m for m in months)
